"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from farelake.plans import analysis, geometry, landing, loads, upkeep
from farelake.rules import AIRPORT_IDS, DEFAULT_TRIP_LIMITS, TripLimits
from farelake.schemas import MERGE_KEY, TRIP_KEY
from farelake.session import build_session
from farelake.sources import geojson
from farelake.sources.folders import list_files, read_data_lines, read_files
from farelake.sources.lakehouse import DEFAULT_NAME, LAYERS, Lakehouse
from farelake.sources.storage import Folder
from farelake.sources.tables import Source
from farelake.streaming import jobs
from farelake.streaming.inbox import read_inbox

# Maps each download type to its (reader, landing job) pair.
LANDINGS = {
    "trip-files": (list_files, landing.land_trip_files),
    "trip-csv": (read_data_lines, landing.land_trip_csv),
    "zone-csv": (read_data_lines, landing.land_lookup_csv),
    "zone-map": (read_files, landing.land_shapefiles),
}
STREAMS = {
    "raw-to-gold": jobs.raw_to_gold,
    "distinct-trips": jobs.distinct_trips,
    "airport-trips": jobs.airport_trips,
    "outlier-alerts": jobs.outlier_alerts,
    "hourly-revenue": jobs.hourly_revenue,
    "top-airport-pickups": jobs.top_airport_pickups,
    "zone-slot-windows": jobs.zone_slot_windows,
}
INPUT_HELP = "a table of a layer such as raw.trip_csv_landed, any other catalog table, or a path to Parquet data"

Command = Callable[[Lakehouse, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and print its result DataFrame, if any."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    lake = Lakehouse(spark or build_session(), options.location, options.name)
    result_df = options.command(lake, options)
    if result_df is not None:
        result_df.show(options.rows, truncate=False)


def _land(lake: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Ingest a folder of downloaded files into raw tables, quarantining unreadable input."""
    reader, landing_job = LANDINGS[options.kind]
    tables = landing_job(lake, reader(lake.spark, options.folder))
    return analysis.control_totals({table.name: table for table in tables})


def _load_lookup(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Load the zone lookup into all layers, and refresh zone names in gold if trips are already loaded."""
    load_fn = loads.refresh_lookup if lake.silver_trips.exists() else loads.load_lookup
    load_fn(lake, _resolve_source(lake, options.lookup))


def _first_load(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Overwrite bronze, silver, the hourly summary and gold from a single upload."""
    loads.first_load(lake, _resolve_source(lake, options.trips))


def _incremental_load(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Incrementally load an upload's new trips through to gold. Rerun to recover from a failure."""
    loads.incremental_load(lake, _resolve_source(lake, options.trips), options.keys)


def _raw_to_gold(lake: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Build all tables from scratch: load the zone lookup, the initial upload, then later uploads in order."""
    lookup, initial, *increments = (
        _resolve_source(lake, source) for source in (options.lookup, *options.trips)
    )
    return analysis.layer_control_totals(
        loads.raw_to_gold(
            lake.spark, lookup, initial, increments, options.location, lake.name
        )
    )


def _analyse(lake: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Write all report and map tables from the stored layers."""
    shapes = _read_source(lake, options.shapes)
    vertices = _read_source(lake, options.vertices)
    if "bundle" in shapes.columns:
        shapes, outlines = map(
            geometry.with_shape_id,
            (shapes, geometry.reproject_bundles(shapes, vertices)),
        )
    else:
        outlines = geometry.reproject(vertices)
    filter_args = options.airports, TripLimits(
        options.min_minutes, options.min_fare, options.max_km
    )
    if options.each:
        analyses = analysis.run_airport_analyses(
            lake, shapes, outlines, *filter_args
        ).values()
    else:
        analyses = [analysis.run_analysis(lake, shapes, outlines, *filter_args)]
    reports = {table.name: table for tables in analyses for table in tables.values()}
    return analysis.control_totals(reports).drop("fare_total")


def _export_maps(lake: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Export each analysed airport's pickup map as a GeoJSON file."""
    layer_df = _read_source(lake, options.layer)
    airport_ids = sorted(
        airport_id
        for (airport_id,) in layer_df.select("airport_id").distinct().collect()
    )
    folder = Folder(lake.spark, options.folder)
    files = geojson.write_maps(
        layer_df, lake.zone_outlines.read(), "airport_id", airport_ids, folder
    )
    return lake.spark.createDataFrame([(file,) for file in files], "file string")


def _withdraw(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Roll back an upload in all layers, and backfill later rows that were skipped as its duplicates."""
    upkeep.roll_back_upload(
        lake, options.upload_no, _resolve_source(lake, options.uploads), options.keys
    )


def _compact(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Compact small files in each monthly partition of bronze, silver and gold."""
    upkeep.compact_trips(lake)


def _leftovers(lake: Lakehouse, options: argparse.Namespace) -> None:
    """List stale data folders from earlier runs. They are safe to delete when no job is running."""
    for folder in lake.leftovers():
        print(folder)


def _stream(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Stream trip files from an inbox folder until caught up, or indefinitely with --every."""
    zone_tables = []
    if STREAMS[options.job] is jobs.airport_trips:
        zone_tables = [lake.bronze_lookup.name, _resolve_source(lake, options.shapes)]
    job = STREAMS[options.job](
        lake, read_inbox(lake.spark, options.inbox, options.batch_bytes), *zone_tables
    )
    if options.every:
        job.writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        job.catch_up()


def _query(lake: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a folder of input tables and save the result as a report table."""
    report_table = lake.table("reports", options.query.__name__)
    report_table.overwrite(options.query(lake.spark, options.folder))
    return report_table.read()


def _show(lake: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Print the first rows of a stored table or view."""
    return _read_source(lake, options.table)


def _sql(lake: Lakehouse, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement. Reference stored tables and views by their fully qualified names."""
    return lake.spark.sql(options.statement)


def _resolve_source(lake: Lakehouse, table_or_path: str) -> Source:
    if "/" in table_or_path:
        return lake.spark.read.parquet(table_or_path)
    is_lake_table = table_or_path.startswith(tuple(f"{layer}." for layer in LAYERS))
    return f"{lake.name}_{table_or_path}" if is_lake_table else table_or_path


def _read_source(lake: Lakehouse, table_or_path: str) -> DataFrame:
    return lake.read(_resolve_source(lake, table_or_path))


def _ready_made(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return resolve_name("farelake.queries.{}:{}".format(*name.split(".")))
    except (ImportError, AttributeError, IndexError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name!r}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelake", description="Load and analyse cab trips on Spark."
    )
    parser.add_argument(
        "--location", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--name",
        default=DEFAULT_NAME,
        help="prefix of the catalog databases (default: %(default)s)",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=30,
        help="how many result rows to print (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    land_parser = add_command("land", _land)
    land_parser.add_argument("kind", choices=LANDINGS)
    land_parser.add_argument("folder")

    add_command("load-lookup", _load_lookup).add_argument("lookup", help=INPUT_HELP)
    add_command("first-load", _first_load).add_argument("trips", help=INPUT_HELP)

    incremental_parser = add_command("incremental-load", _incremental_load)
    incremental_parser.add_argument("trips", help=INPUT_HELP)

    rollback_parser = add_command("withdraw", _withdraw)
    rollback_parser.add_argument("upload_no", type=int)
    rollback_parser.add_argument(
        "uploads", help=f"the later uploads with their upload_no: {INPUT_HELP}"
    )

    for merge_parser in (incremental_parser, rollback_parser):
        help_text = "also tell trips apart by vendor and zones"
        merge_parser.add_argument(
            "--wide-key",
            dest="keys",
            action="store_const",
            const=TRIP_KEY,
            help=help_text,
        )
        merge_parser.set_defaults(keys=MERGE_KEY)

    add_command("compact", _compact)
    add_command("leftovers", _leftovers)

    pipeline_parser = add_command("raw-to-gold", _raw_to_gold)
    pipeline_parser.add_argument("lookup", help=INPUT_HELP)
    pipeline_parser.add_argument("trips", nargs="+", help=INPUT_HELP)

    analyse_parser = add_command("analyse", _analyse)
    analyse_parser.add_argument("shapes", help=INPUT_HELP)
    analyse_parser.add_argument("vertices", help=INPUT_HELP)
    analyse_parser.add_argument(
        "--airports",
        type=int,
        nargs="+",
        default=AIRPORT_IDS,
        help="zone ids (default: %(default)s)",
    )
    analyse_parser.add_argument(
        "--each",
        action="store_true",
        help="write six reports per airport instead of the pooled ones",
    )
    for limit_name, value in DEFAULT_TRIP_LIMITS._asdict().items():
        help_text = "limit of a plausible trip (default: %(default)s)"
        analyse_parser.add_argument(
            f"--{limit_name.replace('_', '-')}",
            type=float,
            default=value,
            help=help_text,
        )

    export_parser = add_command("export-maps", _export_maps)
    export_parser.add_argument("folder")
    export_parser.add_argument(
        "--layer", default="reports.airport_pickup_layer", help="(default: %(default)s)"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '5 minutes'",
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        help="limit a batch; not for raw-to-gold, which needs whole uploads",
    )
    stream_parser.add_argument(
        "--shapes",
        default="raw.zone_map_shapes",
        help="for airport-trips (default: %(default)s)",
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "query", type=_ready_made, help="module and name, such as revenue.borough_flows"
    )
    query_parser.add_argument("folder")

    add_command("show", _show).add_argument("table", help=INPUT_HELP)
    add_command("sql", _sql).add_argument("statement")
    return parser
