"""Landing jobs that ingest downloaded files into typed raw tables and quarantine unreadable input with a reason.

Each job overwrites the raw tables `<name>_<outcome>` and returns them. Use `sources.folders` to read a
folder into the input DataFrames for these jobs.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.schemas import TRIP_SCHEMA, TRIP_COLUMNS, ZONE_LOOKUP_SCHEMA
from farelake.session import Scratch
from farelake.sources.csv_lines import parse_lines
from farelake.sources.lakehouse import OUTCOME_COL, Lakehouse
from farelake.sources.parquet_files import decode_parquet_files
from farelake.sources.shapefiles import RECORD_KEY, decode_shapefiles
from farelake.sources.tables import Table


class LandingResult(NamedTuple):
    """Tables of valid rows and of rejected lines or files."""

    landed: Table
    rejected: Table


class ShapeLandingResult(NamedTuple):
    """Tables of shapes (with attributes and coordinate system), their vertices, and rejected bundles."""

    shapes: Table
    vertices: Table
    rejected: Table


def land_trip_files(
    lake: Lakehouse, files: DataFrame, name: str = "trip_files"
) -> LandingResult:
    """Ingest Parquet trip files from a file listing or file contents. Non-trip columns are kept in `extra_columns`."""
    columns_by_outcome = {
        "landed": ["file_name", *TRIP_COLUMNS, "extra_columns"],
        "rejected": ["file_name", "reason"],
    }
    with Scratch(lake.spark) as scratch:
        df = decode_parquet_files(files, TRIP_SCHEMA, scratch).withColumn(
            OUTCOME_COL, _outcome_column("landed")
        )
        return LandingResult(**lake.land(name, df, columns_by_outcome))


def land_trip_csv(
    lake: Lakehouse, lines: DataFrame, name: str = "trip_csv"
) -> LandingResult:
    """Ingest the data lines of CSV trip exports. Incomplete and duplicate trips are kept."""
    return _land_lines(lake, name, lines, TRIP_SCHEMA, keep=["file_name"])


def land_lookup_csv(
    lake: Lakehouse, lines: DataFrame, name: str = "zone_csv"
) -> LandingResult:
    """Ingest the data lines of a zone lookup release. Each line must have a digits-only id."""
    return _land_lines(
        lake, name, lines, ZONE_LOOKUP_SCHEMA, keep=[], required={"locationid": r"\d++"}
    )


def land_shapefiles(
    lake: Lakehouse,
    files: DataFrame,
    name: str = "zone_map",
    needs_system: bool = False,
) -> ShapeLandingResult:
    """Ingest shapefile bundles. Shapes are keyed by bundle and record number; vertices keep their source coordinates."""
    attributes = ["locationid", "zone", "borough", "system"]
    # A null sentinel is prepended to each record's rings; after the explode, its row represents the record itself.
    is_record = F.col("ring").isNull()
    df = (
        decode_shapefiles(files, needs_system)
        .withColumn("ring", F.explode_outer(F.array_prepend("rings", F.lit(None))))
        .select(
            *RECORD_KEY,
            *(
                F.when(is_record, F.col(attribute)).alias(attribute)
                for attribute in attributes
            ),
            "reason",
            F.when(is_record, _outcome_column("shapes"))
            .otherwise("vertices")
            .alias(OUTCOME_COL),
            "ring.polygon_no",
            "ring.ring_no",
            F.posexplode_outer(F.arrays_zip("ring.x", "ring.y")).alias("seq", "vertex"),
        )
        .select("*", "vertex.x", "vertex.y")
        .drop("vertex")
    )
    columns_by_outcome = {
        "shapes": [*RECORD_KEY, *attributes],
        "vertices": [*RECORD_KEY, "polygon_no", "ring_no", "seq", "x", "y"],
        "rejected": ["bundle", "reason"],
    }
    return ShapeLandingResult(**lake.land(name, df, columns_by_outcome))


def _land_lines(
    lake: Lakehouse,
    name: str,
    lines: DataFrame,
    schema: StructType,
    keep: list[str],
    required: Mapping[str, str] | None = None,
) -> LandingResult:
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    df = parse_lines(lines, schema, required).withColumns(
        {OUTCOME_COL: _outcome_column("landed"), "line_text": rejected_text}
    )
    return LandingResult(
        **lake.land(
            name,
            df,
            {"landed": [*keep, *schema.names], "rejected": [*lines.columns, "reason"]},
        )
    )


def _outcome_column(valid_outcome: str) -> Column:
    return F.when(F.col("reason").isNull(), valid_outcome).otherwise("rejected")
