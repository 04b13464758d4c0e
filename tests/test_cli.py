"""End-to-end CLI tests, from downloaded files to reports."""

import json

import pyarrow.parquet as pq
import pytest

from farelake.cli import main
from farelake.schemas import TRIP_COLUMNS
from farelake.session import unique_name
from tests.support.files import bundle, dbf_bytes, parquet_bytes, square
from tests.support.rows import make_arrow_table, make_trip


def test_cli_builds_reports_from_downloads(spark, tmp_path, capsys):
    june_line = ",".join(
        "" if value is None else str(value)
        for value in make_trip("2023-06-01 08:00:00").values()
    )
    outlines = [[square(-74, 40.7, 0.01)], [square(-73.8, 40.6, 0.02)]]
    downloads = {
        "trip-files": {
            "may.parquet": parquet_bytes(
                make_arrow_table([make_trip(), make_trip(fare_amount=None)])
            )
        },
        "trip-csv": {
            "june.csv": f"{','.join(TRIP_COLUMNS)}\n{june_line}\nnot a trip\n".encode()
        },
        "zone-csv": {
            "zones.csv": b"LocationID,Borough,Zone,service_zone\n74,Marsh,Harbour,Core\n"
        },
        "zone-map": bundle(
            "city",
            outlines,
            dbf=dbf_bytes([(74, "Harbour", "Marsh"), (132, "Airfield", "Marsh")]),
        ),
    }

    def run_cli(*args):
        """Run a command with a new catalog name to simulate a separate process, and return the printed rows."""
        main(
            [
                "--location",
                str(tmp_path / "lake"),
                "--name",
                unique_name("cli"),
                *map(str, args),
            ],
            spark,
        )
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    for source_type, files in downloads.items():
        (tmp_path / source_type).mkdir()
        for name, content in files.items():
            (tmp_path / source_type / name).write_bytes(content)
        run_cli("land", source_type, tmp_path / source_type)
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table([make_trip("2023-07-01 08:00:00")]),
        tmp_path / "inbox" / "july.parquet",
    )

    run_cli("load-lookup", "raw.zone_csv_landed")
    run_cli("first-load", "raw.trip_files_landed")
    run_cli("incremental-load", "raw.trip_csv_landed")
    run_cli("stream", "raw-to-gold", tmp_path / "inbox")
    run_cli("stream", "airport-trips", tmp_path / "inbox")
    assert len(run_cli("analyse", "raw.zone_map_shapes", "raw.zone_map_vertices")) == 14

    assert run_cli("show", "reports.top_zones_by_revenue") == [
        ["1", "74", "Harbour", "120.0"]
    ]
    assert run_cli("show", "reports.top_pickups_per_airport") == [
        ["132", "1", "74", "Harbour", "3"]
    ]
    outline_ids = {shape_id for shape_id, *_ in run_cli("show", "gold.zone_outlines")}
    assert len(outline_ids) == 2 and outline_ids == {
        shape_id for shape_id, *_ in run_cli("show", "reports.zone_overview_layer")
    }
    assert run_cli("show", "raw.trip_csv_rejected") == [
        ["june.csv", "not a trip", "not 20 fields"]
    ]
    assert (
        len(run_cli("show", "gold.trips_view")),
        len(run_cli("show", "gold.live_airport_trips")),
    ) == (3, 1)

    run_cli("compact")
    analyse_args = (
        "analyse",
        "raw.zone_map_shapes",
        "raw.zone_map_vertices",
        "--each",
        "--airports",
        132,
        "--min-fare",
        41,
    )
    assert (
        len(run_cli(*analyse_args)) == 6
        and run_cli("show", "reports.airport_trips_132") == []
    )
    assert len(run_cli("export-maps", tmp_path / "maps")) == 3
    features = json.loads((tmp_path / "maps" / "airport_id_132.geojson").read_text())[
        "features"
    ]
    assert [
        (zone["properties"]["is_airport"], zone["geometry"]["type"])
        for zone in features
    ] == [
        (False, "MultiPolygon"),
        (True, "MultiPolygon"),
    ]
    assert features[0]["geometry"]["coordinates"][0][0][:2] == [
        [-74, 40.7],
        [-73.99, 40.7],
    ]
    assert ["gold_trips", "1", "40.0"] in run_cli(
        "raw-to-gold", "raw.zone_csv_landed", tmp_path / "inbox"
    )


def test_named_query_result_is_readable_from_sql(spark, odd_folder, tmp_path, capsys):
    lake_name = unique_name("cli")
    lake_args = ["--location", str(tmp_path), "--name", lake_name]
    main(
        [*lake_args, "query", "airports.airport_filter_funnel", str(odd_folder)], spark
    )
    main(
        [
            *lake_args,
            "sql",
            f"SELECT sum(airport_id) AS ids FROM {lake_name}_reports.airport_filter_funnel",
        ],
        spark,
    )
    assert "|271|" in capsys.readouterr().out
    for unknown_query in ("airports", "airports.unknown", "unknown.query"):
        with pytest.raises(SystemExit):
            main([*lake_args, "query", unknown_query, str(odd_folder)], spark)
