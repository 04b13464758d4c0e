"""Tests that landing preserves valid input exactly and quarantines invalid input. Corrupt inputs are synthetic."""

import io
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.plans import landing
from farelake.queries import landing as landing_queries
from farelake.queries.expected import expected_sql
from farelake.queries.loads import files_to_gold
from farelake.schemas import FILE_SCHEMA, TRIP_SCHEMA, TRIP_COLUMNS
from farelake.session import Scratch
from farelake.sources import parquet_files
from farelake.sources.csv_lines import parse_lines
from farelake.sources.folders import (
    filter_data_lines,
    list_files,
    read_data_lines,
    read_files,
)
from tests.support.duck import assert_same_table, run_sql
from tests.support.files import (
    bundle,
    dbf_bytes,
    file_rows,
    parquet_bytes,
    shp_bytes,
    square,
)
from tests.support.rows import (
    NAN,
    make_arrow_table,
    collect_multiset,
    get_final_plan,
    make_dataframe,
    collect_records,
    session_settings,
    table,
    make_trip,
)


def make_csv_line(**overrides):
    return ",".join(
        "" if value is None else str(value) for value in make_trip(**overrides).values()
    )


def write_files_to_folder(tmp_path, files):
    folder = tmp_path / "downloads"
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def replace_column(trips, name, values):
    return trips.set_column(trips.column_names.index(name), name, values)


def test_csv_parsing_preserves_field_values(spark):
    cases = [
        ("store_and_fwd_flag", '"a,b"', "a,b"),
        ("store_and_fwd_flag", '"say ""Y"""', 'say "Y"'),
        ("store_and_fwd_flag", '""""', '"'),
        ("store_and_fwd_flag", '""""""', '""'),
        ("store_and_fwd_flag", '" \\"', " \\"),
        ("store_and_fwd_flag", " é ", " é "),
        ("store_and_fwd_flag", '5"', '5"'),
        ("store_and_fwd_flag", "null", "null"),
        ("store_and_fwd_flag", "x" * 30000, "x" * 30000),
        ("store_and_fwd_flag", '""', None),
        ("vendorid", '"-007"', -7),
        ("vendorid", "", None),
        ("fare_amount", "-12", -12.0),
        ("fare_amount", '""', None),
        ("congestion_surcharge", '"2.75"', 2.75),
        ("congestion_surcharge", "", None),
        (
            "lpep_pickup_datetime",
            '"2023-03-12 02:30:00"',
            make_trip("2023-03-12 02:30:00")["lpep_pickup_datetime"],
        ),
        (
            "lpep_pickup_datetime",
            "2024-02-29 00:00:00",
            make_trip("2024-02-29")["lpep_pickup_datetime"],
        ),
    ]
    expected = {
        make_csv_line(**{column: text}): make_trip(**{column: value})
        for column, text, value in cases
    }
    expected["," * 19] = dict.fromkeys(TRIP_COLUMNS)
    for row in collect_records(
        parse_lines(
            table(spark, "line_text string", [(line,) for line in expected]),
            TRIP_SCHEMA,
        )
    ):
        assert row == {
            "line_text": row["line_text"],
            **expected[row["line_text"]],
            "reason": None,
        }


def test_malformed_csv_lines_have_rejection_reason(spark):
    unparseable_values = {
        "passenger_count": ["two", "1.0", "+1", " 1", "١"],
        "fare_amount": ['"12,50"', "1e3", "NaN", "12.", ".5", "5 "],
        "lpep_pickup_datetime": [
            "pending",
            "2024-05-01",
            "2024-5-1 08:00:00",
            "2024-05-01T08:00:00",
        ],
    }
    out_of_range_values = {
        "vendorid": ["9" * 19],
        "lpep_dropoff_datetime": [
            "2023-02-29 08:00:00",
            "2024-05-01 24:00:00",
            "2024-05-01 08:00:60",
        ],
    }
    expected = {
        make_csv_line(**{column: text}): reason
        for reason, cases in {
            "unreadable value": unparseable_values,
            "impossible date or number": out_of_range_values,
        }.items()
        for column, texts in cases.items()
        for text in texts
    }
    expected[",".join(TRIP_COLUMNS)] = "unreadable value"
    for line in (
        make_csv_line() + ",",
        make_csv_line()[2:],
        " ",
        make_csv_line(store_and_fwd_flag='"N'),
        make_csv_line() * 200,
    ):
        expected[line] = "not 20 fields"
    parsed_df = parse_lines(
        table(spark, "line_text string", [(line,) for line in expected]), TRIP_SCHEMA
    )
    assert dict(parsed_df.select("line_text", "reason").collect()) == expected


def test_every_csv_line_is_skipped_landed_or_quarantined(spark, lake, tmp_path):
    header = ",".join(TRIP_COLUMNS)
    valid_lines = [
        make_csv_line(vendorid=vendor_id, store_and_fwd_flag='"Y"')
        for vendor_id in range(300)
    ]
    files = {
        "may 1+2.csv": "\r\n".join(
            [header, *valid_lines, "", header, '"broken\x1fline']
        ).encode(),
        "other.csv": "\n".join([header, valid_lines[0], valid_lines[0]]).encode(),
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        landed, rejected = landing.land_trip_csv(
            lake, read_data_lines(spark, write_files_to_folder(tmp_path, files))
        )
    expected = {("may 1+2.csv", vendor_id, "Y"): 1 for vendor_id in range(300)} | {
        ("other.csv", 0, "Y"): 2
    }
    assert (
        collect_multiset(landed.read(), "file_name", "vendorid", "store_and_fwd_flag")
        == expected
    )
    assert collect_multiset(rejected.read(), "file_name", "line_text") == {
        ("may 1+2.csv", header): 1,
        ("may 1+2.csv", '"broken\x1fline'): 1,
    }


def test_folder_and_packed_inputs_handle_blank_lines_identically(spark, tmp_path):
    files = {
        "a.csv": ["", "1,a,b,c", "  ", "", "\t"],
        "b.csv": ["header", "header"],
        "c.csv": [" "],
        "d.csv": [],
    }
    folder = write_files_to_folder(
        tmp_path, {name: "\n".join(lines).encode() for name, lines in files.items()}
    )
    numbered_lines = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    packed_df = filter_data_lines(
        table(spark, "file_name string, line_no long, line_text string", numbered_lines)
    ).drop("line_no")
    expected = {
        ("a.csv", "1,a,b,c"): 1,
        ("a.csv", "  "): 1,
        ("a.csv", "\t"): 1,
        ("b.csv", "header"): 1,
    }
    assert (
        collect_multiset(read_data_lines(spark, folder))
        == collect_multiset(packed_df)
        == expected
    )


def test_rerun_overwrites_landed_and_rejected_tables(spark, lake):
    landing.land_lookup_csv(
        lake,
        table(spark, "line_text string", [("1,a,b,c",), ("-2,a,b,c",), (",a,b,c",)]),
    )
    assert spark.table(f"{lake.name}_raw.zone_csv_rejected").count() == 2
    landed, rejected = landing.land_lookup_csv(
        lake, table(spark, "line_text string", [("3,N/A, b ,",)])
    )
    assert (collect_multiset(landed.read()), collect_multiset(rejected.read())) == (
        {(3, "N/A", " b ", None): 1},
        {},
    )


@pytest.mark.parametrize("is_packed", [True, False])
@pytest.mark.parametrize("rows_at_once", [1000, 1])
def test_parquet_files_with_schema_drift_are_fully_landed_or_rejected(
    spark, lake, tmp_path, monkeypatch, rows_at_once, is_packed
):
    monkeypatch.setattr(parquet_files, "MAX_BUFFERED_ROWS", rows_at_once)
    monkeypatch.setattr(parquet_files, "ROWS_PER_CHECK", rows_at_once)
    trips = make_arrow_table(
        [make_trip(extra=0.35)] * 2
        + [make_trip(None, fare_amount=NAN, passenger_count=None, extra=0.35)]
    )
    compatible_tables = {
        "plain": trips,
        "june 100%/plain": trips,
        "day=1/copy [2]+{é}": trips.append_column("Note", [["a", "b", None]]),
        "reordered": trips.select(TRIP_COLUMNS[::-1]).rename_columns(
            [name.upper() for name in TRIP_COLUMNS[::-1]]
        ),
        "narrow": replace_column(trips, "vendorid", trips["vendorid"].cast(pa.int32())),
        "doubles": replace_column(
            trips, "passenger_count", trips["passenger_count"].cast(pa.float64())
        ),
        "decimals": replace_column(trips, "extra", pa.array([Decimal("0.35")] * 3)),
        "all_null": replace_column(trips, "ehail_fee", pa.nulls(3, pa.timestamp("ms"))),
        "nanos": replace_column(
            trips,
            "lpep_pickup_datetime",
            trips["lpep_pickup_datetime"].cast(pa.timestamp("ns")),
        ),
        "extra": trips.append_column("Fee", [[1.5, None, 2.0]]).append_column(
            "tags", pa.array([[1], [], None])
        ),
    }
    incompatible_tables = {
        "lacking": trips.drop_columns("tip_amount"),
        "ambiguous": trips.append_column("VendorID", trips["vendorid"]),
        "fraction": replace_column(trips, "passenger_count", pa.array([1.0, 2.0, 2.5])),
        "not_a_number": replace_column(
            trips, "passenger_count", pa.array([1.0, 2.0, NAN])
        ),
        "too_precise": replace_column(trips, "extra", pa.array([1, 2, 2**53 + 1])),
        "too_many_digits": replace_column(
            trips, "extra", pa.array(["1", "2", "9007199254740993"])
        ),
        "unitless": replace_column(trips, "lpep_pickup_datetime", pa.array([1, 2, 3])),
    }
    files = {
        name: parquet_bytes(content, row_group_size=1)
        for name, content in (compatible_tables | incompatible_tables).items()
    }
    valid_bytes = files["plain"]
    files |= {
        "empty": parquet_bytes(trips[:0]),
        "cut_off": valid_bytes[:-20],
        "no bytes": b"",
    }
    files["torn"] = valid_bytes[:4] + b"\xff" * 200 + valid_bytes[204:]

    files_df = (
        make_dataframe(spark, file_rows(files), FILE_SCHEMA)
        if is_packed
        else list_files(spark, write_files_to_folder(tmp_path, files))
    )
    landed, rejected = landing.land_trip_files(lake, files_df)

    expected = pa.concat_tables(
        trips.add_column(0, "file_name", pa.array([name] * 3))
        for name in compatible_tables
    )
    assert_same_table(landed.read().drop("extra_columns").toArrow(), expected)
    extra_columns = [
        row.extra_columns
        for row in landed.read().where("extra_columns IS NOT NULL").collect()
    ]
    fees = [
        {"fee": "1.5", "tags": "[1]"},
        {"fee": "2", "tags": None},
        {"fee": None, "tags": "[]"},
    ]
    assert sorted(extra_columns, key=lambda row: str(sorted(row.items()))) == [
        *fees,
        {"note": "a"},
        {"note": "b"},
        {"note": None},
    ]
    reasons = dict(rejected.read().collect())
    assert set(reasons) == {*incompatible_tables, "cut_off", "torn", "no bytes"}
    assert (
        "tip_amount" in reasons["lacking"] and "passenger_count" in reasons["fraction"]
    )


def test_valid_files_use_splittable_scan_and_large_corrupt_file_is_rejected(
    spark, tmp_path
):
    valid_bytes = parquet_bytes(
        make_arrow_table([make_trip(seconds=seconds) for seconds in range(2000)]),
        row_group_size=100,
    )
    folder = write_files_to_folder(tmp_path, {"sound": valid_bytes, "huge": b"PAR1"})
    os.truncate(f"{folder}/huge", 3 * 2**30)
    with Scratch(spark) as scratch, session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "16384"}
    ):
        df = parquet_files.decode_parquet_files(
            list_files(spark, folder), TRIP_SCHEMA, scratch
        )
        assert collect_multiset(df.selectExpr("file_name", "reason IS NULL")) == {
            ("sound", True): 2000,
            ("huge", False): 1,
        }
        assert (
            len(
                collect_multiset(
                    df.where("reason IS NULL").selectExpr("spark_partition_id()")
                )
            )
            > 2
        )
        assert "MapInArrow" not in get_final_plan(df)


def read_trip_files_locally(folder):
    valid_tables = []
    for file in pq.read_table(folder / "trip_files.parquet").to_pylist():
        try:
            trips = pq.read_table(io.BytesIO(file["file_bytes"]))
            trips = trips.rename_columns(
                [name.lower() for name in trips.column_names]
            ).select(TRIP_COLUMNS)
        except (pa.ArrowInvalid, KeyError):
            continue
        file_names = pa.repeat(file["file_name"], len(trips))
        valid_tables.append(
            trips.cast(make_arrow_table([]).schema).add_column(
                0, "file_name", file_names
            )
        )
    return pa.concat_tables(valid_tables)


def test_landed_sample_trip_files_match_local_read(spark, data_folder):
    folder = data_folder / "sf0.1"
    assert_same_table(
        landing_queries.land_trip_files(spark, str(folder)).toArrow(),
        read_trip_files_locally(folder),
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_files_to_gold_matches_reference_sql(spark, data_folder, odd_folder, data):
    folder = data_folder / "sf0.01" if data == "sample" else odd_folder
    upload = read_trip_files_locally(folder).drop_columns("file_name")
    landed = {
        "zone_lookup": run_sql(expected_sql("land_lookup_csv"), folder),
        "trips_raw": run_sql(expected_sql("land_trip_csv"), folder).drop_columns(
            "file_name"
        ),
        "trip_uploads": upload.add_column(0, "upload_no", pa.repeat(1, len(upload))),
    }
    expected = run_sql(expected_sql("incremental_load"), folder, **landed)
    assert_same_table(files_to_gold(spark, str(folder)).toArrow(), expected)


@pytest.mark.parametrize(
    "query, download",
    [
        (landing_queries.land_trip_files, "trip_files"),
        (landing_queries.load_zone_shapefiles, "zone_shape_files"),
        (landing_queries.land_trip_csv, "trip_csv_lines"),
        (landing_queries.land_lookup_csv, "zone_lookup_lines"),
    ],
)
def test_landing_from_folder_matches_packed_table(
    spark, data_folder, tmp_path, query, download
):
    packed_folder = data_folder / "sf0.01"
    (tmp_path / download).mkdir()
    for row in sorted(
        pq.read_table(packed_folder / f"{download}.parquet").to_pylist(),
        key=lambda row: row.get("line_no", 0),
    ):
        with open(
            tmp_path / download / row.get("file_name", "zones.csv"), "ab"
        ) as file:
            file.write(
                row["file_bytes"]
                if "file_bytes" in row
                else f"{row['line_text']}\n".encode()
            )
    assert_same_table(
        query(spark, str(tmp_path)).toArrow(),
        query(spark, str(packed_folder)).toArrow(),
    )


def test_shapefile_landing_preserves_vertices_and_attributes(spark, lake, tmp_path):
    degenerate_ring = [(1.0, 1.0), (2.0, 2.0), (2.0, 2.0), (1.0, 1.0)]
    rings_by_key = {
        (1, 0, 0): square(0, 0, 10),
        (1, 0, 1): square(1, 1, 1, hole=True),
        (1, 0, 2): square(3, 3, 1, hole=True),
        (1, 1, 0): square(20, 0, 5),
        (1, 1, 1): square(21, 1, 1, hole=True),
        (4, 0, 0): square(0.1, 0.2, 0.3, hole=True),
        (4, 1, 0): degenerate_ring,
    }
    shapes = [
        [ring for key, ring in rings_by_key.items() if key[0] == record_no]
        for record_no in (1, 1, 3, 4)
    ]
    attributes = [
        (7, " Çörvéa Strand ", "Île"),
        (8, "Gone", ""),
        ("", "", "Marsh"),
        ("7.0", "Quay", "Marsh"),
    ]
    files = {
        "city.v2.SHP": shp_bytes(shapes),
        "city.v2.dbf": dbf_bytes(attributes, deleted=(2,)),
    }
    files |= bundle(
        "latin", [[]], dbf=dbf_bytes([(1, "Île", "")], encoding="cp1252"), cpg=b"1252"
    )

    landed = landing.land_shapefiles(
        lake, read_files(spark, write_files_to_folder(tmp_path, files))
    )

    assert collect_multiset(landed.rejected.read()) == {}
    assert collect_multiset(landed.shapes.read().drop("system")) == {
        ("city.v2", 1, 7, " Çörvéa Strand", "Île"): 1,
        ("city.v2", 3, None, None, "Marsh"): 1,
        ("city.v2", 4, 7, "Quay", "Marsh"): 1,
        ("latin", 1, 1, "Île", None): 1,
    }
    vertices = [
        ("city.v2", *key, seq, *point)
        for key, ring in rings_by_key.items()
        for seq, point in enumerate(ring)
    ]
    assert collect_multiset(landed.vertices.read()) == dict.fromkeys(vertices, 1)


def test_corrupt_bundle_is_fully_rejected(spark, lake):
    shapes = [[square(0, 0, 1)], [square(2, 0, 1)]]
    shp = shp_bytes(shapes)
    dbf = dbf_bytes([(1, "a", "b"), (2, "c", "d")])
    corruption_cases = {
        "no_shp": {"shp": None},
        "no_dbf": {"dbf": None},
        "cut_shp": {"shp": shp[:-1]},
        "cut_between_shapes": {"shp": shp[: len(shp_bytes(shapes[:1]))]},
        "cut_dbf": {"dbf": dbf[:-5]},
        "stub_dbf": {"dbf": b"\x03"},
        "not_a_shp": {"shp": b"\0" * 200},
        "lines": {"shp": shp[:108] + b"\x03" + shp[109:]},
        "uneven": {"dbf": dbf_bytes([(1, "a", "b")])},
        "bad_id": {"dbf": dbf_bytes([(1, "a", "b"), ("2.5", "c", "d")])},
        "bad_text": {
            "dbf": dbf_bytes([(1, "a", "b"), (2, "é", "d")], encoding="latin-1")
        },
        "other_fields": {"dbf": dbf.replace(b"borough", b"quarter")},
    }
    files = bundle("sound", shapes)
    for name, overrides in corruption_cases.items():
        files |= bundle(name, shapes, **overrides)
    landed = landing.land_shapefiles(
        lake, make_dataframe(spark, file_rows(files), FILE_SCHEMA)
    )
    assert collect_multiset(
        landed.rejected.read().where("reason <> ''"), "bundle"
    ) == dict.fromkeys(corruption_cases, 1)
    assert (
        collect_multiset(landed.shapes.read(), "bundle"),
        collect_multiset(landed.vertices.read(), "bundle"),
    ) == ({"sound": 2}, {"sound": 10})


def test_sample_shapefiles_have_closed_rings_and_centroids_within_city_bounds(
    spark, data_folder
):
    folder = str(data_folder / "sf0.001")
    vertices = (
        landing_queries.load_zone_shapefiles(spark, folder)
        .toPandas()
        .sort_values("seq")
    )
    rings = vertices.groupby(["bundle", "record_no", "polygon_no", "ring_no"])[
        ["x", "y"]
    ]
    assert len(vertices) > 0 and rings.first().equals(rings.last())
    centroids = landing_queries.shapefile_centroids(spark, folder).toPandas()
    assert set(centroids.bundle) == set(vertices.bundle)
    assert (
        centroids.x.dropna().between(-8.3e6, -8.2e6).all()
        and centroids.y.dropna().between(4.9e6, 5.05e6).all()
    )
