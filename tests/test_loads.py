"""Tests for loads: merge rules, views, preservation of existing data, and recovery from a failure at any write."""

from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farelake.operators import joins
from farelake.plans import analysis, loads, upkeep
from farelake.queries.loads import compact_trip_tables
from farelake.schemas import MERGE_KEY, TRIP_KEY, UPLOAD_SCHEMA
from farelake.session import unique_name
from farelake.sources import months, storage, tables
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.months import find_mismatched_months
from farelake.sources.storage import Folder
from tests.support.duck import expected_frame
from tests.support.rows import (
    NAN,
    collect_multiset,
    get_final_plan,
    make_dataframe,
    collect_records,
    session_settings,
    count_shuffled_rows,
    make_trip,
    make_zone_lookup,
)

APRIL = "2023-04-03 07:00:00"
MAY = "2023-05-01 08:00:00"
JUNE = "2023-06-09 09:00:00"


class SimulatedFailure(Exception):
    """A failure injected by a test."""


def to_local_path(folder: Folder) -> Path:
    return Path(folder.uri.removeprefix("file:"))


def get_data_file_mtimes(table, pattern="**"):
    return {
        path: path.stat().st_mtime_ns
        for path in to_local_path(table.folder).glob(f"{pattern}/*.parquet")
    }


def get_trip_tables(lake):
    return lake.bronze_trips, lake.silver_trips, lake.gold_trips


def reopen_lake(lake):
    """Open the same location under a fresh catalog name to simulate a new process."""
    return Lakehouse(lake.spark, lake.folder.uri, unique_name("reopened"))


def assert_fares_in_all_layers(lake, expected_fares):
    for table in get_trip_tables(lake):
        assert collect_multiset(table.read(), "fare_amount") == Counter(
            expected_fares
        ), table.name
    summary = collect_records(lake.gold_hourly_revenue.read())
    assert sum(row["trip_count"] for row in summary) == len(expected_fares)
    assert sum(row["total_revenue"] for row in summary) == sum(expected_fares)


@contextmanager
def stopping_at(monkeypatch, table, when):
    """Inject a failure just before or after a write to this table is committed by its STATE file."""
    write_note = Folder.write_note

    def write_note_or_fail(folder, name, text):
        is_target_commit = name.startswith("STATE") and to_local_path(
            folder
        ).is_relative_to(to_local_path(table.folder))
        if not is_target_commit or when == "after":
            write_note(folder, name, text)
        if is_target_commit:
            raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Folder, "write_note", write_note_or_fail)
        yield


@pytest.fixture
def loaded(spark, lake):
    """Return a lakehouse initially loaded with a $1 April trip and a $2 May trip."""
    loads.load_lookup(lake, make_zone_lookup(spark))
    loads.first_load(
        lake,
        make_dataframe(
            spark, [make_trip(APRIL, fare_amount=1.0), make_trip(MAY, fare_amount=2.0)]
        ),
    )
    return lake


def test_inserts_only_complete_rows_with_new_timestamps(spark, loaded):
    ignored = [
        make_trip(MAY, fare_amount=90.0),
        make_trip(MAY, vendorid=6),
        make_trip(None),
        make_trip(JUNE, 60, fare_amount=NAN),
    ]
    inserted = [
        make_trip(JUNE, fare_amount=4.0),
        make_trip(JUNE, fare_amount=4.0),
        make_trip(MAY, 60, fare_amount=8.0),
        make_trip("0001-01-01 00:00:00", fare_amount=16.0),
    ]
    make_dataframe(spark, ignored + inserted).createOrReplaceTempView(
        upload_view := unique_name("upload")
    )
    for _ in range(2):
        loads.incremental_load(loaded, upload_view)
        assert_fares_in_all_layers(loaded, [1, 2, 4, 4, 8, 16])
    loads.incremental_load(
        loaded, make_dataframe(spark, [make_trip(JUNE, 60, fare_amount=32.0)])
    )
    assert_fares_in_all_layers(loaded, [1, 2, 4, 4, 8, 16, 32])
    assert loaded.stage_trips.read().count() == 1


def test_merge_on_trip_key_loads_simultaneous_trips_idempotently(spark, loaded):
    upload_df = make_dataframe(
        spark,
        [
            make_trip(MAY, vendorid=None, fare_amount=4.0),
            make_trip(MAY, fare_amount=90.0),
        ],
    )
    for _ in range(2):
        loads.incremental_load(loaded, upload_df, TRIP_KEY)
    assert_fares_in_all_layers(loaded, [1, 2, 4])
    with pytest.raises(ValueError, match="must include"):
        loads.merge_upload_into_bronze(loaded, upload_df, ["vendorid"])


def test_incremental_load_does_not_rewrite_files_or_read_other_months(spark, loaded):
    trip_tables = get_trip_tables(loaded)
    for table in trip_tables:
        for path in get_data_file_mtimes(table, "*/pickup_month=2023-04-01"):
            path.write_bytes(b"unreadable on purpose")
    mtimes_before = [get_data_file_mtimes(table) for table in trip_tables]
    loads.incremental_load(loaded, make_dataframe(spark, [make_trip(MAY, 60)]))
    assert all(
        mtimes.items() < get_data_file_mtimes(table).items()
        for mtimes, table in zip(mtimes_before, trip_tables)
    )


@pytest.mark.parametrize("when, new_process", [("before", True), ("after", False)])
@pytest.mark.parametrize(
    "table",
    [
        "stage_trips",
        "bronze_trips",
        "silver_trips",
        "gold_hourly_revenue",
        "gold_trips",
    ],
)
def test_retry_after_another_upload_recovers_from_any_write_failure(
    spark, loaded, monkeypatch, table, when, new_process
):
    upload_df = make_dataframe(
        spark,
        [
            make_trip(MAY, 60, fare_amount=4.0),
            make_trip(JUNE, fare_amount=8.0),
            make_trip(JUNE, fare_amount=8.0),
        ],
    )
    with stopping_at(monkeypatch, getattr(loaded, table), when):
        loads.incremental_load(loaded, upload_df)
    lake = reopen_lake(loaded) if new_process else loaded
    loads.incremental_load(
        lake, make_dataframe(spark, [make_trip(APRIL, 60, fare_amount=16.0)])
    )
    loads.incremental_load(lake, upload_df)
    assert_fares_in_all_layers(lake, [1, 2, 4, 8, 8, 16])
    assert_fares_in_all_layers(reopen_lake(lake), [1, 2, 4, 8, 8, 16])


def test_failed_step_skips_downstream_steps(spark, loaded, monkeypatch):
    with stopping_at(monkeypatch, loaded.bronze_trips, "before"):
        loads.incremental_load(loaded, make_dataframe(spark, [make_trip(JUNE)]))
    assert_fares_in_all_layers(loaded, [1, 2])


def test_first_load_overwrites_all_existing_data(spark, loaded, monkeypatch):
    loads.incremental_load(loaded, make_dataframe(spark, [make_trip(JUNE)]))
    replacement_df = make_dataframe(spark, [make_trip(MAY, fare_amount=5.0)])
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        with stopping_at(monkeypatch, loaded.silver_trips, "before"):
            loads.first_load(loaded, replacement_df)
        loads.first_load(loaded, replacement_df)
    assert_fares_in_all_layers(loaded, [5])
    assert_fares_in_all_layers(reopen_lake(loaded), [5])


def test_missing_column_fails_before_any_write(spark, loaded):
    paths_before = sorted(to_local_path(loaded.folder).rglob("*"))
    for load in (loads.first_load, loads.incremental_load):
        with pytest.raises(ValueError, match="tip_amount"):
            load(loaded, make_dataframe(spark, [make_trip()]).drop("tip_amount"))
    with pytest.raises(ValueError, match="zone"):
        loads.load_lookup(loaded, make_zone_lookup(spark).drop("zone"))
    assert sorted(to_local_path(loaded.folder).rglob("*")) == paths_before


def test_table_can_be_overwritten_with_its_own_rows(loaded):
    loads.first_load(loaded, loaded.bronze_trips.rows().where("fare_amount > 1"))
    assert_fares_in_all_layers(loaded, [2])
    assert loaded.leftovers() == []


def test_lossy_cast_fails_load_and_leaves_tables_unchanged(spark, loaded):
    mtimes_before = get_data_file_mtimes(loaded)
    lossy_values = {
        "tip_amount": "n/a",
        "pulocationid": 131.9,
        "passenger_count": 1.5,
        "extra": 2**53 + 1,
    }
    for column, value in lossy_values.items():
        with pytest.raises(Exception, match=f"{column} cannot hold"):
            loads.first_load(
                loaded,
                make_dataframe(spark, [make_trip(JUNE)]).withColumn(
                    column, F.lit(value)
                ),
            )
    assert get_data_file_mtimes(loaded) == mtimes_before
    for lake in (loaded, reopen_lake(loaded)):
        assert_fares_in_all_layers(lake, [1, 2])


def test_truncated_state_file_is_ignored(spark, lake):
    lake.gold_lookup.overwrite(make_zone_lookup(spark))
    lake.gold_lookup.folder.write_note("STATE_1", '{"version": 1, "sch')
    assert reopen_lake(lake).gold_lookup.read().count() == 2


def test_orphaned_folders_from_previous_run_are_listed_but_not_deleted(
    spark, lake, monkeypatch
):
    lake.gold_lookup.overwrite(make_zone_lookup(spark))
    (previous_folder,) = lake.gold_lookup.folders()
    monkeypatch.setattr(storage, "_made_here", set())
    lake.gold_lookup.overwrite(make_zone_lookup(spark, (7, "Quay")))
    assert lake.leftovers() == [previous_folder.uri] and previous_folder.entries(
        "part-"
    )
    assert collect_multiset(lake.gold_lookup.read(), "zone") == {"Quay": 1}


def test_reopened_lakehouse_has_silver_and_gold_views(spark, loaded):
    lake = reopen_lake(loaded)
    loads.merge_upload_into_bronze(lake, make_dataframe(spark, [make_trip(JUNE)]))
    assert [
        spark.table(view).count() for view in (lake.silver_view, lake.gold_view)
    ] == [3, 3]


def test_extra_column_type_change_preserves_all_values(spark, loaded):
    for seconds, fee in enumerate([1, 1.75, "waived", 2.5]):
        loads.merge_upload_into_bronze(
            loaded,
            make_dataframe(spark, [make_trip(JUNE, seconds)]).withColumn(
                "fee", F.lit(fee)
            ),
        )
    fees = collect_multiset(
        loaded.bronze_trips.loads_after(0), "fee", "fee_double", "fee_string"
    )
    assert set(fees) == {
        (1, None, None),
        (None, 1.75, None),
        (None, None, "waived"),
        (None, 2.5, None),
    }


def test_zone_lookup_written_by_another_process_is_visible(spark, loaded):
    loads.load_lookup(reopen_lake(loaded), make_zone_lookup(spark, (74, "New Harbour")))
    assert collect_multiset(loaded.read(loaded.gold_lookup.name), "zone") == {
        "New Harbour": 1
    }
    loads.incremental_load(loaded, make_dataframe(spark, [make_trip(JUNE)]))
    assert collect_multiset(loaded.gold_trips.read(), "pickup_location") == {
        "New Harbour": 3
    }


def test_loads_fail_when_prerequisite_tables_are_missing(spark, lake):
    with pytest.raises(ValueError, match="zone_lookup is missing"):
        loads.first_load(lake, make_dataframe(spark, [make_trip()]))
    loads.load_lookup(lake, make_zone_lookup(spark))
    with pytest.raises(ValueError, match="trips is missing"):
        loads.incremental_load(lake, make_dataframe(spark, [make_trip()]))


def test_bronze_keeps_extra_columns_and_normalizes_names_and_types(spark, lake):
    initial_df = make_dataframe(spark, [make_trip(APRIL)]).withColumns(
        {"distance_km": F.lit("own"), "fleet no": F.lit(7)}
    )
    upload_df = (
        make_dataframe(spark, [make_trip(MAY), make_trip(JUNE, passenger_count=None)])
        .withColumns(
            {
                "VendorID": F.lit(6),
                "passenger_count": F.expr(
                    "nvl(double(passenger_count), double('NaN'))"
                ),
            }
        )
        .withColumn("district_fee", F.lit(0.75))
        .drop("ehail_fee")
    )
    loads.raw_to_gold(
        spark,
        make_zone_lookup(spark),
        initial_df,
        [upload_df],
        lake.folder.uri,
        lake.name,
    )
    expected = {(2, 7, None): 1, (6, None, 0.75): 1}
    for lakehouse in (lake, reopen_lake(lake)):
        assert (
            collect_multiset(
                lakehouse.bronze_trips.read(), "vendorid", "fleet no", "district_fee"
            )
            == expected
        )
    assert collect_multiset(spark.table(lake.silver_view), "average_speed_kph") == {
        32.2: 2
    }


def test_views_update_immediately_and_gold_updates_on_next_load(spark, loaded):
    loads.merge_upload_into_bronze(loaded, make_dataframe(spark, [make_trip(JUNE)]))
    loads.load_lookup(loaded, make_zone_lookup(spark, (74, "New Harbour")))
    zone_names_df = spark.sql(
        f"SELECT pickup_location, dropoff_location FROM {loaded.gold_view}"
    )
    assert collect_multiset(zone_names_df) == {("New Harbour", None): 3}
    assert collect_multiset(loaded.gold_trips.read(), "pickup_location") == {
        "Harbour": 2
    }

    loads.incremental_load(loaded, make_dataframe(spark, []))
    assert collect_multiset(loaded.silver_trips.rows()) == collect_multiset(
        spark.table(loaded.silver_view)
    )
    assert collect_multiset(loaded.gold_trips.rows()) == collect_multiset(
        spark.table(loaded.gold_view)
    )


def test_gold_is_rebuilt_only_if_zone_names_change(spark, loaded):
    mtimes_before = get_data_file_mtimes(loaded.gold_trips)
    loads.refresh_lookup(
        loaded, make_zone_lookup(spark).withColumn("borough", F.lit("Marsh"))
    )
    assert get_data_file_mtimes(loaded.gold_trips) == mtimes_before
    assert collect_multiset(loaded.gold_lookup.read(), "borough") == {"Marsh": 2}
    loads.refresh_lookup(loaded, make_zone_lookup(spark).union(make_zone_lookup(spark)))
    assert collect_multiset(loaded.gold_trips.read(), "fare_amount") == {1.0: 4, 2.0: 4}


def test_zone_lookup_with_wrong_types_or_corrupt_files_can_be_replaced(spark, loaded):
    loads.refresh_lookup(loaded, spark.sql("SELECT '74' AS locationid, 1 AS zone"))
    for path in get_data_file_mtimes(loaded.bronze_lookup):
        path.write_bytes(b"unreadable on purpose")
    loads.refresh_lookup(loaded, make_zone_lookup(spark, (74, "1")))
    assert collect_multiset(loaded.gold_trips.read(), "pickup_location") == {"1": 2}


@pytest.mark.parametrize("keys, gained", [(MERGE_KEY, [8]), (TRIP_KEY, [4, 8])])
def test_reconcile_is_noop_when_in_sync_and_merges_on_given_key(
    spark, loaded, keys, gained
):
    assert loads.reconcile_silver(loaded).isEmpty()
    assert not loaded.gold_trips.needs_rebuild()
    upload_df = make_dataframe(
        spark,
        [
            make_trip(MAY, vendorid=None, fare_amount=4.0),
            make_trip(JUNE, fare_amount=8.0),
        ],
    )
    loads.merge_upload_into_bronze(loaded, upload_df, TRIP_KEY)
    assert collect_multiset(
        loads.reconcile_silver(loaded, keys), "fare_amount"
    ) == Counter(gained)


def test_detects_mismatched_months_even_with_equal_row_counts(spark):
    def make_keys_df(*pairs):
        return spark.createDataFrame(
            [(date(2023, month, 1), key) for month, key in pairs],
            "pickup_month date, k int",
        )

    source_df = make_keys_df(
        (1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (3, 2), (4, 1), (6, 7), (6, 7)
    )
    target_df = make_keys_df((1, 2), (1, 1), (2, 9), (3, 1), (5, 1), (6, 8), (6, 8))
    assert find_mismatched_months(source_df, target_df, ["k"]) == [
        "2023-02-01",
        "2023-03-01",
        "2023-04-01",
        "2023-06-01",
    ]


def test_reconcile_restores_missing_silver_rows(spark, loaded):
    loaded.silver_trips.replace_partitions(
        [(0, "2023-04-01")], loaded.silver_trips.read().limit(0)
    )
    assert collect_multiset(loads.reconcile_silver(loaded), "fare_amount") == {1.0: 1}
    assert loads.reconcile_silver(loaded).isEmpty()
    loads.incremental_load(
        loaded, make_dataframe(spark, [make_trip(JUNE, fare_amount=4.0)])
    )
    assert_fares_in_all_layers(loaded, [1, 2, 4])


@pytest.fixture
def shuffled_by_writes(monkeypatch):
    """Record the shuffled row count of each table write, with broadcasts limited to a few stored rows."""
    shuffle_counts, write_new = [], tables.write_new

    def count_and_write(df, *args):
        shuffle_counts.append(count_shuffled_rows(df))
        return write_new(df, *args)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(tables, "write_new", count_and_write)
    return shuffle_counts


def test_merge_and_reconcile_avoid_shuffling_old_loads_and_nearly_empty_months(
    spark, lake, shuffled_by_writes
):
    may_trips, june_trips = (
        [make_trip(start, seconds, fare_amount=1.0) for seconds in range(5000)]
        for start in (MAY, JUNE)
    )
    loads.replace_bronze(lake, make_dataframe(spark, [*may_trips, june_trips[0]]))
    loads.merge_into_silver(lake)
    late_trips = [
        make_trip(MAY, 7, fare_amount=90.0),
        *[make_trip(MAY, 9000, fare_amount=2.0)] * 2,
    ]
    loads.merge_upload_into_bronze(lake, make_dataframe(spark, late_trips + june_trips))
    assert collect_multiset(loads.reconcile_silver(lake), "fare_amount") == {
        1.0: 4999,
        2.0: 2,
    }
    assert 0 < sum(shuffled_by_writes) < 100
    assert loads.reconcile_silver(lake).isEmpty()
    assert (
        lake.silver_trips.read().count() == lake.bronze_trips.read().count() == 10_002
    )


def test_monthly_gold_rewrites_only_partitions_with_new_trips(spark, loaded):
    loads.refresh_gold_months(loaded)
    april_mtimes, may_mtimes = (
        get_data_file_mtimes(loaded.gold_months, f"*/pickup_month=2023-0{month}-01")
        for month in (4, 5)
    )
    loads.incremental_load(
        loaded,
        make_dataframe(spark, [make_trip(APRIL), make_trip(MAY, 60), make_trip(JUNE)]),
    )
    assert (
        april_mtimes
        and april_mtimes.items() <= get_data_file_mtimes(loaded.gold_months).items()
    )
    assert (
        may_mtimes
        and not may_mtimes.keys() & get_data_file_mtimes(loaded.gold_months).keys()
    )
    assert collect_multiset(
        reopen_lake(loaded).gold_months.rows().drop("load_no")
    ) == collect_multiset(loaded.gold_trips.rows())

    loads.refresh_lookup(loaded, make_zone_lookup(spark, (74, "New Harbour")))
    assert collect_multiset(loaded.gold_months.read(), "pickup_location") == {
        "New Harbour": 4
    }


def test_upsert_writes_partition_once_and_commits_atomically(spark, lake, monkeypatch):
    existing_trips = [
        make_trip(APRIL, fare_amount=1.0),
        make_trip(MAY, fare_amount=2.0),
        make_trip(MAY, 60, fare_amount=4.0),
    ]
    updates_df = make_dataframe(
        spark, [make_trip(MAY, fare_amount=8.0), make_trip(APRIL, fare_amount=None)]
    )
    table = loads.upsert_trips(lake, make_dataframe(spark, existing_trips))
    with stopping_at(monkeypatch, table, "before"):
        loads.upsert_trips(lake, updates_df)
    assert collect_multiset(table.read(), "fare_amount") == Counter([1, 2, 4])

    written_row_counts = []
    write_new = tables.write_new
    monkeypatch.setattr(
        tables,
        "write_new",
        lambda df, *args: written_row_counts.append(df.count()) or write_new(df, *args),
    )
    assert collect_multiset(
        loads.upsert_trips(reopen_lake(lake), updates_df).read(), "fare_amount"
    ) == Counter([1, 4, 8])
    assert written_row_counts == [2]


def test_compaction_preserves_rows_even_if_it_fails_or_silver_is_stale(
    spark, loaded, monkeypatch
):
    loads.incremental_load(
        loaded, make_dataframe(spark, [make_trip(MAY, 60, fare_amount=4.0)] * 2)
    )
    loads.merge_upload_into_bronze(
        loaded, make_dataframe(spark, [make_trip(MAY, 120, fare_amount=8.0)])
    )
    rows_before = [collect_multiset(table.rows()) for table in get_trip_tables(loaded)]
    with stopping_at(monkeypatch, loaded.silver_trips, "before"):
        upkeep.compact_trips(loaded)
    assert [
        collect_multiset(table.rows()) for table in get_trip_tables(loaded)
    ] == rows_before
    assert loaded.bronze_trips.partitions() == [
        (0, "2023-04-01"),
        (1, "2023-05-01"),
        (2, "2023-05-01"),
    ]

    loads.incremental_load(loaded, make_dataframe(spark, [make_trip(MAY, 60)]))
    upkeep.compact_trips(loaded)
    assert_fares_in_all_layers(reopen_lake(loaded), [1, 2, 4, 4, 8])
    assert [len(get_data_file_mtimes(table)) for table in get_trip_tables(loaded)] == [
        2,
        2,
        2,
    ]


def test_compaction_splits_large_month_of_duplicates_across_tasks(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(months, "ROWS_PER_COMPACT_FILE", 100)
    loads.replace_bronze(
        lake, make_dataframe(spark, [make_trip()] * 500).repartition(12)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        upkeep.compact_trips(lake)
    assert (
        1 < len(get_data_file_mtimes(lake.bronze_trips)) <= 5
        and lake.bronze_trips.read().count() == 500
    )


def test_large_months_are_compacted_in_separate_tasks_without_shuffle(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(months, "ROWS_PER_COMPACT_FILE", 100)
    loads.replace_bronze(
        lake,
        make_dataframe(
            spark, [make_trip(APRIL), make_trip(MAY), make_trip(JUNE)] * 60
        ).repartition(4),
    )
    compacted_df = months.compact_by_month(lake.bronze_trips.read())
    assert "Exchange" not in get_final_plan(compacted_df)
    assert compacted_df.rdd.glom().map(len).collect() == [60, 60, 60]


def test_compaction_skips_silver_and_gold_files_from_large_load(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(months, "ROWS_PER_COMPACT_FILE", 10)
    monkeypatch.setattr(tables, "ROWS_PER_FULL_FILE", 5)
    initial_trips = (
        [make_trip(APRIL, fare_amount=1.0), make_trip(MAY, fare_amount=2.0)]
        * 5
        * spark.sparkContext.defaultParallelism
    )
    loads.load_lookup(lake, make_zone_lookup(spark))
    loads.first_load(
        lake, make_dataframe(spark, initial_trips).repartition(len(initial_trips) // 4)
    )
    derived_tables = lake.silver_trips, lake.gold_trips
    mtimes_before = [get_data_file_mtimes(table) for table in derived_tables]
    for seconds in (60, 120):
        loads.incremental_load(
            lake, make_dataframe(spark, [make_trip(MAY, seconds, fare_amount=4.0)])
        )
    upkeep.compact_trips(lake)
    for mtimes, table in zip(mtimes_before, derived_tables):
        assert (
            mtimes.items() < get_data_file_mtimes(table).items()
            and len(get_data_file_mtimes(table)) == len(mtimes) + 1
        )
    assert_fares_in_all_layers(
        lake, [row["fare_amount"] for row in initial_trips] + [4, 4]
    )


def test_large_input_is_shuffled_only_if_partitions_span_many_months(
    spark, monkeypatch
):
    monkeypatch.setattr(months, "MAX_UNGATHERED_BYTES", -1)
    for offset_expr, is_mixed in (("id div 4", False), ("id % 100", True)):
        month_expr = (
            f"add_months(DATE '2010-01-01', int({offset_expr})) AS pickup_month"
        )
        result_df = months.repartition_if_mixed_months(
            spark.range(0, 400, numPartitions=4).selectExpr(month_expr)
        )
        assert ("Exchange" in get_final_plan(result_df)) == is_mixed


def test_compaction_writes_one_file_per_month_and_preserves_row_counts(
    spark, odd_folder
):
    result = compact_trip_tables(spark, str(odd_folder)).toPandas()
    bronze_count, gold_count = (
        len(expected_frame(name, odd_folder))
        for name in ("merge_bronze_trips", "incremental_load")
    )
    assert result.groupby("table_name").row_count.sum().tolist() == [
        bronze_count,
        gold_count,
        bronze_count,
    ]
    assert set(result.files_after) == {1} and result.files_before.max() > 1


def test_rollback_restores_skipped_rows_from_earliest_conflicting_upload(
    spark, loaded, monkeypatch
):
    trips_by_upload = {
        1: [
            make_trip(APRIL, fare_amount=90.0),
            make_trip(JUNE, fare_amount=91.0),
            make_trip(MAY, 60, fare_amount=92.0),
        ],
        2: [make_trip(JUNE, fare_amount=4.0), make_trip(JUNE, fare_amount=4.0)],
        3: [make_trip(JUNE, fare_amount=16.0), make_trip(MAY, 120, fare_amount=32.0)],
    }
    uploads_df = make_dataframe(
        spark,
        [
            row | {"upload_no": upload_no}
            for upload_no, rows in trips_by_upload.items()
            for row in rows
        ],
        UPLOAD_SCHEMA,
    )
    for upload_no in trips_by_upload:
        loads.incremental_load(loaded, uploads_df.where(f"upload_no = {upload_no}"))
    upkeep.compact_trips(loaded)
    april_mtimes = get_data_file_mtimes(loaded, "*/trips/*/pickup_month=2023-04-01")

    with stopping_at(monkeypatch, loaded.bronze_trips, "after"):
        upkeep.roll_back_upload(loaded, 1, uploads_df)
    upkeep.roll_back_upload(reopen_lake(loaded), 1, uploads_df)
    assert_fares_in_all_layers(loaded, [1, 2, 4, 4, 32])
    for upload_no in (3, 2):
        upkeep.roll_back_upload(loaded, upload_no, uploads_df)
    assert_fares_in_all_layers(loaded, [1, 2])
    assert (
        len(april_mtimes) == 3
        and april_mtimes.items() <= get_data_file_mtimes(loaded).items()
    )


def load_may_uploads(lake, *fares):
    """Load one new May trip per fare as separate uploads numbered from 1, and return all uploaded rows."""
    rows = [
        make_trip(MAY, 60 * upload_no, fare_amount=fare, upload_no=upload_no)
        for upload_no, fare in enumerate(fares, 1)
    ]
    for row in rows:
        loads.incremental_load(lake, make_dataframe(lake.spark, [row], UPLOAD_SCHEMA))
    return make_dataframe(lake.spark, rows, UPLOAD_SCHEMA)


def test_rollback_does_not_rewrite_earlier_loads_in_affected_months(loaded):
    mtimes_before = [get_data_file_mtimes(table) for table in get_trip_tables(loaded)]
    upkeep.roll_back_upload(loaded, 1, load_may_uploads(loaded, 4.0, 8.0))
    assert_fares_in_all_layers(loaded, [1, 2, 8])
    assert all(
        mtimes.items() < get_data_file_mtimes(table).items()
        for mtimes, table in zip(mtimes_before, get_trip_tables(loaded))
    )


@pytest.mark.parametrize("table", ["bronze_trips", "silver_trips", "gold_trips"])
def test_rollback_succeeds_when_only_one_layer_was_compacted(loaded, table):
    uploads_df = load_may_uploads(loaded, 4.0)
    getattr(loaded, table).compact()
    upkeep.roll_back_upload(loaded, 1, uploads_df)
    assert_fares_in_all_layers(loaded, [1, 2])


def test_rollback_keeps_older_silver_trips_restored_by_reconcile(spark, lake):
    loads.load_lookup(lake, make_zone_lookup(spark))
    loads.first_load(
        lake,
        make_dataframe(
            spark,
            [make_trip(MAY, fare_amount=1.0), make_trip(MAY, 30, fare_amount=2.0)],
        ),
    )
    lake.silver_trips.replace_partitions(
        [(0, "2023-05-01")], lake.silver_trips.read().where("fare_amount = 1")
    )
    uploads_df = load_may_uploads(lake, 4.0)
    loads.reconcile_silver(lake)
    upkeep.roll_back_upload(lake, 1, uploads_df)
    assert_fares_in_all_layers(lake, [1, 2])


def test_control_totals_include_unwritten_staging_table(loaded):
    totals = {
        name: (row_count, total_fare)
        for name, row_count, total_fare in analysis.layer_control_totals(
            loaded
        ).collect()
    }
    assert (totals["stage_trips"], totals["gold_lookup"], totals["gold_trips"]) == (
        (0, None),
        (2, None),
        (2, 3.0),
    )


def test_raw_to_gold_writes_staging_table_even_without_uploads(spark, lake):
    loads.raw_to_gold(
        spark,
        make_zone_lookup(spark),
        make_dataframe(spark, [make_trip()]),
        [],
        lake.folder.uri,
        lake.name,
    )
    assert lake.stage_trips.read().isEmpty()


def test_rejects_conflicting_or_invalid_catalog_name(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="already uses"):
        Lakehouse(spark, str(tmp_path / "elsewhere"), lake.name)
    with pytest.raises(ValueError, match="plain"):
        Lakehouse(spark, str(tmp_path / "elsewhere"), "no; good")


def test_rejects_path_traversal_and_locations_with_unrelated_files(
    spark, lake, tmp_path
):
    (tmp_path / "data" / "raw" / "trip_files").mkdir(parents=True)
    with pytest.raises(ValueError, match="holds other files"):
        Lakehouse(spark, str(tmp_path / "data"), unique_name("test"))
    with pytest.raises(ValueError, match="plain"):
        lake.table("gold", "../../data")


def test_location_can_contain_spaces_and_quotes(spark, tmp_path):
    location = str(tmp_path / "the city's lake")
    name = unique_name("test")
    loads.raw_to_gold(
        spark,
        make_zone_lookup(spark),
        make_dataframe(spark, []),
        [make_dataframe(spark, [make_trip()])],
        location,
        name,
    )
    assert_fares_in_all_layers(Lakehouse(spark, location, name), [40])
    assert_fares_in_all_layers(Lakehouse(spark, location, unique_name("test")), [40])
