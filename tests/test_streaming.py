"""Tests that streaming output is consistent across batch boundaries, arrival order, and failure recovery."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelake.plans import loads
from farelake.queries.expected import expected_sql
from farelake.queries.inputs import Inputs
from farelake.queries.loads import lakehouse_after_first_load
from farelake.session import get_checkpoint_dir, unique_name
from farelake.sources import tables
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.storage import Folder
from farelake.streaming import jobs
from farelake.streaming.inbox import deliver_uploads, read_inbox
from tests.support.duck import assert_same_table, run_sql
from tests.support.rows import (
    make_arrow_table,
    collect_multiset,
    make_dataframe,
    make_trip,
    make_zone_lookup,
)

ORDER_INDEPENDENT_JOBS = [
    "airport_trips",
    "distinct_trips",
    "hourly_revenue",
    "outlier_alerts",
    "top_airport_pickups",
    "zone_slot_windows",
]


def run_and_fail_after_writing(monkeypatch, build_job):
    """Run a job and inject a failure after the batch is written but before it is committed to the checkpoint."""
    original_factory = jobs._job

    def build_failing_job(lake, table, rows, mode, write):
        def write_and_fail(batch_df, batch_id):
            write(batch_df, batch_id)
            raise RuntimeError("a made-up failure")

        return original_factory(lake, table, rows, mode, write_and_fail)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="a made-up failure"
    ):
        patch.setattr(jobs, "_job", build_failing_job)
        build_job().catch_up()


def resume_in_a_new_process(build_job, lake, inbox):
    job = build_job(
        Lakehouse(lake.spark, lake.folder.uri, unique_name("reopened")),
        read_inbox(lake.spark, inbox),
    )
    job.catch_up()
    return job.table.rows().toArrow()


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_output_is_unchanged_by_reversed_arrival_and_batch_replay(
    spark, lake, odd_folder, tmp_path, monkeypatch, name
):
    inputs, inbox, build_job = (
        Inputs(spark, str(odd_folder)),
        str(tmp_path / "inbox"),
        getattr(jobs, name),
    )
    if name == "airport_trips":
        build_job = partial(build_job, lookup=inputs.lookup, shapes=inputs.shapes)
    first_df, second_df, third_df = map(
        spark.table, reversed(inputs.upload_names.values())
    )

    deliver_uploads(first_df, inbox)
    build_job(lake, read_inbox(spark, inbox)).catch_up()
    deliver_uploads(second_df, inbox)
    run_and_fail_after_writing(
        monkeypatch, lambda: build_job(lake, read_inbox(spark, inbox))
    )
    deliver_uploads(third_df, f"{inbox}/nested")

    assert_same_table(
        resume_in_a_new_process(build_job, lake, inbox),
        run_sql(expected_sql(f"stream_{name}"), odd_folder),
    )


def test_uploads_in_same_batch_are_merged_in_order(
    spark, odd_folder, tmp_path, monkeypatch
):
    inputs = Inputs(spark, str(odd_folder))
    inbox = str(tmp_path / "inbox")
    lake = lakehouse_after_first_load(inputs)
    deliver_uploads(inputs.read("trip_uploads").repartition(3), inbox)
    run_and_fail_after_writing(
        monkeypatch, lambda: jobs.raw_to_gold(lake, read_inbox(spark, inbox))
    )

    gold_table = resume_in_a_new_process(jobs.raw_to_gold, lake, inbox)
    assert_same_table(gold_table, run_sql(expected_sql("incremental_load"), odd_folder))
    assert not spark.streams.active


def test_backlog_is_processed_in_size_limited_batches(
    spark, lake, odd_folder, tmp_path
):
    inbox = tmp_path / "inbox"
    deliver_uploads(
        Inputs(spark, str(odd_folder)).read("trip_uploads").repartition(3), str(inbox)
    )
    os.utime(min(inbox.glob("*.parquet")), (0, 0))
    job = jobs.distinct_trips(
        lake, read_inbox(spark, str(inbox), max_bytes_per_batch=1)
    )
    job.catch_up()
    assert job.table.last_load() == 2
    assert_same_table(
        job.table.rows().toArrow(),
        run_sql(expected_sql("stream_distinct_trips"), odd_folder),
    )


def test_uploads_are_inferred_from_paths_when_upload_numbers_are_missing(
    spark, lake, tmp_path
):
    loads.raw_to_gold(
        spark,
        make_zone_lookup(spark),
        make_dataframe(spark, []),
        [],
        lake.folder.uri,
        lake.name,
    )
    inbox = tmp_path / "in box"
    (inbox / "1 may").mkdir(parents=True)
    for relative_path, fare in {
        "1 may/a.parquet": 1.0,
        "1 may/b.parquet": 2.0,
        "2 resent.parquet": 4.0,
    }.items():
        pq.write_table(
            make_arrow_table([make_trip(fare_amount=fare)]), inbox / relative_path
        )
    jobs.raw_to_gold(lake, read_inbox(spark, str(inbox))).catch_up()
    assert collect_multiset(lake.gold_trips.read(), "fare_amount") == {1.0: 1, 2.0: 1}


def test_raw_to_gold_rejects_byte_limit_that_could_split_an_upload(
    spark, lake, tmp_path
):
    with pytest.raises(ValueError, match="byte limit"):
        jobs.raw_to_gold(
            lake, read_inbox(spark, str(tmp_path / "inbox"), max_bytes_per_batch=1)
        )


def test_small_uploads_keep_partition_count_bounded_and_clean_up_scratch(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LOADS_PER_MONTH", 2)
    loads.raw_to_gold(
        spark,
        make_zone_lookup(spark),
        make_dataframe(spark, [make_trip()]),
        [],
        lake.folder.uri,
        lake.name,
    )
    checkpoint_dir = Folder(spark, get_checkpoint_dir(spark))
    inbox = tmp_path / "inbox"
    initial_entries = checkpoint_dir.entries()
    trips = [make_trip(seconds=seconds) for seconds in range(6)]
    inbox.mkdir()
    for index, trip in enumerate(trips):
        pq.write_table(make_arrow_table([trip]), inbox / f"{index}.parquet")
    jobs.raw_to_gold(lake, read_inbox(spark, str(inbox))).catch_up()
    loads.incremental_load(lake, make_dataframe(spark, trips))
    for table in (lake.bronze_trips, lake.silver_trips, lake.gold_trips):
        assert len(table.partitions()) <= 2 and table.read().count() == 7
    assert checkpoint_dir.entries() == initial_entries and lake.leftovers() == []
