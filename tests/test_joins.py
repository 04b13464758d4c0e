"""Tests that broadcast, shuffle and salted joins return the same rows, and that salting distributes hot keys."""

import pytest
from pyspark.sql import functions as F

from farelake.operators import joins
from farelake.queries import loads, quality, streams
from farelake.queries.expected import expected_sql
from farelake.sources import months
from tests.support.duck import assert_same_table, run_sql
from tests.support.rows import collect_multiset, get_final_plan, session_settings, table


@pytest.fixture
def everything_is_large(spark, monkeypatch):
    """Lower all size thresholds so that small inputs exercise the large-input code paths."""
    thresholds = {"MAX_BROADCAST_BYTES": -1, "ROWS_PER_TASK": 5, "SAMPLE_FRACTION": 1.0}
    for name, value in thresholds.items():
        monkeypatch.setattr(joins, name, value)
    monkeypatch.setattr(months, "MAX_UNGATHERED_BYTES", -1)
    monkeypatch.setattr(months, "MAX_PROBES", 70)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END"
    return spark.range(0, 600, numPartitions=20).selectExpr(
        f"{key_expr} AS key", "if(id % 3 = 0, 0, id) AS payload"
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_salted_join_matches_unsalted_join(
    spark, everything_is_large, skewed, how, nulls_match
):
    right_df = table(
        spark,
        "key int, fact string",
        [(0, "a"), (0, "b"), (None, "c"), (5, "d"), (6, "e")],
    )
    join_condition = (
        skewed.key.eqNullSafe(right_df.key)
        if nulls_match
        else skewed.key == right_df.key
    )
    salted_df = joins.skew_join(skewed, right_df, ["key"], how, nulls_match)
    assert "_salt" in get_final_plan(salted_df)
    assert collect_multiset(salted_df) == collect_multiset(
        skewed.join(right_df, join_condition, how).drop(right_df.key)
    )


def test_salting_distributes_duplicate_rows_across_partitions(
    spark, everything_is_large, skewed
):
    unmatched_df = joins.anti_join(skewed, spark.range(2, 300).toDF("key"), ["key"])
    rows_per_partition = collect_multiset(
        unmatched_df.withColumn("task", F.spark_partition_id()).filter("key = 0"),
        "task",
    )
    assert rows_per_partition.total() == 200
    assert max(rows_per_partition.values()) <= 200 / 3


def test_preserves_rows_when_hot_keys_exceed_salting_limit(
    spark, everything_is_large, monkeypatch, skewed
):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 1)
    flagged_df = joins.flag_matches(
        skewed, skewed.filter("key = 0 OR key IS NULL"), ["key"], "known"
    )
    assert collect_multiset(flagged_df, "known") == {True: 400, False: 200}


def test_broadcasts_only_small_dataframes(spark):
    small_df = spark.range(1000)
    large_df = spark.range(10**9)
    assert joins.broadcast_if_small(large_df) is large_df
    assert joins.broadcast_if_small(small_df) is not small_df


def test_narrow_projection_of_large_files_is_not_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 200_000)
    wide_df = spark.range(5000).selectExpr(
        "id", *(f"rand({seed}) AS noise_{seed}" for seed in range(20))
    )
    wide_df.write.parquet(str(tmp_path / "wide"))
    plan = get_final_plan(
        joins.anti_join(
            spark.range(6000), spark.read.parquet(str(tmp_path / "wide")), ["id"]
        )
    )
    assert "Broadcast" not in plan and plan.count("Exchange") == 2


@pytest.mark.parametrize(
    "query",
    [
        loads.incremental_load,
        loads.upsert_trip_corrections,
        quality.merge_audit,
        quality.merge_lost_trips,
        quality.route_fare_outliers,
        streams.stream_distinct_trips,
    ],
)
def test_queries_match_reference_sql_on_large_input_paths(
    spark, everything_is_large, odd_folder, query
):
    assert_same_table(
        query(spark, str(odd_folder)).toArrow(),
        run_sql(expected_sql(query.__name__), odd_folder),
    )
