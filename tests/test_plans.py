"""Tests that physical plans scale to large inputs."""

import re

import pytest

from farelake import session
from farelake.plans import uploads
from farelake.plans.quality import refund_audit
from farelake.queries import airports, estimates, maps, quality, revenue
from farelake.schemas import REQUIRED_COLUMNS, UPLOAD_SCHEMA
from tests.support.rows import (
    get_final_plan,
    make_dataframe,
    session_settings,
    count_shuffled_rows,
    make_trip,
)

# Methods with more bytecode than this are interpreted by the JVM instead of JIT-compiled.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def folder(data_folder):
    return str(data_folder / "sf0.001")


def find_trip_scans(plan):
    """Return the plan's trip file scans. Reuse appears as ReusedExchange, so each scan is an actual read."""
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "lpep_pickup_datetime" in line
    ]


@pytest.mark.parametrize(
    "query",
    [
        revenue.top_zones_by_revenue,
        revenue.monthly_top_zones,
        revenue.daily_revenue_trend,
        revenue.borough_flows,
        airports.airport_trip_statistics,
        airports.airport_slot_shares,
        airports.airport_travel_times,
        maps.airport_natural_breaks,
        maps.top_pickup_points,
        maps.route_detours,
        quality.zone_id_audit,
    ],
)
def test_report_scans_trips_once_without_cross_joins_or_python_udfs(
    spark, folder, query
):
    plan = get_final_plan(query(spark, folder))
    assert len(find_trip_scans(plan)) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_airport_trips_avoids_shuffle_with_auto_broadcast_disabled(spark, folder):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with session_settings(spark, settings):
        plan = get_final_plan(airports.airport_trips(spark, folder))
    assert plan.count("BroadcastHashJoin") == 4 and "ShuffleQueryStage" not in plan
    assert "In(dolocationid, [1,132,138])" in find_trip_scans(plan)[0]


def test_report_prunes_unused_columns(spark, folder):
    (scan,) = find_trip_scans(
        get_final_plan(revenue.daily_revenue_trend(spark, folder))
    )
    assert set(re.findall(r"(\w+)#\d+", scan.split("]")[0])) == set(REQUIRED_COLUMNS)


def test_sample_applies_partial_limit_before_shuffle(spark, folder):
    assert re.search(
        "WindowGroupLimit .* 100, Partial",
        get_final_plan(estimates.airport_trip_sample(spark, folder)),
    )


@pytest.mark.parametrize(
    "query",
    [quality.price_outliers, quality.distance_outliers, maps.reproject_zone_vertices],
)
def test_generated_methods_stay_below_jit_limit(spark, folder, query):
    stages = query(spark, folder)._jdf.queryExecution().debug().codegenToSeq()
    method_sizes = [
        stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
    ]
    assert method_sizes and max(method_sizes) < JIT_LIMIT_BYTES


@pytest.mark.parametrize(
    "audit",
    [uploads.merge_audit, uploads.lost_trips, uploads.month_build_up, refund_audit],
)
def test_audit_does_not_shuffle_unrelated_historical_trips(spark, monkeypatch, audit):
    historical_trips = [
        make_trip(f"2023-0{month}-01 08:00:00", seconds)
        for month in (4, 5)
        for seconds in range(2000)
    ]
    uploaded_trips = [
        make_trip(upload_no=1, fare_amount=-40.0),
        make_trip(upload_no=2),
        make_trip(seconds=9000, upload_no=2),
    ]
    history = uploads.history(
        session.materialize(make_dataframe(spark, historical_trips).coalesce(1)),
        make_dataframe(spark, uploaded_trips, UPLOAD_SCHEMA),
    )
    shuffle_counts = []
    original_stored = session._stored
    monkeypatch.setattr(
        session,
        "_stored",
        lambda df, *args: shuffle_counts.append(count_shuffled_rows(df))
        or original_stored(df, *args),
    )
    assert 0 < count_shuffled_rows(audit(history)) + sum(shuffle_counts) < 100
