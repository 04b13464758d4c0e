"""Tests for derived measures, time slots, labels and monetary sums against known values."""

import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.functions.calendar import cut_bins, parse_hour, slot_window_start
from farelake.functions.labels import compose_label, split_label
from farelake.functions.measures import duration_min, round_half_up
from farelake.functions.money import money_sum, rounded_money_sum
from farelake.functions.predicates import is_distance_outlier, is_plausible
from farelake.plans.layers import to_silver, to_stored_silver
from tests.support.rows import (
    NAN,
    collect_multiset,
    make_dataframe,
    collect_records,
    table,
    make_trip,
)


def make_silver_row(spark, raw_trip):
    flags = {"plausible": is_plausible(), "too_far": is_distance_outlier()}
    return collect_records(
        to_silver(make_dataframe(spark, [raw_trip])).withColumns(flags)
    )[0]


@pytest.mark.parametrize(
    "seconds, miles, total, tip, measures, plausible",
    [
        (1800, 10.0, 50.0, 8.0, (30, 16.1, 32.2, 2.61), True),
        (270, 1.0, 10.0, 2.0, (5, 1.6, 19.2, 5.0), True),
        (269, 1.0, 10.0, 2.0, (4, 1.6, 24.0, 5.0), False),
        (29, 1.0, 10.0, 2.0, (0, 1.6, None, 5.0), False),
        (600, 0.03, 10.0, 2.0, (10, 0.0, 0.0, None), True),
        (-90, 1.0, 10.0, 2.0, (-2, 1.6, -48.0, 5.0), False),
        (7200, 93.21, 300.0, 0.0, (120, 150.0, 75.0, 2.0), False),
        (600, 1.24, 2.01, 0.0, (10, 2.0, 12.0, 1.01), True),
        (600, None, 10.0, 2.0, (10, None, None, None), False),
        (600, NAN, 10.0, 2.0, (10, None, None, None), False),
        (600, 1.0, NAN, 2.0, (10, 1.6, 9.6, None), True),
    ],
)
def test_measures_are_derived_from_rounded_values(
    spark, seconds, miles, total, tip, measures, plausible
):
    raw_trip = make_trip(
        seconds=seconds,
        trip_distance=miles,
        total_amount=total,
        tip_amount=tip,
        fare_amount=5.0,
    )
    row = make_silver_row(spark, raw_trip)
    assert (
        row["duration_min"],
        row["distance_km"],
        row["average_speed_kph"],
        row["price_per_km"],
    ) == measures
    assert bool(row["plausible"]) == plausible
    assert not row["too_far"]


def test_nan_fare_is_not_plausible(spark):
    assert not make_silver_row(spark, make_trip(fare_amount=NAN))["plausible"]


@pytest.mark.parametrize(
    "pickup, clock, slot",
    [
        ("2023-05-01 00:00:00", "00:00:00", 0),
        ("2023-05-01 02:59:59.999", "02:59:59", 0),
        ("2023-05-01 03:00:00", "03:00:00", 3),
        ("2023-05-01 23:59:59", "23:59:59", 21),
        ("2023-03-12 01:45:00", "01:45:00", 0),
        ("2023-03-12 02:45:00", "02:45:00", 0),
        ("2023-11-05 01:45:00", "01:45:00", 0),
        ("1970-01-01 00:00:00", "00:00:00", 0),
        ("1900-01-01 07:08:09.5", "07:08:09", 6),
    ],
)
def test_time_columns_use_wall_clock_time(spark, pickup, clock, slot):
    row = make_silver_row(spark, make_trip(pickup, 1800))
    assert (row["pickup_time"], row["pickup_time_bin"], row["duration_min"]) == (
        clock,
        slot,
        30,
    )
    start = collect_records(
        make_dataframe(spark, [make_trip(pickup)]).select(
            slot_window_start("lpep_pickup_datetime").alias("start")
        )
    )
    assert start == [{"start": datetime.fromisoformat(pickup[:10]).replace(hour=slot)}]


@pytest.mark.parametrize("places", [0, 1, 2])
@pytest.mark.parametrize(
    "value",
    [
        "id / 1000D",
        "id / 100D * 1609.34D / 1000",
        "id / 100D / ((abs(id) % 97 + 1) / 10D)",
    ],
)
def test_round_half_up_matches_builtin_round(spark, value, places):
    df = spark.range(-500_000, 500_000).selectExpr(f"{value} AS x")
    assert (
        df.where(f"NOT {round_half_up('x', places)} <=> round(x, {places})").count()
        == 0
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.floats(-1e11, 1e11)
        | st.integers(-(10**12), 10**12).map(lambda number: number / 1000),
        min_size=30,
    )
)
def test_round_half_up_uses_shortest_decimal_representation(spark, numbers):
    numbers += [math.nextafter(number, 0) for number in numbers]
    rounded_df = table(spark, "x double", [(number,) for number in numbers]).selectExpr(
        "x", round_half_up("x", 2)
    )
    for number, result in rounded_df.collect():
        expected = (
            float(Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)) + 0.0
        )
        assert repr(result) == repr(expected)


def test_stored_silver_matches_silver_view(spark):
    amounts = [
        None,
        NAN,
        math.inf,
        -1e308,
        3e15,
        1e11,
        0.0,
        -0.001,
        1.005,
        *(cents / 100 for cents in range(-99, 99)),
    ]
    rows = [
        make_trip(
            seconds=seconds, trip_distance=miles, total_amount=total, tip_amount=0.0
        )
        for seconds, miles in (
            (0, 0.0),
            (480, 1.25),
            (-1440, 0.62),
            (60, 1e14),
            (720, 0.125),
            (60, None),
        )
        for total in amounts
    ]
    view_df, stored_df = (
        transform(make_dataframe(spark, rows)).selectExpr("to_json(struct(*))")
        for transform in (to_silver, to_stored_silver)
    )
    assert collect_multiset(stored_df) == collect_multiset(view_df)


@pytest.mark.parametrize("start", ["2023-05-01", "0001-01-01", "9999-01-01"])
def test_duration_min_matches_builtin_round(spark, start):
    timestamps_df = spark.range(-4000, 4000).selectExpr(
        f"TIMESTAMP_NTZ '{start}' AS a",
        "TIMESTAMP_NTZ '2023-05-01' + make_dt_interval(0, 0, 0, id) AS b",
    )
    builtin_expr = "round((unix_timestamp(b) - unix_timestamp(a)) / 60)"
    assert (
        timestamps_df.where(
            f"string({duration_min('a', 'b')}) <> string({builtin_expr})"
        ).count()
        == 0
    )


@pytest.mark.parametrize("edges", [tuple(range(0, 25, 3)), (5, 7, 7, 20)])
def test_cut_bins_matches_pandas_cut(spark, edges):
    hours = list(range(-1, 26))
    labels = dict(
        spark.range(-1, 26).select("id", cut_bins(F.col("id"), edges)).collect()
    )
    bins = pd.cut(hours, list(edges), right=False, duplicates="drop")
    assert [labels[hour] for hour in hours] == [
        None if code < 0 else str(bins.categories[code]) for code in bins.codes
    ]


def test_parse_hour_accepts_only_valid_time_strings(spark):
    expected = {
        "00:00:00": 0,
        "09:30:00": 9,
        "23:59:59": 23,
        "24:00:00": None,
        "12:60:00": None,
        "noon": None,
        None: None,
    }
    df = table(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", parse_hour("text")).collect()) == expected


def test_labels_round_trip_id_and_name(spark):
    pairs = [(7, "Harbour"), (8, "Old_Town_East"), (9, None), (10, ""), (-1, " _")]
    labels_df = table(spark, "id bigint, name string", pairs).select(
        compose_label("id", "name").alias("label")
    )
    assert [
        tuple(row) for row in labels_df.select(*split_label("label")).collect()
    ] == pairs


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_for_whole_cents(spark, partitions):
    raw_df = spark.range(0, 3_000_000, numPartitions=partitions).selectExpr(
        "0.1D + id % 2 * 0.19D AS raw"
    )
    amounts_df = raw_df.selectExpr("round(raw, 2) AS amount")
    assert amounts_df.agg(money_sum("amount")).first()[0] == 585_000.0


def test_half_cent_subtotal_rounds_away_from_zero(spark):
    subtotals_df = table(spark, "amount double", [(128.295,), (-1.005,)])
    totals_df = subtotals_df.groupBy("amount").agg(rounded_money_sum("amount"))
    assert dict(totals_df.collect()) == {128.295: 128.3, -1.005: -1.01}


def test_fractional_cents_are_summed_before_rounding(spark):
    amounts_df = table(spark, "amount double", [(0.004,)] * 4 + [(None,)])
    exact, rounded = amounts_df.agg(
        money_sum("amount"), rounded_money_sum("amount")
    ).first()
    assert (exact, rounded) == (pytest.approx(0.016), 0.02)
