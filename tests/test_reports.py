"""Tests for reports on small, hand-verifiable inputs and with non-default settings."""

from datetime import date

import pytest

from farelake.plans import (
    airports,
    borders,
    maps,
    quality,
    revenue,
    time_of_day,
    uploads,
)
from farelake.plans.layers import to_gold, to_silver
from farelake.queries.inputs import Inputs
from farelake.rules import TripLimits
from farelake.schemas import UPLOAD_SCHEMA
from tests.support.rows import (
    collect_multiset,
    make_dataframe,
    table,
    make_trip,
    make_zone_lookup,
)

SHAPE_COLUMNS = "shape_id bigint, locationid bigint, zone string, borough string"


def silver(spark, trips):
    return to_silver(make_dataframe(spark, trips))


def test_revenue_ranking_breaks_ties_by_id_and_groups_unmatched_ids_last(spark):
    fares = [(132, 0.1), (132, 0.2), (74, 0.3), (998, 0.15), (None, 0.15)]
    trips_df = silver(
        spark, [make_trip(pulocationid=zone, fare_amount=fare) for zone, fare in fares]
    )
    ranking_df = revenue.top_zones_by_revenue(trips_df, make_zone_lookup(spark))
    assert sorted(collect_multiset(ranking_df)) == [
        (1, 74, "Harbour", 0.3),
        (2, 132, "Airfield", 0.3),
        (3, None, None, 0.3),
    ]
    assert sorted(
        collect_multiset(revenue.top_pickup_ids_by_revenue(trips_df, k=3))
    ) == [(1, 74, 0.3), (2, 132, 0.3), (3, 998, 0.15)]


def test_duplicate_lookup_id_fans_out_pickup_and_dropoff_joins(spark):
    trips_df = silver(
        spark,
        [
            make_trip(dolocationid=74, vendorid=1),
            make_trip(vendorid=2),
            make_trip(pulocationid=None, vendorid=6),
        ],
    )
    gold_df = to_gold(
        trips_df, make_zone_lookup(spark, (74, "Harbour"), (74, "Harbour"))
    )
    assert collect_multiset(gold_df, "vendorid") == {1: 4, 2: 2, 6: 1}


def test_rolling_weekly_revenue_spans_calendar_days(spark):
    trips_df = silver(
        spark,
        [
            make_trip(f"2023-05-{day:02} 08:00:00", fare_amount=float(day))
            for day in (1, 7, 8, 20)
        ],
    )
    assert sorted(
        collect_multiset(
            revenue.daily_revenue_trend(trips_df),
            "pickup_date",
            "revenue_7d",
            "revenue_week_before",
        )
    ) == [
        (date(2023, 5, 1), 1, None),
        (date(2023, 5, 7), 8, None),
        (date(2023, 5, 8), 15, 1),
        (date(2023, 5, 20), 20, None),
    ]


def test_airport_reports_support_custom_airports_and_limits(spark):
    raw_trips = [
        make_trip(dolocationid=7, seconds=120),
        make_trip(dolocationid=7, trip_distance=50.0),
        make_trip(),
    ]
    shapes_df = table(
        spark, SHAPE_COLUMNS, [(1, 74, "Harbour", "Marsh"), (2, 75, "Quay", "Marsh")]
    )
    limits = TripLimits(min_minutes=2, max_km=60)
    airport_trips_df = airports.airport_trips(
        to_gold(silver(spark, raw_trips), make_zone_lookup(spark)),
        shapes_df,
        [7],
        limits,
    )

    coverage_df = airports.zone_coverage(
        airports.pickup_counts(airport_trips_df), shapes_df, [7]
    )
    assert sorted(
        collect_multiset(coverage_df, "airport_id", "pickup_id", "pickup_amount")
    ) == [(7, 74, 1), (7, 75, 0)]
    assert collect_multiset(time_of_day.slot_shares(airport_trips_df), "share_pct") == {
        100: 1,
        0: 7,
    }
    assert list(
        collect_multiset(
            airports.filter_funnel(make_dataframe(spark, raw_trips), [7], limits)
        )
    ) == [(7, 2, 2, 2, 2, 1)]


@pytest.mark.parametrize("top_fare, is_listed", [(10.9, False), (10.91, True)])
def test_fare_equal_to_route_threshold_is_not_an_outlier(spark, top_fare, is_listed):
    trips_df = make_dataframe(
        spark,
        [make_trip(fare_amount=fare) for fare in [10.1] * 10 + [10.3] * 9 + [top_fare]],
    )
    outliers = collect_multiset(
        quality.route_fare_outliers(trips_df),
        "fare_amount",
        "route_trips",
        "fare_q1",
        "fare_q3",
    )
    assert list(outliers) == [(top_fare, 20, 10.1, 10.3)] * is_listed


def test_refund_cancels_at_most_one_trip(spark):
    trips = [
        make_trip(),
        make_trip(fare_amount=-40.0),
        make_trip(fare_amount=-40.0),
        make_trip(seconds=60),
        make_trip(fare_amount=-7.5),
    ]
    assert list(
        collect_multiset(quality.refund_audit(make_dataframe(spark, trips)))
    ) == [(date(2023, 5, 1), 5, 1, 2, 47.5, 1)]


def test_lookup_changes_reports_name_and_row_count_differences(spark):
    current_lookup_df = make_zone_lookup(
        spark, (1, "A"), (1, "B"), (2, "D"), (3, "F"), (4, "G"), (5, None), (74, "Same")
    )
    new_lookup_df = make_zone_lookup(
        spark,
        (1, "A"),
        (1, "C"),
        (2, "E"),
        (2, "E"),
        (3, "F"),
        (3, "F"),
        (5, "H"),
        (74, "Same"),
        (132, "I"),
    )
    assert list(
        collect_multiset(
            quality.lookup_changes(
                make_dataframe(spark, [make_trip(pulocationid=1)]),
                current_lookup_df,
                new_lookup_df,
            )
        )
    ) == [
        (1, "renamed", '["B"]', '["C"]', 2, 2, 1, 0),
        (2, "renamed", '["D"]', '["E"]', 1, 2, 0, 0),
        (3, "recounted", "[]", "[]", 1, 2, 0, 0),
        (4, "withdrawn", '["G"]', "[]", 1, 0, 0, 0),
        (5, "renamed", "[null]", '["H"]', 1, 1, 0, 0),
        (132, "added", "[]", '["I"]', 0, 1, 0, 1),
    ]


def test_month_build_up_counts_only_rows_with_new_merge_keys(spark):
    upload_durations = [(1, 1800), (1, 60), (1, 60), (2, 60), (2, 9)]
    uploaded_trips = [
        make_trip(seconds=seconds, upload_no=upload_no)
        for upload_no, seconds in upload_durations
    ]
    history = uploads.history(
        make_dataframe(spark, [make_trip(), make_trip(seconds=9, fare_amount=None)]),
        make_dataframe(spark, uploaded_trips, UPLOAD_SCHEMA),
    )
    assert list(
        collect_multiset(uploads.month_build_up(history).drop("pickup_month"))
    ) == [(None, 1, 25), (1, 2, 75), (2, 1, 100)]


def test_pickup_density_normalizes_trip_counts_by_area(spark):
    trips_df = silver(
        spark, [make_trip(pulocationid=zone) for zone in (74, 74, 74, 75, 41)]
    )
    areas_df = table(
        spark,
        "locationid long, area_km2 double",
        [(74, 6.0), (75, 0.25), (41, None), (7, 1.0)],
    )
    density = collect_multiset(
        maps.pickup_density(trips_df, areas_df, classes=2),
        "locationid",
        "trip_count",
        "trips_per_km2",
        "class_no",
    )
    assert set(density) == {
        (74, 3, 0.5, 0),
        (75, 1, 4, 1),
        (41, 1, None, None),
        (7, 0, 0, 0),
    }


def test_dayparts_split_on_hour_boundaries_and_sort_chronologically(spark):
    minutes_by_pickup_time = {
        "10:00:00": 5,
        "09:59:59": 20,
        "07:00:00": 40,
        "06:59:59": 7,
    }
    trips_df = silver(
        spark,
        [
            make_trip(f"2023-05-01 {pickup_time}", 60 * minutes)
            for pickup_time, minutes in minutes_by_pickup_time.items()
        ],
    )
    dayparts = collect_multiset(
        time_of_day.daypart_averages(trips_df),
        "daypart",
        "trip_count",
        "avg_duration_min",
    )
    assert list(dayparts) == [("[0, 7)", 1, 7), ("[7, 10)", 2, 30), ("[10, 15)", 1, 5)]


def test_small_reports_are_returned_and_stored_in_order(spark, lake, odd_folder):
    inputs = Inputs(spark, str(odd_folder))
    reports = {
        ("hour_of_day",): revenue.price_per_mile_by_hour(inputs.gold),
        ("busy_rank",): revenue.busiest_hours(inputs.gold),
        ("share_rank",): time_of_day.slot_shares(inputs.airport_trips),
        ("airport_id", "pickup_rank"): airports.top_pickup_zones(
            inputs.pickup_counts, inputs.shapes
        ),
    }
    for sort_columns, report_df in reports.items():
        lake.table("reports", "ordered").overwrite(report_df)
        returned_keys = list(collect_multiset(report_df, *sort_columns))
        assert (
            returned_keys
            == sorted(returned_keys)
            == list(
                collect_multiset(lake.table("reports", "ordered").read(), *sort_columns)
            )
        )


def test_zone_label_is_split_at_first_underscore(spark):
    labels_df = table(
        spark,
        "zone_label string",
        [("74_Harbour_Park ",), ("74_Harbour_Park ",), ("7",), ("8_",)],
    )
    assert list(collect_multiset(airports.parse_zone_labels(labels_df))) == [
        ("7", 7, None),
        ("8_", 8, ""),
        ("74_Harbour_Park ", 74, "Harbour_Park "),
    ]


def test_borders_count_shared_segments_once_and_ignore_point_contacts(
    spark, odd_folder
):
    inputs = Inputs(spark, str(odd_folder))
    neighbours_df = borders.zone_neighbours(
        inputs.shapes, inputs.read("zone_border_vertices"), metres_per_unit=1
    )
    lengths = {(1, 74): 40, (1, 132): 75, (41, 75): 1000**0.5, (75, 132): 5}
    symmetric_lengths = lengths | {
        pair[::-1]: length for pair, length in lengths.items()
    }
    assert {
        (zone, neighbour): length for zone, neighbour, length in neighbours_df.collect()
    } == pytest.approx(symmetric_lengths)
    trips_df = make_dataframe(
        spark, [make_trip(dolocationid=zone) for zone in (74, 1, 41, 201, None)]
    )
    assert list(
        collect_multiset(
            borders.trips_by_hop_count(trips_df, neighbours_df),
            "zones_away",
            "share_pct",
        )
    ) == [(0, 20), (1, 20), (4, 20), (None, 40)]
