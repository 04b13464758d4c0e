"""Tests that approximate aggregates and samples stay within their stated error bounds."""

from collections import Counter

import pytest

from farelake.operators.sampling import stratified_sample
from farelake.plans import estimates as estimate_plans
from farelake.queries import estimates
from farelake.queries.expected import expected_sql
from farelake.queries.inputs import Inputs
from tests.support.duck import expected_frame, run_sql
from tests.support.rows import collect_multiset, collect_records


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_folder, odd_folder):
    return data_folder / "sf0.1" if request.param == "sample" else odd_folder


def assert_near_percentile(estimate, values, quantile, accuracy):
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tolerance = len(values) / accuracy + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_airport_percentiles(spark, folder):
    trips = expected_frame("airport_trips", folder)
    rows = estimates.approx_airport_percentiles(spark, str(folder)).collect()
    assert len({(row.metric, row.pct) for row in rows}) == 8
    for row in rows:
        values = trips[row.metric].dropna()
        assert row.value_count == len(values)
        assert_near_percentile(
            row.estimate, values, row.pct / 100, estimate_plans.OVERALL_ACCURACY
        )


def test_zone_percentiles(spark, folder):
    trips = expected_frame("bronze_trips", folder).query("trip_distance > 0")
    prices = dict(
        list((trips.fare_amount / trips.trip_distance).groupby(trips.pulocationid))
    )
    rows = estimates.approx_zone_percentiles(spark, str(folder)).collect()
    assert {row.pickup_location_id: row.trip_count for row in rows} == {
        zone: len(prices[zone]) for zone in prices
    }
    for row in rows:
        for estimate, quantile in (
            (row.p50_price_per_mile, 0.5),
            (row.p99_price_per_mile, 0.99),
        ):
            assert_near_percentile(
                estimate,
                prices[row.pickup_location_id],
                quantile,
                estimate_plans.ZONE_ACCURACY,
            )


def test_distinct_merge_keys(spark, folder):
    keys = expected_frame("complete_history", folder)[
        ["lpep_pickup_datetime", "lpep_dropoff_datetime"]
    ]
    keys_by_period = {
        "all": keys,
        **dict(
            list(keys.groupby(keys.lpep_pickup_datetime.dt.to_period("M").astype(str)))
        ),
    }
    rows = estimates.approx_distinct_merge_keys(spark, str(folder)).collect()
    assert {row.period: row.row_count for row in rows} == {
        period: len(keys_by_period[period]) for period in keys_by_period
    }
    for row in rows:
        assert row.distinct_keys == pytest.approx(
            len(keys_by_period[row.period].drop_duplicates()), rel=0.04, abs=1
        )


def test_incremental_sketches_match_full_recompute(spark, odd_folder):
    history_df = Inputs(spark, str(odd_folder)).history
    existing_sketches = estimate_plans.build_merge_key_sketches(
        history_df.filter("upload_no IS NULL")
    )
    new_sketches = estimate_plans.build_merge_key_sketches(
        history_df.filter("upload_no IS NOT NULL")
    )
    expected_df = estimate_plans.estimate_distinct_merge_keys(
        estimate_plans.build_merge_key_sketches(history_df)
    )
    assert collect_multiset(
        estimate_plans.estimate_distinct_merge_keys(
            existing_sketches.union(new_sketches)
        )
    ) == collect_multiset(expected_df)


def test_sample_is_subset_of_source_with_correct_weights(spark, folder):
    trips = run_sql(expected_sql("airport_trips"), folder).to_pylist()
    sample = collect_records(estimates.airport_trip_sample(spark, str(folder)))
    strata_columns = ("dropoff_id", "pickup_time_bin")
    expected = {
        (*key, size / min(size, 100)): min(size, 100)
        for key, size in collect_multiset(trips, *strata_columns).items()
    }
    assert collect_multiset(sample, *strata_columns, "weight") == expected

    def count_row_reprs(rows):
        return Counter(
            map(
                repr,
                collect_multiset(
                    rows, *strata_columns, *estimate_plans.CHART_COLUMNS
                ).elements(),
            )
        )

    assert count_row_reprs(sample) <= count_row_reprs(trips)


def test_sampling_is_uniform_within_strata(spark):
    df = spark.range(0, 20_000, numPartitions=7).selectExpr(
        "nullif(id % 2000, 0) AS stratum", "id div 2000 AS place"
    )
    sample_counts = collect_multiset(
        stratified_sample(df, ["stratum"], 3, seed=1), "place"
    )
    assert sample_counts.total() == 6000
    assert all(520 < sample_counts[position] < 680 for position in range(10))
