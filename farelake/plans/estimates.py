"""Approximate aggregates with bounded error, from summaries whose size does not grow with the trip count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.calendar import month_start
from farelake.functions.predicates import has_distance
from farelake.operators.sampling import stratified_sample
from farelake.plans.airports import DESCRIBED_MEASURES, DESCRIBED_PERCENTS
from farelake.plans.layers import to_bronze
from farelake.schemas import MERGE_KEY, PICKUP_COL

# An approximate percentile of n values has a rank error of at most n / accuracy. Sketch size
# grows with accuracy, which matters when every task holds one sketch per zone.
OVERALL_ACCURACY = 5000
ZONE_ACCURACY = 1000

# 2^14 registers take 8 kB per sketch and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

CHART_COLUMNS = (
    "pickup_date",
    "pickup_time",
    "pickup_id",
    "duration_min",
    "distance_km",
    "average_speed_kph",
    "price_per_km",
    "total_amount",
)


def trip_percentiles(
    trips: DataFrame,
    percents: Sequence[int] = DESCRIBED_PERCENTS,
    accuracy: int = OVERALL_ACCURACY,
) -> DataFrame:
    """Return approximate percentiles of trip distance and price per km, one row per measure and percentile."""
    fractions = [percent / 100 for percent in percents]
    percentile_structs = [
        F.struct(
            F.lit(measure).alias("metric"),
            F.lit(percent).alias("pct"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, fractions, accuracy)[index].alias("estimate"),
        )
        for measure in DESCRIBED_MEASURES
        for index, percent in enumerate(percents)
    ]
    return trips.agg(F.array(*percentile_structs).alias("rows")).select(
        F.inline("rows")
    )


def zone_price_percentiles(
    silver: DataFrame, accuracy: int = ZONE_ACCURACY
) -> DataFrame:
    """Return the approximate median and 99th percentile of the fare per mile for each pickup zone."""
    percentiles = F.percentile_approx(
        F.try_divide("fare_amount", "trip_distance"), [0.5, 0.99], accuracy
    )
    return (
        silver.filter(has_distance() & F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id")
        .agg(
            F.count("*").alias("trip_count"),
            percentiles[0].alias("p50_price_per_mile"),
            percentiles[1].alias("p99_price_per_mile"),
        )
    )


def build_merge_key_sketches(raw_trips: DataFrame) -> DataFrame:
    """Return the count of complete rows and a HyperLogLog sketch of their merge keys, per upload and pickup month.

    The result for a new upload can be appended to the stored sketches.
    """
    return (
        to_bronze(raw_trips)
        .groupBy("upload_no", month_start(PICKUP_COL).alias("pickup_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*MERGE_KEY), HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_merge_keys(sketches: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct key counts per month and overall (period 'all'), using only the sketches."""
    aggregations = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
    ]
    monthly = sketches.groupBy(
        F.date_format("pickup_month", "yyyy-MM").alias("period")
    ).agg(*aggregations)
    return monthly.unionByName(
        sketches.agg(F.lit("all").alias("period"), *aggregations)
    )


def frequent_routes(silver: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the zone pairs that account for at least `min_share` of the trips with non-null pickup and dropoff ids.

    The counts are exact. One counter per zone pair is already bounded in size and, unlike a
    frequent-items sketch, the counters are merged in parallel rather than in a single task.
    """
    routes = (
        silver.selectExpr(
            "pickup_location_id AS pickup_id", "dropoff_location_id AS dropoff_id"
        )
        .filter("pickup_id IS NOT NULL AND dropoff_id IS NOT NULL")
        .groupBy("pickup_id", "dropoff_id")
        .agg(F.count("*").alias("trip_estimate"))
    )
    total_trips = routes.agg(F.sum("trip_estimate")).scalar()
    return routes.filter(F.col("trip_estimate") / total_trips >= min_share)


def stratified_chart_sample(
    trips: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to `size` trips per airport and slot, weighted to represent all airport trips."""
    strata = ["dropoff_id", "pickup_time_bin"]
    sample = stratified_sample(
        trips.select(*strata, *CHART_COLUMNS), strata, size, seed
    )
    return sample.select(*strata, "weight", *CHART_COLUMNS)
