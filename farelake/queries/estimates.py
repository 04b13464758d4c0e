"""Approximate aggregations and samples, for when exact results are too expensive to compute."""

from pyspark.sql import DataFrame, SparkSession

from farelake.plans import estimates
from farelake.queries.inputs import Inputs, new_lakehouse


def approx_airport_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of distance and price per km for airport trips."""
    return estimates.trip_percentiles(Inputs(spark, folder).airport_trips)


def approx_zone_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate typical and tail percentiles of fare per mile for each pickup zone."""
    return estimates.zone_price_percentiles(Inputs(spark, folder).silver)


def approx_distinct_merge_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct merge key count per month and overall, using sketches stored per upload."""
    sketch_table = new_lakehouse(spark).table("gold", "merge_key_sketches")
    sketch_table.overwrite(
        estimates.build_merge_key_sketches(Inputs(spark, folder).history)
    )
    return estimates.estimate_distinct_merge_keys(sketch_table.read())


def approx_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the zone pairs that account for at least 0.2% of trips."""
    return estimates.frequent_routes(Inputs(spark, folder).silver)


def airport_trip_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weighted sample of airport trips, stratified by airport and time slot and small enough to chart."""
    return estimates.stratified_chart_sample(Inputs(spark, folder).airport_trips)
