"""Fare, duration and demand models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.plans import demand, ride_models
from farelake.queries.inputs import Inputs, new_lakehouse


def fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a fare model per trip type on the initial upload and evaluate its error on the incremental uploads."""
    inputs = Inputs(spark, folder)
    return ride_models.fit_fare_model(inputs.silver, inputs.later_silver)


def airport_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model on the initial upload, then predict airport ride durations for the incremental uploads."""
    inputs = Inputs(spark, folder)
    model = ride_models.DurationModel.stored_in(new_lakehouse(spark))
    ride_models.train_duration_model(
        model, ride_models.filter_usable_airport_rides(inputs.silver)
    )
    rides_df = ride_models.filter_usable_airport_rides(inputs.later_silver).select(
        "upload_no",
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "distance_km",
        "duration_min",
    )
    return ride_models.predict_duration(model, rides_df)


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score each zone's importance as a destination by running PageRank on the trip graph."""
    return demand.zone_pagerank(Inputs(spark, folder).silver)


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group pickup zones into four clusters by time-of-day demand profile, such as morning or night peaks."""
    return demand.cluster_zones(Inputs(spark, folder).silver)


def zone_demand_forecast(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2023, 12, 17),
) -> DataFrame:
    """Return forecast and actual pickups per zone and time slot for the two weeks after the training period."""
    return demand.forecast_zone_demand(
        Inputs(spark, folder).silver, first_day, last_day
    )
