"""Regression models for ride fares and airport ride durations."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.calendar import iso_weekday
from farelake.functions.predicates import has_dropoff_in, is_plausible
from farelake.operators import regression
from farelake.operators.grids import fill_missing_groups
from farelake.operators.joins import skew_join
from farelake.rules import AIRPORT_IDS, DEFAULT_TRIP_LIMITS
from farelake.session import run_concurrently
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.tables import Table

# Longer durations mean the meter was left running, so they are not useful for training.
MAX_MINUTES = 180

# Shrinkage prior: an hour's own intercept outweighs the global one once it has more rides than this.
TRAFFIC_PRIOR_RIDES = 3

# Fallback prediction when there is no training data.
DEFAULT_DURATION_MINUTES = 30

_HOUR_KEYS = ["is_weekend", "hour_of_day"]
_ROUTE_KEYS = ["pickup_location_id", "dropoff_location_id"]


class DurationModel(NamedTuple):
    """ln(minutes) = intercept + slope * ln(1 + km), with separate hourly intercepts for weekdays and weekends.

    `routes` holds each route's mean ln(1 + km), used to impute missing distances.
    """

    hours: Table
    routes: Table

    @classmethod
    def stored_in(cls, lake: Lakehouse) -> "DurationModel":
        """Return the model backed by its two gold tables, which need not exist yet."""
        return cls(
            lake.table("gold", "duration_model_hours"),
            lake.table("gold", "duration_model_routes"),
        )


def filter_usable_rides(silver: DataFrame) -> DataFrame:
    """Return plausible trips that last at most `MAX_MINUTES`."""
    return silver.filter(is_plausible() & (F.col("duration_min") <= MAX_MINUTES))


def filter_usable_airport_rides(
    silver: DataFrame, airport_ids: Sequence[int] = AIRPORT_IDS
) -> DataFrame:
    """Return usable rides that end at an airport."""
    return filter_usable_rides(silver.filter(has_dropoff_in(airport_ids)))


def fit_fare_model(train_trips: DataFrame, test_trips: DataFrame) -> DataFrame:
    """Fit the base fare and rates for each trip type by least squares, and report RMSE on the test set."""

    def compute_moments(silver: DataFrame, output_col: str) -> DataFrame:
        summary = regression.moments(
            filter_usable_rides(silver),
            "distance_km",
            "duration_min",
            "fare_amount",
            ["trip_type"],
        )
        return summary.withColumnRenamed("moments", output_col)

    return (
        compute_moments(train_trips, "training")
        .withColumn("fit", regression.fit_least_squares(F.col("training")))
        .join(compute_moments(test_trips, "test"), "trip_type", "left")
        .select(
            "trip_type",
            F.col("training.rows").alias("train_rows"),
            F.col("fit.intercept").alias("base_fare"),
            F.col("fit.a").alias("per_km"),
            F.col("fit.b").alias("per_minute"),
            F.coalesce("test.rows", F.lit(0)).alias("test_rows"),
            regression.root_mean_squared_error(F.col("fit"), F.col("test")).alias(
                "test_rmse"
            ),
        )
    )


def train_duration_model(model: DurationModel, rides: DataFrame) -> None:
    """Fit the duration model to usable rides and save it. Rides are deduplicated first."""
    rides = rides.select(
        "pickup_datetime", *_ROUTE_KEYS, "distance_km", "duration_min"
    ).distinct()
    rides_with_distance = _with_features(rides).filter(F.col("log_km").isNotNull())
    route_means = rides_with_distance.groupBy(*_ROUTE_KEYS).agg(
        F.avg("log_km").alias("route_log_km")
    )
    coefficients = _fit_hourly_regression(
        rides_with_distance.withColumn("log_minutes", F.log("duration_min"))
    )
    run_concurrently(
        rides.sparkSession,
        lambda: model.hours.overwrite(coefficients),
        lambda: model.routes.overwrite(route_means),
    )


def predict_duration(model: DurationModel, rides: DataFrame) -> DataFrame:
    """Add `predicted_min` from the saved model, using only the pickup time, both zones and the distance."""
    scored = skew_join(_with_features(rides), model.routes.read(), _ROUTE_KEYS, "left")
    scored = skew_join(scored, model.hours.read(), _HOUR_KEYS, "left")
    minutes = F.expr(
        "exp(intercept + slope * coalesce(log_km, route_log_km, usual_log_km))"
    )
    clamped_minutes = F.greatest(
        F.lit(DEFAULT_TRIP_LIMITS.min_minutes), F.least(minutes, F.lit(MAX_MINUTES))
    )
    return scored.select(*rides.columns, clamped_minutes.alias("predicted_min"))


def _with_features(rides: DataFrame) -> DataFrame:
    return rides.withColumns(
        {
            "is_weekend": iso_weekday("pickup_datetime") >= 6,
            "hour_of_day": F.hour("pickup_datetime"),
            "log_km": F.when(F.col("distance_km") > 0, F.log1p("distance_km")),
        }
    )


def _fit_hourly_regression(rides: DataFrame) -> DataFrame:
    """Fit least squares with a shared slope, shrinking the intercepts of sparse hours towards the global intercept."""
    per_hour = rides.groupBy(*_HOUR_KEYS).agg(
        F.count("*").alias("rides"),
        F.avg("log_km").alias("x"),
        F.avg("log_minutes").alias("y"),
        F.var_pop("log_km").alias("xx"),
        F.covar_pop("log_km", "log_minutes").alias("xy"),
    )
    stats = fill_missing_groups(
        per_hour, is_weekend=[False, True], hour_of_day=range(24)
    ).fillna(0)

    def weighted_mean(moment: str, default: float = 0.0) -> Column:
        global_window = Window.partitionBy()
        mean = F.try_divide(
            F.sum(F.col(moment) * F.col("rides")).over(global_window),
            F.sum("rides").over(global_window),
        )
        return F.coalesce(mean, F.lit(default))

    stats = stats.withColumns(
        {
            "slope": F.when(
                weighted_mean("xx") > 1e-12, weighted_mean("xy") / weighted_mean("xx")
            ).otherwise(0.0),
            "usual_log_km": weighted_mean("x"),
            "usual_log_minutes": weighted_mean("y", math.log(DEFAULT_DURATION_MINUTES)),
        }
    )
    hour_intercept = F.expr("y - slope * x")
    global_intercept = F.expr("usual_log_minutes - slope * usual_log_km")
    weight = F.col("rides") / (F.col("rides") + TRAFFIC_PRIOR_RIDES)
    return stats.select(
        *_HOUR_KEYS,
        (weight * hour_intercept + (1 - weight) * global_intercept).alias("intercept"),
        "slope",
        "usual_log_km"
    )
