"""Taxi demand analysis: zone PageRank, zone clustering and forecasting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from farelake.functions.calendar import iso_weekday
from farelake.operators.clustering import kmeans_clusters
from farelake.operators.grids import explode_values
from farelake.operators.pagerank import pagerank
from farelake.plans.layers import to_silver_column_names
from farelake.rules import SLOT_STARTS, WEEKDAYS
from farelake.schemas import TRIP_KEY
from farelake.session import materialize
from farelake.sources.months import MONTH_COL, filter_months

_ZONE_COL = "pickup_location_id"
_SLOT_COL = "pickup_time_bin"

# A zone's daily seasonality outweighs the citywide prior once it has more than this many trips in a slot.
SEASONALITY_PRIOR_TRIPS = 5


def zone_pagerank(silver: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each zone's PageRank: its share of cabs if every trip started where the cab's previous trip ended."""
    routes = (
        silver.selectExpr(
            "pickup_location_id AS source", "dropoff_location_id AS target"
        )
        .filter("source IS NOT NULL AND target IS NOT NULL")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(routes, damping).withColumnRenamed("node", "locationid")


def cluster_zones(
    silver: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster pickup zones with at least `min_trips` trips by their trip distribution across time slots, using k-means."""
    profile = F.array(
        *(F.count_if(F.col(_SLOT_COL) == slot) / F.count("*") for slot in SLOT_STARTS)
    )
    zones = (
        silver.filter(F.col(_ZONE_COL).isNotNull())
        .groupBy(_ZONE_COL)
        .agg(F.count("*").alias("trip_count"), profile.alias("profile"))
        .filter(F.col("trip_count") >= min_trips)
    )
    return kmeans_clusters(zones, _ZONE_COL, "profile", num_clusters).drop("profile")


def forecast_zone_demand(
    silver: DataFrame, first_day: date, last_day: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual pickups per zone and slot for the days after `last_day`.

    The model is trained only on trips from `first_day` to `last_day`. The forecast is the citywide mean for the
    weekday and slot times the zone's share of that slot, shrunk towards its overall share when the zone has
    few trips. Training uses an approximate distinct count of trips so that duplicate records do not
    inflate demand.
    """
    training_days = _date_range(first_day, (last_day - first_day).days + 1)
    horizon = _date_range(last_day + timedelta(1), horizon_days)
    if not training_days or not horizon:
        raise ValueError("Training and forecast each need at least one day")
    weekday = iso_weekday("pickup_date").alias("weekday")
    distinct_trips = F.approx_count_distinct(
        F.xxhash64(*to_silver_column_names(TRIP_KEY), "fare_amount")
    ).alias("count")
    history = materialize(
        _filter_pickups(silver, training_days)
        .groupBy(_ZONE_COL, weekday, _SLOT_COL)
        .agg(distinct_trips)
    )
    days_per_weekday = F.lit(
        [
            sum(day.isoweekday() == weekday_no for day in training_days)
            for weekday_no in WEEKDAYS
        ]
    )
    city_means = history.groupBy("weekday", _SLOT_COL).agg(
        (F.sum("count") / F.element_at(days_per_weekday, F.col("weekday"))).alias(
            "city_trips"
        )
    )
    actual = (
        _filter_pickups(silver, horizon)
        .groupBy(_ZONE_COL, "pickup_date", _SLOT_COL)
        .agg(F.count("*").alias("actual_trips"))
    )
    return (
        explode_values(_zone_shares(history), "pickup_date", horizon, DateType())
        .select("*", weekday)
        .join(city_means, ["weekday", _SLOT_COL], "left")
        .join(actual, [_ZONE_COL, "pickup_date", _SLOT_COL], "left")
        .selectExpr(
            _ZONE_COL,
            "pickup_date",
            _SLOT_COL,
            "actual_trips",
            "share * city_trips AS forecast_trips",
        )
        .fillna(0)
    )


def _zone_shares(history: DataFrame) -> DataFrame:
    """Return each zone's expected share of citywide trips in every slot."""
    slot_counts = [
        F.sum(F.when(F.col(_SLOT_COL) == slot, F.col("count")).otherwise(0))
        for slot in SLOT_STARTS
    ]
    zones = history.groupBy(_ZONE_COL).agg(
        F.sum("count").alias("zone_trips"),
        F.map_from_arrays(F.lit(list(SLOT_STARTS)), F.array(*slot_counts)).alias(
            "per_slot"
        ),
    )
    slot_window = Window.partitionBy(_SLOT_COL)
    observed = F.col("per_slot")[F.col(_SLOT_COL)]
    overall_share = F.col("zone_trips") / F.sum("zone_trips").over(slot_window)
    expected = overall_share * F.sum(observed).over(slot_window)
    share = (
        overall_share
        * (observed + SEASONALITY_PRIOR_TRIPS)
        / (expected + SEASONALITY_PRIOR_TRIPS)
    )
    return explode_values(zones, _SLOT_COL, SLOT_STARTS, IntegerType()).select(
        _ZONE_COL, _SLOT_COL, share.alias("share")
    )


def _date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(offset) for offset in range(num_days)]


def _filter_pickups(silver: DataFrame, days: list[date]) -> DataFrame:
    """Return trips with a pickup zone on the given consecutive days, pruning month partitions where available."""
    if MONTH_COL in silver.columns:
        silver = filter_months(silver, {day.replace(day=1).isoformat() for day in days})
    day = F.to_date("pickup_datetime")
    return silver.filter(
        F.col(_ZONE_COL).isNotNull() & day.between(days[0], days[-1])
    ).withColumn("pickup_date", day)
