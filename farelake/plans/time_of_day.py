"""Trip distribution and average trip metrics by time slot, used for the charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.calendar import cut_bins, parse_hour, iso_weekday
from farelake.functions.predicates import nan_to_null
from farelake.operators.grids import fill_missing_groups
from farelake.operators.ranking import in_order, with_rank
from farelake.rules import SLOT_STARTS, WEEKDAYS

AVERAGED_MEASURES = {
    "avg_price_per_km": "price_per_km",
    "avg_duration_min": "duration_min",
    "avg_speed_kph": "average_speed_kph",
    "avg_distance_km": "distance_km",
    "avg_total_amount": "total_amount",
}

# Hour boundaries for night, morning rush, midday, evening rush and evening.
DAYPART_EDGES = (0, 7, 10, 15, 19, 24)


def slot_shares(trips: DataFrame) -> DataFrame:
    """Compute the trip count, percentage share and rank of every time slot, including empty slots."""
    counts = _aggregate_by_slot(trips, F.count("*").alias("trip_count")).fillna(
        {"trip_count": 0}
    )
    total_trips = F.sum("trip_count").over(Window.partitionBy())
    shares = counts.withColumn(
        "share_pct", F.try_divide(100 * F.col("trip_count"), total_trips)
    )
    return with_rank(shares, "share_rank", [F.desc("trip_count"), "slot_start"])


def slot_averages(trips: DataFrame) -> DataFrame:
    """Compute the mean price per km, duration, speed, distance and total amount per time slot in a single pass."""
    return in_order(_aggregate_by_slot(trips, *_average_columns()), "slot_start")


def daypart_averages(
    trips: DataFrame, bin_edges: Sequence[int] = DAYPART_EDGES
) -> DataFrame:
    """Compute the `slot_averages` metrics for variable-length dayparts, binned from the `pickup_time` string.

    Three-hour slots do not align with the rush hours. Trips outside the bin edges get a null daypart.
    """
    daypart = cut_bins(parse_hour("pickup_time"), bin_edges)
    first_hour = F.min(parse_hour("pickup_time")).alias("first_hour")
    per_daypart = trips.groupBy(daypart.alias("daypart")).agg(
        F.count("*").alias("trip_count"), *_average_columns(), first_hour
    )
    return in_order(per_daypart, "first_hour").drop("first_hour")


def weekday_slot_profile(silver: DataFrame) -> DataFrame:
    """Compute the trip count and average metrics for every day of the week and time slot."""
    per_slot = silver.groupBy(
        iso_weekday("pickup_datetime").alias("weekday"), "pickup_time_bin"
    )
    profile = per_slot.agg(F.count("*").alias("trip_count"), *_average_columns())
    filled_profile = fill_missing_groups(
        profile, weekday=WEEKDAYS, pickup_time_bin=SLOT_STARTS
    ).fillna({"trip_count": 0})
    return in_order(filled_profile, "weekday", "pickup_time_bin")


def _average_columns() -> list[Column]:
    return [
        F.avg(nan_to_null(measure)).alias(name)
        for name, measure in AVERAGED_MEASURES.items()
    ]


def _aggregate_by_slot(trips: DataFrame, *aggregates: Column) -> DataFrame:
    summary = trips.groupBy(F.col("pickup_time_bin").alias("slot_start")).agg(
        *aggregates
    )
    label = cut_bins(F.col("slot_start")).alias("slot_label")
    return fill_missing_groups(summary, slot_start=SLOT_STARTS).select(
        "slot_start", label, *summary.columns[1:]
    )
