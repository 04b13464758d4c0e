"""Revenue by hour, zone, day, month and borough. Revenue is the fare amount only, including refunds.

Every report aggregates the trips first, so rankings, windows and joins run on pre-aggregated data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.calendar import month_start
from farelake.functions.money import money_sum, rounded_money_sum
from farelake.functions.predicates import has_distance
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ranking import in_order, with_rank, top_k
from farelake.rules import TOP_K_ZONES


def hourly_summary(silver: DataFrame) -> DataFrame:
    """Compute the count, mean and sum of fares per pickup hour across all dates. Supports streaming input."""
    per_hour = silver.groupBy(F.hour("pickup_datetime").alias("hour_of_day"))
    return per_hour.agg(*_fare_summary_columns(F.count("*"), money_sum("fare_amount")))


def merge_hourly_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two hourly summaries into one that covers both sets of trips."""
    per_hour = left.unionByName(right).groupBy("hour_of_day")
    return per_hour.agg(
        *_fare_summary_columns(F.sum("trip_count"), money_sum("total_revenue"))
    )


def rank_hours_by_revenue(summary: DataFrame) -> DataFrame:
    """Rank the hours of an hourly summary by revenue."""
    hourly_revenue = summary.select("hour_of_day", "avg_fare", "total_revenue")
    return with_rank(hourly_revenue, "revenue_rank", _revenue_sort_order("hour_of_day"))


def hour_zone_totals(gold: DataFrame) -> DataFrame:
    """Pre-aggregate by hour and pickup id. The next four reports accept this in place of trips to share one scan."""
    price_per_mile = F.when(
        has_distance(), F.try_divide("fare_amount", "trip_distance")
    )
    return gold.groupBy("hour_of_day", "pickup_location_id").agg(
        F.count("*").alias("trip_count"),
        money_sum("fare_amount").alias("fare_amount"),
        F.sum(price_per_mile).alias("mile_price_sum"),
        F.count(price_per_mile).alias("priced_trips"),
    )


def busiest_hours(gold: DataFrame) -> DataFrame:
    """Rank the hours of the day by trip count."""
    counts = (
        _ensure_hour_zone_totals(gold)
        .groupBy("hour_of_day")
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    return with_rank(counts, "busy_rank", [F.desc("trip_count"), "hour_of_day"])


def price_per_mile_by_hour(gold: DataFrame) -> DataFrame:
    """Compute the mean fare per mile for each hour, as a mean of per-trip ratios rather than a ratio of sums."""
    mean_price = F.try_divide(F.sum("mile_price_sum"), F.sum("priced_trips")).alias(
        "avg_price_per_mile"
    )
    return in_order(
        _ensure_hour_zone_totals(gold)
        .filter("priced_trips > 0")
        .groupBy("hour_of_day")
        .agg(mean_price),
        "hour_of_day",
    )


def top_pickup_ids_by_revenue(trips: DataFrame, k: int = TOP_K_ZONES) -> DataFrame:
    """Return the top `k` pickup ids by revenue. Null and ids missing from the lookup each form their own group."""
    top_ids = top_k(
        _revenue_per_pickup_id(trips),
        k,
        "revenue_rank",
        _revenue_sort_order("pickup_location_id"),
    )
    return top_ids.select("revenue_rank", "pickup_location_id", "total_revenue")


def top_zones_by_revenue(
    trips: DataFrame, lookup: DataFrame, k: int = TOP_K_ZONES
) -> DataFrame:
    """Return the top `k` zones by revenue, from silver or gold. Ids missing from the lookup share one null row."""
    zone_names = broadcast_if_small(lookup.select("locationid", "zone"))
    per_zone = (
        _revenue_per_pickup_id(trips)
        .join(zone_names, F.col("pickup_location_id") == F.col("locationid"), "left")
        .groupBy("locationid", "zone")
        .agg(money_sum("total_revenue").alias("total_revenue"))
    )
    top_zones = top_k(
        per_zone, k, "revenue_rank", _revenue_sort_order("locationid", "zone")
    )
    return top_zones.select("revenue_rank", "locationid", "zone", "total_revenue")


def monthly_top_zones(silver: DataFrame, k: int = TOP_K_ZONES) -> DataFrame:
    """Return each month's top `k` pickup ids by revenue, with their rank among all ids in the previous month."""
    per_month = (
        silver.filter(F.col("pickup_location_id").isNotNull())
        .groupBy(
            month_start("pickup_datetime").alias("pickup_month"), "pickup_location_id"
        )
        .agg(_rounded_revenue())
    )
    zone_window = Window.partitionBy("pickup_location_id").orderBy("pickup_month")
    has_previous_month = F.lag("pickup_month").over(zone_window) == F.add_months(
        "pickup_month", -1
    )
    return (
        with_rank(
            per_month,
            "revenue_rank",
            _revenue_sort_order("pickup_location_id"),
            per=["pickup_month"],
        )
        .withColumn(
            "previous_rank",
            F.when(has_previous_month, F.lag("revenue_rank").over(zone_window)),
        )
        .filter(F.col("revenue_rank") <= k)
        .select(
            "pickup_month",
            "revenue_rank",
            "pickup_location_id",
            "total_revenue",
            "previous_rank",
        )
        .transform(in_order, "pickup_month", "revenue_rank")
    )


def daily_zone_revenue(silver: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, revenue and tips by pickup date and id. Missing tips count as zero."""
    return (
        silver.fillna({"tip_amount": 0.0})
        .groupBy(_pickup_date(), "pickup_location_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("passenger_count").alias("passengers"),
            _rounded_revenue(),
            rounded_money_sum("tip_amount").alias("total_tips"),
        )
    )


def daily_revenue_trend(silver: DataFrame) -> DataFrame:
    """Compute revenue, its 7-day rolling sum and its 7-day lag for each date that has trips.

    Each daily total is exploded onto the next seven dates, which avoids an unpartitioned window.
    """
    per_day = silver.groupBy(_pickup_date()).agg(
        F.count("*").alias("trips"), money_sum("fare_amount").alias("revenue")
    )
    return (
        per_day.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy(F.date_add("pickup_date", "age").alias("pickup_date"))
        .agg(
            F.expr("sum(if(age = 0, trips, NULL))").alias("trip_count"),
            rounded_money_sum("if(age = 0, revenue, NULL)").alias("total_revenue"),
            rounded_money_sum("if(age < 7, revenue, NULL)").alias("revenue_7d"),
            rounded_money_sum("if(age = 7, revenue, NULL)").alias(
                "revenue_week_before"
            ),
        )
        .filter(F.col("trip_count").isNotNull())
        .transform(in_order, "pickup_date")
    )


def overnight_trips(silver: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per pair of differing pickup and dropoff dates, even if the dropoff is earlier."""
    return (
        silver.select(
            _pickup_date(),
            F.to_date("dropoff_datetime").alias("dropoff_date"),
            "fare_amount",
        )
        .filter(F.col("pickup_date") != F.col("dropoff_date"))
        .groupBy("pickup_date", "dropoff_date")
        .agg(F.count("*").alias("trip_count"), _rounded_revenue())
        .transform(in_order, "pickup_date", "dropoff_date")
    )


def borough_flows(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per borough pair, with each pair's share of the pickup borough's trips.

    Duplicate lookup ids resolve to their alphabetically first borough to avoid double-counting trips.
    """
    boroughs = broadcast_if_small(lookup.groupBy("locationid").agg(F.min("borough")))
    routes = trips.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count("*").alias("trips"), money_sum("fare_amount").alias("revenue")
    )
    for prefix in ("pickup", "dropoff"):
        routes = routes.join(
            boroughs.toDF(f"{prefix}_location_id", f"{prefix}_borough"),
            f"{prefix}_location_id",
            "left",
        )
    pickup_borough_total = F.sum("trip_count").over(
        Window.partitionBy("pickup_borough")
    )
    return (
        routes.groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.sum("trips").alias("trip_count"),
            rounded_money_sum("revenue").alias("total_revenue"),
        )
        .withColumn("share_pct", 100 * F.col("trip_count") / pickup_borough_total)
        .transform(in_order, "pickup_borough", "dropoff_borough")
    )


def _ensure_hour_zone_totals(gold: DataFrame) -> DataFrame:
    return gold if "priced_trips" in gold.columns else hour_zone_totals(gold)


def _fare_summary_columns(trip_count: Column, revenue: Column) -> list[Column]:
    return [
        trip_count.alias("trip_count"),
        (revenue / trip_count).alias("avg_fare"),
        revenue.alias("total_revenue"),
    ]


def _revenue_per_pickup_id(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_location_id").agg(
        money_sum("fare_amount").alias("total_revenue")
    )


def _revenue_sort_order(*tie_breakers: str) -> list[Column]:
    return [F.round("total_revenue", 2).desc(), *map(F.asc_nulls_last, tie_breakers)]


def _rounded_revenue() -> Column:
    return rounded_money_sum("fare_amount").alias("total_revenue")


def _pickup_date() -> Column:
    return F.to_date("pickup_datetime").alias("pickup_date")
