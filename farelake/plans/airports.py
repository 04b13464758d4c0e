"""Airport trip analysis: demand, pickup zones, travel times and fares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from farelake.functions.calendar import cut_bins
from farelake.functions.labels import compose_label, split_label
from farelake.functions.money import to_cents
from farelake.functions.predicates import has_dropoff_in, is_complete, is_plausible
from farelake.operators.grids import explode_values, fill_missing_groups
from farelake.operators.histograms import describe, exact_percentiles, histograms
from farelake.operators.joins import broadcast_if_small
from farelake.operators.ranking import in_order, top_k
from farelake.plans.layers import GOLD_COLUMNS, to_silver
from farelake.rules import AIRPORT_IDS, DEFAULT_TRIP_LIMITS, TOP_K_PICKUPS, TripLimits

DESCRIBED_MEASURES = ("distance_km", "price_per_km")
DESCRIBED_PERCENTS = (25, 50, 75, 99)

_RANK_KEY = ("airport_id", "pickup_rank")


def airport_rides(
    trips: DataFrame,
    airports: Sequence[int] = AIRPORT_IDS,
    limits: TripLimits = DEFAULT_TRIP_LIMITS,
) -> DataFrame:
    """Filter silver or gold trips to plausible airport dropoffs, renaming location IDs to `pickup_id`/`dropoff_id`."""
    rides = trips.filter(has_dropoff_in(airports) & is_plausible(limits))
    return rides.withColumnsRenamed(
        {"pickup_location_id": "pickup_id", "dropoff_location_id": "dropoff_id"}
    )


def airport_trips(
    gold: DataFrame,
    shapes: DataFrame,
    airports: Sequence[int] = AIRPORT_IDS,
    limits: TripLimits = DEFAULT_TRIP_LIMITS,
) -> DataFrame:
    """Build the analysis table: airport rides with a time slot label and pickup and dropoff zones and boroughs.

    Trips whose location ID has no shape are kept, and an ID with several shapes fans out to one row per shape.
    Supports streaming input.
    """
    zones = broadcast_if_small(shapes.select("locationid", "zone", "borough"))
    trips = airport_rides(gold.selectExpr(*GOLD_COLUMNS), airports, limits).drop(
        "pickup_location", "dropoff_location"
    )
    for prefix in ("pickup", "dropoff"):
        zone_lookup = zones.toDF("locationid", f"{prefix}_zone", f"{prefix}_borough")
        trips = trips.join(
            zone_lookup, F.col(f"{prefix}_id") == F.col("locationid"), "left"
        ).drop("locationid")
    return trips.withColumn("pickup_time_bin2", cut_bins(F.col("hour_of_day")))


def filter_funnel(
    raw: DataFrame,
    airports: Sequence[int] = AIRPORT_IDS,
    limits: TripLimits = DEFAULT_TRIP_LIMITS,
) -> DataFrame:
    """Count the raw trips remaining per airport after each successive cleaning rule."""
    trips = raw.filter(F.col("dolocationid").isin(*airports)).withColumn(
        "complete", is_complete(raw)
    )
    rules = {
        "raw_rows": F.lit(True),
        "complete_rows": F.col("complete"),
        "after_duration": F.col("duration_min") >= limits.min_minutes,
        "after_fare": F.col("fare_amount") >= limits.min_fare,
        "after_distance": F.col("distance_km") < limits.max_km,
    }
    counts, passes_rules = [], F.lit(True)
    for name, rule in rules.items():
        passes_rules &= rule
        counts.append(F.count_if(passes_rules).alias(name))
    funnel = (
        to_silver(trips, keep=["complete"])
        .groupBy(F.col("dropoff_location_id").alias("airport_id"))
        .agg(*counts)
    )
    return in_order(
        fill_missing_groups(funnel, airport_id=airports).fillna(0), "airport_id"
    )


def trip_statistics(
    trips: DataFrame, percents: Sequence[int] = DESCRIBED_PERCENTS
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact percentiles of distance and price per km."""
    return in_order(describe(trips, DESCRIBED_MEASURES, percents), "metric")


def pickup_counts(trips: DataFrame) -> DataFrame:
    """Count trips by airport and non-null pickup ID. Supports streaming input."""
    return (
        trips.filter(F.col("pickup_id").isNotNull())
        .groupBy(F.col("dropoff_id").alias("airport_id"), "pickup_id")
        .agg(F.count("*").alias("pickup_amount"))
    )


def observed_pickup_zones(trips: DataFrame) -> DataFrame:
    """Return the distinct pickup ID and zone name pairs in airport trips, each with its combined label."""
    pairs = (
        trips.filter(F.col("pickup_id").isNotNull())
        .select("pickup_id", "pickup_zone")
        .distinct()
    )
    return pairs.select(
        compose_label("pickup_id", "pickup_zone").alias("pickup_id_zone"), "*"
    )


def parse_zone_labels(labels: DataFrame, column: str = "zone_label") -> DataFrame:
    """Parse each distinct combined label into `locationid` and `zone`."""
    zone_id, name = split_label(column)
    zones = (
        labels.select(column)
        .distinct()
        .select(column, zone_id.alias("locationid"), name.alias("zone"))
    )
    return in_order(zones, "locationid", "zone")


def top_pickup_ids(counts: DataFrame, k: int = TOP_K_PICKUPS) -> DataFrame:
    """Return each airport's top `k` pickup IDs by trip count, given the output of `pickup_counts`."""
    top = top_k(
        counts,
        k,
        "pickup_rank",
        [F.desc("pickup_amount"), "pickup_id"],
        per=["airport_id"],
    )
    return in_order(top.select(*_RANK_KEY, "pickup_id", "pickup_amount"), *_RANK_KEY)


def top_pickup_zones(
    counts: DataFrame, shapes: DataFrame, k: int = TOP_K_PICKUPS
) -> DataFrame:
    """Return each airport's top `k` pickup zones by trip count. An ID with two names in `shapes` takes two ranks."""
    zone_names = broadcast_if_small(
        shapes.selectExpr("locationid AS pickup_id", "zone AS pickup_zone").distinct()
    )
    order_by = [F.desc("pickup_amount"), "pickup_id", F.asc_nulls_last("pickup_zone")]
    top = top_k(
        counts.join(zone_names, "pickup_id", "left"),
        k,
        "pickup_rank",
        order_by,
        per=["airport_id"],
    )
    return in_order(
        top.select(*_RANK_KEY, "pickup_id", "pickup_zone", "pickup_amount"), *_RANK_KEY
    )


def zone_coverage(
    counts: DataFrame, shapes: DataFrame, airports: Sequence[int] = AIRPORT_IDS
) -> DataFrame:
    """Return trip counts for every shape and airport, including zero counts and pickup IDs with no matching shape."""
    zones = shapes.selectExpr("locationid AS pickup_id", "shape_id", "zone", "borough")
    return (
        explode_values(zones, "airport_id", airports, LongType())
        .join(counts, ["airport_id", "pickup_id"], "full")
        .fillna({"pickup_amount": 0})
    )


def share_by_zone(trips: DataFrame, airports: Sequence[int] = AIRPORT_IDS) -> DataFrame:
    """Compute each pickup ID's trip count per airport and the airport share of its total trips and revenue."""
    destination = F.col("dropoff_location_id")
    fare = to_cents("fare_amount")
    to_airport = has_dropoff_in(airports)
    return (
        trips.filter(F.col("pickup_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("pickup_id"))
        .agg(
            F.count("*").alias("trip_count"),
            *(
                F.count_if(destination == airport).alias(f"to_{airport}")
                for airport in airports
            ),
            (100 * F.count_if(to_airport) / F.count("*")).alias("airport_trip_pct"),
            F.try_divide(
                100 * F.sum(F.when(to_airport, fare).otherwise(0)), F.sum(fare)
            ).alias("airport_revenue_pct"),
        )
    )


def travel_time_stats(rides: DataFrame) -> DataFrame:
    """Compute median and p90 duration in minutes and median fare per route and time slot from `airport_rides`."""
    group_cols = ["airport_id", "pickup_id", "pickup_time_bin"]
    rides = rides.filter(F.col("pickup_id").isNotNull()).withColumnRenamed(
        "dropoff_id", "airport_id"
    )
    duration_percentiles = exact_percentiles([0.5, 0.9], "duration_min")
    return (
        histograms(rides, ["duration_min", "fare_amount"], group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(F.when(F.col("metric") == "duration_min", F.col("frequency"))).alias(
                "trip_count"
            ),
            duration_percentiles[0].alias("median_duration_min"),
            duration_percentiles[1].alias("p90_duration_min"),
            exact_percentiles([0.5], "fare_amount")[0].alias("median_fare"),
        )
    )
