"""Data quality checks: dropped rows, missing values, zone id integrity, charge reconciliation and outliers."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.calendar import month_start
from farelake.functions.measures import round_half_up
from farelake.functions.money import rounded_money_sum
from farelake.functions.predicates import (
    has_values,
    is_complete,
    is_distance_outlier,
    is_price_outlier,
    nan_to_null,
)
from farelake.operators.histograms import exact_percentiles, histogram
from farelake.operators.joins import skew_join
from farelake.operators.ranking import in_order, top_k
from farelake.rules import MAX_PRICE_PER_KM, DEFAULT_TRIP_LIMITS
from farelake.schemas import (
    DROPOFF_COL,
    PICKUP_COL,
    REQUIRED_COLUMNS,
    TRIP_SCHEMA,
    TRIP_COLUMNS,
    TRIP_KEY,
)
from farelake.session import materialize
from farelake.sources.months import MONTH_COL, find_candidate_matches

# Components of the total amount. Only the e-hail fee is optional.
CHARGES = (
    "fare_amount",
    "tolls_amount",
    "extra",
    "improvement_surcharge",
    "tip_amount",
    "mta_tax",
    "congestion_surcharge",
    "ehail_fee",
)
PREVIEW_COLUMNS = (
    PICKUP_COL,
    DROPOFF_COL,
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "fare_amount",
)


def preview_trips(bronze: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the earliest trips with row numbers, regardless of storage order."""
    sort_order = [F.asc_nulls_last(column) for column in PREVIEW_COLUMNS]
    return top_k(
        bronze.select(*PREVIEW_COLUMNS), num_rows, "row_no", sort_order
    ).select("row_no", *PREVIEW_COLUMNS)


def incomplete_trips(raw: DataFrame) -> DataFrame:
    """Return the raw trips excluded from bronze, listing the required columns each has no value for."""
    missing_columns = F.concat_ws(
        ",", *(F.when(~has_values(raw, column), column) for column in REQUIRED_COLUMNS)
    )
    dropped = raw.filter(~is_complete(raw)).select(
        missing_columns.alias("missing_columns"), *TRIP_COLUMNS
    )
    return dropped.withColumn("fare_amount", nan_to_null("fare_amount"))


def profile_columns(history: DataFrame) -> DataFrame:
    """Count rows, missing values and exact distinct values per source and trip column of `uploads.history`.

    Columns of the same data type are profiled together without casting. Each is read once, and partial
    aggregation reduces all but the timestamps to a small set of values before the shuffle.
    """
    columns_by_type = defaultdict(list)
    for field in TRIP_SCHEMA:
        columns_by_type[field.dataType].append(field.name)

    def profile_group(columns: list[str]) -> DataFrame:
        unpivoted = history.select(
            "upload_no", F.posexplode(F.array(*columns)).alias("place", "value")
        )
        is_present = has_values(unpivoted, "value")
        return (
            unpivoted.groupBy("upload_no", "place", "value")
            .count()
            .groupBy("upload_no", F.lit(columns)[F.col("place")].alias("column_name"))
            .agg(
                F.sum("count").alias("row_count"),
                F.sum(F.when(is_present, 0).otherwise(F.col("count"))).alias(
                    "missing_count"
                ),
                F.count_if(is_present).alias("distinct_count"),
            )
        )

    source = F.coalesce(F.concat(F.lit("upload_"), "upload_no"), F.lit("first"))
    return (
        reduce(DataFrame.union, map(profile_group, columns_by_type.values()))
        .select(source.alias("source"), "*")
        .drop("upload_no")
    )


def audit_zone_ids(
    bronze: DataFrame, lookup: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Count lookup rows, shapes and trips per zone id. `is_sound` requires exactly one lookup row and one shape."""
    references = (
        _unpivot_location_ids(bronze)
        .union(lookup.selectExpr("locationid", "'lookup_rows'"))
        .union(shapes.selectExpr("locationid", "'shape_rows'"))
    )
    counts = _count_zone_references(
        references, "lookup_rows", "shape_rows", "pickups", "dropoffs"
    )
    return in_order(
        counts.withColumn("is_sound", F.expr("lookup_rows = 1 AND shape_rows = 1")),
        "locationid",
    )


def lookup_changes(
    bronze: DataFrame, current_lookup: DataFrame, new_lookup: DataFrame
) -> DataFrame:
    """Return the zone ids whose gold rows would change under a new zone lookup, with affected trip counts.

    `change` is 'added', 'withdrawn', 'renamed', or 'recounted' if the names match but their row counts differ.
    `removed_zones` and `added_zones` are JSON arrays of the names found in only one version. `rows_before` and
    `rows_after` count the id's lookup rows, which is the join fan-out of its trips in gold.
    """
    name_counts = (
        current_lookup.selectExpr("locationid", "zone", "true AS is_current")
        .union(new_lookup.selectExpr("locationid", "zone", "false"))
        .groupBy("locationid", "zone")
        .agg(
            F.count_if("is_current").alias("before"),
            F.count_if(~F.col("is_current")).alias("after"),
        )
    )
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(F.sum(before) == 0, "added")
        .when(F.sum(after) == 0, "withdrawn")
        .when(F.bool_or(before * after == 0), "renamed")
        .when(F.bool_or(before != after), "recounted")
    )

    def collect_missing_names(row_count: Column) -> Column:
        return F.to_json(
            F.sort_array(
                F.flatten(F.collect_list(F.when(row_count == 0, F.array("zone"))))
            )
        )

    changes = name_counts.groupBy("locationid").agg(
        change_type.alias("change"),
        collect_missing_names(after).alias("removed_zones"),
        collect_missing_names(before).alias("added_zones"),
        F.sum(before).alias("rows_before"),
        F.sum(after).alias("rows_after"),
    )
    trip_counts = _count_zone_references(
        _unpivot_location_ids(bronze), "pickups", "dropoffs"
    )
    return in_order(
        changes.filter("change IS NOT NULL")
        .join(trip_counts, "locationid", "left")
        .fillna(0),
        "locationid",
    )


def refund_audit(bronze: DataFrame) -> DataFrame:
    """Count matched and unmatched refunds per month.

    A refund is a row with a negative fare. It matches one trip with the same key and the opposite fare. Reports
    count both as trips; `net_trips` excludes matched trips and all refunds. Only rows that may share
    a key with a refund are shuffled; the rest are just counted.
    """
    fare = F.col("fare_amount")
    trips = bronze.withColumn(MONTH_COL, month_start(PICKUP_COL))
    charge_count = F.count_if(fare >= 0)
    refund_count = F.count_if(fare < 0)
    refunds = (
        find_candidate_matches(trips, trips.filter(fare < 0), TRIP_KEY)
        .groupBy(MONTH_COL, *TRIP_KEY, F.abs(fare).alias("amount"))
        .agg(
            refund_count.alias("refunds"),
            F.least(charge_count, refund_count).alias("matched"),
        )
        .groupBy(MONTH_COL)
        .agg(
            F.expr("sum(matched)").alias("matched_refunds"),
            F.expr("sum(refunds - matched)").alias("unmatched_refunds"),
            rounded_money_sum(
                "if(refunds > matched, (refunds - matched) * amount, 0)"
            ).alias("unmatched_amount"),
        )
    )
    per_month = (
        trips.groupBy(MONTH_COL)
        .agg(F.count("*").alias("row_count"))
        .join(refunds, MONTH_COL, "left")
        .fillna(0)
    )
    return in_order(
        per_month.selectExpr(
            "*", "row_count - 2 * matched_refunds - unmatched_refunds AS net_trips"
        ),
        MONTH_COL,
    )


def reconcile_totals(bronze: DataFrame) -> DataFrame:
    """Compare each trip's billed total with the sum of its charges, rounding the sum and difference to cents."""
    return (
        bronze.fillna({"ehail_fee": 0.0})
        .withColumn("charged", F.expr(" + ".join(CHARGES)))
        .selectExpr(
            "vendorid",
            PICKUP_COL,
            DROPOFF_COL,
            "total_amount",
            f"{round_half_up('charged', 2)} AS grand_total",
            f"{round_half_up('charged - total_amount', 2)} AS difference",
        )
    )


def charge_mismatch_by_vendor(bronze: DataFrame) -> DataFrame:
    """Count and sum the mismatches between billed totals and charges per meter vendor and month."""
    difference = F.col("difference")
    return (
        reconcile_totals(bronze)
        .groupBy("vendorid", month_start(PICKUP_COL).alias("pickup_month"))
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(difference.isNull()).alias("unknown_count"),
            F.count_if(difference != 0).alias("mismatch_count"),
            F.coalesce(rounded_money_sum("difference"), F.lit(0.0)).alias(
                "net_difference"
            ),
        )
        .transform(in_order, "vendorid", "pickup_month")
    )


def distance_outliers(
    silver: DataFrame, max_km: float = DEFAULT_TRIP_LIMITS.max_km
) -> DataFrame:
    """Return trips with an implausible distance."""
    return silver.filter(is_distance_outlier(max_km))


def price_outliers(silver: DataFrame, max_price: float = MAX_PRICE_PER_KM) -> DataFrame:
    """Return trips with an implausible price per kilometre."""
    return silver.filter(is_price_outlier(max_price))


def route_fare_outliers(
    bronze: DataFrame, min_trips: int = 20, iqr_multiplier: float = 3
) -> DataFrame:
    """Return trips whose fare exceeds Q3 + `iqr_multiplier` * IQR for their route.

    Fares are compared in whole cents so the quartiles are exact. The quartiles are materialized first, so
    their size is known and the join can avoid shuffling the trips.
    """
    route_keys = ["pulocationid", "dolocationid"]
    trips = bronze.select(PICKUP_COL, DROPOFF_COL, *route_keys, "fare_amount").dropna(
        subset=route_keys
    )
    fare_cents = F.expr(f"rint({round_half_up('fare_amount', 2)} * 100)")
    quartiles = exact_percentiles([0.25, 0.75])
    route_quartiles = materialize(
        histogram(trips, fare_cents, route_keys)
        .groupBy(*route_keys)
        .agg(
            F.sum("frequency").alias("route_trips"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
        .filter(F.col("route_trips") >= min_trips)
    )
    return (
        skew_join(trips, route_quartiles, route_keys)
        .filter(fare_cents > F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1")))
        .selectExpr(
            *trips.columns, "route_trips", "q1 / 100 AS fare_q1", "q3 / 100 AS fare_q3"
        )
    )


def _unpivot_location_ids(bronze: DataFrame) -> DataFrame:
    return bronze.selectExpr(
        "stack(2, pulocationid, 'pickups', dolocationid, 'dropoffs') AS (locationid, kind)"
    )


def _count_zone_references(references: DataFrame, *kinds: str) -> DataFrame:
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]
    return (
        references.filter(F.col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(*counts)
    )
