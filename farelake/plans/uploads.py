"""Audits of how the timestamp-keyed merge handles each upload, derived from the raw inputs alone.

For each merge key, bronze keeps the rows of the first source that had a complete row with that key.
One aggregation therefore determines every row's outcome, without replaying any upload. The initial load
is inserted in full, so its rows are only shuffled if they may share a key with an upload.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.calendar import month_start
from farelake.functions.predicates import is_complete
from farelake.operators.joins import skew_join, flag_matches, anti_join
from farelake.operators.ranking import in_order
from farelake.plans.layers import to_bronze
from farelake.schemas import MERGE_KEY, PICKUP_COL, TRIP_COLUMNS, TRIP_KEY, FULL_ROW_KEY
from farelake.session import Scratch, materialize
from farelake.sources.months import MONTH_COL, find_candidate_matches

# Sentinel arrival order for the initial load; sorts before any 32-bit upload number.
_INITIAL_LOAD_ARRIVAL = -(2**32)


def split_uploads(uploads: DataFrame) -> dict[int, DataFrame]:
    """Split the uploads into one DataFrame per `upload_no`, in arrival order."""
    upload_numbers = sorted(
        upload_no for (upload_no,) in uploads.select("upload_no").distinct().collect()
    )
    return {
        upload_no: uploads.filter(F.col("upload_no") == upload_no)
        for upload_no in upload_numbers
    }


def history(initial_load: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return all raw trips received so far. `upload_no` is null for rows from the initial load."""
    return uploads.select("upload_no", *TRIP_COLUMNS).unionByName(
        initial_load.select(*TRIP_COLUMNS), allowMissingColumns=True
    )


def merge_audit(received: DataFrame) -> DataFrame:
    """Count each upload's rows by merge outcome, with the bronze row count after that upload.

    A row is incomplete, inserted, resent (an exact duplicate of a bronze row) or conflicting (skipped despite differing).
    """
    totals = received.groupBy("upload_no").agg(
        F.count("*").alias("received"),
        F.count_if(~is_complete(received)).alias("incomplete"),
    )
    ignored_counts = (
        flag_matches(*_ignored_and_stored_rows(received), FULL_ROW_KEY, "is_stored")
        .groupBy("upload_no")
        .agg(
            F.count_if("is_stored").alias("resent"),
            F.count_if(~F.col("is_stored")).alias("conflicting"),
        )
    )
    return (
        totals.join(ignored_counts, "upload_no", "left")
        .fillna(0, ["resent", "conflicting"])
        .withColumn("inserted", F.expr("received - incomplete - resent - conflicting"))
        .withColumn(
            "bronze_rows",
            F.sum("inserted").over(Window.orderBy(F.asc_nulls_first("upload_no"))),
        )
        .filter(F.col("upload_no").isNotNull())
        .select(
            "upload_no",
            "received",
            "incomplete",
            "inserted",
            "resent",
            "conflicting",
            "bronze_rows",
        )
        .transform(in_order, "upload_no")
    )


def lost_trips(received: DataFrame) -> DataFrame:
    """Return uploaded rows that the merge skipped and that have no exact duplicate in bronze.

    `reason` is 'correction' if bronze has the same vendor and zones for that merge key, otherwise 'other_trip'.
    """
    ignored, stored = _ignored_and_stored_rows(received)
    conflicts = anti_join(ignored, stored, FULL_ROW_KEY, nulls_match=True)
    reason = F.when(F.col("same_trip"), "correction").otherwise("other_trip")
    return flag_matches(conflicts, stored, TRIP_KEY, "same_trip").select(
        "upload_no", reason.alias("reason"), *TRIP_COLUMNS
    )


def duplicate_merge_keys(received: DataFrame) -> DataFrame:
    """Return merge keys shared by multiple complete rows, with counts of rows, distinct rows and sources."""
    complete_rows = _complete_rows(received)
    return (
        skew_join(
            complete_rows,
            materialize(_filter_merge_keys(complete_rows, F.count("*") > 1)),
            MERGE_KEY,
        )
        .groupBy(*MERGE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*TRIP_COLUMNS)).alias("distinct_rows"),
            F.count_distinct("arrival").alias("source_count"),
        )
    )


def month_build_up(received: DataFrame) -> DataFrame:
    """Count bronze inserts per pickup month and source, to show how long late-arriving data keeps changing a month.

    `known_pct` is the cumulative percentage of the month's final rows present in bronze after that source.
    """
    per_source = (
        _uploads_and_candidate_matches(received).groupBy(*MERGE_KEY, "arrival").count()
    )
    earliest_per_key = per_source.groupBy(*MERGE_KEY).agg(
        F.min("arrival").alias("arrival"), F.min_by("count", "arrival").alias("count")
    )
    initial_load = (
        _complete_rows(received)
        .filter("upload_no IS NULL")
        .select(*MERGE_KEY, "arrival", F.lit(1))
    )
    inserted = earliest_per_key.filter(F.col("arrival") != _INITIAL_LOAD_ARRIVAL).union(
        initial_load
    )
    month_window = Window.partitionBy("pickup_month")
    cumulative_share = F.sum("inserted").over(month_window.orderBy("arrival")) / F.sum(
        "inserted"
    ).over(month_window)
    return (
        inserted.groupBy(month_start(PICKUP_COL).alias("pickup_month"), "arrival")
        .agg(F.sum("count").alias("inserted"))
        .select(
            "pickup_month",
            F.col("arrival").try_cast("int").alias("upload_no"),
            "inserted",
            "arrival",
        )
        .withColumn("known_pct", 100 * cumulative_share)
        .transform(in_order, "pickup_month", "arrival")
        .drop("arrival")
    )


def _complete_rows(received: DataFrame) -> DataFrame:
    """Return the complete rows, with their source's arrival order in `arrival`."""
    return to_bronze(received).withColumn(
        "arrival", F.coalesce("upload_no", F.lit(_INITIAL_LOAD_ARRIVAL))
    )


def _uploads_and_candidate_matches(received: DataFrame) -> DataFrame:
    """Return complete upload rows, plus complete initial-load rows that may share a merge key with them."""
    complete_rows = _complete_rows(received).withColumn(
        MONTH_COL, month_start(PICKUP_COL)
    )
    uploads = complete_rows.filter("upload_no IS NOT NULL")
    return uploads.union(
        find_candidate_matches(
            complete_rows.filter("upload_no IS NULL"), uploads, MERGE_KEY
        )
    ).drop(MONTH_COL)


def _filter_merge_keys(complete_rows: DataFrame, condition: Column) -> DataFrame:
    """Return the merge keys whose rows satisfy an aggregate condition, each with its `first_arrival`."""
    keys = complete_rows.groupBy(*MERGE_KEY).agg(
        F.min("arrival").alias("first_arrival"), condition.alias("is_shared")
    )
    return keys.filter("is_shared").drop("is_shared")


def _ignored_and_stored_rows(received: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the uploaded rows whose merge key already existed, and the bronze rows with those keys."""
    candidates = _uploads_and_candidate_matches(received)
    with Scratch(received.sparkSession) as scratch:
        multi_source_keys = scratch.store(
            _filter_merge_keys(candidates, F.max("arrival") > F.min("arrival"))
        )
        matched_rows = materialize(skew_join(candidates, multi_source_keys, MERGE_KEY))
    return matched_rows.filter("arrival > first_arrival"), matched_rows.filter(
        "arrival = first_arrival"
    )
