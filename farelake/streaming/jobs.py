"""Streaming jobs. Each consumes the stream of incoming trips and maintains one table.

No job uses a watermark: trips arrive months late, and a single bad timestamp would cause all others to be dropped.
Streaming state is kept only per hour, zone or window; anything that grows with trip volume is stored in tables.
All writes are idempotent, so a job resumes from its checkpoint without losing or duplicating rows.
Months fragmented by many small micro-batches are compacted as the job runs.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farelake.functions.calendar import month_start, slot_window_start
from farelake.functions.money import rounded_money_sum
from farelake.functions.predicates import (
    has_dropoff_in,
    is_distance_outlier,
    is_price_outlier,
)
from farelake.plans import airports, loads, revenue, upkeep
from farelake.plans.layers import to_bronze, to_gold, to_silver
from farelake.rules import AIRPORT_IDS
from farelake.schemas import PICKUP_COL, TRIP_COLUMNS, FULL_ROW_KEY
from farelake.session import Scratch
from farelake.sources.lakehouse import Lakehouse
from farelake.sources.months import MONTH_COL, repartition_by_month
from farelake.sources.tables import AppendTable, MonthPartitionedTable, Source, Table
from farelake.streaming.inbox import split_batch_by_upload

ALERT_COLUMNS = (
    "upload_no",
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "duration_min",
    "distance_km",
    "price_per_km",
)

_MONTH_WRITERS = 8


class Job(NamedTuple):
    """A configured stream writer, ready to start with any trigger, and its target table."""

    writer: DataStreamWriter
    table: Table

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available files and stop."""
        query = self.writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def raw_to_gold(lake: Lakehouse, arrivals: DataFrame) -> Job:
    """Run the incremental load once per incoming upload, even when a micro-batch contains several.

    Raises ValueError if the stream has a byte limit: later parts of a split upload would be deduplicated against
    the keys of its earlier parts.
    """
    if "delivery" not in arrivals.columns:
        raise ValueError(
            "This job merges whole uploads, so its batches cannot have a byte limit"
        )

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Scratch(lake.spark) as scratch:
            for upload_df in split_batch_by_upload(batch_df, scratch):
                loads.incremental_load(lake, upload_df)
                upkeep.compact_trips(lake, crowded_only=True)

    return _job(lake, lake.gold_trips, arrivals, "append", load_batch)


def distinct_trips(lake: Lakehouse, arrivals: DataFrame) -> Job:
    """Deduplicate trips on the full row, regardless of how far apart the duplicates arrive.

    Each micro-batch is checked against the target table, scanning only the months present in the batch.
    """
    table = lake.table("bronze", "distinct_trips", AppendTable)

    def insert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.insert_new(
            batch_df,
            table.last_load() + 1,
            FULL_ROW_KEY,
            nulls_match=True,
            distinct=True,
        )
        table.compact(crowded_only=True)

    trips_df = to_bronze(arrivals).select(
        *TRIP_COLUMNS, month_start(PICKUP_COL).alias(MONTH_COL)
    )
    return _job(lake, table, trips_df, "append", insert_batch)


def airport_trips(
    lake: Lakehouse, arrivals: DataFrame, lookup: Source, shapes: Source
) -> Job:
    """Append incoming airport rides to the analysis table. Zone tables passed by name are reread per micro-batch."""

    def enrich_with_zones(rides_df: DataFrame) -> DataFrame:
        gold_df = to_gold(rides_df, lake.read(lookup))
        return airports.airport_trips(gold_df, lake.read(shapes)).withColumn(
            MONTH_COL, month_start("pickup_date")
        )

    return _build_append_job(
        lake,
        "live_airport_trips",
        _silver(arrivals).filter(has_dropoff_in(AIRPORT_IDS)),
        enrich_with_zones,
    )


def outlier_alerts(lake: Lakehouse, arrivals: DataFrame) -> Job:
    """Append one alert for each outlier rule ('distance' or 'price') that an incoming trip violates."""
    violations = F.array(
        F.when(is_distance_outlier(), "distance"), F.when(is_price_outlier(), "price")
    )
    alerts_df = (
        _silver(arrivals)
        .select(
            F.explode(violations).alias("alert"),
            *ALERT_COLUMNS,
            month_start("pickup_datetime").alias(MONTH_COL)
        )
        .filter(F.col("alert").isNotNull())
    )
    return _build_append_job(lake, "live_outlier_alerts", alerts_df)


def hourly_revenue(lake: Lakehouse, arrivals: DataFrame) -> Job:
    """Maintain the running count, mean and sum of fares per hour of day."""
    table = lake.table("gold", "live_hourly_revenue")
    summary_df = revenue.hourly_summary(_silver(arrivals))
    return _job(
        lake,
        table,
        summary_df,
        "complete",
        lambda batch_df, _batch_id: table.overwrite(batch_df),
    )


def top_airport_pickups(lake: Lakehouse, arrivals: DataFrame) -> Job:
    """Maintain each airport's top pickup IDs. All IDs are counted, so a newly ranked ID has its full count."""
    table = lake.table("gold", "live_top_airport_pickups")
    rides_df = airports.airport_rides(_silver(arrivals))

    def write_ranking(counts_df: DataFrame, _batch_id: int) -> None:
        table.overwrite(airports.top_pickup_ids(counts_df))

    return _job(
        lake, table, airports.pickup_counts(rides_df), "complete", write_ranking
    )


def zone_slot_windows(lake: Lakehouse, arrivals: DataFrame) -> Job:
    """Maintain trip count and revenue per pickup ID and slot window. Late trips update their original window."""
    table = lake.table("gold", "live_zone_slot_windows", MonthPartitionedTable)
    keys = ["window_start", "pickup_location_id"]
    windows_df = (
        _silver(arrivals)
        .withColumn("window_start", slot_window_start("pickup_datetime"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("trip_count"),
            rounded_money_sum("fare_amount").alias("total_revenue"),
        )
        .withColumn(MONTH_COL, month_start("window_start"))
    )

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        # A month has at most 248 windows per zone, so repartition to avoid one small file per state partition.
        updates_df = updates_df.repartition(_MONTH_WRITERS, MONTH_COL).persist()
        try:
            table.upsert(updates_df, keys)
        finally:
            updates_df.unpersist()

    return _job(lake, table, windows_df, "update", upsert_batch)


def _silver(arrivals: DataFrame) -> DataFrame:
    return to_silver(to_bronze(arrivals), keep=["upload_no"])


def _build_append_job(
    lake: Lakehouse,
    name: str,
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Job:
    """Build an idempotent append job. The batch ID is used as the load number, so replayed batches are skipped."""
    table = lake.table("gold", name, AppendTable)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_load():
            table.append(repartition_by_month(transform(batch_df)), batch_id)
        table.compact(crowded_only=True)

    return _job(lake, table, rows, "append", append_batch)


def _job(
    lake: Lakehouse,
    table: Table,
    rows: DataFrame,
    mode: str,
    write: Callable[[DataFrame, int], None],
) -> Job:
    checkpoint = lake.checkpoint(table)
    return Job(
        rows.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write),
        table,
    )
