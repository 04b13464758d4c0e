"""Streaming jobs backfilled from the stored uploads."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.queries.inputs import Inputs, new_lakehouse
from farelake.queries.loads import lakehouse_after_first_load
from farelake.sources.lakehouse import Lakehouse
from farelake.streaming import jobs
from farelake.streaming.inbox import deliver_uploads, read_inbox

JobDefinition = Callable[[Lakehouse, DataFrame], jobs.Job]


def stream_raw_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the uploads through the incremental load, stopping after each one, and return the gold trips."""
    inputs = Inputs(spark, folder)
    return _backfill(
        lakehouse_after_first_load(inputs),
        jobs.raw_to_gold,
        map(spark.table, inputs.upload_names.values()),
    )


def stream_airport_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Populate the airport analysis table from the upload stream."""
    inputs = Inputs(spark, folder)
    return _run_job_over_uploads(
        inputs, partial(jobs.airport_trips, lookup=inputs.lookup, shapes=inputs.shapes)
    )


def stream_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running trip counts and revenue per hour of day as uploads arrive."""
    return _run_job_over_uploads(Inputs(spark, folder), jobs.hourly_revenue)


def stream_top_airport_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each airport's top 20 pickup IDs by trip count as uploads arrive."""
    return _run_job_over_uploads(Inputs(spark, folder), jobs.top_airport_pickups)


def stream_zone_slot_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips and revenue per pickup ID and three-hour event-time window, updating for late-arriving trips."""
    return _run_job_over_uploads(Inputs(spark, folder), jobs.zone_slot_windows)


def stream_outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit alerts for incoming trips with an implausible distance or price."""
    return _run_job_over_uploads(Inputs(spark, folder), jobs.outlier_alerts)


def stream_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate incoming trips, dropping redelivered records but keeping corrections and refunds."""
    return _run_job_over_uploads(Inputs(spark, folder), jobs.distinct_trips)


def _run_job_over_uploads(inputs: Inputs, job_factory: JobDefinition) -> DataFrame:
    """Run a new job on the earliest incremental upload, then resume it on the remaining uploads."""
    uploads_df = inputs.read("trip_uploads")
    is_first = F.col("upload_no").eqNullSafe(
        uploads_df.agg(F.min("upload_no")).first()[0]
    )
    return _backfill(
        new_lakehouse(inputs.spark),
        job_factory,
        [uploads_df.filter(is_first), uploads_df.filter(~is_first)],
    )


def _backfill(
    lake: Lakehouse, job_factory: JobDefinition, batches: Iterable[DataFrame]
) -> DataFrame:
    inbox_uri = (lake.folder / "inbox").uri
    job = job_factory(lake, read_inbox(lake.spark, inbox_uri))
    for batch_df in batches:
        deliver_uploads(batch_df, inbox_uri)
        job.catch_up()
    return job.table.rows()
