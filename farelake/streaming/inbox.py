"""Streaming helpers for the inbox, the landing directory where uploads arrive as Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.schemas import UPLOAD_SCHEMA
from farelake.session import Scratch
from farelake.sources.folders import relative_path
from farelake.sources.storage import Folder


def read_inbox(
    spark: SparkSession, inbox_path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Read incoming trips as a stream with the declared schema. A file with mismatched types fails the stream.

    `upload_no` is null for files that lack it. Without a byte limit, a micro-batch contains all new files, and
    `delivery` holds the top-level inbox file or directory that each row came from. Producers should move a
    completed upload into the inbox as a single directory, so that no batch reads a partial upload. A byte limit can
    split a delivery across batches, so the column is then omitted and jobs that need whole uploads reject the stream.
    """
    folder = Folder(spark, inbox_path)
    folder.create()
    # With the default maxFileAge, Spark would skip files more than a week older than the newest one.
    reader = spark.readStream.schema(UPLOAD_SCHEMA).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if max_bytes_per_batch:
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
            inbox_path
        )
    return reader.parquet(inbox_path).withColumn(
        "delivery", F.substring_index(relative_path(folder), "/", 1)
    )


def split_batch_by_upload(batch_df: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """Split a micro-batch by `upload_no`, in order. Unnumbered rows come last, one upload per delivery by name."""
    batch_df = batch_df.withColumn(
        "delivery", F.when(F.col("upload_no").isNull(), F.col("delivery"))
    )
    upload_keys = batch_df.select("upload_no", "delivery").distinct().collect()
    if len(upload_keys) > 1:
        # Filters are not pushed down to a micro-batch's files, so materialise it to avoid a full scan per upload.
        batch_df = scratch.store(batch_df, partition_by=["upload_no", "delivery"])
    return [
        batch_df.filter(
            F.col("upload_no").eqNullSafe(upload_no)
            & F.col("delivery").eqNullSafe(delivery)
        ).drop("delivery")
        for upload_no, delivery in sorted(
            upload_keys, key=lambda upload: (upload.delivery or "", upload.upload_no)
        )
    ]


def deliver_uploads(uploads_df: DataFrame, inbox_path: str) -> None:
    """Append stored uploads to the inbox, e.g. to backfill a new job. Only call this while no job is running."""
    uploads_df.write.mode("append").parquet(inbox_path)
