"""Helpers for Spark session setup, the shared checkpoint directory and concurrent writes."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from farelake.sources.storage import Folder

# Performance tuning only. Results do not depend on these settings, so any other session also works.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keeps skewed blocks visible to adaptive query execution (AQE) beyond 2,000 shuffle partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Lets a task hold one percentile sketch per zone before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}

# AQE coalesces small shuffle partitions but does not split uniformly large ones, so start with a high
# partition count on a cluster.
CLUSTER_SHUFFLE_PARTITIONS = 16384
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Duplicate rows compress so well that a byte limit alone would give some read tasks far too many rows.
MAX_ROWS_PER_FILE = 2_000_000


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. If `master` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("farelake").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure_shuffle_partitions(spark)
    return spark


def configure_shuffle_partitions(spark: SparkSession) -> None:
    """Raise a cluster session's initial shuffle partition count above Spark's default of 200, unless already set."""
    is_set = any(
        spark.conf.get(key, None)
        for key in ("spark.sql.shuffle.partitions", _INITIAL_PARTITIONS_KEY)
    )
    if not is_set and not _is_local(spark):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, CLUSTER_SHUFFLE_PARTITIONS)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of a `with` block, unless it is already set."""
    is_set = spark.conf.get(name, None) is not None
    if not is_set:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if not is_set:
            spark.conf.unset(name)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results that every executor can reach: `spark.checkpoint.dir`.

    Only a single-machine session that names no such folder is given a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a unique name suitable for a directory, view or database."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to the checkpoint directory as Parquet and read them back.

    The result has no lineage, survives executor loss, and has size statistics for join planning. The files are
    retained so that lazy results can depend on them; use `Scratch` for data not needed after a job returns.
    """
    return _stored(
        rows,
        f"{get_checkpoint_dir(rows.sparkSession)}/{unique_name('step')}",
        partition_by,
    )


class Scratch:
    """Context manager that stores intermediate results in a new checkpoint subdirectory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, get_checkpoint_dir(spark)).new_child("scratch_")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.release()

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Like `materialize`, but the result is only readable until the `with` block exits."""
        return _stored(rows, (self._folder / unique_name("step")).uri, partition_by)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently, wait for all of them, and raise the first failure in submission order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value with its tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _stored(rows: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    # Shuffle files are never read again after the write, so clean them up without waiting for garbage collection.
    with default_setting(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
            *partition_by
        ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
