"""Helpers for counting, pruning, repartitioning and compacting trips, which are partitioned by pickup month."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.checksums import checksum
from farelake.operators.joins import (
    MAX_PROBES,
    estimate_bytes,
    is_broadcastable,
    split_by_key_hash,
)

MONTH_COL = "pickup_month"

MAX_UNGATHERED_BYTES = 512 * 2**20
ROWS_PER_COMPACT_FILE = 1_000_000

# Writing up to this many files per task is cheaper than a full shuffle to avoid them.
MAX_MONTHS_PER_TASK = 32


def count_rows_by_month(rows: DataFrame) -> dict[str, int]:
    """Return row counts keyed by each month's first day as an ISO date. Collects only one row per month."""
    return dict(
        sorted(
            rows.groupBy(MONTH_COL)
            .count()
            .selectExpr(f"string({MONTH_COL})", "count")
            .collect()
        )
    )


def split_by_candidate_keys(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the existing rows in the months of `incoming_df` into possible key matches and the rest.

    Months with few incoming keys are filtered by key hash, so late-arriving rows do not shuffle an entire old month.
    """
    month_counts = count_rows_by_month(incoming_df)
    affected_df = filter_months(existing_df, month_counts)
    return (
        (affected_df, affected_df.filter("false"))
        if is_broadcastable(affected_df)
        else _split_candidates(existing_df, incoming_df, keys, month_counts)
    )


def find_candidate_matches(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows that may share a key with `incoming_df`, without shuffling them.

    The key must determine the month.
    """
    return _split_candidates(
        existing_df, incoming_df, keys, count_rows_by_month(incoming_df)
    )[0]


def find_mismatched_months(
    rows: DataFrame, replica_df: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the months in `rows` whose key checksum differs in `replica_df`. Only aggregates are shuffled."""

    def checksum_by_month(df: DataFrame) -> DataFrame:
        return df.groupBy(MONTH_COL).agg(checksum(keys))

    return list(
        count_rows_by_month(
            checksum_by_month(rows).subtract(checksum_by_month(replica_df))
        )
    )


def filter_months(rows: DataFrame, months: Iterable[str]) -> DataFrame:
    """Filter to the given months. On a stored table, partition pruning avoids listing the files of other months."""
    date_literals = ", ".join(f"DATE '{month}'" for month in sorted(months))
    return rows.filter(
        f"{MONTH_COL} IN ({date_literals})" if date_literals else "false"
    )


def repartition_by_month(rows: DataFrame) -> DataFrame:
    """Prepare rows for a month-partitioned write, in which each task writes one file per month it holds.

    Large inputs are rebalanced first to avoid writing millions of small files. Adaptive query execution then
    splits each large month across as many tasks as needed.
    """
    return (
        rows.hint("rebalance", MONTH_COL)
        if estimate_bytes(rows) > MAX_UNGATHERED_BYTES
        else rows
    )


def repartition_if_mixed_months(stored_df: DataFrame) -> DataFrame:
    """Apply `repartition_by_month` only if tasks hold many months each. The input should be cheap to read twice."""
    if estimate_bytes(stored_df) <= MAX_UNGATHERED_BYTES:
        return stored_df
    task_months_df = stored_df.select(
        F.spark_partition_id().alias("task"), MONTH_COL
    ).distinct()
    file_count, task_count = task_months_df.agg(
        F.count("*"), F.count_distinct("task")
    ).first()
    return (
        repartition_by_month(stored_df)
        if file_count > task_count * MAX_MONTHS_PER_TASK
        else stored_df
    )


def compact_by_month(stored_df: DataFrame) -> DataFrame:
    """Prepare stored rows for a partitioned write with one file per month, or per ROWS_PER_COMPACT_FILE of its rows.

    Large months are coalesced without a shuffle. Only months far below the target file size are shuffled, so that
    any number of them adds a single branch to the query plan.
    """
    month_counts = count_rows_by_month(stored_df)
    large_months = {
        month: count
        for month, count in month_counts.items()
        if count >= ROWS_PER_COMPACT_FILE // 10
    }
    large_month_dfs = [
        filter_months(stored_df, [month]).coalesce(
            max(count // ROWS_PER_COMPACT_FILE, 1)
        )
        for month, count in large_months.items()
    ]
    small_months_df = filter_months(
        stored_df, month_counts.keys() - large_months
    ).repartition(MONTH_COL)
    # This plain scan also keeps Spark from running a union of single partitions as one task.
    null_month_df = stored_df.filter(F.col(MONTH_COL).isNull())
    return reduce(DataFrame.union, [*large_month_dfs, small_months_df, null_month_df])


def compact_by_month_if_large(stored_df: DataFrame) -> DataFrame:
    """Apply `compact_by_month` if it still keeps all cores busy, so the written output needs no later compaction."""
    parallelism = stored_df.sparkSession.sparkContext.defaultParallelism
    return (
        stored_df
        if is_broadcastable(stored_df)
        or stored_df.count() < parallelism * ROWS_PER_COMPACT_FILE
        else compact_by_month(stored_df)
    )


def _split_candidates(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    month_counts: dict[str, int],
) -> tuple[DataFrame, DataFrame]:
    if sum(month_counts.values()) > MAX_PROBES:
        month_counts = count_rows_by_month(
            incoming_df.select(MONTH_COL, F.xxhash64(*keys)).distinct()
        )
    months_by_size = sorted(month_counts, key=month_counts.get)
    sparse_months = [
        month
        for month, total in zip(
            months_by_size, accumulate(map(month_counts.get, months_by_size))
        )
        if total <= MAX_PROBES
    ]
    candidates_df, unmatched_df = split_by_key_hash(
        filter_months(existing_df, sparse_months),
        filter_months(incoming_df, sparse_months),
        keys,
    )
    return (
        candidates_df.union(
            filter_months(existing_df, month_counts.keys() - sparse_months)
        ),
        unmatched_df,
    )
