"""Joins that handle skewed keys by broadcasting or salting."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parquet data can expand 30x as a hash table, so either limit keeps an explicit broadcast to about 100 MB.
MAX_BROADCAST_BYTES = 4 * 2**20
MAX_PROBES = 1_000_000

# A key with more rows than this is considered hot and is salted into buckets of about this size.
ROWS_PER_TASK = 250_000
MAX_SALT_BUCKETS = 100_000
SAMPLE_FRACTION = 0.001

# Hot keys beyond this limit each hold under 1% of the rows and are joined without salting.
MAX_SALTED_KEYS = 100


def estimate_bytes(rows: DataFrame) -> int:
    """Estimate size conservatively as the larger of the total source file size and the optimizer's estimate.

    The optimizer's estimate shrinks with column pruning, so on its own it could treat millions of keys as small.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    sources = plan.collectLeaves()
    source_bytes = sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    return max(source_bytes, int(plan.stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast."""
    return estimate_bytes(rows) <= MAX_BROADCAST_BYTES


def select_broadcastable_parts(part_sizes: Mapping[str, int]) -> set[str]:
    """Select as many table parts as fit within the broadcast limit, smallest first. Sizes are in bytes."""
    sorted_parts = sorted(part_sizes, key=part_sizes.get)
    cumulative_sizes = accumulate(map(part_sizes.get, sorted_parts))
    return {
        part
        for part, total in zip(sorted_parts, cumulative_sizes)
        if total <= MAX_BROADCAST_BYTES
    }


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small. Otherwise Spark's own threshold and skew handling apply."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to `lookup`, which has few rows per key.

    A small lookup is broadcast. Otherwise a sort-merge join is used, with hot keys salted across
    tasks and their lookup rows replicated to each salt bucket. `how` may be any join type that
    does not keep unmatched lookup rows. `rows` should be materialized, because hot key detection
    scans it a second time.
    """
    aliases = [f"_fact_{key}" for key in keys]
    lookup = lookup.selectExpr(
        "*", *(f"{_cast_key_like(rows, key)} AS _fact_{key}" for key in keys)
    ).drop(*keys)
    equality_op = "<=>" if nulls_match else "="
    join_condition = F.expr(
        " AND ".join(f"{key} {equality_op} _fact_{key}" for key in keys)
    )
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), join_condition, how).drop(*aliases)

    if buckets := _estimate_salt_buckets(rows, keys):
        # Salt by input partition ID, which spreads out exact duplicates and is stable across task retries.
        rows = rows.withColumn(
            "_salt", F.spark_partition_id() % _salt_bucket_count(keys, buckets)
        )
        lookup = lookup.withColumn(
            "_fact_salt",
            F.explode(F.sequence(F.lit(0), _salt_bucket_count(aliases, buckets) - 1)),
        )
        join_condition &= F.col("_salt") == F.col("_fact_salt")
    return rows.join(lookup.hint("merge"), join_condition, how).drop(
        *aliases, "_salt", "_fact_salt"
    )


def anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key is not in `other`. Duplicates are preserved, and both sides may be skewed."""
    return skew_join(
        rows, other.selectExpr(*keys).distinct(), keys, "left_anti", nulls_match
    )


def split_by_key_hash(
    rows: DataFrame, probes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for the keys in `probes`, without shuffling `rows`.

    The probe keys are broadcast as 64-bit hashes, so the caller must first check that there are
    at most MAX_PROBES of them.
    """
    key_hash = F.expr(
        f"xxhash64({', '.join(_cast_key_like(rows, key) for key in keys)})"
    )
    probe_hashes = F.broadcast(probes.select(key_hash.alias("_probe")).distinct())
    join_condition = key_hash == F.col("_probe")
    return rows.join(probe_hashes, join_condition, "left_semi"), rows.join(
        probe_hashes, join_condition, "left_anti"
    )


def flag_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `other`, using null-safe equality."""
    other_keys = other.selectExpr(*keys).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(rows, other_keys, keys, "left", nulls_match=True).fillna(
        {flag_col: False}
    )


def _cast_key_like(rows: DataFrame, key: str) -> str:
    """Return SQL that casts `key` to its type in `rows`, since equal values of different types can hash differently."""
    return f"CAST({key} AS {rows.schema[key].dataType.simpleString()})"


def _estimate_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Estimate each hot key's salt bucket count from a sample, keyed by key hash.

    The estimate only affects partitioning, not the join result.
    """
    hot_keys = (
        rows.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(F.xxhash64(*keys))
        .agg((F.count("*") / SAMPLE_FRACTION).alias("size"))
        .filter(F.col("size") > ROWS_PER_TASK)
        .orderBy(F.desc("size"))
        .limit(MAX_SALTED_KEYS)
    )
    return {
        key_hash: min(math.ceil(size / ROWS_PER_TASK), MAX_SALT_BUCKETS)
        for key_hash, size in hot_keys.collect()
    }


def _salt_bucket_count(keys: Sequence[str], buckets: dict[int, int]) -> Column:
    key_hash = F.xxhash64(*keys)
    bucket_counts = F.map_from_arrays(
        F.lit(list(buckets)).cast("array<bigint>"), F.lit(list(buckets.values()))
    )
    return F.when(key_hash.isin(*buckets), bucket_counts[key_hash]).otherwise(1)
