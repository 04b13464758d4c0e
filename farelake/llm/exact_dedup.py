"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort makes duplicates adjacent within
each partition, and every text is compared in full with its neighbour, so hash collisions cannot affect the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.batches import Batches, map_batches
from farelake.llm.corpus import select_texts
from farelake.operators.joins import broadcast_if_small
from farelake.session import materialize

# The range partition key is a prefix of this many bytes, then a hash and an id. This keeps the sample small regardless
# of text length, and lets partition boundaries split a large group of texts that share a prefix or are identical.
SPLITTER_BYTES = 32

_ROWS_PER_BATCH = 10_000
_RUN_ROWS = "doc_id long, run long, keep_id long, group_size long, text_sha256 string, place long, content binary"
_RUN_FIELDS = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "run", "keep_id", "group_size")]
    + [("text_sha256", pa.string()), ("place", pa.int64()), ("content", pa.binary())]
)


def fold_case_and_space(text: Column) -> Column:
    """Normalise text by collapsing whitespace, trimming and lowercasing."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
    partitions: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `text_sha256` for each row of `docs`.

    Exactly one row is kept per duplicate group: the one with the smallest or largest id, with ties broken arbitrarily.
    A null id is kept only if its group has no non-null id. Null text is treated as empty, and texts of any length are
    compared in full. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    sort_order = F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last
    text = (
        F.coalesce(normalise(F.col("text")), F.lit("")) if normalise else F.col("text")
    )
    content_df = select_texts(docs).select(
        "doc_id", text.cast("binary").alias("content")
    )
    prefix = F.substring("content", 1, SPLITTER_BYTES)
    content_hash = F.xxhash64("content")

    # Rows with the same content and id differ only by input partition, which is stable across retries.
    range_keys = [prefix, content_hash, F.col("doc_id"), F.col("origin")]
    keyed_df = content_df.withColumn("origin", F.spark_partition_id())
    keyed_df = (
        keyed_df.repartitionByRange(partitions, *range_keys)
        if partitions
        else keyed_df.repartitionByRange(*range_keys)
    )
    sorted_df = keyed_df.sortWithinPartitions("content", sort_order("doc_id")).select(
        "doc_id",
        "content",
        content_hash.alias("hash"),
        F.sha2("content", 256).alias("digest"),
        F.monotonically_increasing_id().alias("place"),
    )
    runs = materialize(map_batches(sorted_df, _build_run_batches, _RUN_ROWS))

    merged_groups = materialize(
        _merge_boundary_runs(runs.filter(F.col("content").isNotNull()), sort_order)
    )
    joined_df = runs.filter(F.col("content").isNull()).join(
        broadcast_if_small(merged_groups), "run", "left"
    )
    is_boundary_run = F.col("whole").isNotNull()
    return joined_df.select(
        "doc_id",
        F.when(is_boundary_run, F.col("whole.keep_id"))
        .otherwise(F.col("keep_id"))
        .alias("keep_id"),
        F.coalesce("whole.group_size", "group_size").alias("group_size"),
        (F.col("place") == F.coalesce("whole.run", "run")).alias("kept"),
        "text_sha256",
    )


def _merge_boundary_runs(
    boundary_runs: DataFrame, sort_order: Callable[[str], Column]
) -> DataFrame:
    """For each run at a partition boundary, return the kept row and size of its full duplicate group as `whole`."""
    window = Window.partitionBy("content").orderBy(sort_order("keep_id"), "run")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    merged_group = F.struct(
        F.first("keep_id").over(window).alias("keep_id"),
        F.first("run").over(window).alias("run"),
        F.sum("group_size").over(window).alias("group_size"),
    )
    return boundary_runs.select("run", merged_group.alias("whole"))


@dataclass
class _Run:
    """Consecutive rows with equal content. The row to keep comes first, and its position (`place`) is the run id."""

    content: bytes
    range_key: tuple[bytes, int]
    digest: str
    place: int
    ids: list[int | None] = field(default_factory=list)

    def row(self, index: int, content: bytes | None = None) -> tuple:
        return (
            self.ids[index],
            self.place,
            self.ids[0],
            len(self.ids),
            self.digest,
            self.place + index,
            content,
        )


def _build_run_batches(batches: Batches) -> Batches:
    rows = _runs_to_rows(_iter_runs(batches))
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _RUN_FIELDS))


def _iter_runs(batches: Batches) -> Iterator[_Run]:
    run = None
    for batch in batches:
        for doc_id, content, content_hash, digest, position in zip(
            *batch.to_pydict().values()
        ):
            if run is None or content != run.content:
                if run:
                    yield run
                run = _Run(
                    content, (content[:SPLITTER_BYTES], content_hash), digest, position
                )
            run.ids.append(doc_id)
    if run:
        yield run


def _runs_to_rows(runs: Iterator[_Run]) -> Iterator[tuple]:
    """Yield one row per document, then an extra row with the content of each run that may span partitions."""
    boundary_runs: list[_Run] = []
    for run in runs:
        yield from map(run.row, range(len(run.ids)))
        keys = [other.range_key for other in (*boundary_runs, run)]
        boundary_runs = [
            other
            for other in (*boundary_runs, run)
            if other.range_key in (min(keys), max(keys))
        ]
    for run in boundary_runs:
        yield run.row(0, run.content)
