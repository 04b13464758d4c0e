"""Corpus schema helpers. A corpus is any DataFrame with an integer `doc_id` and a string `text`.

Operators read only these two columns, so other columns can have any name. Both are nullable, and duplicate rows are
allowed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import broadcast_if_small

FOLDS = 5


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` with nulls replaced by the empty string."""
    return docs.select(_doc_id().alias("doc_id"), _text().alias("text"))


def document_key() -> Column:
    """Build a key that identifies documents even with duplicate or null ids. Rows with equal id and text share a key."""
    return F.struct(_doc_id().alias("doc_id"), F.xxhash64(_text()).alias("text_hash"))


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Pack each document into a `row` struct and join it to the materialized `findings` on the `document` key."""
    keyed_docs = docs.select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    return keyed_docs.join(broadcast_if_small(findings), "document", how)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row even if a higher-order function reads it repeatedly."""
    return F.transform(F.array(value), func)[0]


def is_held_out(num_folds: int = FOLDS) -> Column:
    """Return whether `doc_id` is in the holdout set, which contains one in `num_folds` ids and all null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0,
        F.lit(True),
    )


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and `label` for the training rows: those labelled 0 or 1 and not held out."""
    train_df = labels.filter(~is_held_out() & F.col(label_col).isin(0, 1))
    return train_df.select(
        _doc_id().alias("doc_id"), F.col(label_col).cast("int").alias("label")
    )


def _doc_id() -> Column:
    return F.col("doc_id").cast("long")


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
