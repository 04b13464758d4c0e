"""Report sorting and ranking. Callers must include a tiebreaker in `order_by` so that ranks are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_order(report: DataFrame, *columns: str) -> DataFrame:
    """Sort a report ascending, nulls last. The result is a single partition (one output file), so aggregate first."""
    return report.repartition(1).sortWithinPartitions(*map(F.asc_nulls_last, columns))


def with_rank(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. Each group is sorted in a single task, so aggregate first."""
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    )


def top_k(
    df: DataFrame,
    k: int,
    rank_col: str,
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` rows per group, ranked. For `k` under 1,000, each task shuffles only its local top `k`."""
    if per:
        return with_rank(df, rank_col, order_by, per).filter(F.col(rank_col) <= k)
    return with_rank(df.orderBy(*order_by).limit(k), rank_col, order_by)
