"""Natural breaks (Fisher-Jenks) classification, which minimises the within-class squared deviation.

Finds the exact optimum from Fisher, "On Grouping for Maximum Homogeneity" (1958). Spark reduces
each group to a histogram, and the groups are then classified independently. Histograms stay small:
N rows yield at most sqrt(2N) distinct counts, and a rounded measure has one entry per rounding increment.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from farelake.operators.histograms import histogram
from farelake.session import pickle_module_by_value

pickle_module_by_value(__name__)


def natural_breaks(
    df: DataFrame, column: str, classes: int, per: Sequence[str] = (), decimals: int = 0
) -> DataFrame:
    """Return one row per group and class, with a zero-based `class_no`, `lower_bound`, `upper_bound` and `row_count`.

    `decimals` is the number of decimal places in the input values.
    """
    return (
        _classify_histogram(df, column, classes, per, decimals)
        .groupBy(*per, "class_no")
        .agg(
            F.min("value").alias("lower_bound"),
            F.max("value").alias("upper_bound"),
            F.sum("frequency").alias("row_count"),
        )
    )


def with_natural_class(
    df: DataFrame, column: str, classes: int, per: Sequence[str] = (), decimals: int = 0
) -> DataFrame:
    """Add `class_no` to an aggregated DataFrame. It is null if the value or any grouping key is null."""
    class_lookup = _classify_histogram(df, column, classes, per, decimals).select(
        *per, F.col("value").alias(column), "class_no"
    )
    return df.join(class_lookup, [*per, column], "left").select(*df.columns, "class_no")


def _classify_histogram(
    df: DataFrame, column: str, classes: int, per: Sequence[str], decimals: int
) -> DataFrame:
    if classes < 1:
        raise ValueError("There must be at least one class")

    def add_classes(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        scaled_values = [
            round(value * 10**decimals) for value in group["value"].to_pylist()
        ]
        class_numbers = optimal_classes(
            scaled_values, group["frequency"].to_pylist(), classes
        )
        return group.append_column("class_no", pa.array(class_numbers, pa.int32()))

    counts = histogram(df, column, per)
    schema = StructType([*counts.schema, StructField("class_no", IntegerType())])
    return counts.groupBy(*per).applyInArrow(add_classes, schema)


def optimal_classes(
    values: Sequence[int], weights: Sequence[int], classes: int
) -> list[int]:
    """Return the class number of each value. `values` must be distinct and sorted in ascending order.

    Minimising the squared deviation is equivalent to maximising the sum of (class total)^2 / (class weight).
    Scores are exact fractions, so ties are not rounding artefacts; they resolve to the lexicographically
    smallest bounds. A class's optimal end is non-decreasing in its start, which allows divide-and-conquer
    dynamic programming in O(n log n) per class.
    """
    n = len(values)
    prefix_weights = [0, *accumulate(weights)]
    prefix_sums = [
        0,
        *accumulate(value * weight for value, weight in zip(values, weights)),
    ]

    def score_class(start: int, end: int) -> Fraction:
        return Fraction(
            (prefix_sums[end] - prefix_sums[start]) ** 2,
            prefix_weights[end] - prefix_weights[start],
        )

    # Maps each start index to the score and class end indices of the optimal split of values[start:].
    best = {start: (score_class(start, n), (n,)) for start in range(n)}
    for class_count in range(2, min(classes, n) + 1):
        prev_best, best = best, {}
        stack = [(0, n - class_count, 1, n - class_count + 1)]
        while stack:
            min_start, max_start, min_end, max_end = stack.pop()
            if min_start <= max_start:
                start = (min_start + max_start) // 2
                candidate_ends = range(max(min_end, start + 1), max_end + 1)
                scores = {
                    end: score_class(start, end) + prev_best[end][0]
                    for end in candidate_ends
                }
                end = max(scores, key=scores.get)
                best[start] = (scores[end], (end, *prev_best[end][1]))
                stack += [
                    (min_start, start - 1, min_end, end),
                    (start + 1, max_start, end, max_end),
                ]
    return [sum(i >= end for end in best[0][1]) for i in range(n)]
