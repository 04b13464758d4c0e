"""Exact statistics computed from value counts.

Measures and amounts are rounded, so their cardinality stays low regardless of the row count.
Counting by value first allows map-side aggregation and spreads a skewed group across its values,
so a single task only receives a group's counts rather than its raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.grids import fill_missing_groups


def histogram(
    df: DataFrame, value: Column | str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value per group, returning `group_cols`, `value` and `frequency`."""
    values = df.select(
        *group_cols, (F.col(value) if isinstance(value, str) else value).alias("value")
    )
    return (
        values.filter(F.col("value").isNotNull())
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("frequency"))
    )


def histograms(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute histograms for several columns in one scan, with the source column name in `metric`."""
    return histogram(
        df.unpivot(list(group_cols), list(columns), "metric", "value"),
        "value",
        [*group_cols, "metric"],
    )


def exact_percentiles(quantiles: Sequence[float], metric: str | None = None) -> Column:
    """Return an aggregate expression that computes an array of linearly interpolated percentiles from a histogram."""
    value = (
        F.col("value")
        if metric is None
        else F.when(F.col("metric") == metric, F.col("value"))
    )
    return F.percentile(value, list(quantiles), F.col("frequency"))


def describe(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact percentiles."""
    value = F.col("value")
    frequency = F.col("frequency")
    metric_window = Window.partitionBy("metric")
    mean = F.sum(value * frequency).over(metric_window) / F.sum(frequency).over(
        metric_window
    )
    squared_deviations = F.sum(frequency * (value - F.col("mean_value")) ** 2)
    percentiles = exact_percentiles([percent / 100 for percent in percents])
    stats = (
        histograms(df, columns)
        .withColumn("mean_value", mean)
        .groupBy("metric")
        .agg(
            F.sum(frequency).alias("value_count"),
            F.first("mean_value").alias("mean_value"),
            F.sqrt(F.try_divide(squared_deviations, F.sum(frequency) - 1)).alias(
                "std_dev"
            ),
            F.min(value).alias("min_value"),
            *(
                percentiles[i].alias(f"p{percent}")
                for i, percent in enumerate(percents)
            ),
            F.max(value).alias("max_value"),
        )
    )
    return fill_missing_groups(stats, metric=columns).fillna({"value_count": 0})
