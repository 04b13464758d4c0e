"""Least-squares regression with two features, fitted and evaluated per group from aggregated moments.

Needs a single scan and no joins: both the coefficients and the error are derived from means and
covariances, which support map-side aggregation.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features whose squared correlation is within this tolerance of 1 are collinear up to floating-point error.
_COLLINEAR = 1e-12


def moments(
    df: DataFrame,
    feature_a: str,
    feature_b: str,
    target: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute a `moments` struct per group with the means and covariances of the features (a, b) and target (y)."""
    columns = {"a": feature_a, "b": feature_b, "y": target}
    both_vary = (F.min(feature_a) < F.max(feature_a)) & (
        F.min(feature_b) < F.max(feature_b)
    )
    pairs = combinations_with_replacement(columns, 2)
    stats = F.struct(
        F.count("*").alias("rows"),
        both_vary.alias("both_vary"),
        *(F.avg(column).alias(alias) for alias, column in columns.items()),
        *(
            F.covar_pop(columns[left], columns[right]).alias(left + right)
            for left, right in pairs
        ),
    )
    return df.groupBy(*group_cols).agg(stats.alias("moments"))


def fit_least_squares(stats: Column) -> Column:
    """Return a struct of `intercept` and slopes `a` and `b` from a `moments` struct, or null if no fit is unique."""
    determinant = stats["aa"] * stats["bb"] - stats["ab"] * stats["ab"]
    slope_a = F.try_divide(
        stats["ay"] * stats["bb"] - stats["by"] * stats["ab"], determinant
    )
    slope_b = F.try_divide(
        stats["by"] * stats["aa"] - stats["ay"] * stats["ab"], determinant
    )
    intercept = stats["y"] - slope_a * stats["a"] - slope_b * stats["b"]
    has_unique_fit = stats["both_vary"] & (
        determinant > _COLLINEAR * stats["aa"] * stats["bb"]
    )
    return F.when(
        has_unique_fit,
        F.struct(intercept.alias("intercept"), slope_a.alias("a"), slope_b.alias("b")),
    )


def root_mean_squared_error(model: Column, stats: Column) -> Column:
    """Compute the RMSE of `model` on the rows summarised by a `moments` struct, or null if either input is null."""
    a, b = model["a"], model["b"]
    bias = model["intercept"] + a * stats["a"] + b * stats["b"] - stats["y"]
    prediction_variance = (
        a * a * stats["aa"] + 2 * a * b * stats["ab"] + b * b * stats["bb"]
    )
    residual_variance = (
        prediction_variance - 2 * (a * stats["ay"] + b * stats["by"]) + stats["yy"]
    )
    return F.sqrt(F.abs(residual_variance) + bias * bias)
