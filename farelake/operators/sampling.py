"""Exact-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import skew_join
from farelake.operators.ranking import top_k
from farelake.session import materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to `size` rows from each stratum, uniformly and without replacement.

    `weight` is the number of input rows each sampled row represents. Every row gets a random sort key and
    the rows with the smallest keys are selected. A pre-filter leaves only about 2 * size + 200 candidates
    per stratum to sort; the probability that it leaves too few is below e^-100.
    """
    counts = materialize(df.groupBy(*strata).agg(F.count("*").alias("_rows")))
    candidates = (
        skew_join(df, counts, strata, nulls_match=True)
        .withColumn("_ticket", F.rand(seed))
        .filter(F.col("_ticket") * F.col("_rows") < 2 * size + 200)
    )
    weight = F.greatest(F.col("_rows") / size, F.lit(1.0))
    return top_k(candidates, size, "_place", ["_ticket"], per=strata).select(
        *df.columns, weight.alias("weight")
    )
