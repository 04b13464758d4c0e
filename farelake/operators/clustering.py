"""K-means clustering that runs to convergence and guarantees non-empty clusters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.session import materialize

_ATTEMPTS = 20
_MAX_ITERATIONS = 1000


def kmeans_clusters(df: DataFrame, key_col: str, point_col: str, k: int) -> DataFrame:
    """Cluster rows by `point_col`, an array of doubles, and add `cluster_no` and `centre_distance`.

    Each centre is the mean of its points and each point is assigned to its nearest centre. Clusters are
    numbered from 0 in order of their minimum `key_col`. There are fewer than `k` clusters only if there
    are fewer than `k` distinct points.
    """
    df = materialize(df)
    centres = [
        row[point_col] for row in df.select(point_col).distinct().limit(k + 1).collect()
    ]
    if len(centres) <= k:
        return _assign_clusters(
            df, point_col, _non_empty_centres(df, key_col, point_col, centres)
        )

    features = df.select(array_to_vector(F.col(point_col)).alias("features"))
    for seed in range(_ATTEMPTS):
        model = KMeans(k=k, seed=seed, tol=1e-12, maxIter=_MAX_ITERATIONS).fit(features)
        centres = _non_empty_centres(
            df,
            key_col,
            point_col,
            [centre.tolist() for centre in model.clusterCenters()],
        )
        if len(centres) == k:
            return _assign_clusters(df, point_col, centres)
    raise RuntimeError(f"{_ATTEMPTS} starts of k-means all left a cluster empty")


def _non_empty_centres(
    df: DataFrame, key_col: str, point_col: str, centres: list[list[float]]
) -> list[list[float]]:
    """Return the centres of non-empty clusters, ordered by each cluster's minimum key."""
    min_keys = dict(
        _assign_clusters(df, point_col, centres)
        .groupBy("cluster_no")
        .agg(F.min(key_col))
        .collect()
    )
    return [centres[cluster_no] for cluster_no in sorted(min_keys, key=min_keys.get)]


def _assign_clusters(
    df: DataFrame, point_col: str, centres: list[list[float]]
) -> DataFrame:
    def compute_distance(centre: Column, cluster_no: Column) -> Column:
        squared_diffs = F.zip_with(point_col, centre, lambda x, y: (x - y) * (x - y))
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(distance.alias("distance"), cluster_no.alias("number"))

    nearest = F.array_min(
        F.transform(F.lit(centres).cast("array<array<double>>"), compute_distance)
    )
    return df.withColumns(
        {"cluster_no": nearest["number"], "centre_distance": nearest["distance"]}
    )
