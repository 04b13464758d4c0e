"""All-pairs shortest path lengths in an unweighted graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import Scratch, materialize


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return `source`, `target` and the minimum hop count (`steps`) for each reachable pair of distinct nodes.

    Edges are directed from `source` to `target`. Each iteration doubles the maximum path length n by
    extending shortest paths of exactly n hops with shortest paths of up to n hops.
    """
    with Scratch(edges.sparkSession) as scratch:
        direct_paths = (
            edges.filter("source != target")
            .selectExpr("source", "target", "1 AS steps")
            .distinct()
        )
        paths, max_hops = scratch.store(direct_paths), 1
        while not (frontier := paths.filter(F.col("steps") == max_hops)).isEmpty():
            suffixes = paths.selectExpr(
                "source AS via", "target", f"steps + {max_hops} AS steps"
            )
            extended = frontier.selectExpr("source", "target AS via").join(
                suffixes, "via"
            )
            extended = extended.drop("via").filter("source != target")
            paths = scratch.store(
                paths.union(extended)
                .groupBy("source", "target")
                .agg(F.min("steps").alias("steps"))
            )
            max_hops *= 2
        return materialize(paths)
