"""Weighted PageRank by power iteration, accelerated with reduced rank extrapolation (Sidi, 2008)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import skew_join, broadcast_if_small
from farelake.session import Scratch, materialize

PASSES_PER_CHECKPOINT = 10

# Successive score deltas are nearly collinear, so the least-squares problem needs ridge regularisation.
_RIDGE = 1e-13


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from edges with `source`, `target` and a positive `weight`.

    Dangling nodes (those without outgoing edges) distribute their score uniformly, as does teleportation,
    so both only scale the result. It is therefore enough to iterate
    `score = teleport + damping * incoming` with any constant teleport term and normalise at the end.

    Each iteration is a join and an aggregation over all edges. At each checkpoint, extrapolation combines the
    iterates so that their errors cancel, which saves most iterations. The algorithm stops once an iteration
    changes the scores by less than `tolerance` in L1 norm.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must lie in [0, 1) and the tolerance must be positive"
        )
    with Scratch(edges.sparkSession) as scratch:
        transitions = broadcast_if_small(
            scratch.store(_normalise_edge_weights(edges, scratch))
        )
        scores = transitions.filter("share = 0").selectExpr(
            "source AS node", "1D AS level_0"
        )
        while True:
            for _ in range(PASSES_PER_CHECKPOINT):
                scores = _propagate_scores(transitions, scores, damping)
            scores = scratch.store(scores)
            score, total, residual = _extrapolate_scores(scores)
            if residual <= tolerance * total:
                return materialize(
                    scores.select("node", (score / total).alias("score"))
                )
            scores = scores.select("node", score.alias("level_0"))


def _normalise_edge_weights(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each edge's `share` of its source's total outgoing weight.

    Every node also gets a zero-share self-loop so that no iteration drops it.
    """
    edges = scratch.store(edges.select("source", "target", "weight"))
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (source, weight)"
    )
    nodes = scratch.store(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outflow"))
    )
    transitions = skew_join(edges, nodes, ["source"]).selectExpr(
        "source", "target", "weight / outflow AS share"
    )
    return transitions.union(nodes.selectExpr("source", "source", "0D"))


def _propagate_scores(
    transitions: DataFrame, scores: DataFrame, damping: float
) -> DataFrame:
    """Run one iteration and append its scores as a new column. Self-loops carry the earlier scores through the join."""
    _, *score_cols = scores.columns
    contributions = transitions.join(
        scores.withColumnRenamed("node", "source"), "source"
    )
    return contributions.groupBy(F.col("target").alias("node")).agg(
        *(
            F.expr(f"max(if(source = target, {column}, NULL)) AS {column}")
            for column in score_cols
        ),
        (1 - damping + damping * F.expr(f"sum({score_cols[-1]} * share)")).alias(
            f"level_{len(score_cols)}"
        ),
    )


def _extrapolate_scores(scores: DataFrame) -> tuple[Column, float, float]:
    """Return the score estimate to continue from, its sum and its L1 residual.

    Iterations are linear, so the residual of a weighted sum of iterates is the same weighted sum of their deltas.
    The weights sum to 1 and minimise the squared residual. If the last iterate has a smaller residual, it is used
    instead, which guarantees convergence.
    """
    _, *score_cols = scores.columns
    deltas = [f"({current} - {previous})" for previous, current in pairwise(score_cols)]
    upper_indices = np.triu_indices(len(deltas))
    gram = np.zeros((len(deltas), len(deltas)))
    dot_products = scores.selectExpr(
        *(f"nvl(sum({deltas[i]} * {deltas[j]}), 0)" for i, j in zip(*upper_indices))
    )
    gram[upper_indices] = gram.T[upper_indices] = dot_products.first()

    candidate_weights = [np.eye(len(deltas))[-1]]
    if gram.diagonal().all():
        weights = np.linalg.solve(
            gram + _RIDGE * np.diag(gram.diagonal()), np.ones(len(deltas))
        )
        candidate_weights.append(weights / weights.sum())
    estimates = [
        _weighted_sum(score_cols[1:], weights) for weights in candidate_weights
    ]
    residuals = [F.abs(_weighted_sum(deltas, weights)) for weights in candidate_weights]
    totals, l1_norms = scores.select(
        *(F.array(*map(_sum_or_zero, cols)) for cols in (estimates, residuals))
    ).first()
    return min(zip(estimates, totals, l1_norms), key=lambda candidate: candidate[2])


def _weighted_sum(terms: Sequence[str], weights: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{weight}D * {term}" for term, weight in zip(terms, weights.tolist())
        )
    )


def _sum_or_zero(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0.0))
