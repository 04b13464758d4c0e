"""Tests for the positive-unlabelled (PU) classifier: risk minimisation, prior estimation and held-out accuracy."""

import numpy as np
import pytest

from farelake.llm import quality, queries
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text
from tests.support.rows import collect_multiset, collect_records, table


def test_per_class_recall_on_held_out_documents(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    scored_df = queries.quality_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        scored_df.filter("held_out"), "quality", "predicted"
    )
    for label in (0, 1):
        assert (
            confusion_matrix[label, label]
            >= 0.9 * (confusion_matrix[label, 0] + confusion_matrix[label, 1])
            > 0
        )


def test_fit_estimates_prior_and_minimises_non_negative_risk(spark):
    rng = np.random.default_rng(5)
    is_positive = np.arange(3000) < 1800
    features = np.zeros((3000, len(quality.FEATURES)), np.float32)
    features[:, 0], features[:, 1], features[:, 2] = (
        1,
        rng.normal(np.where(is_positive, 1, -1), 0.4),
        rng.normal(size=3000),
    )
    is_trusted = is_positive & (rng.random(3000) < 0.3)
    features_df = table(
        spark, "doc_id long, features array<float>", list(enumerate(features.tolist()))
    )
    model = quality.fit(
        features_df,
        table(
            spark,
            "doc_id long",
            [(int(doc_id),) for doc_id in np.flatnonzero(is_trusted)],
        ),
    )

    def compute_risk(weights):
        positive_loss = np.logaddexp(0, -features @ weights)
        negative_loss = np.logaddexp(0, features @ weights)
        negative_risk = (
            negative_loss.mean() - model.prior * negative_loss[is_trusted].mean()
        )
        return (
            model.prior * positive_loss[is_trusted].mean()
            + max(negative_risk, 0)
            + 1e-4 * weights @ weights / 2
        )

    weights = np.array(model.weights)
    assert model.prior == pytest.approx(0.6, abs=0.03)
    assert np.mean((features @ weights > 0) == is_positive) > 0.97
    assert all(
        compute_risk(weights)
        < compute_risk(weights + rng.normal(0, 0.1, len(weights))) + 1e-4
        for _ in range(200)
    )


def test_scores_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, random_text(4, 200_000)),
        (5, random_text(5, 50)),
        (5, random_text(5, 50)),
        (None, "!!"),
    ]
    trusted_df = table(spark, "doc_id long", [(1,), (5,), (5,), (None,), (99,)])
    scores = collect_records(
        quality.score_quality(
            make_corpus(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 10)]), trusted_df
        )
    )
    assert len(scores) == len(rows) + len(EDGE_CASE_TEXTS)
    assert all(0 <= row["score"] <= 1 for row in scores)
    assert [row["score"] for row in scores if row["doc_id"] in (1, 2, 3)] == [0, 0, 0]
    assert len({row["score"] for row in scores if row["doc_id"] == 5}) == 1


def test_returns_default_scores_without_trusted_documents(spark):
    empty_trusted_df = table(spark, "doc_id long", [])
    assert collect_multiset(
        quality.score_quality(
            make_corpus(spark, [(1, "some words"), (2, None)]), empty_trusted_df
        )
    ) == {(1, 0.5): 1, (2, 0.0): 1}
    assert quality.score_quality(make_corpus(spark, []), empty_trusted_df).count() == 0
