"""Document quality classifier trained with positive-unlabelled (PU) learning.

Training minimises the non-negative unbiased risk (Kiryo et al., 2017) of a linear score g under the logistic loss:

    prior * E_pos[loss(g)] + max(0, E_all[loss(-g)] - prior * E_pos[loss(-g)])

The class prior (the fraction of high-quality documents) comes from best-bin estimation (Garg et al., 2021) on an
initial model that separates trusted documents from the rest. Spark aggregates every expectation over the full
dataset, and only the summed losses, gradients and Hessians are collected to the driver for each Newton step.
"""

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import Batches, map_batches
from farelake.llm.corpus import select_texts
from farelake.operators.joins import flag_matches
from farelake.session import Scratch, materialize

FEATURES = (
    "bias",
    "log_words",
    "log_word_length",
    "capital_share",
    "symbol_share",
    "digit_share",
    "exclamation_share",
    "sentence_mark_rate",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_pair_share",
    "compressibility",
)
SCORE_BINS = 1000
_SIZE = len(FEATURES)
_MAX_STEPS = 40
_TOLERANCE = 1e-5

_CAPITALS = slice(65, 91)
_SMALL_LETTERS = slice(97, 123)
_DIGITS = slice(48, 58)
_NOT_ASCII = slice(128, 256)
_SYMBOLS, _SENTENCE_MARKS = list(b"#$%&*+<=>@[\\]^_`{|}~"), list(b".,;:?")
_NOT_LETTERS = bytes(byte for byte in range(33, 128) if not chr(byte).isalpha())


@dataclass(frozen=True)
class QualityModel:
    """Linear model with one weight per entry in FEATURES and the class prior used in training."""

    weights: tuple[float, ...]
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` in [0, 1] for each row. Null, empty and blank texts score 0."""
        return self.score_features(text_features(docs))

    def score_features(self, features: DataFrame) -> DataFrame:
        """Return `doc_id` and `score` for features precomputed by `text_features`."""
        return features.select(
            "doc_id", F.coalesce(_probability(self.weights), F.lit(0.0)).alias("score")
        )


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, prior: float | None = None
) -> DataFrame:
    """Train with the documents in `trusted_ids` as positives, and return `doc_id` and `score` for each row.

    Null, empty and blank texts score 0 and are excluded from training. If there are no trusted documents, all other
    texts score 0.5. Long texts are not truncated. Duplicate rows each count in training and get identical scores.
    Other columns are ignored, and empty input yields empty output.
    """
    features = materialize(text_features(docs))
    return fit(features, trusted_ids, prior).score_features(features)


def text_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the language-independent FEATURES vector of each text, which is null if it has no words."""

    def featurise_batches(batches: Batches) -> Batches:
        for batch in batches:
            features = pa.array(
                map(_extract_features, batch["text"].cast(pa.binary()).to_pylist()),
                pa.list_(pa.float32()),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    return map_batches(
        select_texts(docs), featurise_batches, "doc_id long, features array<float>"
    )


def fit(
    features: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    penalty: float = 1e-4,
) -> QualityModel:
    """Train on the output of `text_features`. Trusted documents should be a random sample of the positive class.

    `prior` is estimated if not provided, and `penalty` is the L2 regularisation strength.
    """
    if prior is not None and not 0 < prior <= 1:
        raise ValueError("The prior must lie above 0 and at most at 1")
    trusted_ids = trusted_ids.select("doc_id").dropna()
    with Scratch(features.sparkSession) as scratch:
        train_df = flag_matches(
            features.filter("features IS NOT NULL"), trusted_ids, ["doc_id"], "trusted"
        )
        train_df = scratch.store(train_df.select("trusted", "features"))
        total_count, trusted_count = train_df.agg(
            F.count("*"), F.count_if("trusted")
        ).first()
        if not trusted_count:
            return QualityModel((0.0,) * _SIZE, prior or 0.0)
        # With the trusted fraction as the prior, the risk reduces to ordinary logistic regression on the trusted flag.
        weights = _minimise(
            lambda w: _risks(train_df, w, trusted_count / total_count, penalty),
            np.zeros(_SIZE),
        )
        prior = prior or _estimate_prior(train_df, weights)
        weights = _minimise(lambda w: _risks(train_df, w, prior, penalty), weights)
    return QualityModel(tuple(weights.tolist()), prior)


def _extract_features(text: bytes) -> list[float] | None:
    words = text.lower().split()
    if not words:
        return None
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    non_space_count = sum(map(len, words))
    uppercase_count = byte_counts[_CAPITALS].sum()
    alpha_words = text.translate(None, _NOT_LETTERS).split()
    return [
        1.0,
        math.log(len(words)) / 10,
        math.log(non_space_count / len(words)) / 2,
        uppercase_count
        / (
            uppercase_count
            + byte_counts[_SMALL_LETTERS].sum()
            + byte_counts[_NOT_ASCII].sum()
            + 10
        ),
        math.sqrt(byte_counts[_SYMBOLS].sum() / non_space_count),
        byte_counts[_DIGITS].sum() / non_space_count,
        math.sqrt(byte_counts[ord("!")] / non_space_count),
        min(byte_counts[_SENTENCE_MARKS].sum() / (len(words) + 10), 1),
        np.count_nonzero(np.fromiter(map(len, alpha_words), np.int64) <= 3)
        / (len(words) + 10),
        math.sqrt(1 - len(alpha_words) / len(words)),
        sum(map(eq, words, words[1:])) / len(words),
        1 - len(set(words)) / len(words),
        1 - (len(set(zip(words, words[1:]))) + 1) / len(words),
        max(1 - len(zlib.compress(text, 1)) / len(text), 0),
    ]


def _probability(weights: tuple[float, ...]) -> Column:
    margin = sum(
        F.col("features")[index] * float(weight) for index, weight in enumerate(weights)
    )
    return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class _Quadratic:
    """Second-order Taylor approximation of a function, defined by its value, gradient and Hessian at a point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    @staticmethod
    def unpack(packed: np.ndarray) -> "_Quadratic":
        return _Quadratic(
            packed[0], packed[1 : 1 + _SIZE], packed[1 + _SIZE :].reshape(_SIZE, _SIZE)
        )

    def after(self, step: np.ndarray) -> float:
        return self.value + self.gradient @ step + step @ self.hessian @ step / 2


def _loss_sums(features: np.ndarray, weights: np.ndarray, label: int) -> np.ndarray:
    """Return the row count, summed loss, gradient and Hessian as a flat array, using `label` (1 or -1) for all rows."""
    margins = label * (features @ weights)
    error_probs = (1 - np.tanh(margins / 2)) / 2
    hessian = (features.T * (error_probs * (1 - error_probs))) @ features
    loss = np.logaddexp(0, -margins).sum()
    gradient = -label * error_probs @ features
    return np.concatenate([[len(features), loss], gradient, hessian.ravel()])


def _risks(
    train_df: DataFrame, weights: np.ndarray, prior: float, penalty: float
) -> tuple[_Quadratic, _Quadratic]:
    """Return the regularised risk without and with the negative-class term. Their maximum is the non-negative risk."""

    def aggregate_losses(batches: Batches) -> Batches:
        sums = np.zeros((3, 2 + _SIZE + _SIZE**2))
        for batch in batches:
            all_features = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(-1, _SIZE)
                .astype(np.float64)
            )
            positive_features = all_features[
                batch["trusted"].to_numpy(zero_copy_only=False)
            ]
            loss_inputs = (
                (positive_features, 1),
                (positive_features, -1),
                (all_features, -1),
            )
            sums += [
                _loss_sums(features, weights, label) for features, label in loss_inputs
            ]
        yield pa.record_batch({"place": np.arange(sums.size), "part": sums.ravel()})

    totals = (
        map_batches(train_df, aggregate_losses, "place long, part double")
        .groupBy("place")
        .sum("part")
        .collect()
    )
    sums = np.array([total for _, total in sorted(totals)]).reshape(3, -1)
    trusted_pos_loss, trusted_neg_loss, all_neg_loss = sums[:, 1:] / sums[:, :1]
    ridge = penalty * np.concatenate(
        [[weights @ weights / 2], weights, np.eye(_SIZE).ravel()]
    )
    positive_risk = prior * trusted_pos_loss + ridge
    return _Quadratic.unpack(positive_risk), _Quadratic.unpack(
        positive_risk + all_neg_loss - prior * trusted_neg_loss
    )


def _minimise(
    risk_fn: Callable[[np.ndarray], tuple[_Quadratic, _Quadratic]], weights: np.ndarray
) -> np.ndarray:
    """Minimise the maximum of two convex functions using Newton's method with backtracking line search."""
    risks, step_size = risk_fn(weights), 1.0
    for _ in range(_MAX_STEPS):
        current_risk, step = max(
            risk.value for risk in risks
        ), step_size * _newton_step(*risks)
        if current_risk - max(risk.after(step) for risk in risks) < _TOLERANCE:
            break
        candidate_risks = risk_fn(weights + step)
        if max(risk.value for risk in candidate_risks) < current_risk:
            weights, risks, step_size = weights + step, candidate_risks, 1.0
        else:
            step_size /= 2
    return weights


def _newton_step(first: _Quadratic, second: _Quadratic) -> np.ndarray:
    """Find the step that minimises the maximum of two quadratics by bisecting over their convex combinations."""
    low, high = 0.0, 1.0
    for _ in range(40):
        alpha = (low + high) / 2
        hessian = (1 - alpha) * first.hessian + alpha * second.hessian
        step = -np.linalg.solve(
            hessian, (1 - alpha) * first.gradient + alpha * second.gradient
        )
        low, high = (
            (alpha, high) if second.after(step) > first.after(step) else (low, alpha)
        )
    return step


def _estimate_prior(train_df: DataFrame, weights: np.ndarray) -> float:
    """Estimate the class prior (the fraction of high-quality documents) using best-bin estimation.

    The fraction of all documents above any score threshold is at least the prior times the fraction of trusted
    documents above it, with equality when no negatives exceed the threshold. The estimate is the ratio of these
    fractions at the threshold that minimises its upper confidence bound.
    """
    histogram = (
        train_df.groupBy(F.floor(_probability(weights) * SCORE_BINS))
        .agg(F.count("*"), F.count_if("trusted"))
        .collect()
    )
    cum_total, cum_trusted = np.cumsum(
        np.array(sorted(histogram, reverse=True))[:, 1:], axis=0
    ).T
    total_fraction = (cum_total / cum_total[-1])[cum_trusted > 0]
    trusted_fraction = (cum_trusted / cum_trusted[-1])[cum_trusted > 0]
    confidence_margin = sum(
        math.sqrt(math.log(40) / (2 * counts[-1]))
        for counts in (cum_total, cum_trusted)
    )
    best_bin = np.argmin((total_fraction + confidence_margin) / trusted_fraction)
    return float(min(total_fraction[best_bin] / trusted_fraction[best_bin], 1))
