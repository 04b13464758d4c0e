"""Document toxicity scoring based on clauses that match a grammar of insults and threats.

The grammar handles English without training. Fitting on labelled examples learns additional insults, in any language,
and the evidence threshold at which a document is classified as toxic.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from farelake.llm.abuse_grammar import (
    STEM_LENGTHS,
    STEM_MARK,
    AbuseGrammar,
    Clause,
    lexicon_terms,
    tokenize,
)
from farelake.llm.batches import Batches, map_batches
from farelake.llm.corpus import select_texts
from farelake.session import Scratch

MAX_EXAMPLES = 50_000
MAX_TERMS = 20_000

# Long texts contain incidental offensive words, so untargeted clauses are normalised per this many words of a window.
WORDS_PER_FALSE_MATCH = 1000

_TOP_TOXIC_WORDS = 2
_NEAR_TIE = 0.9
_EVIDENCE_STEP = 0.05
_CLAUSE = pa.struct(
    {
        "words": pa.string(),
        "pattern": pa.string(),
        "is_aimed": pa.bool_(),
        "weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted insults (words or stems) that extend the grammar's lexicon, and the evidence value that scores 0.5."""

    insults: Mapping[str, float] = field(default_factory=dict)
    midpoint: float = 1.25

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, matching `clauses`, their summed weight as `evidence`, and a `score` from 0 to 1.

        Targeted clauses count in full; untargeted clauses are scored over their densest window.
        Null and empty texts have no clauses and score 0, and long texts are not truncated. Rows are scored
        independently, regardless of id. Other columns are ignored, and empty input gives empty output.
        """
        evidence_df = _with_evidence(select_texts(docs), self.insults)
        return evidence_df.withColumn(
            "score", 1 - F.pow(0.5, F.col("evidence") / self.midpoint)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged. Runs in a single pass without a shuffle."""
        insults, midpoint = self.insults, self.midpoint

        def filter_batches(batches: Batches) -> Batches:
            grammar = AbuseGrammar(insults)
            for batch in batches:
                evidence = np.array(
                    [
                        evidence
                        for evidence, _ in _score_texts(
                            grammar, batch["row"].field("text")
                        )
                    ]
                )
                yield batch.filter(1 - 0.5 ** (evidence / midpoint) < threshold)

        packed_df = docs.select(F.struct("*").alias("row"))
        return map_batches(packed_df, filter_batches, packed_df.schema).select("row.*")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on `docs` joined to `labels` by `doc_id`, where `label` is 1 for toxic or 0 for clean.

    Samples at most `max_examples` labelled documents by id hash and learns at most `max_terms` insults. An id with
    both labels is treated as toxic. Returns the default model unless both classes have examples.
    """
    sampled_labels = (
        labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label")).dropna()
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    with Scratch(docs.sparkSession) as scratch:
        labelled_df = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
        examples = scratch.store(
            labelled_df.groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .drop("doc_id")
        )
        n_toxic, n_clean = examples.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1)
        ).first()
        if not n_toxic or not n_clean:
            return ToxicityModel()
        candidates = _find_candidate_terms(
            examples, n_toxic / (n_toxic + n_clean), max_terms
        )
        model = ToxicityModel(
            _select_toxic_terms(examples.where("label = 1"), candidates)
        )
        return replace(model, midpoint=_fit_midpoint(model, examples))


def _with_evidence(df: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    """Replace the `text` column with `evidence` and `clauses` columns."""

    def score_batches(batches: Batches) -> Batches:
        grammar = AbuseGrammar(insults)
        for batch in filter(len, batches):
            evidence, clauses = zip(*_score_texts(grammar, batch["text"]))
            scored_batch = batch.drop_columns("text").append_column(
                "evidence", pa.array(evidence, pa.float64())
            )
            yield scored_batch.append_column(
                "clauses", pa.array(clauses, pa.list_(_CLAUSE))
            )

    evidence_ddl = (
        f"evidence double, clauses array<{from_arrow_type(_CLAUSE).simpleString()}>"
    )
    return map_batches(
        df,
        score_batches,
        f"{df.drop('text').schema.toNullable().toDDL()}, {evidence_ddl}",
    )


def _score_texts(
    grammar: AbuseGrammar, column: pa.Array
) -> Iterator[tuple[float, list[tuple]]]:
    """Yield the evidence and matching clauses for each text."""
    texts = [text or "" for text in column.to_pylist()]
    for text, may_match in zip(texts, grammar.may_match(texts)):
        tokens = tokenize(text) if may_match else []
        clauses = list(grammar.clauses(tokens))
        targeted_weight = sum(clause.weight for clause in clauses if clause.is_aimed)
        untargeted_weight = _max_window_score(
            [clause for clause in clauses if not clause.is_aimed], len(tokens)
        )
        yield targeted_weight + untargeted_weight, [
            clause[: len(_CLAUSE)] for clause in clauses
        ]


def _max_window_score(clauses: list[Clause], n_tokens: int) -> float:
    """Return the highest total clause weight in any window of the text, normalised by window width.

    Widths double from WORDS_PER_FALSE_MATCH up to the whole text, so that abuse spread over many pages adds up too.
    """
    if not clauses:
        return 0.0
    positions = np.array([c.place for c in clauses])
    prefix_sums = np.cumsum([0, *(c.weight for c in clauses)])
    exponents = np.arange((n_tokens // WORDS_PER_FALSE_MATCH).bit_length() + 1)
    widths = np.minimum(WORDS_PER_FALSE_MATCH << exponents, n_tokens)[:, None]
    weights = (
        prefix_sums[np.searchsorted(positions, positions + widths)] - prefix_sums[:-1]
    )
    return float((weights / (1 + widths / WORDS_PER_FALSE_MATCH)).max())


def _find_candidate_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> dict[str, float]:
    """Find words and stems seen mostly in toxic examples, weighted by the Wilson lower bound on that proportion."""

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            counts_by_label = {True: Counter(), False: Counter()}
            for label, text in zip(
                batch["label"].to_pylist(), batch["text"].to_pylist()
            ):
                counts_by_label[label == 1].update(set(tokenize(text)))
            for is_toxic, word_counts in filter(
                lambda pair: pair[1], counts_by_label.items()
            ):
                counts_batch = pa.record_batch(
                    {"word": list(word_counts), "examples": list(word_counts.values())}
                )
                yield counts_batch.append_column(
                    "is_toxic", pa.repeat(is_toxic, len(word_counts))
                )

    words = map_batches(
        examples, count_words, "word string, examples long, is_toxic boolean"
    ).groupBy("word")
    words = words.agg(
        F.expr("sum(if(is_toxic, examples, 0)) AS toxic"),
        F.expr("sum(if(is_toxic, 0, examples)) AS clean"),
    )
    stems = (
        F.expr(f"if(length(word) >= {size}, left(word, {size}) || '{STEM_MARK}', NULL)")
        for size in STEM_LENGTHS
    )
    term = F.explode(F.array_compact(F.array("word", *stems)))
    terms = words.where(F.col("word").rlike(r"^\p{L}")).withColumn("term", term)
    terms = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    candidates = terms.where(
        (F.col("toxic") >= 2)
        & (F.expr("toxic / (toxic + clean)") >= (1 + toxic_rate) / 2)
    )
    weight = F.expr(
        "(toxic + 2 - 2 * sqrt(toxic * clean / (toxic + clean) + 1)) / (toxic + clean + 4) AS weight"
    )
    return dict(
        candidates.select("term", weight)
        .orderBy(F.desc("weight"), "term")
        .limit(max_terms)
        .collect()
    )


def _select_toxic_terms(
    toxic_examples: DataFrame, candidates: dict[str, float]
) -> dict[str, float]:
    """Select candidates that match one of the two top-weighted words (or a near tie) in multiple toxic examples.

    This excludes words that merely co-occur with real insults, for example in duplicates of one abusive text.
    """
    prefixes = {term[: STEM_LENGTHS[0]] for term in candidates}

    def get_top_terms(text: str) -> list[str]:
        words = {word for word in tokenize(text) if word[: STEM_LENGTHS[0]] in prefixes}
        ranked = sorted(
            (
                max((candidates.get(term, 0), term) for term in lexicon_terms(word))
                for word in words
            ),
            reverse=True,
        )
        return list(
            {
                term
                for weight, term in ranked
                if weight > _NEAR_TIE * ranked[:_TOP_TOXIC_WORDS][-1][0]
            }
        )

    def extract_terms(batches: Batches) -> Batches:
        for batch in batches:
            terms = [
                term
                for text in batch["text"].to_pylist()
                for term in get_top_terms(text)
            ]
            yield pa.record_batch({"term": pa.array(terms, pa.string())})

    term_counts = (
        map_batches(toxic_examples.select("text"), extract_terms, "term string")
        .groupBy("term")
        .count()
    )
    return {
        term: candidates[term]
        for term, _ in sorted(term_counts.where("count >= 2").collect())
    }


def _fit_midpoint(model: ToxicityModel, examples: DataFrame) -> float:
    """Find the evidence threshold that minimises classification errors, taking the middle value on ties.

    It is capped at twice the default, so an explicit insult or threat is flagged even if no example contains one.
    """
    n_bins = round(2 * model.midpoint / _EVIDENCE_STEP)
    bin_col = F.least(F.floor(F.col("evidence") / _EVIDENCE_STEP), F.lit(n_bins))
    histogram = np.zeros((2, n_bins + 1))
    for label, bin_index, count in (
        _with_evidence(examples, model.insults)
        .groupBy("label", bin_col)
        .count()
        .collect()
    ):
        histogram[int(label == 1), bin_index] += count
    clean_below, toxic_below = np.cumsum(histogram, axis=1)[:, :-1]
    errors = toxic_below - clean_below
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] + 1) * _EVIDENCE_STEP
