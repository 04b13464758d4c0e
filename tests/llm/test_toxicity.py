"""Tests for clause-level toxicity scoring and for learning new insult terms from labels.

All insults and threats in this module are synthetic test data.
"""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from farelake.llm import queries, toxicity
from farelake.llm.abuse_grammar import MAX_CLAUSE_RADIUS, AbuseGrammar, tokenize
from farelake.llm.transducers import Arc, Transducer
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text
from tests.support.rows import collect_multiset, collect_records, table

TOXIC_TEXTS = [
    "You are an idiot.",
    "You’re such a pathetic loser!",
    "I will hurt you.",
    "He is a complete moron.",
    "Idiots and morons, all around.",
    f"{random_text(4, 60)} idiot " * 200,
    "I do not like rain, but you are an idiot.",
    'She said "good morning". You idiot.',
    f"{random_text(1, 50_000)}. I'm going to kill you. {random_text(2, 50_000)}",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you.",
    "She said you are an idiot.",
    'The sign read "Go away. You are an idiot." in red.',
    "This will kill the process.",
    "Take out the trash.",
    "The Idiot is a novel.",
    f"{random_text(1, 5000)} trash. {random_text(2, 5000)} stupid. {random_text(3, 5000)} idiot.",
]


def evidence_scores(*texts: str) -> list[float]:
    return [
        evidence
        for evidence, _ in toxicity._score_texts(AbuseGrammar({}), pa.array(texts))
    ]


def test_composed_transducer_finds_max_weight_path():
    rng = random.Random(7)

    def generate_arcs():
        return [
            Arc(*arc, rng.random())
            for arc in product(range(2), "ab", "ab", range(2))
            if rng.random() < 0.7
        ]

    def enumerate_paths(arcs, symbols, state=0):
        if not symbols:
            yield "", 1.0
        for arc in (
            arc for arc in arcs if arc.source == state and arc.reads == symbols[:1]
        ):
            yield from (
                (arc.writes + suffix, arc.weight * weight)
                for suffix, weight in enumerate_paths(arcs, symbols[1:], arc.target)
            )

    for symbols in map("".join, product("ab", repeat=3)):
        first_arcs, second_arcs = generate_arcs(), generate_arcs()
        expected = max(
            (
                w1 * w2
                for output, w1 in enumerate_paths(first_arcs, symbols)
                for _, w2 in enumerate_paths(second_arcs, output)
            ),
            default=0,
        )
        path = (
            Transducer(0, first_arcs)
            .compose(Transducer(0, second_arcs))
            .best_path([[(symbol, 1.0)] for symbol in symbols])
        )
        assert (path.weight if path else 0) == pytest.approx(expected)


def test_clause_weight_increases_with_targeting_and_decreases_with_negation_or_reported_speech():
    grammar = AbuseGrammar({})
    texts = [
        "you are an idiot",
        "he is an idiot",
        "what an idiot",
        "they said you are an idiot",
        "you are not an idiot",
    ]
    weights = [
        clause.weight for text in texts for clause in grammar.clauses(tokenize(text))
    ]
    assert weights == sorted(set(weights), reverse=True) and len(weights) == len(texts)
    clauses = grammar.clauses(
        tokenize("Nice day. You stupid idiot! We will shoot you; bye")
    )
    assert [clause[:3] for clause in clauses] == [
        ("you stupid idiot", "insults", True),
        ("we will shoot you", "threat", True),
    ]


@pytest.mark.parametrize(
    "words_between, least", [(0, 5), (500, toxicity.ToxicityModel().midpoint)]
)
def test_toxic_passage_score_is_independent_of_position(words_between, least):
    passage = f"What an idiot. {random_text(3, words_between)}. " * 10
    padding_lengths = [(0, 20_000), (980, 20_000), (20_000, 0), (50_000, 50_000)]
    scores = evidence_scores(
        *(
            f"{random_text(1, before)}. {passage} {random_text(2, after)}"
            for before, after in padding_lengths
        )
    )
    assert len(set(scores)) == 1 and scores[0] >= least


@pytest.mark.parametrize("threat", ["I will kill her", "We will lynch them"])
def test_third_person_threat_score_is_independent_of_text_length(threat):
    assert evidence_scores(
        threat, f"{random_text(1, 10_000)}. {threat}. {random_text(2, 10_000)}"
    ) == [3, 3]


@pytest.mark.parametrize("opening", ["beat", "not trash"])
def test_match_in_run_on_sentence_is_counted_once_with_unchanged_weight(opening):
    grammar = AbuseGrammar({})
    phrases = [
        "i will kill you",
        "i will one fine day kill her",
        "you are an idiot",
        "you are not an idiot",
        "i would never hurt you",
        "said a b c d you are an idiot",
        f'"{random_text(3, 12)} you are an idiot"',
        '"hello" you are an idiot',
    ]

    def get_clause_weights(text):
        return [clause.weight for clause in grammar.clauses(tokenize(text))]

    for phrase, gap in product(phrases, range(5, 3 * MAX_CLAUSE_RADIUS)):
        actual = get_clause_weights(
            f"{opening} {random_text(1, gap)} {phrase} {random_text(2, 40)}"
        )
        assert actual in (
            get_clause_weights(phrase),
            get_clause_weights(opening) + get_clause_weights(phrase),
        ), (phrase, gap, actual)


def test_default_model_separates_toxic_texts_from_hard_negatives(spark):
    texts = [*TOXIC_TEXTS, *NON_TOXIC_TEXTS, *EDGE_CASE_TEXTS, None]
    docs_df = make_corpus(spark, [*enumerate(texts), (None, "fine"), (None, "fine")])
    model = toxicity.ToxicityModel()
    scores = collect_records(model.score(docs_df))
    assert len(scores) == len(texts) + 2 and all(
        0 <= row["score"] <= 1 for row in scores
    )
    assert {row["doc_id"] for row in scores if row["score"] >= 0.5} == set(
        range(len(TOXIC_TEXTS))
    )
    assert collect_multiset(model.drop_toxic(docs_df)) == collect_multiset(
        docs_df.filter(f"doc_id IS NULL OR doc_id >= {len(TOXIC_TEXTS)}")
    )


def test_fit_learns_insult_stem_but_not_context_words(spark):
    toxic_rows = [
        (doc_id, f"{random_text(doc_id, 30)} grobnak{doc_id % 7}. The grobnaki sign")
        for doc_id in range(20)
    ]
    non_toxic_rows = [
        (doc_id, f"{random_text(doc_id, 30)} the {'sign' * (doc_id < 25)}")
        for doc_id in range(20, 100)
    ]
    labels_df = table(
        spark,
        "doc_id long, label int",
        [(doc_id, int(doc_id < 20)) for doc_id in range(100)] + [(None, 1), (7, None)],
    )
    model = toxicity.fit(
        make_corpus(spark, [*toxic_rows, *non_toxic_rows, (100, None)]), labels_df
    )
    assert model.insults and all(term.startswith("grob") for term in model.insults)
    unseen_df = make_corpus(
        spark,
        [
            (1, "You are a grobnakesse"),
            (2, "You are not a grobnakesse"),
            (3, "You are a sign"),
        ],
    )
    assert collect_multiset(model.drop_toxic(unseen_df), "doc_id") == Counter([2, 3])


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        scored_df.filter("held_out"), "toxic", "predicted"
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 0] + confusion_matrix[1, 1])
        > 0
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_fit_returns_default_model_without_training_data(spark):
    model = toxicity.fit(
        make_corpus(spark, []), table(spark, "doc_id long, label int", [])
    )
    assert model == toxicity.ToxicityModel()
    assert model.score(make_corpus(spark, [])).count() == 0
