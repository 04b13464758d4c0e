"""Tests for local alignment against a full-matrix reference, and for contamination detection on synthetic data."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.alignment import GAP, MATCH, MISMATCH, align
from farelake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, replace_words, random_text
from tests.support.rows import collect_multiset, collect_records, table

ITEM = random_text(901, 30)
OTHER_ITEM = random_text(902, 60)


def make_benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows)


def reference_alignment_score(item, passage) -> int:
    scores = Counter()
    for row, item_token in enumerate(item):
        for column, passage_token in enumerate(passage):
            diagonal = scores[row - 1, column - 1] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[row, column] = max(
                0,
                diagonal,
                scores[row - 1, column] + GAP,
                scores[row, column - 1] + GAP,
            )
    return max(scores.values(), default=0)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 5), max_size=30)
)
def test_alignment_matches_smith_waterman_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_exact_and_fuzzy_matches_but_not_incidental_overlap(spark):
    words = ITEM.split()
    passages = {
        1: ITEM,
        2: ",\n".join(words).upper(),
        3: replace_words(ITEM, *range(3, 30, 4)),
        4: " ".join(words[:8] + ["and", "also"] + words[8:15] + words[18:]),
        5: " ".join(OTHER_ITEM.split()[20:35]),
        6: f"{replace_words(ITEM, 5)} {random_text(6, 100_000)} {OTHER_ITEM}",
        7: " ".join(words[:6]),
        8: " ".join(reversed(words)),
        9: "東京は日本の首都です",
    }
    texts = {
        doc_id: f"İ {random_text(doc_id, 40)} {passage} {random_text(doc_id + 20, 40)}"
        for doc_id, passage in passages.items()
    }
    benchmark_df = make_benchmark(
        spark,
        [
            (1, ITEM),
            (1, ITEM),
            (2, OTHER_ITEM),
            (3, None),
            (4, ""),
            (5, "and also"),
            (None, passages[9]),
        ],
    )
    results = {
        row["doc_id"]: row
        for row in collect_records(
            find_contamination(make_corpus(spark, texts.items()), benchmark_df)
        )
    }

    matched_items = {
        doc_id: [match["item_id"] for match in row["matches"]]
        for doc_id, row in results.items()
        if row["contaminated"]
    }
    assert matched_items == {
        1: [1],
        2: [1],
        3: [1],
        4: [1],
        5: [2],
        6: [2, 1],
        9: [None],
    }
    assert [results[doc_id]["similarity"] for doc_id in (1, 2, 3, 4, 5, 7)] == [
        1,
        1,
        39 / 60,
        49 / 60,
        15 / 60,
        None,
    ]
    for doc_id in (1, 2, 4):
        (match,) = results[doc_id]["matches"]
        assert texts[doc_id][match["start"] : match["end"]] == passages[doc_id]


def test_drops_widespread_leaks_but_ignores_short_common_phrases(spark):
    phrase = random_text(903, 15)
    leaks = [
        (doc_id, f"{random_text(doc_id, 20)} {phrase if doc_id % 2 else ITEM}")
        for doc_id in range(40)
    ]
    clean = [
        (doc_id, f"{random_text(doc_id, 20)} {' '.join(phrase.split()[:7])}")
        for doc_id in range(40, 200)
    ]
    benchmark_df = make_benchmark(spark, [(1, ITEM), (2, f"{phrase} {OTHER_ITEM}")])
    assert collect_multiset(
        drop_contaminated(make_corpus(spark, [*leaks, *clean]), benchmark_df), "doc_id"
    ) == Counter(range(40, 200))


def test_detects_edited_and_partial_leaks_across_distinct_documents(spark):
    leaks = [replace_words(ITEM, *range(3, 30, 4)), " ".join(OTHER_ITEM.split()[10:35])]
    docs_df = make_corpus(
        spark,
        [
            (doc_id, f"{random_text(doc_id, 300)} {leaks[doc_id % 2]}")
            for doc_id in range(300)
        ],
    )
    result_df = find_contamination(
        docs_df, make_benchmark(spark, [(1, ITEM), (2, OTHER_ITEM)])
    )
    assert collect_multiset(result_df, "item_id", "similarity") == {
        (1, 39 / 60): 150,
        (2, 25 / 60): 150,
    }


@pytest.mark.parametrize("edits_per_copy", [0, 2])
def test_detects_edited_leak_in_all_exact_and_near_duplicates(spark, edits_per_copy):
    text = f"{random_text(1, 600)} {replace_words(ITEM, *range(3, 30, 4))}"
    duplicates = [
        (doc_id, replace_words(text, *range(doc_id, doc_id + edits_per_copy)))
        for doc_id in range(400)
    ]
    docs_df = make_corpus(spark, [*duplicates, (400, random_text(1, 600))])
    assert collect_multiset(
        drop_contaminated(docs_df, make_benchmark(spark, [(1, ITEM)])), "doc_id"
    ) == {400: 1}


def test_preserves_columns_of_edge_case_rows(spark):
    clean = [
        (1, None),
        (2, "twice"),
        (2, "twice"),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df = make_corpus(
        spark, [*clean, (2, ITEM), (3, ITEM), (3, ITEM), (None, ITEM)]
    )
    assert collect_multiset(
        drop_contaminated(docs_df, make_benchmark(spark, [(1, ITEM)]))
    ) == collect_multiset(make_corpus(spark, clean))


def test_empty_corpus_or_benchmark_yields_no_contamination(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), make_benchmark(spark, [(1, ITEM)])
        ).count()
        == 0
    )
    assert collect_multiset(
        find_contamination(make_corpus(spark, [(1, ITEM)]), make_benchmark(spark, [])),
        "contaminated",
    ) == {False: 1}
