"""Tests for line deduplication against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from farelake.llm.minhash import LineSimilarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_words,
    random_text,
    reference_connected_components,
)
from tests.support.rows import collect_multiset, collect_records


def shingles(line: str) -> set[str]:
    return {line[start : start + 5] for start in range(len(line) - 4)} or {line}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


@settings(deadline=None)
@given(
    st.lists(st.text("ab é", min_size=1, max_size=14), min_size=2, max_size=8),
    st.sampled_from([0.3, 0.5, 0.8, 1]),
)
def test_comparison_matches_exact_jaccard_similarity(lines, threshold):
    left, right = np.triu_indices(len(lines), 1)
    expected = [
        jaccard(shingles(lines[i]), shingles(lines[j])) >= threshold
        for i, j in zip(left, right)
    ]
    assert LineSimilarity(threshold).comparison(lines)(left, right).tolist() == expected


@pytest.mark.parametrize("length", [24, 64, 504])
def test_lsh_bands_match_pairs_at_threshold_but_not_unrelated_lines(length):
    lines = [random_text(seed, 150)[:length] for seed in range(1500)]
    truncated = [line[: 4 + (length - 4) * 4 // 5] for line in lines]
    keys = LineSimilarity().band_keys(lines)
    truncated_keys = LineSimilarity().band_keys(truncated)
    assert (keys == truncated_keys).any(axis=1).mean() >= 0.99
    assert not (keys[1:] == keys[:-1]).any()


def test_keeps_first_line_of_each_connected_component(spark):
    rng = random.Random(11)
    pool = [
        replace_words(
            random_text(seed % 4, 25), *rng.sample(range(25), rng.randint(1, 3))
        )
        for seed in range(300)
    ]
    pool += [random_text(seed, 6) for seed in range(50, 120)] + [
        "",
        "  ",
        "ok",
        "ok.",
        "日本語",
    ]
    docs = {doc_id: rng.choices(pool, k=rng.randint(1, 9)) for doc_id in range(130)}

    shingle_sets = {
        line: shingles(line)
        for lines in docs.values()
        for line in lines
        if line.strip()
    }
    component_by_line = reference_connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if jaccard(*map(shingle_sets.get, pair)) >= 0.8
        ),
    )
    assert 80 < len(set(component_by_line.values())) < len(shingle_sets) - 80
    first_seen, expected = {}, []
    for doc_id, lines in docs.items():
        removed = [
            line_no
            for line_no, line in enumerate(lines)
            if line.strip()
            and first_seen.setdefault(component_by_line[line], (doc_id, line_no))
            != (doc_id, line_no)
        ]
        text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        expected.append({"doc_id": doc_id, "text": text, "removed_lines": removed})

    result_df = deduplicate_lines(
        make_corpus(
            spark, ((doc_id, "\n".join(lines)) for doc_id, lines in docs.items())
        ),
        block_rows=4,
    )
    assert collect_records(result_df.orderBy("doc_id")) == expected


def test_handles_edge_case_rows_and_preserves_schema(spark):
    long_text = random_text(1, 60_000)
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, "\n \n\n"),
        (4, long_text),
        (None, "first of all"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df = make_corpus(
        spark,
        [
            *unchanged_rows,
            (5, replace_words(long_text, 7)),
            (6, "twice\ntwice\nfirst of all"),
            (6, "twice\ntwice\nfirst of all"),
        ],
    )
    result_df = drop_duplicate_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert collect_multiset(result_df, "doc_id", "text") == Counter(
        [*unchanged_rows, (5, ""), (6, "twice"), (6, "twice")]
    )


def test_empty_corpus_and_blank_documents_are_unchanged(spark):
    assert deduplicate_lines(make_corpus(spark, [])).count() == 0
    assert collect_multiset(
        deduplicate_lines(make_corpus(spark, [(1, "\n"), (2, None)])), "text"
    ) == Counter(["\n", None])


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        LineSimilarity(threshold=0)
