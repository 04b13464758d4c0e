"""Tests for exact deduplication: SQL parity, range partition boundaries and edge cases."""

from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from farelake.llm import queries
from farelake.llm.exact_dedup import find_exact_duplicates, fold_case_and_space
from tests.llm.support import make_corpus
from tests.support.duck import assert_same_table
from tests.support.rows import collect_multiset

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark, data_folder):
    folder = data_folder / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(folder / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_table(queries.exact_copies(spark, str(folder)).toArrow(), expected)


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_merges_duplicate_groups_across_partition_boundaries(spark, keep, best):
    texts = {
        doc_id: "the same long beginning " * 3 + str(doc_id % 3 and doc_id % 40)
        for doc_id in range(600)
    }
    groups = {
        text: [doc_id for doc_id in texts if texts[doc_id] == text]
        for text in texts.values()
    }
    expected = [
        (doc_id, best(groups[text]), len(groups[text]), doc_id == best(groups[text]))
        for doc_id, text in texts.items()
    ]
    assert collect_multiset(
        find_exact_duplicates(
            make_corpus(spark, texts.items()), keep=keep, partitions=17
        ),
        *RESULT_COLUMNS,
    ) == Counter(expected)


def test_handles_nulls_duplicate_ids_and_long_texts(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (None, "b"),
        (4, long_text + "x"),
        (5, long_text + "y"),
        (6, "A"),
    ]
    results = (
        find_exact_duplicates(make_corpus(spark, rows), partitions=4)
        .toArrow()
        .to_pylist()
    )
    assert collect_multiset(results, *RESULT_COLUMNS) == Counter(
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 3, True),
            (3, 3, 3, False),
            (None, 3, 3, False),
            (None, None, 1, True),
            (4, 4, 1, True),
            (5, 5, 1, True),
            (6, 6, 1, True),
        ]
    )
    assert collect_multiset(results, "text_sha256") == Counter(
        sha256((text or "").encode()).hexdigest() for _, text in rows
    )


def test_deduplicates_on_normalised_text(spark):
    result_df = find_exact_duplicates(
        make_corpus(spark, [(1, "Cab  Rank\n"), (2, " cab rank"), (3, "cabrank")]),
        fold_case_and_space,
    )
    assert collect_multiset(result_df, "doc_id", "keep_id") == Counter(
        [(1, 1), (2, 1), (3, 3)]
    )


def test_handles_empty_input_and_rejects_invalid_keep_option(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).count() == 0
    with pytest.raises(ValueError, match="smallest"):
        find_exact_duplicates(make_corpus(spark, []), keep="first")
