"""Tests for the pipeline on a synthetic corpus that exercises every filter stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelake.session import materialize
from tests.llm.support import make_corpus, replace_words, random_text
from tests.support.rows import collect_multiset, collect_records, table

ITEM = random_text(900, 30)
FOOTER = random_text(901, 40)
DOCUMENTS = [
    (1, f"{random_text(1, 80)}\n{FOOTER}"),
    (2, f"{random_text(2, 80)}. You are a worthless idiot."),
    (3, f"{random_text(3, 80)}\n{replace_words(FOOTER, 4)}"),
    (4, random_text(3, 80).upper()),
    (5, f"{random_text(5, 80)} {replace_words(ITEM, 9)}"),
    (6, None),
    (7, ""),
    (8, random_text(8, 50_000)),
    (9, random_text(9, 20)),
    (9, random_text(9, 20)),
    (None, random_text(10, 20)),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    table(
        spark, "doc_id long, toxic int", [(1, 0), (3, None), (None, 1)]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_filter_stage_removes_expected_content_and_preserves_schema(
    spark, folder, without_broadcasts
):
    docs_df = make_corpus(spark, DOCUMENTS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    removed_ids = []
    for _, stage in filters:
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids.append(
            collect_multiset(docs_df, "doc_id")
            - collect_multiset(filtered_df, "doc_id")
        )
        docs_df = filtered_df
    assert removed_ids == [Counter([2]), Counter(), Counter([4, 7, 9]), Counter([5])]
    assert collect_multiset(docs_df.filter("doc_id = 3"), "text", "n_chars") == Counter(
        [(random_text(3, 80), len(random_text(3, 80)))]
    )
    encoded = collect_records(encode(spark, docs_df, folder))
    assert {row["doc_id"]: row["n_tokens"] > 0 for row in encoded} == {
        1: True,
        3: True,
        6: False,
        8: True,
        9: True,
        None: True,
    }


def test_empty_corpus_returns_no_rows(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
