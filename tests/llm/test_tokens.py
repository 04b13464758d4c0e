"""Tests for token encoding, decoding and counting against the `tokenizers` library and a naive BPE reference."""

import json
import random
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import cycle, islice
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm import bpe, queries
from farelake.llm.token_counts import ArrayMerger, TokenCounter, count_tokens
from farelake.llm.vocabulary import Vocabulary, tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text
from tests.support.rows import collect_multiset, table

WORDS = queries.ENCODING_VOCABULARY
BYTES = queries.COUNTING_VOCABULARY
LONG_TEXTS = [
    random_text(1, 30_000),
    random_text(2, 3000).replace(" ", ""),
    "ab" * 5000,
    " " * 5000,
    "x  \n " * 20_000,
]


@cache
def tools(name: str):
    vocabulary = Vocabulary(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    return (
        Tokenizer.from_file(tokenizer_file(name)),
        bpe.Encoder(vocabulary),
        bpe.Decoder(vocabulary),
        TokenCounter(vocabulary),
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tools(name)[0].encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(name: str, texts: list[str]):
    reference_tokenizer, encoder, decoder, counter = tools(name)
    expected = [reference_token_ids(name, text) for text in texts]
    assert counter.count(texts).tolist() == list(map(len, expected))
    for text, ids in zip(texts, expected):
        assert [token for chunk in encoder.encode(text) for token in chunk] == ids
        assert "".join(
            decoder.decode(np.array(ids, int))
        ) == reference_tokenizer.decode(ids, skip_special_tokens=False)


def random_merges(seed: int) -> list[tuple[int, int, int]]:
    rng, merges = random.Random(seed), {}
    for _ in range(14):
        merges.setdefault(
            (rng.randrange(3 + len(merges)), rng.randrange(3 + len(merges) // 2)),
            3 + len(merges),
        )
    return [(*pair, merged) for pair, merged in merges.items()]


def reference_bpe_merge(
    symbols: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    text = "".join(map(chr, symbols))
    for left, right, merged in merges:
        text = text.replace(chr(left) + chr(right), chr(merged))
    return list(map(ord, text))


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_edge_case_and_long_texts_match_reference(name):
    assert_matches_reference_tokenizer(name, EDGE_CASE_TEXTS + LONG_TEXTS)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_characters_handled_by_builtin_pre_tokenizer_match_reference(name):
    code_points = [
        *range(0x530),
        *range(0x2000, 0x2070),
        *range(0x3000, 0x3100),
        *range(0x4E00, 0xA000, 97),
    ]
    assert_matches_reference_tokenizer(
        name, [f"A{chr(code)}b {chr(code)}1 .{chr(code) * 2}" for code in code_points]
    )


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("as't \n!1É"), max_size=4),
    st.sampled_from([WORDS, BYTES]),
)
def test_arbitrary_text_matches_reference(texts, name):
    assert_matches_reference_tokenizer(name, texts)


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 10**6))
def test_merge_transducer_and_array_merger_match_reference_bpe(seed):
    merges = random_merges(seed)
    rng = random.Random(seed)
    words = [rng.choices(range(3), k=length) for length in (1, 2, 7, 300)]
    expected = [reference_bpe_merge(word, merges) for word in words]
    assert [list(bpe.MergeTransducer(merges).run(word)) for word in words] == expected
    token_counts = ArrayMerger(merges).surviving_symbols(
        np.concatenate(words), np.array(list(map(len, words)))
    )
    assert token_counts.tolist() == list(map(len, expected))


def test_lookahead_covers_backward_cascading_merges():
    merges = [(symbol, symbol + 1, 100 + symbol) for symbol in reversed(range(9))]
    assert (
        reference_bpe_merge(list(range(9)), merges)[0]
        != reference_bpe_merge(list(range(10)), merges)[0]
    )
    assert bpe.required_lookahead(merges) == 9
    with pytest.raises(ValueError, match="later merge"):
        bpe.required_lookahead([(5, 0, 6), (0, 1, 5)])


def test_merge_transducer_streams_tokens_from_unbounded_input():
    assert (
        list(
            islice(bpe.MergeTransducer([(0, 1, 2), (2, 2, 3)]).run(cycle([0, 1])), 1000)
        )
        == [3] * 1000
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(49_000, 50_300), max_size=12),
    st.sampled_from([WORDS, BYTES]),
)
def test_incremental_decoding_handles_split_characters_and_unknown_ids(ids, name):
    reference_tokenizer, _, decoder, _ = tools(name)
    assert "".join(
        decoder.decode(np.array(ids, int), step=1)
    ) == reference_tokenizer.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_pre_tokenizer():
    config = json.loads(Path(tokenizer_file(BYTES)).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="Whitespace"):
        Vocabulary(json.dumps(config | {"pre_tokenizer": {"type": "Whitespace"}}))


def test_token_queries_match_reference(spark, data_folder):
    folder = data_folder / "sf0.001"
    digests = []
    counts = []
    for row in pq.read_table(folder / "documents.parquet").to_pylist():
        ids = reference_token_ids(WORDS, row["text"])
        n_tokens = len(reference_token_ids(BYTES, row["text"]))
        texts = " ".join(map(str, ids)), tools(WORDS)[0].decode(
            ids, skip_special_tokens=False
        )
        digests.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
        counts.append(
            (
                row["doc_id"],
                len((row["text"] or "").encode()),
                n_tokens,
                n_tokens > 1024,
            )
        )
    assert collect_multiset(queries.token_digests(spark, str(folder))) == Counter(
        digests
    )
    assert collect_multiset(queries.token_counts(spark, str(folder))) == Counter(counts)


def test_round_trip_and_token_counts_for_edge_case_rows(spark):
    rows = [
        *enumerate([None, *EDGE_CASE_TEXTS, *LONG_TEXTS]),
        (None, "twice"),
        (None, "twice"),
    ]
    path = tokenizer_file(BYTES)
    assert collect_multiset(
        bpe.decode(bpe.encode(make_corpus(spark, rows), path), path)
    ) == Counter((doc_id, text or "") for doc_id, text in rows)
    expected = Counter(
        (doc_id, len((text or "").encode()), len(reference_token_ids(BYTES, text)))
        for doc_id, text in rows
    )
    assert collect_multiset(count_tokens(make_corpus(spark, rows), path)) == expected
    null_tokens_df = table(
        spark, "doc_id long, token_ids array<int>", [(1, None), (2, [None, 64])]
    )
    assert collect_multiset(bpe.decode(null_tokens_df, path)) == Counter(
        [(1, ""), (2, "a")]
    )
    assert (
        bpe.round_trip(make_corpus(spark, []), path).count()
        == count_tokens(make_corpus(spark, []), path).count()
        == 0
    )


def test_readable_decoding_replaces_end_of_word_markers_with_spaces(spark):
    result_df = bpe.round_trip(
        make_corpus(spark, [(1, "Überraschung,  Zoë!")]),
        tokenizer_file(WORDS),
        readable=True,
    )
    assert result_df.first().decoded_text == "überraschung , zoë !"
