"""Tests for SimHash against a bit-by-bit reference implementation and brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from farelake.llm.components import connected_components
from farelake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    hamming_links,
    find_near_duplicates,
)
from farelake.session import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_words,
    random_text,
    reference_connected_components,
)
from tests.support.rows import collect_multiset, table


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_implementation():
    for text in [
        *EDGE_CASE_TEXTS,
        "One",
        "One Two",
        "a b c d",
        "x y z " * 23_000,
        random_text(1, 300),
    ]:
        assert fingerprint(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("max_distance, segments", [(3, 2), (7, 3)])
def test_hamming_links_preserve_connectivity_in_skewed_buckets(
    spark, max_distance, segments
):
    rng = random.Random(3)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    bit_flips = (
        rng.sample(range(rng.choice([24, 64])), rng.randint(0, 2 * max_distance))
        for _ in range(700)
    )
    hashes = {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    signed_hashes = [value - 2**64 * (value >> 63) for value in hashes]
    expected_edges = [
        (left, right)
        for left, right in combinations(signed_hashes, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]
    with Scratch(spark) as scratch:
        vertices_df = table(spark, "vertex long", [(value,) for value in signed_hashes])
        components = dict(
            connected_components(
                hamming_links(vertices_df, scratch, max_distance, segments, 8), scratch
            ).collect()
        )
    assert {
        value: components.get(value, value) for value in signed_hashes
    } == reference_connected_components(signed_hashes, expected_edges)


def test_duplicate_groups_match_brute_force_including_edge_cases(
    spark, without_broadcasts
):
    texts = dict(
        enumerate(
            [
                None,
                *EDGE_CASE_TEXTS,
                *(
                    replace_words(random_text(seed % 3, 400), seed)
                    for seed in range(40)
                ),
            ]
        )
    )
    hashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_connected_components(
        hashes,
        (
            pair
            for pair in combinations(hashes, 2)
            if (hashes[pair[0]] ^ hashes[pair[1]]).bit_count() <= 3
        ),
    )
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", components[doc_id])
        for doc_id in [*texts, 20]
    ] + [(None, "0" * 16, 0)]
    assert len(set(components.values())) < len(set(hashes.values()))
    assert collect_multiset(
        find_near_duplicates(
            make_corpus(spark, [*texts.items(), (20, texts[20]), (None, "")])
        )
    ) == Counter(expected)


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(spark):
    docs_df = make_corpus(
        spark,
        [
            (1, "a b c"),
            (1, "a b c"),
            (2, "A  b c"),
            (1, "other words here"),
            (4, None),
            (5, ""),
            (None, "z"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(1, "a b c"), (1, "other words here"), (4, None), (None, "z")]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus(spark, [])).count() == 0
