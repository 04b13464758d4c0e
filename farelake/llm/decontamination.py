"""Detect benchmark test items in training documents, including edited copies.

Documents are joined to items on shared word n-grams (seeds), regardless of frequency. Smith-Waterman alignment around
the seeds then measures how much of the item a passage reproduces. The full set of corpus n-grams is never shuffled:
a bounded-size bitmap filter first drops nearly all n-grams that are not in the benchmark.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.alignment import MATCH, align
from farelake.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    run_starts,
    split_text_batches,
    window_hashes,
)
from farelake.llm.corpus import document_key, select_texts, join_findings
from farelake.operators.joins import skew_join
from farelake.session import Scratch, materialize

# 64 MB. A larger benchmark only causes more false positives, which the join then discards.
MAX_FILTER_BITS = 2**29
_FILTER_BITS_PER_GRAM = 4096

# Kana and Han characters are written without spaces, so each counts as a word.
_UNSPACED = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]")

_MATCH_FIELDS = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.int32(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_MATCHES = "array<struct<item_id: long, score: int, similarity: double, start: long, end: long>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A seed is an n-gram of `seed_words` words shared by the document and the item, ignoring case and punctuation.
    Alignment requires two distinct seeds, or one if the item has only one. Seeds are not filtered by document
    frequency, since the n-grams of a widespread leak are as common as those of a stock phrase.

    Alignment scores +2 per matching word and -1 per substitution, insertion or deletion. A match is a leak if it
    reaches `min_similarity` of the item's maximum score, or the score of `long_copy_words` consecutive matching words.
    Items of up to `short_item_words` words must match in full, and longer ones must reach at least that score.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    long_copy_words: int = 8
    short_item_words: int = 6

    def needed_score(self, item_length: int) -> float:
        """Return the minimum alignment score that counts as a leak for an item of `item_length` words."""
        min_words = min(self.min_similarity * item_length, self.long_copy_words)
        return MATCH * max(min_words, min(item_length, self.short_item_words))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the best match's `item_id` and `similarity`, and all `matches` per row of `docs`.

    `benchmark` has an integer `item_id` and a `text`. Each match holds an item, its best `score` and `similarity`, and
    the aligned character offsets `start` and `end`. Matches are sorted by descending similarity, then by item id.
    On either side, texts that are null, empty or shorter than a seed never match, and long texts are not truncated.
    Duplicate rows get identical results and other columns are ignored. An empty benchmark produces no matches, and
    empty `docs` returns an empty DataFrame.
    """
    joined_df = join_findings(select_texts(docs), _find_leaks(docs, benchmark, rule))
    best_match = F.get("matches", 0)
    return joined_df.select(
        "document.doc_id",
        best_match.isNotNull().alias("contaminated"),
        best_match["item_id"].alias("item_id"),
        best_match["similarity"].alias("similarity"),
        F.coalesce("matches", F.array().cast(_MATCHES)).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    return join_findings(docs, _find_leaks(docs, benchmark, rule), "left_anti").select(
        "row.*"
    )


def _find_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return `document` and `matches` for each document with at least one match."""
    keyed_docs = select_texts(docs).select(document_key().alias("document"), "text")
    with Scratch(docs.sparkSession) as scratch:
        items = scratch.store(_prepare_items(benchmark, rule.seed_words))
        min_seeds = F.least(F.size("grams"), F.lit(2)).alias("seeds_needed")
        seeds = scratch.store(
            items.select("item", min_seeds, F.explode("grams").alias("gram"))
        )
        hits = scratch.store(
            _find_ngram_hits(keyed_docs, _build_bit_filter(seeds), rule.seed_words)
        )

        seed_hits = skew_join(hits, seeds, ["gram"]).groupBy(
            "document", "item", "seeds_needed"
        )
        seed_hits = seed_hits.agg(F.collect_set("places").alias("places")).filter(
            F.size("places") >= F.col("seeds_needed")
        )
        pairs = scratch.store(
            seed_hits.select(
                "document", "item", F.sort_array(F.flatten("places")).alias("places")
            )
        )
        candidates = skew_join(pairs, items.drop("grams"), ["item"]).groupBy("document")
        candidates = scratch.store(
            candidates.agg(
                F.expr("collect_list(struct(item_id, words, places)) AS items")
            )
        )

        candidate_docs = join_findings(select_texts(docs), candidates, "inner").select(
            "document", "row.text", "items"
        )
        schema = f"document {keyed_docs.dtypes[0][1]}, matches {_MATCHES}"
        return materialize(
            map_batches(
                candidate_docs, lambda batches: _align_batches(batches, rule), schema
            ).distinct()
        )


def _word_hashes(text: str) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, _WORD.findall(_lowercase(text))), np.uint64
    )


def _lowercase(text: str) -> str:
    """Lowercase the text, preserving character offsets. Only the dotted capital I would expand to two characters."""
    return text.replace("İ", "i").lower()


def _prepare_items(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Deduplicate the items and add a surrogate key (`item`), word hashes (`words`) and distinct n-gram hashes (`grams`)."""

    def hash_items(batches: Batches) -> Batches:
        for batch in batches:
            words = [_word_hashes(text) for text in batch["text"].to_pylist()]
            ngrams = [np.unique(window_hashes(hashes, ngram_size)) for hashes in words]
            words, ngrams = _as_signed_lists(words), _as_signed_lists(ngrams)
            yield batch.drop_columns("text").append_column(
                "words", words
            ).append_column("grams", ngrams)

    items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
        .dropna(subset="text")
        .distinct()
    )
    items = items.withColumn("item", F.monotonically_increasing_id())
    return map_batches(
        items,
        hash_items,
        "item_id long, item long, words array<long>, grams array<long>",
    )


def _as_signed_lists(rows: list[np.ndarray]) -> pa.Array:
    return pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))


def _build_bit_filter(item_ngrams: DataFrame) -> np.ndarray:
    """Build a bitmap with a bit set for every benchmark n-gram. Tasks aggregate it in 4 kB blocks."""
    block_bits = 2**15
    num_bits = min(
        max(
            1 << (item_ngrams.count() * _FILTER_BITS_PER_GRAM).bit_length(), block_bits
        ),
        MAX_FILTER_BITS,
    )
    bit_index = F.pmod("gram", F.lit(num_bits))
    blocks = item_ngrams.groupBy(F.floor(bit_index / block_bits)).agg(
        F.bitmap_construct_agg(bit_index % block_bits)
    )
    bitmap = np.zeros((num_bits // block_bits, block_bits // 8), np.uint8)
    for block_index, block in blocks.collect():
        bitmap[block_index] = np.frombuffer(block, np.uint8)
    return bitmap.ravel()


def _find_ngram_hits(
    keyed_docs: DataFrame, bit_filter: np.ndarray, ngram_size: int
) -> DataFrame:
    """Return one row per `document` and n-gram that passes the filter, with its starting word offsets in `places`."""
    filter_broadcast = keyed_docs.sparkSession.sparkContext.broadcast(bit_filter)

    def scan_partition(batches: Batches) -> Batches:
        bitmap = filter_broadcast.value
        for batch in split_text_batches(batches):
            doc_ngrams = [
                window_hashes(_word_hashes(text), ngram_size)
                for text in batch["text"].to_pylist()
            ]
            ngrams = np.concatenate(doc_ngrams).view(np.int64)
            doc_offsets = np.cumsum([0, *map(len, doc_ngrams)])
            bit_indices = ngrams & (8 * len(bitmap) - 1)
            hit_indices = np.flatnonzero(
                bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1
            )
            hit_indices = hit_indices[np.argsort(ngrams[hit_indices], kind="stable")]
            row_indices = np.searchsorted(doc_offsets, hit_indices, side="right") - 1
            group_starts = np.union1d(
                run_starts(ngrams[hit_indices]), run_starts(row_indices)
            )
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row_indices[group_starts]),
                    "gram": ngrams[hit_indices[group_starts]],
                    "places": to_list_array(
                        hit_indices - doc_offsets[row_indices], group_starts
                    ),
                }
            )

    return map_batches(
        keyed_docs,
        scan_partition,
        f"document {keyed_docs.dtypes[0][1]}, gram long, places array<long>",
    )


def _align_batches(batches: Batches, rule: LeakRule) -> Batches:
    for batch in split_text_batches(batches):
        matches = [
            _find_matches(text, items, rule)
            for text, items in zip(batch["text"].to_pylist(), batch["items"])
        ]
        result = pa.record_batch(
            {
                "document": batch["document"],
                "matches": pa.array(matches, pa.list_(_MATCH_FIELDS)),
            }
        )
        yield result.filter([bool(doc_matches) for doc_matches in matches])


def _find_matches(text: str, items: pa.ListScalar, rule: LeakRule) -> list[tuple]:
    words = _word_hashes(text).view(np.int64)
    matches = []
    for item in items:
        item_words = item["words"].values.to_numpy()
        best = (0, 0, 0)
        # Beyond three times the item's length, gap penalties cancel out any possible score.
        for low, high in _merge_windows(
            item["places"].values.to_numpy(), reach=3 * len(item_words)
        ):
            score, start, end = align(item_words, words[low:high])
            best = max(
                best,
                (score, low + start, low + end),
                key=lambda alignment: alignment[0],
            )
        if best[0] >= rule.needed_score(len(item_words)):
            matches.append(
                (
                    item["item_id"].as_py(),
                    best[0],
                    best[0] / (MATCH * len(item_words)),
                    *best[1:],
                )
            )
    spans = np.array(
        [word.span() for word in _WORD.finditer(_lowercase(text))] if matches else []
    )
    matches.sort(
        key=lambda match: (-match[2], match[0] is None, match[0] or 0, *match[1:])
    )
    return [
        (*match, int(spans[start, 0]), int(spans[end - 1, 1]))
        for *match, start, end in matches
    ]


def _merge_windows(positions: np.ndarray, reach: int) -> Iterator[tuple[int, int]]:
    """Yield the intervals extending `reach` to either side of the sorted positions, merging any that overlap."""
    for cluster in np.split(
        positions, np.flatnonzero(np.diff(positions) > 2 * reach) + 1
    ):
        yield max(int(cluster[0]) - reach, 0), int(cluster[-1]) + reach
