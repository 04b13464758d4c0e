"""Corpus-wide deduplication of exact and near-duplicate lines.

1. Exact duplicates collapse into one distinct line, and MinHash LSH assigns similar lines to the same buckets.
2. Each line in a bucket is verified against a single leader, which resolves large duplicate groups in linear time.
3. If a bucket still spans several components, lines outside the largest are verified against all other lines in it.
4. Union-find merges the verified edges into connected components, and the first line of each component is kept.

This is equivalent to verifying every pair in every bucket, without materializing those pairs. Text is fetched for
verification only for lines that share a bucket; all other lines are shuffled as hashes. The input is scanned three
times, so it should be materialized.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import (
    Batches,
    to_list_array,
    rebatch,
    map_batches,
    run_starts,
)
from farelake.llm.components import connected_components, with_component
from farelake.llm.corpus import document_key, select_texts, bind_once, join_findings
from farelake.llm.minhash import LineSimilarity
from farelake.llm.tiles import BLOCK_ROWS, link_within_tiles, assign_tiles
from farelake.operators.joins import skew_join
from farelake.session import Scratch, materialize

BAND_KEYS_PER_SHARD = 1_000_000
_MIN_SHARDS = 512
_KEY_BYTES_PER_CHUNK = 2**20
_TEXT_BYTES_PER_PACK = 4 * 2**20
_SPARK_HASH_SEED = 42
_BLANKS = " \t\r\f\v"


def deduplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the zero-based `removed_lines` indices for each row.

    Lines are split on line feeds. Each duplicate group keeps its first line in the document with the smallest id,
    with null ids sorting first. Blank lines and null or empty texts are preserved, and a text with all its lines
    removed becomes empty. Lines are never truncated. Rows with the same id and text are treated as one document and
    get identical results. Other columns are ignored, and empty input yields empty output.
    """
    joined_df = join_findings(docs, _find_removed_lines(docs, similarity, block_rows))
    return joined_df.select(
        F.col("document.doc_id"),
        _remaining_text().alias("text"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return all rows and columns of `docs`, with `text` deduplicated as in `deduplicate_lines`."""
    joined_df = join_findings(docs, _find_removed_lines(docs, similarity, BLOCK_ROWS))
    return joined_df.select(
        F.col("row").withField("text", _remaining_text()).alias("row")
    ).select("row.*")


def _remaining_text() -> Column:
    """Build an expression for `row.text` without the lines listed in `removed_lines`."""

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = bind_once(F.split("row.text", "\n"), join_retained_lines)
    return F.when(F.col("removed_lines").isNull(), F.col("row.text")).otherwise(
        deduplicated_text
    )


def _find_removed_lines(
    docs: DataFrame, similarity: LineSimilarity, block_rows: int
) -> DataFrame:
    """Return `removed_lines` for each `document` that has lines to remove."""
    with Scratch(docs.sparkSession) as scratch:
        occurrences = scratch.store(_line_occurrences(docs))
        members = scratch.store(_bucket_members(docs, similarity, occurrences.count()))
        candidates = scratch.store(_find_candidate_lines(occurrences, members))
        texts = scratch.store(
            _fetch_texts(docs, candidates.filter("leader IS NOT NULL"))
        )

        def find_verified_edges(tiled_df: DataFrame) -> DataFrame:
            return link_within_tiles(
                tiled_df, lambda batch: similarity.comparison(batch["line"].to_pylist())
            )

        leader_components = connected_components(
            find_verified_edges(_build_leader_tiles(texts, block_rows, scratch)),
            scratch,
        )
        labelled_members = scratch.store(
            members.join(
                with_component(texts.select("hash", "vertex"), leader_components),
                "hash",
            )
        )
        extra_edges = find_verified_edges(
            _build_split_bucket_tiles(labelled_members, texts, block_rows, scratch)
        )
        components = connected_components(leader_components.union(extra_edges), scratch)

        labelled_lines = scratch.store(with_component(candidates, components))
        representatives = scratch.store(
            labelled_lines.groupBy("component").agg(F.min("first").alias("keeper"))
        )
        representative_by_line = scratch.store(
            skew_join(labelled_lines, representatives, ["component"]).select(
                "hash", "check", "keeper"
            )
        )
        duplicates = skew_join(
            occurrences, representative_by_line, ["hash", "check"]
        ).filter("place != keeper")
        line_numbers = F.sort_array(F.collect_set("place.line_no")).alias(
            "removed_lines"
        )
        return materialize(
            duplicates.groupBy(F.col("place.document").alias("document")).agg(
                line_numbers
            )
        )


def _line_occurrences(docs: DataFrame) -> DataFrame:
    """Return the position (`place`) of each non-blank line and its 128-bit content hash (`hash` and `check`)."""
    lines = select_texts(docs).select(document_key().alias("document"), "text")
    lines = lines.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.ltrim("line", F.lit(_BLANKS)) != "").select(
        F.xxhash64("line").alias("hash"),
        F.xxhash64(F.lit("check"), "line").alias("check"),
        F.struct("document", "line_no").alias("place"),
    )


def _bucket_members(
    docs: DataFrame, similarity: LineSimilarity, line_count: int
) -> DataFrame:
    """Return `bucket`, `hash` and `leader` (the smallest colliding hash) for each line with a band collision.

    Almost all band keys are unique, so they are shuffled as packed arrays and only collisions are expanded into rows.
    """
    num_shards = max(
        math.ceil(line_count * similarity.bands / BAND_KEYS_PER_SHARD), _MIN_SHARDS
    )
    packed_keys = map_batches(
        select_texts(docs).select("text"),
        lambda batches: _pack_band_keys(batches, similarity, num_shards),
        "shard long, buckets array<long>, hashes array<long>",
    )
    partitioned_keys = packed_keys.repartition("shard").sortWithinPartitions("shard")
    members = map_batches(
        partitioned_keys, _find_band_collisions, "bucket long, hash long, leader long"
    )
    return members.groupBy("bucket", "hash").agg(F.min("leader").alias("leader"))


def _pack_band_keys(
    batches: Batches, similarity: LineSimilarity, num_shards: int
) -> Batches:
    """Pack band keys by shard. To limit skew, each chunk sends only one line per bucket to that bucket's shard.

    Buckets with multiple lines in the same chunk are also sent in full to a shard salted by those lines' hashes.
    """
    for chunk in rebatch(batches, _TEXT_BYTES_PER_PACK):
        lines = list(
            {
                line
                for text in chunk["text"].to_pylist()
                for line in text.split("\n")
                if line.lstrip(_BLANKS)
            }
        )
        hashes = np.array(
            [xxhash.xxh64_intdigest(line, _SPARK_HASH_SEED) for line in lines],
            np.uint64,
        ).view(np.int64)
        band_keys = similarity.band_keys(lines).ravel()
        buckets, hashes, starts, has_collision = _sort_by_bucket(
            band_keys, hashes.repeat(similarity.bands)
        )
        leaders = np.minimum.reduceat(hashes, starts)
        salts = np.repeat(
            np.add.reduceat(hashes, starts), np.diff(starts, append=len(hashes))
        )

        shard_ids = (
            np.concatenate([buckets[starts], (buckets ^ salts)[has_collision]])
            % num_shards
        )
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
        )
        shard_starts = run_starts(shard_ids[order])
        yield pa.record_batch(
            {
                "shard": shard_ids[order[shard_starts]],
                "buckets": to_list_array(
                    np.concatenate([buckets[starts], buckets[has_collision]])[order],
                    shard_starts,
                ),
                "hashes": to_list_array(
                    np.concatenate([leaders, hashes[has_collision]])[order],
                    shard_starts,
                ),
            }
        )


def _find_band_collisions(batches: Batches) -> Batches:
    for chunk in rebatch(batches, _KEY_BYTES_PER_CHUNK, whole="shard"):
        buckets, hashes = (
            chunk[name].flatten().to_numpy() for name in ("buckets", "hashes")
        )
        buckets, hashes, starts, has_collision = _sort_by_bucket(buckets, hashes)
        leaders = np.repeat(
            np.minimum.reduceat(hashes, starts), np.diff(starts, append=len(hashes))
        )
        yield pa.record_batch(
            {
                "bucket": buckets[has_collision],
                "hash": hashes[has_collision],
                "leader": leaders[has_collision],
            }
        )


def _sort_by_bucket(buckets: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return both arrays sorted by bucket, the bucket start offsets, and a mask of entries in multi-line buckets."""
    order = np.argsort(buckets)
    buckets, hashes = buckets[order], hashes[order]
    starts = run_starts(buckets)
    has_collision = np.minimum.reduceat(hashes, starts) != np.maximum.reduceat(
        hashes, starts
    )
    return (
        buckets,
        hashes,
        starts,
        np.repeat(has_collision, np.diff(starts, append=len(hashes))),
    )


def _find_candidate_lines(occurrences: DataFrame, members: DataFrame) -> DataFrame:
    """Return distinct lines that repeat or collide, with `first` position, nullable `leader` and a new `vertex` id."""
    distinct_lines = occurrences.groupBy("hash", "check").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    leaders = members.groupBy("hash").agg(F.min("leader").alias("leader"))
    candidates = distinct_lines.join(leaders, "hash", "left").filter(
        "copies > 1 OR leader IS NOT NULL"
    )
    return candidates.withColumn("vertex", F.monotonically_increasing_id())


def _fetch_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's `hash`, `leader` and `vertex`, with the `line` text read from its first occurrence."""
    candidates_by_doc = candidates.groupBy(
        F.col("first.document").alias("document")
    ).agg(
        F.collect_list(F.struct("first.line_no", "hash", "leader", "vertex")).alias(
            "wanted"
        )
    )
    keyed_docs = select_texts(docs).select(document_key().alias("document"), "text")

    def extract_lines(all_lines: Column) -> Column:
        return F.transform(
            "wanted", lambda line: line.withField("line", all_lines[line["line_no"]])
        )

    line_texts = keyed_docs.join(candidates_by_doc, "document").select(
        F.inline(bind_once(F.split("text", "\n"), extract_lines))
    )
    return line_texts.drop("line_no")


def _build_leader_tiles(
    texts: DataFrame, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Build tiles that each pair a leader with a block of the lines assigned to it."""
    member_counts = (
        texts.filter("leader != hash")
        .groupBy("leader")
        .count()
        .toDF("bucket", "other_rows")
    )
    memberships = texts.select(
        "*", F.explode(F.array_distinct(F.array("hash", "leader"))).alias("bucket")
    )
    members_with_counts = skew_join(
        memberships, scratch.store(member_counts), ["bucket"]
    ).withColumn("core_rows", F.lit(1))
    tiles = assign_tiles(F.col("bucket") == F.col("hash"), math.ceil(block_rows / 2))
    return members_with_counts.select(F.explode(tiles).alias("tile"), "vertex", "line")


def _build_split_bucket_tiles(
    members: DataFrame, texts: DataFrame, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Build tiles that compare each line outside a bucket's largest component with every line in that bucket.

    Buckets from different bands with identical members are deduplicated, so they are processed only once.
    """
    tie_breaker = F.xxhash64("component") / 2.0**65
    split_buckets = (
        members.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("lines"), F.bit_xor(F.xxhash64("vertex")).alias("roster")
        )
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.col("lines") + tie_breaker).alias("largest"),
            (F.sum("lines") - F.max("lines")).alias("core_rows"),
            F.max("lines").alias("other_rows"),
            F.bit_xor("roster").alias("roster"),
        )
        .filter("core_rows > 0")
        .groupBy("roster", "largest", "core_rows", "other_rows")
        .agg(F.min("bucket").alias("bucket"))
    )
    tiles = assign_tiles(F.col("component") != F.col("largest"), block_rows)
    tiled_df = skew_join(
        members, scratch.store(split_buckets.drop("roster")), ["bucket"]
    )
    tiled_df = tiled_df.select("vertex", "component", tiles.alias("tiles"))
    tiles_with_text = tiled_df.join(texts.select("vertex", "line"), "vertex")
    return tiles_with_text.select(
        F.explode("tiles").alias("tile"), F.col("component").alias("vertex"), "line"
    )
