"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two fingerprints are within Hamming distance d, at least one of their m segments is within distance d // m. Each
segment is therefore indexed in its own table and probed with a Hamming ball of that radius, and candidates are verified
on all 64 bits. With two 32-bit segments, a bucket has only a few random collisions even at ten billion documents.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import Batches, map_batches
from farelake.llm.components import connected_components, with_component
from farelake.llm.corpus import document_key, select_texts, join_findings
from farelake.llm.tiles import BLOCK_ROWS, Comparison, link_within_tiles, assign_tiles
from farelake.operators.joins import skew_join
from farelake.session import Scratch, materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 2
_SHINGLES_PER_COUNT = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than `shingle_words`
    words is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives. `component_id` is the
    smallest id in the row's connected component, and is null only if all ids in it are null. Null, empty and blank
    texts share fingerprint zero. Texts are never truncated, duplicate rows get identical results, other columns are
    ignored, and empty input yields empty output.
    """
    return _with_group_representative(
        docs, shingle_words, max_distance, segments
    ).select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("vertex"), BITS // 4, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` group, unchanged and only once if duplicated."""
    groups = _with_group_representative(docs, shingle_words, max_distance, segments)
    representatives = materialize(
        groups.filter("document = first")
        .groupBy("document")
        .agg(F.count("*").alias("repeats"))
    )
    deduplicated_df = join_findings(docs, representatives, "inner")
    if not representatives.filter("repeats > 1").isEmpty():
        deduplicated_df = deduplicated_df.dropDuplicates(["document"])
    return deduplicated_df.select("row.*")


def hamming_links(
    fingerprints: DataFrame,
    scratch: Scratch,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges connecting all fingerprints (distinct longs in `vertex`) within Hamming distance `max_distance`."""
    if not 2 <= segments <= BITS or not 0 <= max_distance <= BITS:
        raise ValueError(
            f"There must be 2 to {BITS} segments, and a distance of 0 to {BITS} bits"
        )
    entries = _probe_buckets(fingerprints, segments, radius=0)
    bucket_sizes = scratch.store(
        entries.groupBy("bucket").agg(F.count("*").alias("core_rows"))
    )
    matches = scratch.store(
        skew_join(
            _probe_buckets(fingerprints, segments, max_distance // segments),
            bucket_sizes,
            ["bucket"],
        )
    )

    # Every entry probes its own bucket, so a bucket with a single probe has no pairs to compare.
    candidate_buckets = matches.groupBy("bucket", "core_rows").agg(
        F.count_if(~F.col("is_entry")).alias("other_rows")
    )
    candidate_buckets = scratch.store(
        candidate_buckets.filter("core_rows + other_rows > 1").drop("core_rows")
    )
    candidates = skew_join(matches, candidate_buckets, ["bucket"])
    tiles = F.explode(assign_tiles(F.col("is_entry"), block_rows)).alias("tile")

    def build_distance_predicate(batch: pa.RecordBatch) -> Comparison:
        bits = batch["vertex"].to_numpy().view(np.uint64)
        return (
            lambda left, right: np.bitwise_count(bits[left] ^ bits[right])
            <= max_distance
        )

    return link_within_tiles(
        candidates.select(tiles, "vertex"), build_distance_predicate
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> DataFrame:
    """Return each row's `document` key, its fingerprint (`vertex`) and its group representative's key (`first`)."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "vertex": np.array(fingerprints, np.uint64).view(np.int64),
                }
            )

    keyed_docs = select_texts(docs).select(document_key().alias("document"), "text")
    doc_fingerprints = materialize(
        map_batches(
            keyed_docs,
            add_fingerprints,
            f"document {keyed_docs.dtypes[0][1]}, vertex long",
        )
    )
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("lacks_id"), "document")
    with Scratch(docs.sparkSession) as scratch:
        vertices = scratch.store(
            doc_fingerprints.groupBy("vertex").agg(F.min(sort_key).alias("rank"))
        )
        edges = hamming_links(
            vertices.select("vertex"), scratch, max_distance, segments
        )
        labelled_vertices = scratch.store(
            with_component(vertices, connected_components(edges, scratch))
        )
        representatives = scratch.store(
            labelled_vertices.groupBy("component").agg(
                F.min("rank")["document"].alias("first")
            )
        )
        representative_by_vertex = materialize(
            skew_join(labelled_vertices, representatives, ["component"]).select(
                "vertex", "first"
            )
        )
    return skew_join(doc_fingerprints, representative_by_vertex, ["vertex"])


def _probe_buckets(fingerprints: DataFrame, segments: int, radius: int) -> DataFrame:
    """Return each `bucket` within `radius` bits of each segment, with `is_entry` marking the fingerprint's own buckets.

    When two segment values are within `radius` bits of each other, only the larger probes the smaller.
    """
    bounds = [BITS * segment // segments for segment in range(segments + 1)]
    hamming_balls = [
        _hamming_ball(segment, start, end - start, radius)
        for segment, (start, end) in enumerate(zip(bounds, bounds[1:]))
    ]
    probes = fingerprints.select(
        "vertex", F.inline(F.array(*hamming_balls))
    ).withColumn("flip", F.explode("flips"))
    bucket = F.col("own").bitwiseXOR(F.col("flip"))
    return probes.filter(bucket <= F.col("own")).select(
        "vertex", bucket.alias("bucket"), (F.col("flip") == 0).alias("is_entry")
    )


def _hamming_ball(segment: int, bit_offset: int, width: int, radius: int) -> Column:
    segment_value = F.shiftrightunsigned("vertex", bit_offset).bitwiseAND(
        F.lit(2**width - 1).cast("long")
    )
    masks = F.lit(list(_flip_masks(width, radius))).cast("array<long>")
    return F.struct(
        (segment_value + segment * 2 ** (BITS // 2)).alias("own"), masks.alias("flips")
    )


def _flip_masks(width: int, radius: int) -> Iterator[int]:
    for distance in range(radius + 1):
        for bit_positions in combinations(range(width), distance):
            yield sum(1 << position for position in bit_positions)
