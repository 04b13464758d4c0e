"""Pairwise comparison within a bucket, without loading the bucket into one task or materialising its pairs.

Core rows must be compared with every row in their bucket; non-core rows need not be compared with each other. Both
are split into blocks of bounded size. A tile is a pair of blocks, and each task emits a spanning forest of the matches
in its tiles.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import Batches, rebatch, map_batches
from farelake.llm.components import LINK_SCHEMA, UnionFind, spanning_forests

BLOCK_ROWS = 512
_TILE_BYTES_PER_CHUNK = 2**18

# Takes the left and right row indices of candidate pairs and returns a boolean mask of the matches.
Comparison = Callable[[np.ndarray, np.ndarray], np.ndarray]


def assign_tiles(is_core: Column, block_rows: int = BLOCK_ROWS) -> Column:
    """Compute a row's tile ids from its `vertex`, its `bucket`, and that bucket's `core_rows` and `other_rows`."""
    core_blocks, other_blocks = (
        F.ceil(F.col(name) / block_rows) for name in ("core_rows", "other_rows")
    )
    row_hash = F.xxhash64("vertex")
    total_blocks = core_blocks + other_blocks
    block = F.when(is_core, F.pmod(row_hash, core_blocks)).otherwise(
        core_blocks + F.pmod(row_hash, other_blocks)
    )
    peer_blocks = F.sequence(
        F.lit(0).cast("long"), F.when(is_core, total_blocks).otherwise(core_blocks) - 1
    )
    # Every tile also compares the rows within each block, so pair a block with itself only if it is the only block.
    peer_blocks = F.when(
        total_blocks > 1, F.array_remove(peer_blocks, block)
    ).otherwise(peer_blocks)
    return F.transform(
        peer_blocks,
        lambda peer: F.xxhash64(
            "bucket", F.least(block, peer), F.greatest(block, peer)
        ),
    )


def link_within_tiles(
    df: DataFrame, make_comparison: Callable[[pa.RecordBatch], Comparison]
) -> DataFrame:
    """Build a spanning forest per task that connects the `vertex` values of matching rows in the same `tile`.

    Rows whose vertices are equal or already connected are not compared, so a tile of n duplicates costs n comparisons.
    """

    def link_matches(batches: Batches) -> Batches:
        for chunk in rebatch(batches, _TILE_BYTES_PER_CHUNK, whole="tile"):
            tiles = chunk["tile"].to_numpy()
            compare = make_comparison(chunk)
            union_find = UnionFind(chunk["vertex"].to_numpy())
            indices, offset = np.arange(len(chunk)), 0
            while len(indices):
                offset += 1
                indices = indices[indices + offset < len(chunk)]
                indices = indices[tiles[indices] == tiles[indices + offset]]
                unconnected = indices[
                    union_find.roots(indices) != union_find.roots(indices + offset)
                ]
                matched = unconnected[compare(unconnected, unconnected + offset)]
                union_find.unite(matched, matched + offset)
            yield union_find.forest()

    # Sort by every column so that a retried task produces the same links.
    sorted_df = df.repartition("tile").sortWithinPartitions(
        "tile", *df.drop("tile").columns
    )
    return map_batches(
        sorted_df, lambda batches: spanning_forests(link_matches(batches)), LINK_SCHEMA
    )
