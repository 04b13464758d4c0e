"""Tests for batching, connected components and tiling."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.llm.batches import rebatch, split_text_batches
from farelake.llm.components import UnionFind, connected_components
from farelake.llm.tiles import assign_tiles
from farelake.session import Scratch
from tests.llm.support import reference_connected_components
from tests.support.rows import session_settings, table


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 7), st.integers(1, 80))
def test_rebatch_preserves_order_and_does_not_split_groups(keys, batch_rows, size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    chunks = [batch["key"].to_pylist() for batch in rebatch(batches, size, whole="key")]
    assert sum(chunks, []) == sorted(keys)
    assert all(previous[-1] != current[0] for previous, current in pairwise(chunks))


def test_split_text_batches_limits_size_without_splitting_texts():
    texts = ["a" * 4, None, "b" * 30, "", "c" * 4, "d" * 4]
    chunks = [
        batch["text"].to_pylist()
        for batch in split_text_batches([pa.record_batch({"text": texts})], size=10)
    ]
    assert chunks == [texts[:3], texts[3:]]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), max_size=25))
def test_union_find_maps_each_value_to_set_minimum(edges):
    values = np.array(edges, np.int64).ravel()
    union_find = UnionFind(values)
    union_find.unite(np.arange(0, len(values), 2), np.arange(1, len(values), 2))
    expected = reference_connected_components(values.tolist(), edges)
    assert dict(zip(*union_find.forest().to_pydict().values())) == {
        key: root for key, root in expected.items() if key != root
    }


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *pairwise(chain),
        *((9999, leaf) for leaf in range(1000, 1200)),
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    expected = reference_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    edges_df = table(
        spark,
        "a long, b long",
        random.Random(2).sample(edges, len(edges)) + [(None, 1)],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), Scratch(spark) as scratch:
        actual = connected_components(edges_df, scratch).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("core, rows", [(40, 200), (35, 35), (1, 60), (6, 6), (2, 7)])
def test_tiles_are_bounded_and_pair_each_core_row_with_every_row(spark, core, rows):
    bucket_df = spark.range(rows).selectExpr(
        "id AS vertex", "7L AS bucket", f"{core} core_rows", f"{rows - core} other_rows"
    )
    tiled_df = bucket_df.select(
        "vertex", F.explode(assign_tiles(F.col("vertex") < core, 10)).alias("tile")
    )
    tiles = [
        sorted(members)
        for _, members in tiled_df.groupBy("tile")
        .agg(F.collect_list("vertex"))
        .collect()
    ]
    covered_pairs = {pair for members in tiles for pair in combinations(members, 2)}
    assert all(
        (left, right) in covered_pairs
        for left in range(core)
        for right in range(left + 1, rows)
    )
    assert max(map(len, tiles)) < 40
