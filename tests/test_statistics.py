"""Tests comparing exact statistics with pandas and natural breaks with a brute-force reference."""

from fractions import Fraction
from itertools import combinations, pairwise

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.operators.histograms import describe
from farelake.operators.natural_breaks import (
    natural_breaks,
    optimal_classes,
    with_natural_class,
)
from tests.support.rows import collect_multiset, table


def classify_by_brute_force(values, weights, num_classes):
    def sum_squared_error(start, end):
        members = [
            value
            for value, weight in zip(values[start:end], weights[start:end])
            for _ in range(weight)
        ]
        return sum(
            (value - Fraction(sum(members), len(members))) ** 2 for value in members
        )

    splits = combinations(range(1, len(values)), min(num_classes, len(values)) - 1)
    best_cuts = min(
        splits,
        key=lambda cuts: (
            sum(sum_squared_error(*span) for span in pairwise((0, *cuts, len(values)))),
            cuts,
        ),
    )
    return [sum(index >= cut for cut in best_cuts) for index in range(len(values))]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(-6, 12), st.integers(1, 3), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_optimal_classes_match_brute_force_including_ties(weight_by_value, num_classes):
    values = sorted(weight_by_value)
    weights = [weight_by_value[value] for value in values]
    assert optimal_classes(values, weights, num_classes) == classify_by_brute_force(
        values, weights, num_classes
    )


def test_tie_breaking_is_exact_for_large_values_and_weights():
    assert optimal_classes(
        [10**15 + offset for offset in range(5)], [10**12] * 5, 4
    ) == [0, 1, 2, 3, 3]


def test_natural_breaks_are_computed_per_group(spark):
    amounts = {
        "busy": [0, 0, 0, 1, 2, 10, 11, 12, 50, 52, 200],
        "quiet": [3, 3, 9, None],
    }
    df = table(
        spark,
        "map string, amount bigint",
        [(group, amount) for group in amounts for amount in amounts[group]],
    )
    assert sorted(collect_multiset(natural_breaks(df, "amount", 4, per=["map"]))) == [
        ("busy", 0, 0, 2, 5),
        ("busy", 1, 10, 12, 3),
        ("busy", 2, 50, 52, 2),
        ("busy", 3, 200, 200, 1),
        ("quiet", 0, 3, 3, 2),
        ("quiet", 1, 9, 9, 1),
    ]
    classified_df = with_natural_class(df, "amount", 4, per=["map"]).where(
        "map = 'quiet'"
    )
    assert collect_multiset(classified_df, "amount", "class_no") == {
        (3, 0): 2,
        (9, 1): 1,
        (None, None): 1,
    }


def test_describe_matches_pandas(spark):
    columns = {
        "plain": [1.0, 2.0, 4.0, 10.0, None],
        "repeated": [2.5, 2.5, 2.5, -1.0, 7.0],
        "offset": [1e9, 1e9 + 0.5, 1e9 + 1, 1e9, 1e9],
        "single": [3.0, None, None, None, None],
        "absent": [None] * 5,
    }
    df = table(
        spark,
        ", ".join(f"{name} double" for name in columns),
        list(zip(*columns.values())),
    )
    column_stats = {
        metric: stats
        for metric, *stats in describe(df, list(columns), (25, 50, 75, 99)).collect()
    }
    for name, values in columns.items():
        expected = pd.Series(values, dtype=float).describe(
            percentiles=[0.25, 0.5, 0.75, 0.99]
        )
        assert column_stats[name] == [
            None if pd.isna(value) else pytest.approx(value, rel=1e-9)
            for value in expected
        ]
