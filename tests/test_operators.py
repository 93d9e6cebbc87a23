"""Test the generic DataFrame operators against pure-Python reference implementations."""

import math
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from trendlake.operators.dedup import dedup_by_key, keep_max_by_key
from trendlake.operators.joins import skew_join, find_missing_rows, find_unmatched_rows
from trendlake.operators.ranking import (
    exact_median,
    order_statistics,
    percentile_position,
    with_rank,
)
from trendlake.operators.running import earlier, later, with_running_aggregates

FEW_EXAMPLES = settings(max_examples=8, deadline=None, derandomize=True)

KEYS = st.sampled_from([None, "a", "A"])
SMALL = st.none() | st.integers(-3, 3)
TRIPLE_ROWS = st.lists(st.tuples(KEYS, SMALL, SMALL), min_size=20)
TRIPLE_SCHEMA = "key STRING, first INT, second INT"


def group_rows_by_key(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    return groups


@FEW_EXAMPLES
@given(rows=TRIPLE_ROWS, tasks=st.integers(1, 5))
def test_deduplication_keeps_one_intact_row_per_key(spark, rows, tasks):
    df = make_df(spark, rows, TRIPLE_SCHEMA).repartition(tasks)
    groups = group_rows_by_key(rows).values()
    min_rows = [
        min(group, key=lambda row: [(n is None, n) for n in (row[2], row[1])])
        for group in groups
    ]
    max_rows = [
        max(group, key=lambda row: [(n is not None, n) for n in (row[2], row[1])])
        for group in groups
    ]
    assert_rows(dedup_by_key(df, ["key"], ["second"]), min_rows)
    assert_rows(keep_max_by_key(df, ["key"], ["second"]), max_rows)
    arbitrary_rows = collect_rows(dedup_by_key(df, ["key"]))
    assert set(arbitrary_rows) <= set(rows) and len(arbitrary_rows) == len(
        group_rows_by_key(arbitrary_rows)
    ) == len(groups)


def test_null_keys_in_joins(spark):
    source_df = make_df(
        spark, [("a", 1), ("b", 2), ("b", 2), (None, 3)], "key STRING, value INT"
    )
    target_df = make_df(spark, [("a", 9), ("a", 9), (None, 3)], "key STRING, value INT")
    assert_rows(
        find_unmatched_rows(source_df, target_df, ["key"]),
        [("b", 2), ("b", 2), (None, 3)],
    )
    assert_rows(
        skew_join(source_df, target_df, ["key"], "left_semi"), [("a", 1), (None, 3)]
    )
    assert_rows(find_missing_rows(source_df, target_df), [("a", 1), ("b", 2)])


@FEW_EXAMPLES
@given(
    pairs=st.lists(st.tuples(KEYS, SMALL), min_size=20),
    block_size=st.sampled_from([None, 1, 4, 1000]),
)
def test_running_aggregates_span_block_boundaries(spark, pairs, block_size):
    rows = [(key, position, value) for position, (key, value) in enumerate(pairs)]
    result_df = with_running_aggregates(
        make_df(spark, rows, TRIPLE_SCHEMA),
        ["key"],
        ["first"],
        F.floor(F.col("first") / block_size) if block_size else None,
        total=earlier(F.sum, "second"),
        previous=earlier(F.max, "first"),
        coming_low=later(F.min, "second"),
    )
    expected = []
    for group in group_rows_by_key(rows).values():
        for index, row in enumerate(group):
            preceding, following = (
                [n for *_, n in frame if n is not None]
                for frame in (group[:index], group[index + 1 :])
            )
            previous = group[index - 1][1] if index else None
            expected.append(
                (
                    *row,
                    sum(preceding) if preceding else None,
                    previous,
                    min(following, default=None),
                )
            )
    assert_rows(result_df, expected)


@FEW_EXAMPLES
@given(
    rows=st.lists(
        st.tuples(KEYS, SMALL | st.integers(1000, 1030) | st.integers(-(2**45), 2**45)),
        min_size=30,
    )
)
def test_order_statistics_are_exact(spark, rows):
    df = make_df(spark, rows, "key STRING, value BIGINT")
    groups = group_rows_by_key(row for row in rows if row[1] is not None)
    values_by_key = {
        key: sorted(value for _, value in group) for key, group in groups.items()
    }
    assert_rows(
        exact_median(df, ["key"], "value"),
        [
            (
                key,
                len(values),
                statistics.fmean(values),
                float(statistics.median(values)),
            )
            for key, values in values_by_key.items()
        ],
    )
    percentiles_df = order_statistics(
        df, ["key"], "value", low=percentile_position(10), top=percentile_position(100)
    )
    assert_rows(
        percentiles_df.select("key", "low", "top"),
        [
            (key, values[math.ceil(len(values) / 10) - 1], values[-1])
            for key, values in values_by_key.items()
        ],
    )


@FEW_EXAMPLES
@given(
    scores=st.lists(
        st.sampled_from([None, 0.0, 0.5, 0.5001]) | st.floats(-1e300, 1e300),
        min_size=20,
    )
)
def test_ties_share_a_rank(spark, scores):
    ranked_df = with_rank(
        make_df(spark, enumerate(scores), "id INT, score DOUBLE"), "score"
    )
    non_null_scores = [score for score in scores if score is not None]
    expected_ranks = [
        None if score is None else 1 + sum(other > score for other in non_null_scores)
        for score in scores
    ]
    assert_rows(ranked_df.select("id", "rank"), enumerate(expected_ranks))
