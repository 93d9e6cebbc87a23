"""Test graph algorithms and nearest-neighbour search against brute-force reference implementations."""

import itertools
import math
from random import Random

import numpy as np
import pytest

from tests.building import make_bronze_df, make_df, make_polls_df, make_bronze_row
from tests.comparing import assert_rows, collect_rows
from trendlake.analytics.network import (
    channel_alias_groups,
    channel_centrality,
    channel_communities,
)
from trendlake.operators import pagerank
from trendlake.operators.components import connected_components
from trendlake.operators.neighbours import nearest_neighbours
from trendlake.sources.export import Export


def reference_cooccurrence_matrix(poll_channels):
    """Return the sorted channel IDs and a matrix of shared poll counts for each channel pair."""
    channel_sets = [set(channels or ()) - {None} for channels in poll_channels]
    channel_ids = sorted(set().union(*channel_sets))
    incidence = np.array(
        [[channel in channels for channel in channel_ids] for channels in channel_sets],
        dtype=float,
    )
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    return channel_ids, weights


def reference_centrality(poll_channels):
    """Return (channel ID, degree, PageRank) for each channel, using power iteration."""
    channel_ids, weights = reference_cooccurrence_matrix(poll_channels)
    out_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(len(channel_ids), 1 / len(channel_ids))
    for _ in range(20):
        scores = 0.15 / len(channel_ids) + 0.85 * scores @ (
            out_weights / out_weights.sum(axis=1, keepdims=True)
        )
    return zip(channel_ids, (weights > 0).sum(axis=1).tolist(), scores.tolist())


def test_connected_components_match_reference_on_random_graph(spark):
    random = Random(1)
    edges = [(random.randrange(400), random.randrange(400)) for _ in range(260)] + [
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    roots = list(range(400))
    for source, destination in edges:
        low, high = sorted((roots[source], roots[destination]))
        roots = [low if root == high else root for root in roots]
    components_df = connected_components(make_df(spark, edges, "src INT, dst INT"))
    assert_rows(
        components_df, [(node, root) for node, root in enumerate(roots) if node != root]
    )


def test_alias_groups_resolve_long_rename_chain(spark):
    names = [f"name {i:03}" for i in range(600)]
    chain_rows = [
        make_bronze_row(pair[0], "02 10:00", 1, channel=name)
        for pair in itertools.pairwise(names)
        for name in pair
    ]
    other_rows = [
        make_bronze_row("x", "02 10:00", 1, channel="Name 000"),
        make_bronze_row(None, "02 10:00", 1, channel="no video"),
    ]
    groups_df = channel_alias_groups(make_bronze_df(spark, *chain_rows, *other_rows))
    assert_rows(
        groups_df,
        [(name, "name 000", 600, 599) for name in names]
        + [("Name 000", "Name 000", 1, 1)],
    )


def test_centrality_with_a_sharded_hub_and_isolated_channels(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "_EDGES_PER_SHARD", 4)
    random = Random(2)
    poll_channels = [
        ["hub", None, *(f"c{random.randrange(30)}" for _ in range(3))]
        for _ in range(40)
    ]
    poll_channels += [
        ["alone", "alone"],
        ["apart"],
        [],
        ["left", "right"],
        ["left", "right"],
    ]
    assert_rows(
        channel_centrality(make_polls_df(spark, poll_channels)),
        reference_centrality(poll_channels),
    )


def test_centrality_matches_reference_on_sample(spark, sample_export):
    polls_df = Export(spark, sample_export).polls
    poll_channels = [
        channels
        for (channels,) in collect_rows(
            polls_df.select("chart_items.snippet.channelid")
        )
    ]
    assert_rows(channel_centrality(polls_df), reference_centrality(poll_channels))


def test_hub_does_not_merge_planted_communities(spark):
    random = Random(3)
    poll_channels = [
        ["hub", *(f"{prefix}{n}" for n in random.sample(range(8), 4))]
        for prefix in "abcd"
        for _ in range(30)
    ]
    actual = collect_rows(
        channel_communities(
            make_polls_df(spark, [*poll_channels, ["a1", "b1"], ["alone"]])
        )
    )
    members = {}
    for channel, community, _ in actual:
        members.setdefault(community, set()).add(channel)
    expected = [{f"{prefix}{i}" for i in range(8)} for prefix in "abcd"] + [{"alone"}]
    assert sorted(sorted(group - {"hub"}) for group in members.values()) == sorted(
        map(sorted, expected)
    )
    assert all(
        community == min(members[community]) and size == len(members[community])
        for _, community, size in actual
    )


def test_sample_communities_have_high_modularity(spark, data_dir):
    polls_df = Export(spark, f"{data_dir}/sf0.1").polls
    channel_ids, weights = reference_cooccurrence_matrix(
        channels
        for (channels,) in collect_rows(
            polls_df.select("chart_items.snippet.channelid")
        )
    )
    community_by_channel = dict(
        collect_rows(channel_communities(polls_df).select("channel_id", "community_id"))
    )
    labels = np.array([community_by_channel[channel] for channel in channel_ids])
    strengths = weights.sum(axis=1)
    modularity_matrix = weights - np.outer(strengths, strengths) / weights.sum()
    assert modularity_matrix[labels[:, None] == labels].sum() / weights.sum() > 0.5


def _generate_clustered_points(random):
    duplicates = [(0.25, 0.5, 0.75)] * 100
    near_duplicates = [
        tuple(0.4 + random.random() * 1e-9 for _ in range(3)) for _ in range(100)
    ]
    return (
        duplicates
        + near_duplicates
        + [(0.0, 0.0, 0.0), (1.0, 1.0, 1.0), (0.25, 0.5, 0.7500001)]
    )


@pytest.mark.parametrize(
    "make_points",
    [
        lambda random: [
            tuple(random.random() ** 3 for _ in range(3)) for _ in range(400)
        ],
        lambda random: list(itertools.product([0.0, 0.25, 0.5, 1.0], repeat=3)) * 2,
        _generate_clustered_points,
        lambda random: [(0.0, 0.0, 0.0), (1.0, 1.0, 1.0), (1.0, 1.0, 1.0)],
        lambda random: [(0.5, 0.5, 0.5)],
    ],
    ids=[
        "uneven",
        "ties on cell borders",
        "copies and outliers",
        "fewer than k",
        "single",
    ],
)
def test_nearest_neighbours_are_exact(spark, make_points):
    points = list(enumerate(make_points(Random(4))))
    points_df = make_df(
        spark,
        [(point_id, *point) for point_id, point in points],
        "id INT, x DOUBLE, y DOUBLE, z DOUBLE",
    )
    expected = []
    for point_id, point in points:
        squared_diffs = {
            other_id: [(a - b) * (a - b) for a, b in zip(point, other)]
            for other_id, other in points
            if other_id != point_id
        }
        nearest = sorted(
            (math.sqrt(x + y + z), other_id)
            for other_id, (x, y, z) in squared_diffs.items()
        )[:5]
        expected += [
            (point_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(nearest, 1)
        ]
    assert_rows(nearest_neighbours(points_df, "id", ["x", "y", "z"], 5), expected)
