"""Compare the message graph algorithms with single-machine reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from pulsemart.operators import graph, skew
from pulsemart.queries import messaging
from pulsemart.session import materialize
from tests import odd_data
from tests.compare import sorted_rows
from tests.events import make_logs, message


def reference_pagerank(events: list[dict]) -> list[tuple]:
    endpoints = [(row["user_id"], row.get("receiver_id")) for row in events]
    edges = [pair for pair in endpoints if None not in pair and pair[0] != pair[1]]
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for sender, receiver in edges:
        adjacency[nodes.index(sender), nodes.index(receiver)] += 1

    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(20):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    in_degrees = (adjacency > 0).sum(axis=0)
    return list(
        zip(
            nodes,
            [pytest.approx(s, rel=1e-10) for s in scores],
            in_degrees,
            strict=True,
        )
    )


def test_influence_rank_matches_reference_pagerank(spark, odd):
    assert sorted_rows(
        messaging.message_influence_rank(spark, odd)
    ) == reference_pagerank(odd_data.generate_log_rows())


def test_influence_rank_is_unchanged_when_scores_exceed_broadcast_limit(
    spark, odd, crowded
):
    assert sorted_rows(
        messaging.message_influence_rank(spark, odd)
    ) == reference_pagerank(odd_data.generate_log_rows())


def test_scores_within_broadcast_limit_are_not_broadcast_every_iteration(
    spark, monkeypatch, capsys
):
    def materialize_and_explain(df):
        materialized_df = materialize(df)
        df.explain()
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_and_explain)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 4000)
    messages = [message(sender, sender**2 % 50, "10:00") for sender in range(50)]
    assert sorted_rows(
        graph.pagerank(make_logs(spark, messages).messages)
    ) == reference_pagerank(messages)
    plans = capsys.readouterr().out
    assert plans.count("BroadcastExchange") == 0
    assert plans.count("ShuffledHashJoin") >= 20


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(0).sample(range(10, 1_000_000), 50_000)
    chain_messages = [
        message(sender, receiver, "10:00") for sender, receiver in pairwise(chain)
    ]
    disconnected_messages = [
        message(2, 1, None, loaded_at="10:00"),
        message(3, 3, "10:00"),
    ]
    components_df = graph.user_components(
        make_logs(spark, chain_messages + disconnected_messages).messages
    )
    min_user_id = min(chain)
    expected_chain_rows = [(user, min_user_id, len(chain)) for user in sorted(chain)]
    assert sorted_rows(components_df) == [(1, 1, 2), (2, 1, 2), *expected_chain_rows]
