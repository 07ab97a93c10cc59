"""Compare connected components and PageRank scores with directly computed results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.helpers import make_df, collect_as_dict, run_sql
from viewlytics.operators import graph
from viewlytics.queries import catalogue, sql
from viewlytics.scratch import BROADCAST_LIMIT_SETTING
from viewlytics.session import temporary_settings


def group_by_label(labels: dict) -> set[frozenset]:
    groups = defaultdict(set)
    for node, label in labels.items():
        groups[label].add(node)
    return set(map(frozenset, groups.values()))


def test_connected_components_of_long_chains_and_hubs_without_broadcast(
    spark, monkeypatch
):
    shuffled = random.Random(0).sample(range(2000, 3000), 1000)
    chains = [list(range(1000)), shuffled, [-5, -6]]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges += [(5000, leaf) for leaf in range(5001, 6000)] + [(-6, -5), (9000, 9000)]
    a, b = zip(*edges, strict=True)
    monkeypatch.setattr(graph, "ARROW_BATCHES_AT_ONCE", 1)
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
    }
    with temporary_settings(spark, settings):
        labels = collect_as_dict(
            graph.connected_components(make_df(spark, a=a, b=b)), "node", "component"
        )
    assert group_by_label(labels) == set(map(frozenset, [*chains, range(5000, 6000)]))


def test_nodes_without_shared_link_form_singleton_components(spark):
    node_links = make_df(spark, node=[1, 2, 3, 4], link=[None, None, "x", "y"])
    labels = collect_as_dict(
        graph.group_by_shared_link(node_links), "node", "component"
    )
    assert len(group_by_label(labels)) == 4


def reference_pagerank(nodes: list, edge_weights: Counter) -> dict:
    index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edge_weights.items():
        transition_matrix[index[source], index[target]] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_vector
    )
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_page_rank_with_cycles_dangling_and_isolated_nodes(spark, broadcast_limit):
    edge_weights = Counter(
        {(0, 1): 1, (1, 0): 1, (2, 0): 5, (2, 3): 1, (4, 5): 1, (5, 6): 1, (6, 7): 2}
    )
    source, target = zip(*edge_weights, strict=True)
    edges = make_df(
        spark, source=source, target=target, weight=list(edge_weights.values())
    )
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        scores = collect_as_dict(
            graph.page_rank(make_df(spark, node=range(12)), edges), "node", "score"
        )
    assert scores == pytest.approx(
        reference_pagerank(list(range(12)), edge_weights), rel=1e-3
    )


def test_title_flow_rank(spark, awkward_dir):
    title_sequences = run_sql(
        awkward_dir,
        f"""SELECT list(event_type ORDER BY event_time, event_type) AS titles
            FROM (SELECT DISTINCT {sql.KEY_COLUMN_LIST}, event_time FROM {sql.ACCOUNT_VIEWS})
            WHERE session_id IS NOT NULL AND event_type IS NOT NULL GROUP BY user_id, session_id""",
    )["titles"].to_pylist()
    transitions = Counter(
        (a, b) for titles in title_sequences for a, b in pairwise(titles) if a != b
    )
    titles = sorted({title for titles in title_sequences for title in titles})

    ranked = catalogue.title_flow_rank(spark, awkward_dir).toArrow()
    scores = collect_as_dict(ranked, "event_type", "flow_score")
    assert scores == pytest.approx(reference_pagerank(titles, transitions), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
    inbound_counts = {
        t: sum(n for (_, target), n in transitions.items() if target == t)
        for t in titles
    }
    assert collect_as_dict(ranked, "event_type", "moves_in") == inbound_counts
