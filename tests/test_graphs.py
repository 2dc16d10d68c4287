import random

import numpy as np
import pytest

from shoptide.operators.graphs import find_connected_components, page_rank
from tests.support import frame, in_order, rows_of

pytestmark = pytest.mark.usefixtures("fine_shares")


def test_connected_components_of_chain_star_and_disjoint_pairs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    chain, (hub, *spokes), pairs = (
        nodes[:150],
        nodes[150:380],
        list(zip(nodes[380::2], nodes[381::2])),
    )
    edges = [
        *zip(chain, chain[1:]),
        *((hub, spoke) for spoke in spokes),
        *pairs,
        *pairs,
        (999, 999),
    ]
    expected = [
        (node, min(group))
        for group in (chain, [hub, *spokes], *pairs)
        for node in group
        if node != min(group)
    ]
    assert rows_of(
        find_connected_components(frame(spark, "node bigint, other bigint", edges))
    ) == in_order(expected)


def test_page_rank_matches_power_iteration(spark):
    rng, num_nodes = random.Random(1), 120
    weights = np.zeros((num_nodes, num_nodes))
    weights[0, 1:100] = 1
    for _ in range(150):
        weights[rng.randrange(1, 90), rng.randrange(110)] = rng.randint(1, 5)
    edges = [
        (int(node), int(target), int(weights[node, target]))
        for node, target in zip(*weights.nonzero())
    ]
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        scores = (
            0.85 * scores @ (weights / weights.sum(axis=1, keepdims=True))
            + 0.15 / num_nodes
        )

    nodes_df = frame(spark, "node int", zip(range(num_nodes)))
    ranks_df = page_rank(
        nodes_df,
        frame(spark, "node int, target int, weight int", edges),
        iterations=7,
        damping=0.85,
    )
    assert [score for _, score in rows_of(ranks_df)] == pytest.approx(scores, rel=1e-12)
