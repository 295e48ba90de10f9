"""Tests for the connected components and linear system solvers against direct solutions."""

from random import Random

import numpy as np
import pytest

from waybill.operators.components import connected_components
from waybill.operators.linear_systems import solve_absorbing_chain
from waybill.schemas import BIGINT, STRING


def test_connected_components_handles_long_chains_and_large_stars(frame):
    chain = [f"c{i:03}" for i in range(60)]
    Random(5).shuffle(chain)
    star = [(f"s{i:03}", "s999") for i in range(100)]
    edges = [*zip(chain, chain[1:]), *star, ("x", "y"), ("y", "x"), ("alone", "alone")]

    roots = dict(
        connected_components(frame({"a": STRING, "b": STRING}, edges)).collect()
    )

    expected = (
        dict.fromkeys(chain, "c000")
        | {node: "s000" for edge in star for node in edge}
        | {"y": "x"}
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


TRANSITION_SCHEMA = {
    "state": BIGINT,
    "next_state": BIGINT,
    "ends_well": "boolean",
    "weight": BIGINT,
}


def long_chain():
    forward_edges = [(state, state + 1, False, 999) for state in range(3199)]
    return [
        *forward_edges,
        *((state, None, False, 1) for state in range(0, 3199, 7)),
        (3199, None, True, 1),
    ]


def hub_and_loops():
    spoke_edges = [
        edge
        for state in range(2, 3200)
        for edge in ((0, state, False, 1), (state, 0, False, state))
    ]
    absorbing_edges = [(1, None, True, 3), (5, None, False, 1)]
    return [
        *spoke_edges,
        *absorbing_edges,
        (0, 0, False, 10**6),
        (0, 1, False, 9000),
        (1, 0, False, 2),
    ]


@pytest.mark.parametrize("chain", [long_chain, hub_and_loops])
def test_absorbing_chain_matches_direct_solution(frame, chain):
    matrix = np.zeros((3200, 3200))
    rhs = np.zeros((3200, 2))
    for state, next_state, is_success, weight in chain():
        matrix[state, state] += weight
        rhs[state] += weight * is_success, weight
        if next_state is not None:
            matrix[state, next_state] -= weight

    actual = np.array(
        sorted(solve_absorbing_chain(frame(TRANSITION_SCHEMA, chain())).collect())
    )

    assert actual[:, 1:] == pytest.approx(np.linalg.solve(matrix, rhs), rel=1e-9)
