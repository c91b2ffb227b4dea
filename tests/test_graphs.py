import random

import pytest

from ledgerpanel.operators.graphs import connected_components, resolve_chain_ends
from tests.compare import assert_same_rows
from tests.tables import make_dataframe


def brute_force_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [
            component for component in components if component not in overlapping
        ] + [edge.union(*overlapping)]
    return {frozenset(component) for component in components if len(component) > 1}


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(
    spark, at_any_size
):
    rng = random.Random(3)
    edges = [(f"c{index:03}", f"c{index + 1:03}") for index in range(300)]
    edges += [("hub", f"leaf{index}") for index in range(200)] + [
        ("alone", "alone"),
        ("leaf1", "hub"),
    ]
    edges += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(110)]
    components_pdf = connected_components(
        make_dataframe(spark, edges, "one string, other string")
    ).toPandas()
    assert components_pdf.node.is_unique
    assert {
        frozenset(nodes) for _, nodes in components_pdf.groupby("component").node
    } == brute_force_components(edges)


def test_resolve_chain_ends_returns_terminal_node_and_distance(spark):
    edges = [(node, node + 1) for node in range(70)] + [
        (70, None),
        (100, 68),
        (200, None),
    ]
    expected = [(node, 70, 70 - node) for node in range(71)] + [
        (100, 70, 3),
        (200, 200, 0),
    ]
    assert_same_rows(
        resolve_chain_ends(
            make_dataframe(spark, edges, "node long, next long"), "node", "next"
        ).drop("next"),
        expected,
    )


def test_resolve_chain_ends_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_chain_ends(
            make_dataframe(spark, [(1, 2), (2, 1)], "node long, next long"),
            "node",
            "next",
        )
