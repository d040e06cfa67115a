"""Tests for connected components (against a brute-force reference) and party match keys."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

from closebook.operators.components import connected_components
from closebook.plans.identity import assign_golden_ids
from tests.support import bag, create_dataframe


def compute_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_connected_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(200), 200)))
    star_edges = [(1500, node) for node in range(1000, 1400)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges = chain_edges + star_edges + random_edges + [(5000, 5000)]
    assert bag(
        connected_components(create_dataframe(spark, "one int, other int", edges))
    ) == compute_connected_components(edges)


def test_parties_match_transitively_on_normalized_keys_ignoring_placeholders(spark):
    # Synthetic tax IDs and email addresses.
    parties = [
        ("c", "12-34", None),
        ("b", "1234", " Kim@Example.test "),
        ("a", "99", "kim@example.test"),
        ("x", "000", "unknown"),
        ("y", "0-00", "unknown"),
    ]
    result = bag(
        assign_golden_ids(
            create_dataframe(
                spark, "party_id string, tax_id string, email string", parties
            )
        )
    )
    assert result == Counter(
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("x", "x", 1), ("y", "y", 1)]
    )
