"""Test graph operators on graphs with hubs, long paths and cycles."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from gleanery.operators.graphs import resolve_chains, connected_components, cooccurrence
from gleanery.operators.networks import mean_distances
from gleanery.runtime.frames import create_small_df
from tests.support import find_components, compute_mean_path_lengths, to_sorted_tuples


@pytest.mark.parametrize(
    ("session", "convert", "kind"),
    [("large_spark", int, "bigint"), ("spark", str, "string")],
)
def test_connected_components_on_long_path_and_star(request, session, convert, kind):
    rng = random.Random(3)
    path = list(pairwise(rng.sample(range(2**62, 2**62 + 10**4), 200)))
    star = [(5000, leaf) for leaf in range(4000, 4200)]
    random_edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(100)]
    edges = [
        (convert(a), convert(b))
        for a, b in [*path, *star, *random_edges, *path[:9], (-1, -1)]
    ]
    edges_df = create_small_df(
        request.getfixturevalue(session), edges, f"a {kind}, b {kind}"
    )
    components_df = connected_components(edges_df)
    assert to_sorted_tuples(components_df) == sorted(
        (node, *label) for node, label in find_components(edges).items()
    )


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    cyclic_edges = [(-1, -2), (-2, -1), (-3, -1), (-5, -5), (-6, -5)]
    resolved_df = resolve_chains(
        create_small_df(spark, chain + cyclic_edges, "node bigint, target bigint")
    )
    assert to_sorted_tuples(resolved_df.drop("target")) == [
        (-6, -5, 1),
        (-5, -5, 0),
        *((node, None, None) for node in (-3, -2, -1)),
        *((node, 300, 300 - node) for node in range(300)),
    ]


def test_tiled_cooccurrence_counts_each_pair_once_per_set(spark):
    rng = random.Random(4)
    itemsets = [rng.sample(range(30), size) for size in (0, 1, 2, 4, 5, 8, 9, 23)] * 2
    expected = Counter(
        pair for items in itemsets for pair in combinations(sorted(items), 2)
    )
    counts_df = cooccurrence(
        create_small_df(spark, zip(itemsets), "items array<int>"), "items", tile=4
    )
    assert to_sorted_tuples(counts_df) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


def test_mean_distances_samples_more_sources_until_within_tolerance(spark):
    rng = random.Random(5)
    edges = [(node, rng.randrange(1 + node // 20)) for node in range(1, 900)] + [
        (-1, -2)
    ]
    estimates = mean_distances(
        create_small_df(spark, edges, "a int, b int"), first_sources=128
    ).collect()
    exact = compute_mean_path_lengths(edges)
    assert {node: n for node, n, _ in estimates} == {
        node: n for node, (n, _) in exact.items()
    }
    assert (
        0
        < max(
            abs(mean_distance / exact[node][1] - 1)
            for node, _, mean_distance in estimates
        )
        < 0.05
    )
