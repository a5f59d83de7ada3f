"""Per-node metrics for undirected graphs: triangle count, PageRank and mean shortest-path length.

A graph is a two-column list of distinct edges, each in one direction only, with no self-loops.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr, lit, xxhash64

from gleanery.operators.graphs import connected_components
from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import running_totals
from gleanery.runtime.scratch import IterationCheckpointer, stage

# The base rank that every node receives in each PageRank iteration, and the damping factor.
BASE_INFLUENCE, DAMPING = 0.15, 0.85
INFLUENCE_STEPS = 20
# Initial number of BFS sources sampled per component. The sample size is quadrupled while the
# relative standard error of any mean exceeds MAX_RELATIVE_ERROR.
INITIAL_SOURCE_COUNT = 512
MAX_RELATIVE_ERROR = 0.015
SOURCES_PER_MASK = 64


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("a", "b").selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")


def degrees(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``node`` that has at least one edge."""
    return _to_directed_edges(edges).groupBy("node").agg(count("*").alias("degree"))


def count_triangles(edges: DataFrame, node_degrees: DataFrame) -> DataFrame:
    """Return ``n_triangles`` for each ``node`` in a triangle, given the output of ``degrees``.

    Each edge is oriented toward its higher-degree endpoint. Hubs then have a low out-degree, and no
    out-degree exceeds the square root of twice the edge count (Suri and Vassilvitskii, 2011).
    """
    directed_edges = lookup_join(
        lookup_join(_to_directed_edges(edges), node_degrees, "node"),
        node_degrees.toDF("neighbor", "other"),
        "neighbor",
    )
    oriented_edges = directed_edges.filter(
        "degree < other OR degree = other AND node < neighbor"
    )
    adjacency = stage(
        oriented_edges.groupBy("node").agg(collect_list("neighbor").alias("up"))
    )
    exploded = adjacency.withColumn("neighbor", explode("up"))
    joined = lookup_join(exploded, adjacency.toDF("neighbor", "further"), "neighbor")
    return (
        joined.selectExpr(
            "node", "neighbor", "explode(array_intersect(up, further)) AS third"
        )
        .selectExpr("explode(array(node, neighbor, third)) AS node")
        .groupBy("node")
        .agg(count("*").alias("n_triangles"))
    )


def influence(
    edges: DataFrame, node_degrees: DataFrame, n_iterations: int = INFLUENCE_STEPS
) -> DataFrame:
    """Add PageRank, scaled to a mean of 1, to the output of ``degrees`` as ``influence``."""
    directed_edges = _to_directed_edges(edges)
    checkpointer = IterationCheckpointer()
    ranks = node_degrees.withColumn("influence", lit(1.0))
    updated_rank = BASE_INFLUENCE + DAMPING * F.sum(col("influence") / col("degree"))
    for _ in range(n_iterations):
        ranks = checkpointer.stage(
            lookup_join(directed_edges, ranks, "node")
            .groupBy(col("neighbor").alias("node"))
            .agg(count("*").alias("degree"), updated_rank.alias("influence"))
        )
    return ranks


def mean_distances(
    edges: DataFrame, first_sources: int = INITIAL_SOURCE_COUNT
) -> DataFrame:
    """Return each ``node`` with its exact ``n_reachable`` other nodes and ``mean_hops`` to them.

    The mean is estimated from distances to randomly sampled nodes in the same component (Eppstein
    and Wang, "Fast approximation of centrality", 2004), and is exact for small components.
    """
    components = connected_components(edges).withColumn("one", lit(1))
    pending = running_totals(
        components, [xxhash64("node"), "node"], {"turn": "one"}, ["component"]
    )
    n_sources, result = first_sources, None
    while True:
        estimates = stage(
            pending.join(
                _bfs_distance_stats(edges, pending.filter(col("turn") <= n_sources)),
                "node",
            )
            .withColumn("unsampled", expr("1 - n_seen / (component_size - 1)"))
            .withColumn(
                "error", expr("sqrt(variance * unsampled / n_seen) / mean_hops")
            )
        )
        unconverged = estimates.filter(col("error") > MAX_RELATIVE_ERROR).select(
            "component"
        )
        unconverged = stage(unconverged.distinct())
        converged = lookup_join(estimates, unconverged, "component", "left_anti")
        converged = converged.selectExpr(
            "node", "component_size - 1 AS n_reachable", "mean_hops"
        )
        result = converged if result is None else result.union(converged)
        if unconverged.isEmpty():
            return result
        pending = lookup_join(pending, unconverged, "component", "left_semi")
        n_sources = 4 * n_sources


def _bfs_distance_stats(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each node's ``mean_hops`` and ``variance`` over its ``n_seen`` reachable sources.

    Runs a multi-source BFS with one bitmask bit per source, propagating only newly set bits.
    A source's distance to itself is excluded.
    """
    source_bit = f"shiftleft(1L, int((turn - 1) % {SOURCES_PER_MASK}))"
    state = sources.selectExpr(
        "node",
        f"(turn - 1) div {SOURCES_PER_MASK} AS mask_no",
        *(f"{source_bit} AS {name}" for name in ("seen", "new")),
        *(f"0D AS {name}" for name in ("total", "squares")),
    )
    checkpointer, hops = IterationCheckpointer(), 0
    while not (state := checkpointer.stage(state)).filter("new != 0").isEmpty():
        hops += 1
        frontier = state.filter("new != 0").select("node", "mask_no", "new")
        messages = (
            lookup_join(_to_directed_edges(edges), frontier, "node")
            .drop("node")
            .toDF("node", "mask_no", "new")
        )
        new_bits = "coalesce(bit_or(new), 0) & ~coalesce(bit_or(seen), 0)"
        state = (
            state.drop("new")
            .unionByName(messages, allowMissingColumns=True)
            .groupBy("node", "mask_no")
            .agg(
                expr("bit_or(coalesce(seen, new)) AS seen"),
                expr(f"{new_bits} AS new"),
                expr(
                    f"zeroifnull(sum(total)) + {hops}D * bit_count({new_bits}) AS total"
                ),
                expr(
                    f"zeroifnull(sum(squares)) + {hops**2}D * bit_count({new_bits}) AS squares"
                ),
            )
        )
    self_counts = sources.selectExpr("node", "1 AS n_own")
    return (
        state.groupBy("node")
        .agg(
            *map(
                expr,
                ("sum(bit_count(seen)) AS n", "sum(total) AS t", "sum(squares) AS s"),
            )
        )
        .join(self_counts, "node", "left")
        .selectExpr("*", "n - zeroifnull(n_own) AS n_seen", "t / n_seen AS mean_hops")
        .withColumn("variance", expr("greatest(s / n_seen - pow(mean_hops, 2), 0)"))
        .select("node", "n_seen", "mean_hops", "variance")
    )
