"""Connected components, chain resolution and co-occurrence for high-diameter, skewed graphs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, size, sort_array

from gleanery.operators.joins import lookup_join, stage_if_large
from gleanery.runtime.parallel import get_shuffle_partitions
from gleanery.runtime.scratch import stage

JUMPS_PER_STEP = 3
# Number of contraction mappings composed in a single pass over the earliest (and largest) of them.
MERGES_PER_PASS = 4
# Side length of the tiles used to generate pairs, which bounds how far a single row can explode.
MEMBERS_PER_TILE = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as two columns of non-null ids.

    Returns ``node``, ``component`` (its smallest node id) and ``component_size`` for every node
    that has a neighbor other than itself.

    Each iteration contracts every node into the node with the smallest hash among itself and its
    neighbors, until no edges remain. This removes a constant fraction of the nodes regardless of
    topology, so the iteration count is logarithmic and each iteration processes less data
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = stage(_simple_graph(edges.toDF("a", "b")))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(stage_if_large(_choose_leaders(edges, seed=len(mappings))))
        edges = stage(
            _simple_graph(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
    while len(mappings) > 1:
        batch = mappings[-MERGES_PER_PASS:]
        composed = reduce(
            lambda acc, mapping: _replace_with_leaders(acc, "leader", mapping), batch
        )
        mappings[-MERGES_PER_PASS:] = [stage(composed)]
    (labels,) = mappings
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup_join(labels, components, "leader").drop("leader")


def _simple_graph(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS id)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup_df = leaders.selectExpr(f"node AS {column}", "leader AS _next")
    joined = lookup_join(df, lookup_df, column, "left")
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each id to the end of its chain, given columns of unique ids and their targets.

    Returns ``node``, ``target``, ``end`` and ``hops``. A chain ends at an id that has no entry or
    maps to itself. ``end`` and ``hops`` are null for nodes that are in or lead into a cycle.

    Uses pointer jumping: each unresolved path is extended by the known path from its current end,
    so every iteration multiplies the distance covered. Chain lengths are contiguous, so if an
    iteration resolves no paths, the remaining ones never terminate.
    """
    paths = stage(
        links.toDF("node", "target").selectExpr(
            "*",
            "target AS end",
            "bigint(node != target) AS hops",
            "node = target AS done",
        )
    )
    resolved = paths.filter("done")
    unresolved = paths.filter("NOT done")
    while True:
        known_paths = resolved.unionByName(unresolved)
        for _ in range(JUMPS_PER_STEP):
            unresolved = _jump_pointers(unresolved, known_paths)
        paths = stage(unresolved)
        resolved = resolved.unionByName(paths.filter("done"))
        unresolved = paths.filter("NOT done")
        n_resolved, n_unresolved = paths.selectExpr(
            "count_if(done)", "count_if(NOT done)"
        ).first()
        if not n_resolved or not n_unresolved:
            cyclic_paths = unresolved.select("node", "target")
            return resolved.drop("done").unionByName(
                cyclic_paths, allowMissingColumns=True
            )


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    jumps = known_paths.selectExpr(
        "node AS end", "end AS _end", "hops AS _hops", "done AS _done"
    )
    return lookup_join(paths, jumps, "end", "left").selectExpr(
        "node",
        "target",
        "coalesce(_end, end) AS end",
        "hops + coalesce(_hops, 0) AS hops",
        "coalesce(_done, true) AS done",
    )


def cooccurrence(df: DataFrame, column: str, tile: int = MEMBERS_PER_TILE) -> DataFrame:
    """Count the arrays containing each pair ``a < b`` as ``n``. Arrays must have no duplicates.

    Small sets are exploded within their partition. Identical large sets are counted first and
    exploded once, in tiles repartitioned across all tasks, so no single task does quadratic work.
    """
    df = df.selectExpr(f"{column} AS members")
    small_sets = df.filter(size("members").between(2, tile))
    tiles = (
        df.filter(size("members") > tile)
        .groupBy(sort_array("members").alias("members"))
        .agg(count("*").alias("n"))
        .selectExpr("*", f"explode(sequence(1, size(members), {tile})) AS i")
        .selectExpr("*", f"explode(sequence(i, size(members), {tile})) AS j")
        .selectExpr(
            f"slice(members, i, {tile}) AS low",
            f"slice(members, j, {tile}) AS high",
            "n",
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "low", "high")
    )
    return (
        tiles.unionByName(
            small_sets.selectExpr("members AS low", "members AS high", "1L AS n")
        )
        .selectExpr("explode(low) AS a", "high", "n")
        .selectExpr("a", "explode(high) AS b", "n")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"))
    )
