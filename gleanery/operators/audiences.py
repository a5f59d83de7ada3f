"""Find similar artists by the exact Jaccard similarity of their listener sets.

Each artist gets an integer ``code`` that increases with audience size. Pair counting is partitioned
by the less popular artist, whose partition receives one array of more popular artists per listener.
Single-listener pairs, the majority, are therefore never shuffled, and the most popular artists
receive very little data.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    least,
    rank,
    sort_array,
    struct,
    when,
)

from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import add_row_numbers, top_per_group
from gleanery.operators.ratings import user_artists
from gleanery.runtime.parallel import get_shuffle_partitions
from gleanery.runtime.scratch import stage

# Pairs are generated in tiles of this many artists, to spread a user's long list across tasks.
ARTISTS_PER_TILE = 128
# Target number of pairs per task, so that the aggregation fits in memory.
PAIRS_PER_TASK = 2_000_000
# code % N_MARKS tags which kind of listener, if any, was excluded from the artist's audience.
NOBODY, HEAVY_USER, HEAVIEST_USER = range(N_MARKS := 3)


def find_similar_artists(
    ratings: DataFrame, n: int = 5, artists_per_tile: int = ARTISTS_PER_TILE
) -> DataFrame:
    """Return each artist's ``n`` most similar artists among those sharing at least two listeners.

    The output has ``artist_id``, ``place``, ``similar_id``, ``n_shared`` and ``similarity``, with
    ties broken by the smaller id. Because two shared listeners are required, each artist's most
    active listener can be excluded from pair counting and added back afterwards. A user who has
    played every artist then generates no pairs. The cost is the sum of the squared lengths of the
    other users' remaining artist lists.
    """
    pairs = stage(user_artists(ratings))
    artists = _encode_artists(pairs)
    listens = lookup_join(pairs, artists.drop("size"), "artist_id")
    listens = stage(
        listens.selectExpr("user_id", "code", "user_id <=> left_out AS is_left_out")
    )

    pair_counts = _count_pairs(listens.filter("NOT is_left_out"), artists_per_tile)
    union_size = _sum_audience_sizes(artists, "a", "b") - col("n_shared")
    by_similarity = Window.partitionBy("code").orderBy(desc("similarity"))
    # Keep all ties until the artist ids are joined back to break them.
    ranked = (
        _add_excluded_listeners(pair_counts, artists, listens)
        .withColumn("similarity", col("n_shared") / union_size)
        .selectExpr("stack(2, a, b, b, a) AS (code, other)", "n_shared", "similarity")
        .withColumn("place", rank().over(by_similarity))
        .filter(col("place") <= n)
    )
    ids = artists.select("code", "artist_id")
    joined = lookup_join(
        lookup_join(ranked, ids, "code"), ids.toDF("other", "similar_id"), "other"
    )
    top_n = top_per_group(joined, ["artist_id"], [desc("similarity"), "similar_id"], n)
    return top_n.select("artist_id", "place", "similar_id", "n_shared", "similarity")


def _encode_artists(pairs: DataFrame) -> DataFrame:
    """Compute the ``code``, ``size`` and ``left_out`` user of artists with at least two listeners.

    The most active listener is excluded only if they are a heavy user, meaning that their artist
    count squared exceeds the input row count.
    """
    user_counts = pairs.groupBy("user_id").agg(count("*").alias("load"))
    heavy_users = stage(user_counts.filter(col("load") > math.isqrt(pairs.count())))
    most_active_user = F.max(when(isnotnull("load"), struct("load", "user_id")))[
        "user_id"
    ]
    (heaviest_id,) = heavy_users.agg(most_active_user).first()
    audiences = (
        lookup_join(pairs, heavy_users, "user_id", "left")
        .groupBy("artist_id")
        .agg(count("*").alias("size"), most_active_user.alias("left_out"))
    )
    artists, n_artists = add_row_numbers(
        audiences.filter("size >= 2"), ["size", "artist_id"], "code"
    )
    tag = when(isnull("left_out"), NOBODY).when(
        col("left_out") == heaviest_id, HEAVIEST_USER
    )
    code = col("code") * N_MARKS + tag.otherwise(HEAVY_USER)
    return artists.withColumn(
        "code", code.cast("int" if n_artists * N_MARKS < 2**31 else "bigint")
    )


def _count_pairs(listens: DataFrame, tile_size: int) -> DataFrame:
    """Count the shared listeners ``n`` in ``listens`` for each pair of artist codes ``a < b``."""
    lists = listens.groupBy("user_id").agg(
        sort_array(collect_list("code")).alias("codes")
    )
    lists = stage(
        lists.selectExpr("codes", "size(codes) AS length").filter("length >= 2")
    )
    n_pairs = (
        lists.agg(expr("sum(bigint(length) * (length - 1) div 2)")).first()[0] or 0
    )
    n_partitions = get_shuffle_partitions(listens.sparkSession)
    return (
        lists.withColumn(
            "start", expr(f"explode(sequence(1, length - 1, {tile_size}))")
        )
        .selectExpr("slice(codes, start, length) AS codes")
        .repartition(n_partitions)
        .selectExpr(
            "codes", f"posexplode(slice(codes, 1, least({tile_size}, size(codes) - 1)))"
        )
        .selectExpr("col AS a", "slice(codes, pos + 2, size(codes)) AS later")
        .repartition(max(n_partitions, math.ceil(n_pairs / PAIRS_PER_TASK)), "a")
        .selectExpr("a", "explode_outer(later) AS b")
        .groupBy("a", "b")
        .agg(count("*").alias("n"))
    )


def _add_excluded_listeners(
    counts: DataFrame, artists: DataFrame, listens: DataFrame
) -> DataFrame:
    """Add excluded listeners back to the pair counts and keep pairs with ``n_shared >= 2``.

    If two artists exclude different users, the more active user cannot be a listener of the other
    artist, so a pair gains at most one listener. The code tags determine the adjustment, except
    for heavy users other than the heaviest, who require a lookup.
    """
    tag = least(col("a") % N_MARKS, col("b") % N_MARKS)
    adjusted = counts.withColumn("n", col("n") + (tag == HEAVIEST_USER).cast("int"))
    adjusted = stage(adjusted.filter((col("n") >= 2) | (tag == HEAVY_USER)))
    resolved = adjusted.filter(tag != HEAVY_USER)
    pending = adjusted.filter(tag == HEAVY_USER)
    if not artists.filter(col("code") % N_MARKS == HEAVY_USER).isEmpty():
        for side, other in ("ab", "ba"):
            excluded = artists.selectExpr(f"code AS {side}", "left_out AS user_id")
            flags = listens.selectExpr(
                "user_id", f"code AS {other}", f"1 AS from_{side}"
            )
            pending = lookup_join(
                lookup_join(pending, excluded, side), flags, ["user_id", other], "left"
            )
            pending = pending.drop("user_id")
        resolved = resolved.union(
            pending.selectExpr("a", "b", "n + coalesce(from_a, from_b, 0)")
        )
    return resolved.filter("n >= 2").withColumnRenamed("n", "n_shared")


def _sum_audience_sizes(artists: DataFrame, *code_cols: str) -> Column:
    """Sum the audience sizes of the artists in ``code_cols`` without a join.

    The collected lookup table is small: n listens yield fewer than sqrt(2n) distinct sizes.
    """
    min_codes = artists.groupBy("size").agg(F.min("code")).collect()
    sizes, starts = np.array(sorted(min_codes), np.int64).reshape(-1, 2).T.copy()

    def sum_sizes(*columns: pa.Array) -> pa.Array:
        indices = (
            np.searchsorted(starts, column.to_numpy(), "right") - 1
            for column in columns
        )
        return pa.array(sum(sizes[idx] for idx in indices))

    return arrow_udf(sum_sizes, "bigint")(*code_cols)
