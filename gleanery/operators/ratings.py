"""Clean play counts into ratings and compute statistics that need no model.

A rating has ``user_id``, ``artist_id`` and ``play_count``. Repeated ratings are not deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, max_by

from gleanery.operators.joins import lookup_join
from gleanery.operators.splits import (
    HELD_OUT,
    TRAIN,
    TRAIN_HELD_OUT,
    in_splits,
    split_rows,
)
from gleanery.runtime.scratch import stage

PAIR_KEYS = ("user_id", "artist_id")
RATING_COLUMNS = (*PAIR_KEYS, "play_count")


def _latest_value_per_key(
    df: DataFrame, key_column: str, value_column: str
) -> DataFrame:
    return df.groupBy(key_column).agg(
        max_by(value_column, "line_id").alias(value_column)
    )


def latest_aliases(aliases: DataFrame) -> DataFrame:
    """Return the latest ``canonical_id`` for each ``alias_id``, by ``line_id``."""
    return _latest_value_per_key(aliases, "alias_id", "canonical_id")


def latest_artist_names(artist_names: DataFrame) -> DataFrame:
    """Return the latest ``artist_name`` for each ``artist_id``, by ``line_id``."""
    return _latest_value_per_key(artist_names, "artist_id", "artist_name")


def filter_complete_plays(plays: DataFrame) -> DataFrame:
    """Return the play records with a non-null user, artist and play count."""
    return plays.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in RATING_COLUMNS)
    ).select(*RATING_COLUMNS)


def canonicalize(plays: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map artist aliases to canonical ids (one hop), keeping the original as ``raw_artist_id``."""
    alias_lookup = aliases.select(col("alias_id").alias("artist_id"), "canonical_id")
    return lookup_join(plays, alias_lookup, "artist_id", "left").select(
        "user_id",
        col("artist_id").alias("raw_artist_id"),
        coalesce("canonical_id", "artist_id").alias("artist_id"),
        "play_count",
    )


def split_ratings(ratings: DataFrame) -> DataFrame:
    """Hold out 10% of user-artist pairs. A pair's ratings stay in one split to prevent leakage."""
    return split_rows(ratings.select(*RATING_COLUMNS), PAIR_KEYS, TRAIN_HELD_OUT)


def artist_totals(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``total_plays`` for each artist."""
    return ratings.groupBy("artist_id").agg(
        count("*").alias("n_ratings"), F.sum("play_count").alias("total_plays")
    )


def canonical_totals(totals: DataFrame, aliases: DataFrame) -> DataFrame:
    """Roll up ``artist_totals`` from raw artist ids to canonical ids."""
    alias_lookup = aliases.select(col("alias_id").alias("artist_id"), "canonical_id")
    return (
        totals.join(alias_lookup, "artist_id", "left")
        .groupBy(coalesce("canonical_id", "artist_id").alias("artist_id"))
        .agg(*(F.sum(name).alias(name) for name in ("n_ratings", "total_plays")))
    )


def pair_totals(ratings: DataFrame) -> DataFrame:
    """Compute ``total_plays`` for each user-artist pair."""
    return ratings.groupBy(*PAIR_KEYS).agg(F.sum("play_count").alias("total_plays"))


def held_out_pairs(split_df: DataFrame) -> DataFrame:
    """Return the distinct held-out user-artist pairs with their ``n_ratings``."""
    return (
        in_splits(split_df, HELD_OUT)
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("n_ratings"))
    )


def distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct user or artist ids as a single-column DataFrame."""
    return df.select(column).distinct()


def first_users(df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` smallest distinct user ids."""
    return distinct_ids(df, "user_id").orderBy("user_id").limit(n)


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose ``user_id`` is in ``users``. Duplicates in ``users`` have no effect."""
    return lookup_join(df, distinct_ids(users, "user_id"), "user_id", "left_semi")


def user_artists(df: DataFrame) -> DataFrame:
    """Return the distinct non-null user-artist pairs."""
    return (
        df.filter("user_id IS NOT NULL AND artist_id IS NOT NULL")
        .select(*PAIR_KEYS)
        .distinct()
    )


def join_artist_names(df: DataFrame, artist_names: DataFrame) -> DataFrame:
    """Join distinct user-artist pairs to all matching names, dropping artists without one."""
    return lookup_join(user_artists(df), artist_names, "artist_id")


def split_coverage(split_df: DataFrame) -> DataFrame:
    """Count ratings, users, artists and pairs for each split and overall.

    ``n_cold`` counts cold-start ratings: their user or artist has no training rating, so a fitted
    model cannot score them.
    """
    is_train = (col("split") == TRAIN).alias("trained")
    artists = stage(
        split_df.select("artist_id", is_train)
        .groupBy("artist_id")
        .agg(expr("any(trained) AS in_train"), expr("any(NOT trained) AS in_held"))
    )
    cold_artists = artists.filter("NOT in_train").select(
        "artist_id", lit(True).alias("is_cold")
    )
    pair_counts = split_df.groupBy(*PAIR_KEYS, is_train).agg(count("*").alias("n"))
    user_counts = (
        lookup_join(pair_counts, cold_artists, "artist_id", "left")
        .groupBy("user_id")
        .agg(
            expr("count_if(trained) AS train_pairs"),
            expr("count_if(NOT trained) AS held_pairs"),
            expr("sum(if(trained, n, 0)) AS train_ratings"),
            expr("sum(if(trained, 0, n)) AS held_ratings"),
            expr("if(any(trained), sum(if(is_cold, n, 0)), sum(n)) AS cold"),
        )
        .selectExpr(f"""stack(3,
                '{TRAIN}', train_ratings, train_pairs, 0L,
                '{HELD_OUT}', held_ratings, held_pairs, cold,
                'all', train_ratings + held_ratings, train_pairs + held_pairs, cold
            ) AS (split, n_ratings, n_pairs, n_cold)""")
    )
    # A global aggregate returns a row even for empty input, so all three splits always appear.
    artist_counts = artists.selectExpr(f"""stack(3,
            '{TRAIN}', count_if(in_train), '{HELD_OUT}', count_if(in_held), 'all', count(*)
        ) AS (split, n_artists)""")
    return (
        user_counts.unionByName(artist_counts, allowMissingColumns=True)
        .groupBy("split")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            count_if(col("n_pairs") > 0).alias("n_users"),
            *(F.sum(name).alias(name) for name in ("n_artists", "n_pairs", "n_cold")),
        )
        .fillna(0)
    )
