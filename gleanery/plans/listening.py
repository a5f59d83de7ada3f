"""Listening queries that need no model: cleaning, lookups, rankings and a popularity baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, sort_array

from gleanery.operators import ratings
from gleanery.operators.auc import mean_auc
from gleanery.operators.audiences import find_similar_artists
from gleanery.operators.evaluation import (
    Holdout,
    popularity_scorer,
    training_popularity,
)
from gleanery.operators.graphs import resolve_chains
from gleanery.operators.ordering import add_rank
from gleanery.operators.ratings import PAIR_KEYS, RATING_COLUMNS
from gleanery.operators.sketches import distinct_estimate, frequent_values
from gleanery.operators.unheard import most_played_unheard
from gleanery.runtime.scratch import scratch_path
from gleanery.sources import layouts
from gleanery.sources.lines import read_lines
from gleanery.sources.parsing import parse_lines
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import ALIAS_LINES, ARTIST_LINES, PLAY_LINES, PLAYS

# Minimum share of all ratings for a frequent artist, and the error tolerance of that estimate.
FREQUENT_SHARE = 0.005
FREQUENT_ERROR = 0.0005


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest artist alias mappings from a file, directory or line table."""
    return ratings.latest_aliases(parse_lines(read_lines(spark, path), layouts.ALIASES))


def read_name_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse the artist name files and return all valid lines."""
    return parse_lines(read_lines(spark, path), layouts.ARTIST_NAMES)


def read_ratings(spark: SparkSession, archive_path: str, alias_path: str) -> DataFrame:
    """Read the complete records of a play archive and resolve artist aliases."""
    plays = ratings.filter_complete_plays(PLAYS.read_path(spark, archive_path))
    return ratings.canonicalize(plays, read_aliases(spark, alias_path))


def read_split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived ratings and assign each to the training or held-out split."""
    return ratings.split_ratings(canonical_ratings(spark, data_dir))


def run_rating_split(
    spark: SparkSession, archive_path: str, alias_path: str, output_path: str
) -> DataFrame:
    """Split the archived ratings 90/10 and return coverage statistics for each split.

    Writes the ``split=train`` and ``split=held_out`` partitions in one pass.
    """
    split_df = ratings.split_ratings(read_ratings(spark, archive_path, alias_path))
    return ratings.split_coverage(write_table(split_df, output_path, ["split"]))


def _read_delivered_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(
        read_lines(spark, PLAY_LINES.path(data_dir)), layouts.PLAYS
    ).select(*RATING_COLUMNS)


def canonical_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play records as ratings with canonical artist ids."""
    return read_ratings(spark, PLAYS.path(data_dir), ALIAS_LINES.path(data_dir))


def user_plays_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw archived plays of users who appear in the incoming play files."""
    return ratings.filter_by_users(
        PLAYS.read(spark, data_dir), _read_delivered_plays(spark, data_dir)
    )


def user_history_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's play history to artist names, without resolving aliases."""
    artist_names = read_name_lines(spark, ARTIST_LINES.path(data_dir))
    history = ratings.join_artist_names(PLAYS.read(spark, data_dir), artist_names)
    return history.select("user_id", "line_id", "artist_id", "artist_name")


def artist_play_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by total plays, including their names and listener counts."""
    artist_totals = (
        ratings.pair_totals(canonical_ratings(spark, data_dir))
        .groupBy("artist_id")
        .agg(F.sum("total_plays").alias("total_plays"), count("*").alias("n_listeners"))
    )
    artist_names = ratings.latest_artist_names(
        read_name_lines(spark, ARTIST_LINES.path(data_dir))
    )
    return (
        add_rank(artist_totals, [desc("total_plays"), "artist_id"])
        .join(artist_names, "artist_id", "left")
        .select("artist_id", "artist_name", "total_plays", "n_listeners", "place")
    )


def rating_split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and held-out split sizes and the number of cold-start ratings."""
    paths = (
        PLAYS.path(data_dir),
        ALIAS_LINES.path(data_dir),
        scratch_path(spark, "rating-split"),
    )
    return run_rating_split(spark, *paths)


def heldout_artists_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's held-out artists into a sorted array.

    Pairs are deduplicated first, so an array holds at most about 10% of the catalogue. Evaluation
    uses the flat pairs and never builds these arrays.
    """
    return (
        ratings.held_out_pairs(read_split_ratings(spark, data_dir))
        .groupBy("user_id")
        .agg(
            sort_array(collect_list("artist_id")).alias("artist_ids"),
            count("*").alias("n_artists"),
            F.sum("n_ratings").alias("n_ratings"),
        )
    )


def popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each held-out pair by the artist's play count in the training split."""
    split_df = read_split_ratings(spark, data_dir)
    scorer = popularity_scorer(training_popularity(split_df))
    return scorer(ratings.held_out_pairs(split_df)).select(
        *PAIR_KEYS, "n_ratings", "score"
    )


def popular_unheard_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the five most played artists that they haven't played."""
    return most_played_unheard(canonical_ratings(spark, data_dir))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's five most similar artists by listener overlap."""
    return find_similar_artists(canonical_ratings(spark, data_dir))


def alias_chain_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve aliases transitively to show which ids a single-hop lookup leaves unmerged."""
    return resolve_chains(read_aliases(spark, ALIAS_LINES.path(data_dir))).selectExpr(
        "node AS alias_id", "target AS next_id", "end AS final_id", "int(hops) AS hops"
    )


def sample_negative_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one negative per held-out artist for each user, from outside their held-out set."""
    return Holdout.of(read_split_ratings(spark, data_dir)).negatives()


def popularity_user_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity baseline's per-user AUC against the full catalogue."""
    return Holdout.of(read_split_ratings(spark, data_dir)).exhaustive_popularity_auc()


def popularity_mean_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity baseline's mean per-user AUC using sampled negatives."""
    holdout = Holdout.of(read_split_ratings(spark, data_dir))
    return mean_auc(popularity_scorer(holdout.catalogue)(holdout.cases()))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist across the archive and the incoming files."""
    archived = ratings.filter_complete_plays(PLAYS.read(spark, data_dir))
    plays = archived.unionByName(_read_delivered_plays(spark, data_dir))
    return (
        ratings.canonicalize(plays, read_aliases(spark, ALIAS_LINES.path(data_dir)))
        .groupBy("artist_id")
        .agg(
            count("*").alias("n_ratings"),
            distinct_estimate("user_id").alias("listeners"),
        )
    )


def approx_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which artists account for at least 0.5% of all ratings."""
    ratings_df = canonical_ratings(spark, data_dir)
    return frequent_values(ratings_df, "artist_id", FREQUENT_SHARE, FREQUENT_ERROR)
