"""Streaming record linkage over incoming block files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from gleanery.operators.linkage import LIKELY_MATCH_CUTOFF, score_pairs, unordered_links
from gleanery.operators.profiling import feature_stats
from gleanery.runtime.scratch import scratch_path
from gleanery.sources import layouts
from gleanery.sources.parsing import get_malformed_lines, parse_lines
from gleanery.sources.store import StoredTable
from gleanery.sources.tables import PAIR_LINES
from gleanery.streaming.runner import AVAILABLE_NOW, Schedule, StreamJob

PROFILE = StoredTable(
    "profile",
    "is_match boolean, feature int, n bigint, n_missing bigint, "
    "mean double, stdev double, min_value double, max_value double",
    keys=("is_match", "feature"),
)
MATCHES = StoredTable(
    "matches", "low_id bigint, high_id bigint, published_at timestamp"
)


def _read_pair_stream(job: StreamJob, input_path: str) -> DataFrame:
    lines = job.lines(input_path)
    job.append(get_malformed_lines(lines, layouts.PAIRS), "quarantine")
    return parse_lines(lines, layouts.PAIRS)


def run_pair_profile_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running statistics of the nine scores, separately for matches and non-matches."""
    job = StreamJob(spark, output_path, schedule)
    pairs = _read_pair_stream(job, input_path)
    job.write_changes(feature_stats(pairs, "scores", ["is_match"]), PROFILE)
    job.run()
    return job.store.read(PROFILE)


def run_pair_match_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append likely matches to a table, deduplicated by unordered id pair."""
    job = StreamJob(spark, output_path, schedule)
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. A pair is new if
    # all its rows have the same micro-batch timestamp, which Spark preserves on replay.
    new_matches = (
        unordered_links(
            score_pairs(_read_pair_stream(job, input_path)), LIKELY_MATCH_CUTOFF
        )
        .withColumn("seen", current_timestamp())
        .groupBy("low_id", "high_id")
        .agg(F.min("seen").alias("published_at"), F.max("seen").alias("last_seen"))
        .filter("published_at = last_seen")
        .drop("last_seen")
    )
    job.write_changes(new_matches, MATCHES)
    job.run()
    return job.store.read(MATCHES)


def stream_pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available block files and return the running score statistics."""
    return run_pair_profile_stream(
        spark, PAIR_LINES.path(data_dir), scratch_path(spark, "profile")
    )


def stream_pair_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available block files and return the published matches."""
    source = PAIR_LINES.path(data_dir)
    target = scratch_path(spark, "matches")
    return run_pair_match_stream(spark, source, target).drop("published_at")
