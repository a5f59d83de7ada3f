"""Streaming topic counts over XML files of new and revised citations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from gleanery.operators.topics import distinct_topics
from gleanery.plans.merges import upsert_citations
from gleanery.runtime.scratch import scratch_path
from gleanery.sources.store import Commit, StoredTable
from gleanery.sources.tables import CITATION_FILES
from gleanery.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    StreamJob,
    read_batch_records,
)

TOPIC_COUNTS = StoredTable(
    "topic_counts", "topic string, n_citations bigint", keys=("topic",)
)


def run_topic_count_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain citation counts per major topic, using the latest revision of each citation.

    Updates are incremental: each micro-batch decrements the old topics of the upserted citations
    and increments their new ones. Citations and counts are updated in the same commit.
    """
    job = StreamJob(spark, output_path, schedule)
    job.commit_batches(job.xml_files(input_path), _update_counts)
    job.run()
    return job.store.read(TOPIC_COUNTS).filter("n_citations > 0")


def _update_counts(files: DataFrame, commit: Commit) -> None:
    changed_citations = upsert_citations(commit, read_batch_records(files, commit))
    decrements, increments = (
        citations.select(
            explode(distinct_topics()).alias("topic"), lit(sign).alias("change")
        )
        for citations, sign in zip(changed_citations, (-1, 1))
    )
    deltas = (
        decrements.union(increments)
        .groupBy("topic")
        .agg(F.sum("change").alias("n_citations"))
    )
    commit.add(TOPIC_COUNTS, deltas.filter("n_citations != 0"))


def stream_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available XML files and return the topic counts."""
    source = CITATION_FILES.path(data_dir)
    target = scratch_path(spark, "topic-counts")
    return run_topic_count_stream(spark, source, target)
