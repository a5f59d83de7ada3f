"""Jobs and queries for the major topics of citation records and their co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, regexp_count, when

from gleanery.operators import topics
from gleanery.runtime.scratch import scratch_path, stage
from gleanery.sources.citations import (
    validate_citations_with_ids,
    ingest_citations,
    parse_citations,
)
from gleanery.sources.sinks import MALFORMED, SET_ASIDE, VALID, write_table
from gleanery.sources.tables import CITATION_FILES
from gleanery.sources.xml_records import CITATION_TAGS, read_records, read_xml


def run_major_topics(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Split XML files into citation records and extract the major topics of each.

    Writes topic lists to ``status=valid`` and malformed records to ``status=malformed``.
    """
    return ingest_citations(read_records(spark, input_path), output_path, strict)


def run_topic_graph(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Build the topic co-occurrence graph and write its ``topics`` and ``edges``."""
    graph = topics.topic_graph(parse_citations(read_records(spark, input_path)))
    write_table(graph.topics, f"{output_path}/topics")
    return write_table(graph.edges, f"{output_path}/edges")


def run_topic_network_study(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Build the graph of significantly associated topics and compute per-topic graph metrics.

    Writes ``citations`` (including quarantined records), ``links`` with their chi-squared
    statistics, and ``topics``.
    """
    citations = run_major_topics(spark, input_path, f"{output_path}/citations", strict)
    graph = topics.topic_graph(citations)
    associated_edges = topics.filter_associated_edges(graph.edges, citations.count())
    topic_metrics = topics.compute_topic_metrics(
        graph.topics, write_table(associated_edges, f"{output_path}/links")
    )
    return write_table(topic_metrics, f"{output_path}/topics")


def run_citation_audit(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count the citations in each XML file that ingestion would reject or silently drop.

    A record is skipped if its start tag has no attributes, and truncated if it has no end tag.
    Writes each ``rejected`` record with its file and reason, and the per-file counts to ``files``.
    """
    files, records, gaps = read_xml(spark, input_path)
    validated = stage(validate_citations_with_ids(records).drop("pmid", "topics"))
    write_table(validated.filter(col("status") != VALID), f"{output_path}/rejected")
    is_malformed = col("status") == MALFORMED
    record_stats = validated.groupBy("file_id").agg(
        count("*").alias("n_records"),
        count_if(is_malformed).alias("n_malformed"),
        F.min(when(is_malformed, col("record_no"))).alias("first_malformed"),
        count_if(col("status") == SET_ASIDE).alias("n_without_id"),
    )
    bare_start_tag = lit(f"{CITATION_TAGS.start.rstrip()}>")
    gap_stats = gaps.groupBy("file_id").agg(
        F.sum(regexp_count("text", bare_start_tag)).alias("n_passed_over"),
        bool_or(col("text").contains(CITATION_TAGS.start)).alias("cut_off"),
    )
    audit = files.join(record_stats, "file_id", "left").join(
        gap_stats, "file_id", "left"
    )
    count_cols = [name for name in audit.columns if name.startswith("n_")]
    return write_table(
        audit.fillna(0, count_cols).fillna(False), f"{output_path}/files"
    )


def _read_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_citations(read_records(spark, CITATION_FILES.path(data_dir)))


def citation_major_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the major topics of every well-formed record, in document order."""
    citations = run_major_topics(
        spark, CITATION_FILES.path(data_dir), scratch_path(spark, "topics")
    )
    return citations.select("file_id", "record_no", "topics")


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank major topics by record count."""
    return topics.rank_topics(_read_citations(spark, data_dir))


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts for pairs of major topics."""
    return run_topic_graph(
        spark, CITATION_FILES.path(data_dir), scratch_path(spark, "topic-graph")
    )


def topic_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's connected component and degree in the topic graph."""
    return topics.find_topic_components(_read_citations(spark, data_dir))


def approx_topic_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's mean distance to all reachable topics, as a measure of centrality."""
    return topics.estimate_topic_distances(_read_citations(spark, data_dir))


def topic_network_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's degree, triangles, clustering and influence in the association graph."""
    input_path = CITATION_FILES.path(data_dir)
    output_path = scratch_path(spark, "topic-network")
    return run_topic_network_study(spark, input_path, output_path)


def audit_citation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, malformed, missing-ID and silently dropped records for each raw XML file."""
    return run_citation_audit(
        spark, CITATION_FILES.path(data_dir), scratch_path(spark, "audit")
    )
