"""Counts and graph analysis of major citation ``topics``, compared by exact string match."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    struct,
    try_divide,
)

from gleanery.operators import networks
from gleanery.operators.graphs import connected_components, cooccurrence
from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import add_rank
from gleanery.runtime.parallel import run_concurrently
from gleanery.runtime.scratch import stage

# Sort key for records of the same citation; the last record is the latest revision.
REVISION_ORDER = ("file_id", "file_name", "record_no")
# Critical value: independent topics exceed it with a probability of about 1e-5.
MIN_CHI_SQUARED = 19.5


class TopicGraph(NamedTuple):
    """Topics with their ``n_records``, and the edges between topics that co-occur in a record."""

    topics: DataFrame
    edges: DataFrame


def distinct_topics() -> Column:
    """Deduplicate a record's topics and remove empty strings."""
    return array_remove(array_distinct("topics"), "")


def _stage_topic_sets(citations: DataFrame) -> DataFrame:
    # Stage the topic sets so that repeated reads don't reparse the XML.
    return stage(citations.select(distinct_topics().alias("topics")))


def _count_records_by_topic(topic_sets: DataFrame) -> DataFrame:
    mentions = topic_sets.select(explode("topics").alias("topic"))
    return mentions.groupBy("topic").agg(count("*").alias("n_records"))


def rank_topics(citations: DataFrame) -> DataFrame:
    """Return each topic's ``n_records``, ``share`` of all records, and rank (``place``)."""
    topic_sets = _stage_topic_sets(citations)
    counts = _count_records_by_topic(topic_sets).withColumn(
        "share", col("n_records") / max(1, topic_sets.count())
    )
    return add_rank(counts, [desc("n_records"), "topic"])


def topic_graph(citations: DataFrame) -> TopicGraph:
    """Build the topic co-occurrence graph.

    Each edge has record counts for the pair (``n_together``) and each endpoint (``n_a``, ``n_b``).
    """
    topic_sets = _stage_topic_sets(citations)
    topics = stage(_count_records_by_topic(topic_sets))
    edges = cooccurrence(topic_sets, "topics").toDF("topic_a", "topic_b", "n_together")
    for suffix in "ab":
        edges = lookup_join(
            edges, topics.toDF(f"topic_{suffix}", f"n_{suffix}"), f"topic_{suffix}"
        )
    return TopicGraph(
        topics, edges.select("topic_a", "topic_b", "n_together", "n_a", "n_b")
    )


def find_topic_components(citations: DataFrame) -> DataFrame:
    """Return each topic's ``degree``, connected ``component`` and ``component_size``.

    A component is identified by its first topic in sort order.
    """
    topic_sets = _stage_topic_sets(citations)
    # A star graph per record yields the same components as all pairwise edges.
    stars = topic_sets.select(array_min("topics").alias("hub"), "topics")
    components = connected_components(stars.select("hub", explode("topics")))
    endpoints = cooccurrence(topic_sets, "topics").selectExpr(
        "explode(array(a, b)) AS node", "1 AS edges"
    )
    mentions = topic_sets.selectExpr("explode(topics) AS node", "0 AS edges")
    degrees = (
        endpoints.unionByName(mentions)
        .groupBy("node")
        .agg(F.sum("edges").alias("degree"))
    )
    return degrees.join(components, "node", "left").select(
        col("node").alias("topic"),
        "degree",
        coalesce("component", "node").alias("component"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def filter_associated_edges(
    edges: DataFrame, n_records: int, min_chi_squared: float = MIN_CHI_SQUARED
) -> DataFrame:
    """Keep ``topic_graph`` edges with a significant positive association (chi-squared test)."""
    n, n_a, n_b, n_together = (
        column.cast("decimal(18, 0)")
        for column in (lit(n_records), *map(col, ("n_a", "n_b", "n_together")))
    )
    deviation = (n * n_together - n_a * n_b).cast("double")
    marginal_product = (n_a * n_b).cast("double") * ((n - n_a) * (n - n_b)).cast(
        "double"
    )
    scored_edges = edges.withColumn(
        "chi_squared", try_divide(n_records * deviation * deviation, marginal_product)
    )
    return scored_edges.filter((deviation > 0) & (col("chi_squared") > min_chi_squared))


def compute_topic_metrics(topics: DataFrame, associated_edges: DataFrame) -> DataFrame:
    """Compute each topic's ``degree``, ``n_triangles``, ``clustering`` and ``influence``."""
    edges = associated_edges.select("topic_a", "topic_b")
    nodes = stage(networks.degrees(edges))
    ranks, triangles = run_concurrently(
        associated_edges.sparkSession,
        lambda: networks.influence(edges, nodes),
        lambda: stage(networks.count_triangles(edges, nodes)),
    )
    return (
        topics.selectExpr("topic AS node")
        .join(ranks, "node", "left")
        .join(triangles, "node", "left")
        .fillna({"degree": 0, "n_triangles": 0, "influence": networks.BASE_INFLUENCE})
        .selectExpr(
            "node AS topic",
            "degree",
            "n_triangles",
            "zeroifnull(try_divide(2 * n_triangles, degree * (degree - 1))) AS clustering",
            "influence",
        )
    )


def estimate_topic_distances(citations: DataFrame) -> DataFrame:
    """Return each topic's reachable topic count and approximate mean shortest-path length."""
    topic_sets = _stage_topic_sets(citations)
    distances = networks.mean_distances(
        stage(cooccurrence(topic_sets, "topics").drop("n"))
    )
    topics = _count_records_by_topic(topic_sets).select("topic")
    topic_distances = distances.withColumnRenamed("node", "topic")
    return topics.join(topic_distances, "topic", "left").fillna(0, ["n_reachable"])


def get_latest_revisions(versions: DataFrame) -> DataFrame:
    """Deduplicate by ``pmid``, keeping the latest record and summing ``n_versions``.

    The result has the same schema as the input, so it can be merged with new records in any order.
    """
    return (
        versions.groupBy("pmid")
        .agg(
            F.max(struct(*REVISION_ORDER, "topics")).alias("latest"),
            F.sum("n_versions").alias("n_versions"),
        )
        .select("pmid", "latest.*", "n_versions")
    )
