"""Record linkage: determine which compared records refer to the same person.

A candidate pair has ``id_1``, ``id_2``, a ``scores`` array and, once reviewed, ``is_match``.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from gleanery.functions.arrays import array_sql, finite_values, sum_at
from gleanery.operators.auc import count_ordered_pairs, share_of_pairs
from gleanery.operators.graphs import connected_components
from gleanery.operators.joins import lookup_join
from gleanery.operators.metrics import ratio
from gleanery.operators.ordering import running_totals, top_rows
from gleanery.operators.profiling import (
    feature_values,
    summary_columns,
    value_counts,
    fill_missing_features,
)
from gleanery.runtime.frames import create_small_df
from gleanery.runtime.scratch import stage

N_SCORES = 9
# Positions of the scores that are discriminative and rarely missing, and the cutoffs for their sum.
SCORE_POSITIONS = (2, 5, 6, 7, 8)
LIKELY_MATCH_CUTOFF = 4.0
POSSIBLE_MATCH_CUTOFF = 2.0
CUTOFFS = (LIKELY_MATCH_CUTOFF, POSSIBLE_MATCH_CUTOFF)


def score_pairs(
    pairs: DataFrame, positions: Sequence[int] = SCORE_POSITIONS
) -> DataFrame:
    """Add ``score``, the sum of the scores at ``positions``, treating missing values as 0."""
    return pairs.withColumn("score", sum_at("scores", positions))


def filter_by_cutoff(scored_pairs: DataFrame, cutoff: float) -> DataFrame:
    """Return the pairs scoring at or above ``cutoff``."""
    return scored_pairs.filter(col("score") >= cutoff)


def filter_by_match(pairs: DataFrame, *labels: bool) -> DataFrame:
    """Return the pairs whose ``is_match`` is one of ``labels``."""
    return pairs.filter(col("is_match").isin(*labels))


def filter_reviewed(pairs: DataFrame) -> DataFrame:
    """Return the pairs labeled as either a match or a non-match."""
    return filter_by_match(pairs, True, False)


def grade_pairs(
    scored_pairs: DataFrame, cutoffs: Sequence[float] = CUTOFFS
) -> DataFrame:
    """Return the pairs that meet any of the cutoffs, with the highest one met as ``cutoff``."""
    cases = (
        when(col("score") >= cutoff, cutoff) for cutoff in sorted(cutoffs, reverse=True)
    )
    return filter_by_cutoff(scored_pairs, min(cutoffs)).withColumn(
        "cutoff", coalesce(*cases)
    )


def cutoff_counts(
    scored_pairs: DataFrame, cutoffs: Sequence[float] = CUTOFFS
) -> DataFrame:
    """Count pairs at or above each ``cutoff`` by ``is_match`` as ``n``, omitting empty groups."""
    counts = value_counts(grade_pairs(scored_pairs, cutoffs), "cutoff", "is_match")
    cutoffs_met = F.filter(lit(list(cutoffs)), lambda cutoff: cutoff <= col("cutoff"))
    return (
        counts.withColumn("cutoff", explode(cutoffs_met))
        .groupBy("cutoff", "is_match")
        .agg(F.sum("n").alias("n"))
    )


def _score_values(pairs: DataFrame) -> DataFrame:
    padded = pairs.withColumn("scores", finite_values("scores", N_SCORES))
    return feature_values(padded, "scores", ["is_match"])


def feature_separation(pairs: DataFrame) -> DataFrame:
    """Return each score's summary statistics and ``mean_gap`` (match mean minus non-match mean).

    ``mean_gap`` is null if either class has no values.
    """
    match_mean, non_match_mean = (
        avg(when(col("is_match") == label, col("value"))) for label in (True, False)
    )
    summary = (
        _score_values(pairs)
        .groupBy("feature")
        .agg(*summary_columns(), (match_mean - non_match_mean).alias("mean_gap"))
    )
    return fill_missing_features(summary, N_SCORES, ["n", "n_missing"])


def feature_auc(pairs: DataFrame) -> DataFrame:
    """Compute each score's ``auc`` (how often a match outranks a non-match) and its tie rate."""
    values = _score_values(filter_reviewed(pairs)).filter(col("value").isNotNull())
    is_match = col("is_match").cast("double")
    counts = count_ordered_pairs(values, ["feature"], "value", is_match, 1 - is_match)
    metrics = counts.select(
        "feature",
        col("n_positive").cast("long").alias("n_match"),
        col("n_negative").cast("long").alias("n_non_match"),
        share_of_pairs("n_correct").alias("auc"),
        share_of_pairs("n_tied").alias("tie_share"),
    )
    return fill_missing_features(metrics, N_SCORES, ["n_match", "n_non_match"])


def _flag_counts(true_alias: str, false_alias: str) -> list[Column]:
    is_match = col("is_match")
    return [
        count_if(is_match).alias(true_alias),
        count_if(~is_match).alias(false_alias),
    ]


def cutoff_curve(scored_pairs: DataFrame) -> DataFrame:
    """Compute true and false positives, precision and recall with each distinct score as cutoff."""
    score_counts = (
        filter_reviewed(scored_pairs)
        .groupBy(col("score").alias("cutoff"))
        .agg(*_flag_counts("n_true", "n_false"), lit(1).alias("one"))
    )
    sum_columns = {"place": "one", "true_matches": "n_true", "false_matches": "n_false"}
    curve = running_totals(score_counts, [desc("cutoff")], sum_columns)
    true_positives = col("true_matches")
    return curve.select(
        "place",
        "cutoff",
        "true_matches",
        "false_matches",
        ratio(true_positives, true_positives + col("false_matches")).alias("precision"),
        ratio(true_positives, curve.agg(F.sum("n_true")).scalar()).alias("recall"),
    )


def search_score_subsets(
    pairs: DataFrame, subset_size: int = 5, cutoff: float = LIKELY_MATCH_CUTOFF
) -> DataFrame:
    """Rank every subset of ``subset_size`` scores by the F1 of their sum at ``cutoff``.

    All subsets are evaluated in one scan, skipping pairs whose positive scores sum below ``cutoff``.
    """
    subsets = list(combinations(range(N_SCORES), subset_size))
    subset_names = create_small_df(
        pairs.sparkSession,
        enumerate(",".join(map(str, subset)) for subset in subsets),
        "subset int, features string",
    )
    positions = expr(array_sql(map(array_sql, subsets)))
    counts = (
        filter_reviewed(pairs)
        .filter(sum_at("scores", range(N_SCORES), only_positive=True) >= cutoff)
        .select(
            "scores", "is_match", posexplode(positions).alias("subset", "positions")
        )
        .filter(
            sum_at("scores", [f"positions[{i}]" for i in range(subset_size)]) >= cutoff
        )
        .groupBy("subset")
        .agg(*_flag_counts("true_matches", "false_matches"))
    )
    total_matches = pairs.agg(count_if("is_match")).scalar()
    true_positives = col("true_matches")
    metrics = (
        subset_names.join(counts, "subset", "left")
        .drop("subset")
        .fillna(0)
        .withColumn(
            "f1",
            ratio(
                2 * true_positives,
                true_positives + col("false_matches") + total_matches,
            ),
        )
    )
    return top_rows(metrics, [desc("f1"), "features"], len(subsets))


def unordered_links(scored_pairs: DataFrame, cutoff: float) -> DataFrame:
    """Return ``low_id``, ``high_id`` and ``score`` of pairs meeting ``cutoff``, except self-pairs."""
    return (
        filter_by_cutoff(scored_pairs, cutoff)
        .filter(col("id_1") != col("id_2"))
        .select(
            least("id_1", "id_2").alias("low_id"),
            greatest("id_1", "id_2").alias("high_id"),
            "score",
        )
    )


def best_matches(
    scored_pairs: DataFrame, cutoff: float = POSSIBLE_MATCH_CUTOFF
) -> DataFrame:
    """Return each record's top-scoring match and candidate count, breaking ties by smallest id."""
    links = unordered_links(scored_pairs, cutoff).groupBy("low_id", "high_id")
    directed_links = links.agg(F.max("score").alias("score")).selectExpr(
        "stack(2, low_id, high_id, high_id, low_id) AS (record_id, partner_id)", "score"
    )
    return directed_links.groupBy("record_id").agg(
        min_by("partner_id", struct(-col("score"), "partner_id")).alias("partner_id"),
        F.max("score").alias("score"),
        count("*").alias("n_partners"),
    )


def link_entities(
    scored_pairs: DataFrame, cutoff: float = LIKELY_MATCH_CUTOFF
) -> DataFrame:
    """Cluster all records into entities by transitively linking pairs that meet ``cutoff``."""
    components = connected_components(
        unordered_links(scored_pairs, cutoff).drop("score")
    )
    records = (
        scored_pairs.select(explode(array("id_1", "id_2")).alias("node"))
        .dropna()
        .distinct()
    )
    return records.join(components, "node", "left").select(
        col("node").alias("record_id"),
        coalesce("component", "node").alias("entity_id"),
        coalesce("component_size", lit(1)).alias("entity_size"),
    )


def entity_conflicts(
    scored_pairs: DataFrame, cutoff: float = LIKELY_MATCH_CUTOFF
) -> DataFrame:
    """Count pairs by review outcome for each entity with more than one record.

    A pair is rejected if any of its comparisons is rejected, and otherwise confirmed if any is
    confirmed. ``n_missed`` counts confirmed pairs with exactly one record in the entity.
    """
    components = stage(
        connected_components(unordered_links(scored_pairs, cutoff).drop("score"))
    )
    reviewed_pairs = (
        filter_reviewed(scored_pairs)
        .filter(col("id_1") != col("id_2"))
        .groupBy(
            least("id_1", "id_2").alias("low"), greatest("id_1", "id_2").alias("high")
        )
        .agg(every("is_match").alias("confirmed"))
    )
    for side in ("low", "high"):
        entity_lookup = components.selectExpr(
            f"node AS {side}", f"component AS {side}_entity"
        )
        reviewed_pairs = lookup_join(reviewed_pairs, entity_lookup, side, "left")
    entity_ids = array_compact(array_distinct(array("low_entity", "high_entity")))
    counts = (
        reviewed_pairs.withColumn("inside", expr("low_entity <=> high_entity"))
        .withColumn("entity_id", explode(entity_ids))
        .groupBy("entity_id")
        .agg(
            expr("count_if(inside AND confirmed) AS n_confirmed"),
            expr("count_if(inside AND NOT confirmed) AS n_rejected"),
            expr("count_if(NOT inside AND confirmed) AS n_missed"),
        )
    )
    entity_sizes = (
        components.filter("node = component")
        .drop("node")
        .toDF("entity_id", "n_records")
    )
    return (
        entity_sizes.join(counts, "entity_id", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (n_missed)",
            "n_records * (n_records - 1) div 2 - n_confirmed - n_rejected AS n_unreviewed",
            "n_missed",
        )
    )
