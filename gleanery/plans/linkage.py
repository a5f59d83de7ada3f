"""Record linkage: evaluate comparison scores and identify records that refer to the same person."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, concat_ws, expr, lit, when

from gleanery.functions.arrays import array_sql, finite_values
from gleanery.operators import linkage
from gleanery.operators.features import FeatureSpace
from gleanery.operators.linkage import CUTOFFS, N_SCORES, score_pairs
from gleanery.operators.profiling import feature_stats
from gleanery.operators.splits import TRAIN, TRAIN_TEST, in_splits, split_rows
from gleanery.operators.trees import TreeSetting, fit_tree, fold_equal, predict
from gleanery.runtime.scratch import scratch_path
from gleanery.sources import layouts
from gleanery.sources.lines import read_lines
from gleanery.sources.parsing import ingest_lines
from gleanery.sources.sinks import write_report
from gleanery.sources.tables import COMPARED_PAIRS, PAIR_LINES

REPORT_SECTIONS = ["matches", "stats", "separation", "cutoffs"]
SCORE_SPACE = FeatureSpace(tuple(f"score_{i}" for i in range(N_SCORES)), n_classes=2)
MATCH_TREE_PARAMS = TreeSetting("entropy", 6, 32)
# Sentinel below every valid similarity score, so a tree split can isolate missing values.
MISSING_SCORE = -1.0


def build_linkage_report(pairs: DataFrame) -> DataFrame:
    """Report match counts, score statistics, class separation and pair counts per cutoff."""
    match_label = col("is_match").cast("string")
    # Every pair meets a cutoff of -inf, so the total match counts come from the same scan.
    is_total = col("cutoff") == -math.inf
    counts = linkage.cutoff_counts(score_pairs(pairs), [*CUTOFFS, -math.inf]).select(
        when(is_total, "matches").otherwise("cutoffs").alias("section"),
        when(is_total, match_label)
        .otherwise(concat_ws(":", "cutoff", match_label))
        .alias("item"),
        "n",
    )
    summaries = linkage.feature_separation(pairs).selectExpr(
        "string(feature) AS item",
        """stack(2,
            'stats', n, n_missing, mean, stdev, min_value, max_value,
            'separation', NULL, n_missing, mean_gap, NULL, NULL, NULL
        ) AS (section, n, n_missing, mean, stdev, min_value, max_value)""",
    )
    return counts.unionByName(summaries, allowMissingColumns=True)


def run_linkage_report(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Profile block files of compared pairs and count the matches at or above each cutoff.

    Writes ``lines`` (including quarantined rows) and the ``report``, with match counts in
    descending order.
    """
    lines = read_lines(spark, input_path, numbered=False)
    pairs = ingest_lines(lines, layouts.PAIRS, f"{output_path}/lines", strict)
    sort_keys = [
        array_position(lit(REPORT_SECTIONS), col("section")),
        when(col("section") == "matches", -col("n")),
        "item",
    ]
    return write_report(build_linkage_report(pairs), f"{output_path}/report", sort_keys)


def classify_pairs(pairs: DataFrame) -> DataFrame:
    """Train a decision tree on 90% of the reviewed pairs and classify every pair with both IDs."""
    pairs_with_ids = pairs.filter("id_1 IS NOT NULL AND id_2 IS NOT NULL")
    imputed_scores_sql = array_sql(
        f"coalesce(scores[{i}], {MISSING_SCORE}D)" for i in range(N_SCORES)
    )
    examples = (
        split_rows(pairs_with_ids, ["id_1", "id_2"], TRAIN_TEST)
        .withColumn("scores", finite_values("scores", N_SCORES))
        .withColumns(
            {
                "split": when(col("is_match").isNull(), "unreviewed").otherwise(
                    col("split")
                ),
                "label": col("is_match").cast("int"),
                "features": expr(imputed_scores_sql),
            }
        )
    )
    tree = fit_tree(
        fold_equal(in_splits(examples, TRAIN)), SCORE_SPACE, MATCH_TREE_PARAMS
    )
    return predict(examples, SCORE_SPACE, tree).select(
        "id_1", "id_2", "is_match", "split", (col("prediction") == 1).alias("predicted")
    )


def _read_scored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_pairs(COMPARED_PAIRS.read(spark, data_dir))


def record_linkage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the linkage report for the raw block files."""
    return run_linkage_report(
        spark, PAIR_LINES.path(data_dir), scratch_path(spark, "linkage")
    )


def pair_stats_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-score statistics for matches, non-matches and unreviewed pairs."""
    is_match = col("is_match")
    pair_class = (
        when(is_match, "match").when(~is_match, "non_match").otherwise("unreviewed")
    )
    pairs = COMPARED_PAIRS.read(spark, data_dir).select(
        pair_class.alias("pair_class"),
        finite_values("scores", N_SCORES).alias("scores"),
    )
    return feature_stats(pairs, "scores", ["pair_class"])


def pair_feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's missing count and difference in class means over reviewed pairs."""
    pairs = linkage.filter_reviewed(COMPARED_PAIRS.read(spark, data_dir))
    return linkage.feature_separation(pairs).select("feature", "n_missing", "mean_gap")


def pair_cutoff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived matches, non-matches and unreviewed pairs at or above each cutoff."""
    return linkage.cutoff_counts(_read_scored_archive(spark, data_dir))


def pairs_above_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely and possible matches, with the cutoff that each meets."""
    return linkage.grade_pairs(_read_scored_archive(spark, data_dir)).drop("scores")


def pair_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score, to help choose a cutoff."""
    return linkage.cutoff_curve(_read_scored_archive(spark, data_dir))


def pair_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each score as a standalone match predictor."""
    return linkage.feature_auc(COMPARED_PAIRS.read(spark, data_dir))


def pair_score_subset_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every subset of five scores by F1, to validate the manually selected subset."""
    return linkage.search_score_subsets(COMPARED_PAIRS.read(spark, data_dir))


def best_match_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's most likely duplicate."""
    return linkage.best_matches(_read_scored_archive(spark, data_dir))


def linked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record to an entity using the transitive closure of likely matches."""
    return linkage.link_entities(_read_scored_archive(spark, data_dir))


def linked_entity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitively linked known non-matches and unlinked known matches before merging."""
    return linkage.entity_conflicts(_read_scored_archive(spark, data_dir))


def pair_match_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a match classifier and return its predictions for the archived pairs."""
    return classify_pairs(COMPARED_PAIRS.read(spark, data_dir))
