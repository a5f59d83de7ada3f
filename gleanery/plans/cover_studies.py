"""End-to-end classification jobs on raw plot files: two tree grid searches and a random forest."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from gleanery.operators.metrics import (
    class_precision_recall,
    confusion_matrix,
    random_baseline,
)
from gleanery.operators.splits import TRAIN, VALIDATION, in_splits, split_rows
from gleanery.operators.tree_search import (
    TRIAL_FIGURES,
    RankBy,
    refit_and_test,
    trial_places,
    try_settings,
)
from gleanery.operators.trees import (
    Tree,
    fit_forest,
    predict,
    predict_forest,
    tree_grid,
)
from gleanery.plans import cover
from gleanery.plans.cover import CATEGORICAL_SPACE, ONE_HOT_SPACE
from gleanery.plans.cover_models import DEEP_TREE, FIRST_TREE, FOREST_SIZE
from gleanery.runtime.frames import create_small_df
from gleanery.runtime.parallel import run_concurrently
from gleanery.runtime.scratch import scratch_path
from gleanery.sources import layouts
from gleanery.sources.lines import read_lines
from gleanery.sources.parsing import (
    validate_lines,
    ingest_validated_lines,
    ingest_lines,
)
from gleanery.sources.sinks import set_aside, write_by_status, write_report, write_table
from gleanery.sources.tables import COVER_LINES, COVER_PLOTS, N_COVER_TYPES

# Hyperparameter grids for the two searches: impurity, max depth and max bins.
ONE_HOT_GRID = tree_grid(("gini", "entropy"), (1, 20), (10, 300))
CATEGORICAL_GRID = tree_grid(("gini", "entropy"), (10, 20, 30), (40, 300))

UNSET_BLOCK_REASON = "a one-hot block is unset"


def run_tree_study(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Compare an initial tree with a random baseline, grid search, then refit and test the best.

    Writes ``lines`` (including quarantined rows), the initial tree's ``confusion_matrix`` and
    ``precision_recall``, and all ``accuracies``, with the eight grid trials in rank order.
    """
    lines = ingest_lines(
        read_lines(spark, input_path), layouts.COVER, f"{output_path}/lines", strict
    )
    examples = split_rows(lines, ["line_id"])
    train = in_splits(examples, TRAIN)
    validation = in_splits(examples, VALIDATION)

    initial_trial, *grid_trials = try_settings(
        train, validation, ONE_HOT_SPACE, [FIRST_TREE, *ONE_HOT_GRID]
    )
    ranks = trial_places(grid_trials)
    final_trial, baseline_accuracy, _ = run_concurrently(
        spark,
        partial(
            refit_and_test, examples, ONE_HOT_SPACE, grid_trials[ranks.index(1)].setting
        ),
        partial(random_baseline, examples, N_COVER_TYPES, [TRAIN], [VALIDATION]),
        partial(_write_validation_metrics, validation, initial_trial.tree, output_path),
    )
    rows = [
        ("baseline", 0, None, initial_trial.n_scored, baseline_accuracy, None),
        (
            "first",
            0,
            str(initial_trial.setting),
            initial_trial.n_scored,
            initial_trial.accuracy,
            None,
        ),
        *(
            ("grid", trial_no, str(trial.setting), trial.n_scored, trial.accuracy, rank)
            for trial_no, (trial, rank) in enumerate(zip(grid_trials, ranks), 1)
        ),
        (
            "refit",
            0,
            str(final_trial.setting),
            final_trial.n_fitted,
            final_trial.fitted_accuracy,
            None,
        ),
        (
            "test",
            0,
            str(final_trial.setting),
            final_trial.n_scored,
            final_trial.accuracy,
            None,
        ),
    ]
    schema = "stage string, trial int, setting string, n_scored bigint, accuracy double, place int"
    report = create_small_df(spark, rows, schema)
    return write_report(report, f"{output_path}/accuracies", ["stage", "place"])


def _write_validation_metrics(
    validation: DataFrame, tree: Tree, output_path: str
) -> None:
    confusion = confusion_matrix(
        predict(validation, ONE_HOT_SPACE, tree), N_COVER_TYPES
    )
    confusion = write_report(
        confusion, f"{output_path}/confusion_matrix", ["label", "prediction"]
    )
    class_metrics = class_precision_recall(confusion, N_COVER_TYPES)
    write_report(class_metrics, f"{output_path}/precision_recall", ["label"])


def _ingest_categorical_examples(
    spark: SparkSession, input_path: str, output_path: str, strict: bool
) -> DataFrame:
    """Ingest and split examples with one-hot blocks collapsed, excluding rows with unset blocks."""
    validated = validate_lines(read_lines(spark, input_path), layouts.COVER, strict)
    flagged = set_aside(
        cover.collapse_blocks(validated), {UNSET_BLOCK_REASON: ~cover.has_categories()}
    )
    return split_rows(
        ingest_validated_lines(flagged, layouts.COVER, output_path), ["line_id"]
    )


def run_categorical_tree_study(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rank_by: RankBy = "validation",
    strict: bool = False,
) -> DataFrame:
    """Grid search with wilderness and soil as categorical features, then refit and test the best.

    Writes ``lines`` (including quarantined and excluded rows) and ``accuracies``: the twelve grid
    trials in rank order, followed by the refit as an additional trial.
    """
    examples = _ingest_categorical_examples(
        spark, input_path, f"{output_path}/lines", strict
    )
    train = in_splits(examples, TRAIN)
    validation = in_splits(examples, VALIDATION)

    grid_trials = try_settings(train, validation, CATEGORICAL_SPACE, CATEGORICAL_GRID)
    ranks = trial_places(grid_trials, rank_by)
    final_trial = refit_and_test(
        examples, CATEGORICAL_SPACE, grid_trials[ranks.index(1)].setting
    )
    rows = (
        (trial_no, str(trial.setting), *trial.figures(), rank)
        for trial_no, (trial, rank) in enumerate(
            zip([*grid_trials, final_trial], [*ranks, None]), 1
        )
    )
    report = create_small_df(
        spark, rows, f"trial int, setting string, {TRIAL_FIGURES}, place int"
    )
    return write_report(report, f"{output_path}/accuracies", [asc_nulls_last("place")])


def run_forest_classification(
    spark: SparkSession,
    input_path: str,
    archive_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Train a random forest on plot files and predict the cover type of each valid archived plot.

    Writes ``lines`` and ``plots``, both including their rejected rows, and ``predictions``.
    """
    examples = _ingest_categorical_examples(
        spark, input_path, f"{output_path}/lines", strict
    )
    exclusion_rules = {
        "a feature is null": ~cover.is_complete(),
        UNSET_BLOCK_REASON: ~cover.has_both_blocks(),
    }
    archive = cover.to_examples(
        set_aside(COVER_PLOTS.read_path(spark, archive_path), exclusion_rules)
    )
    validated = cover.collapse_blocks(archive)

    forest, plots = run_concurrently(
        spark,
        partial(
            fit_forest,
            in_splits(examples, TRAIN),
            CATEGORICAL_SPACE,
            DEEP_TREE,
            FOREST_SIZE,
        ),
        partial(write_by_status, validated, f"{output_path}/plots"),
    )
    scored_plots = predict_forest(plots, CATEGORICAL_SPACE, forest)
    predictions = scored_plots.select("plot_id", "label", "prediction", "votes")
    return write_table(predictions, f"{output_path}/predictions")


def cover_tree_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the decision tree study on the raw plot files and return its accuracy report."""
    return run_tree_study(
        spark, COVER_LINES.path(data_dir), scratch_path(spark, "tree-study")
    )


def cover_categorical_tree_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the categorical grid search on the raw plot files, ranking by training accuracy."""
    output_path = scratch_path(spark, "categorical-study")
    return run_categorical_tree_study(
        spark, COVER_LINES.path(data_dir), output_path, rank_by="train"
    )


def cover_forest_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the raw plot files and return its predictions for archived plots."""
    input_paths = COVER_LINES.path(data_dir), COVER_PLOTS.path(data_dir)
    return run_forest_classification(spark, *input_paths, scratch_path(spark, "forest"))
