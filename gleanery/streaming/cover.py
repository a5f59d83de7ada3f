"""Streaming classification of forest plots."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.trees import fit_tree, load_tree, predict
from gleanery.plans.cover import ONE_HOT_SPACE, get_labelled_plots
from gleanery.plans.cover_models import TUNED_TREE
from gleanery.runtime.scratch import scratch_path
from gleanery.sources import layouts
from gleanery.sources.store import Commit, StoredTable
from gleanery.sources.tables import COVER_LINES, COVER_PLOTS
from gleanery.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    StreamJob,
    parse_and_quarantine_batch,
)

MODEL = "model"
PREDICTIONS = StoredTable("predictions", "line_id bigint, label int, prediction int")


def run_cover_prediction_stream(
    spark: SparkSession,
    input_path: str,
    archive_path: str,
    output_path: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Predict the cover type of incoming plots with a decision tree fitted on the archive.

    The first run fits and saves the tree; every run scores with the saved model.
    """

    def fit_and_save_model(commit: Commit) -> None:
        training_data = get_labelled_plots(COVER_PLOTS.read_path(spark, archive_path))
        fit_tree(training_data, ONE_HOT_SPACE, TUNED_TREE).save(commit.attach(MODEL))

    job = StreamJob(spark, output_path, schedule)
    job.prepare(fit_and_save_model)
    tree = load_tree(spark, job.store.attachment(MODEL))

    def classify_batch(lines: DataFrame, commit: Commit) -> None:
        plots = parse_and_quarantine_batch(lines, layouts.COVER, commit)
        commit.write(PREDICTIONS, predict(plots, ONE_HOT_SPACE, tree).drop("features"))

    job.commit_batches(job.lines(input_path), classify_batch)
    job.run()
    return job.store.read(PREDICTIONS)


def stream_cover_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available plot files and return the predictions."""
    input_paths = COVER_LINES.path(data_dir), COVER_PLOTS.path(data_dir)
    return run_cover_prediction_stream(
        spark, *input_paths, scratch_path(spark, "predictions")
    )
