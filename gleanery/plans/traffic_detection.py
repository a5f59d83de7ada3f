"""Classify captured network connections with a decision tree trained on the archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    desc,
    isnotnull,
    lit,
)

from gleanery.functions.arrays import all_finite
from gleanery.operators.features import FeatureSpace
from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import add_row_numbers
from gleanery.operators.trees import WEIGHT, TreeSetting, fit_tree, predict
from gleanery.plans.traffic import LABEL, with_features
from gleanery.runtime.frames import create_small_df
from gleanery.runtime.scratch import scratch_path, stage
from gleanery.sources import layouts
from gleanery.sources.lines import read_lines
from gleanery.sources.parsing import ingest_lines
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import (
    CONNECTION_LINES,
    CONNECTION_MEASURES,
    NET_CONNECTIONS,
)

CATEGORICAL_COLUMNS = ("protocol", "service_name", "end_flag")
# The tree needs one bin per category, so a column's rare and unseen values share a bin.
DETECTION_TREE_PARAMS = TreeSetting("entropy", 10, 256)
PREDICTION_SCHEMA = f"line_id bigint, {LABEL} string, predicted_label string"


def run_traffic_classification(
    spark: SparkSession,
    input_path: str,
    archive_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Train a decision tree on the labelled archive and classify each captured connection.

    Uses the numeric features and the three categorical columns. Writes ``lines``, including the
    quarantine, and ``predictions``, which is empty if the archive has no usable training examples.
    """
    lines = read_lines(spark, input_path)
    captured = ingest_lines(lines, layouts.CONNECTIONS, f"{output_path}/lines", strict)
    archive = NET_CONNECTIONS.read_path(spark, archive_path).fillna(
        "", CATEGORICAL_COLUMNS
    )
    labelled = with_features(
        archive.filter(all_finite(CONNECTION_MEASURES) & isnotnull(LABEL))
    )
    grouped = labelled.groupBy("features", *CATEGORICAL_COLUMNS, LABEL)
    examples = stage(grouped.agg(count("*").alias(WEIGHT)))
    if examples.isEmpty():
        predictions = create_small_df(spark, [], PREDICTION_SCHEMA)
    else:
        predictions = _classify(captured, examples)
    return write_table(predictions, f"{output_path}/predictions")


def _classify(captured: DataFrame, examples: DataFrame) -> DataFrame:
    label_index, n_classes = add_row_numbers(
        examples.select(LABEL).distinct(), [LABEL], "label"
    )
    label_index = label_index.withColumn("label", col("label").cast("int"))
    categories = {
        name: _get_top_categories(examples, name) for name in CATEGORICAL_COLUMNS
    }
    arities = {name: len(values) + 1 for name, values in categories.items()}
    space = FeatureSpace(
        (*CONNECTION_MEASURES, *CATEGORICAL_COLUMNS), max(n_classes, 2), arities
    )

    train_df = lookup_join(
        examples.withColumn("features", _assemble_features(categories)),
        label_index,
        LABEL,
    )
    tree = fit_tree(train_df, space, DETECTION_TREE_PARAMS)
    predictions = predict(
        captured.withColumn("features", _assemble_features(categories)), space, tree
    )
    decoded = lookup_join(
        predictions,
        label_index.toDF("predicted_label", "prediction"),
        "prediction",
        "left",
    )
    return decoded.select("line_id", LABEL, "predicted_label")


def _get_top_categories(examples: DataFrame, column: str) -> list[str]:
    counts = (
        examples.groupBy(column)
        .agg(F.sum(WEIGHT).alias("n"))
        .orderBy(desc("n"), column)
    )
    return [value for value, _ in counts.take(DETECTION_TREE_PARAMS.bins - 1)]


def _assemble_features(categories: dict[str, list[str]]) -> Column:
    codes = (
        array_position(lit(values), col(name)) for name, values in categories.items()
    )
    return concat("features", array(*codes).cast("array<double>"))


def connection_traffic_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the traffic label for each valid line of the incoming capture files."""
    input_paths = CONNECTION_LINES.path(data_dir), NET_CONNECTIONS.path(data_dir)
    return run_traffic_classification(
        spark, *input_paths, scratch_path(spark, "detection")
    )
