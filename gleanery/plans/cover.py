"""Forest plot preparation for modeling: encodings, splits, baselines and feature screening."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, posexplode, when

from gleanery.functions.arrays import arg_max, array_sql
from gleanery.operators.features import FeatureSpace, collapse_one_hot
from gleanery.operators.metrics import (
    class_counts,
    class_precision_recall,
    class_priors,
)
from gleanery.operators.splits import TRAIN, VALIDATION, split_rows
from gleanery.operators.thresholds import best_splits, equal_size_bins
from gleanery.runtime.scratch import scratch_path, stage
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import (
    COVER_PLOTS,
    N_COVER_TYPES,
    PLOT_FEATURES,
    PLOT_MEASURES,
)

# Index ranges of the two one-hot blocks in a plot's feature array.
ONE_HOT_BLOCKS = {"wilderness": range(10, 14), "soil": range(14, 54)}
N_MEASURE_BINS = 100

ONE_HOT_SPACE = FeatureSpace(PLOT_FEATURES, N_COVER_TYPES)
CATEGORICAL_SPACE = FeatureSpace(
    (*PLOT_MEASURES, *ONE_HOT_BLOCKS),
    N_COVER_TYPES,
    {name: len(block) for name, block in ONE_HOT_BLOCKS.items()},
)


def to_examples(plots: DataFrame) -> DataFrame:
    """Assemble ``features`` and a zero-based ``label``, which is null for unknown cover types."""
    label = when(col("cover_type").between(1, N_COVER_TYPES), col("cover_type") - 1)
    features = expr(array_sql(PLOT_FEATURES)).cast("array<double>")
    examples = plots.withColumns({"label": label, "features": features})
    return examples.drop("cover_type", *PLOT_FEATURES)


def is_complete() -> Column:
    """Check that an archived plot has no null features."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in PLOT_FEATURES))


def get_complete_plots(plots: DataFrame) -> DataFrame:
    """Return ``plot_id``, ``label`` and ``features`` for plots with no null features."""
    return to_examples(plots.filter(is_complete()))


def get_labelled_plots(plots: DataFrame) -> DataFrame:
    """Return the complete plots with a known cover type."""
    return get_complete_plots(plots.filter(col("cover_type").between(1, N_COVER_TYPES)))


def split_plots(plots: DataFrame) -> DataFrame:
    """Assign each labelled plot to the training, validation or test split."""
    return split_rows(get_labelled_plots(plots), ["plot_id"])


def collapse_blocks(examples: DataFrame) -> DataFrame:
    """Reduce 54 features to 12: the numeric features plus wilderness and soil category indices."""
    return collapse_one_hot(examples, list(ONE_HOT_BLOCKS.values()))


def category(name: str) -> Column:
    """Return a collapsed example's ``wilderness`` or ``soil`` index; -1 if its block is unset."""
    return col("features")[CATEGORICAL_SPACE.names.index(name)].alias(name)


def has_categories() -> Column:
    """Check that a collapsed example has both a wilderness and a soil category."""
    return (category("wilderness") >= 0) & (category("soil") >= 0)


def has_both_blocks() -> Column:
    """Check that both one-hot blocks of an archived plot are set."""
    blocks = (
        array_sql(PLOT_FEATURES[i] for i in block) for block in ONE_HOT_BLOCKS.values()
    )
    return expr(" AND ".join(f"array_contains({block}, 1)" for block in blocks))


def run_plot_split(
    spark: SparkSession, archive_path: str, output_path: str
) -> DataFrame:
    """Split the labelled plots 80/10/10 by ID and write each split with its features.

    Writes the partitions ``split=train``, ``split=validation`` and ``split=test``. Applying
    ``gleanery.operators.splits.refit_set`` to the full table scans only the first two.
    """
    plots = COVER_PLOTS.read_path(spark, archive_path)
    return write_table(split_plots(plots), output_path, ["split"])


def cover_collapse_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every complete plot with its two one-hot blocks replaced by category indices."""
    return collapse_blocks(get_complete_plots(COVER_PLOTS.read(spark, data_dir)))


def cover_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split assignment of each labelled plot."""
    output_path = scratch_path(spark, "plot-split")
    return run_plot_split(spark, COVER_PLOTS.path(data_dir), output_path).drop(
        "features"
    )


def cover_class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation class priors and the stratified random baseline accuracy."""
    examples = split_plots(COVER_PLOTS.read(spark, data_dir))
    return class_priors(examples, N_COVER_TYPES, [TRAIN], [VALIDATION]).toDF(
        "label",
        "n_train",
        "n_validation",
        "train_share",
        "validation_share",
        "baseline_accuracy",
    )


def cover_lookup_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for a majority-class baseline per wilderness area and soil type.

    Combinations not seen in training fall back to the overall majority class.
    """
    count_exprs = (
        class_counts("label", N_COVER_TYPES, (col("split") == name).cast("int")).alias(
            name
        )
        for name in (TRAIN, VALIDATION)
    )
    examples = collapse_blocks(split_plots(COVER_PLOTS.read(spark, data_dir)))
    group_counts = stage(
        examples.groupBy(*map(category, ONE_HOT_BLOCKS)).agg(*count_exprs)
    )
    overall_counts = group_counts.selectExpr(
        array_sql(f"sum({TRAIN}[{i}])" for i in range(N_COVER_TYPES))
    )
    train_counts = when(array_max(TRAIN) > 0, col(TRAIN)).otherwise(
        overall_counts.scalar()
    )
    confusion = group_counts.withColumn("prediction", arg_max(train_counts)).select(
        "prediction", posexplode(VALIDATION).alias("label", "n")
    )
    return class_precision_recall(confusion, N_COVER_TYPES)


def cover_best_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best threshold, to screen features and assess gain lost to binning."""
    splits = best_splits(
        get_labelled_plots(COVER_PLOTS.read(spark, data_dir)), N_COVER_TYPES
    )
    return splits.withColumn("threshold", col("threshold").cast("int"))


def approx_cover_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute up to 100 equal-frequency bins per numeric feature, with cover type counts."""
    examples = get_labelled_plots(COVER_PLOTS.read(spark, data_dir))
    numeric_features = F.slice("features", 1, len(PLOT_MEASURES))
    bins = equal_size_bins(
        examples.withColumn("features", numeric_features), N_MEASURE_BINS, N_COVER_TYPES
    )
    return bins.withColumn("upper_edge", col("upper_edge").cast("int"))
