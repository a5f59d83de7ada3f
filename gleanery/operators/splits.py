"""Deterministic splits that depend on a row's keys, never on partitioning or on other rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gleanery.functions.hashing import DEFAULT_SEED, hash_bucket_by_bounds

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
HELD_OUT = "held_out"

# Cumulative upper bounds: a row is assigned to the first split whose bound exceeds its hash.
TRAIN_VALIDATION_TEST = {TRAIN: 0.8, VALIDATION: 0.9, TEST: 1.0}
TRAIN_TEST = {TRAIN: 0.9, TEST: 1.0}
TRAIN_HELD_OUT = {TRAIN: 0.9, HELD_OUT: 1.0}


def split_rows(
    df: DataFrame,
    keys: Sequence[str],
    bounds: Mapping[str, float] = TRAIN_VALIDATION_TEST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's split name as ``split``. Splits are disjoint, exhaustive and unstratified."""
    return df.withColumn(
        "split", lit(list(bounds))[hash_bucket_by_bounds(keys, bounds.values(), seed)]
    )


def in_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows in any of the given splits, preserving duplicates."""
    return df.filter(col("split").isin(*split_names))


def refit_set(df: DataFrame) -> DataFrame:
    """Return the training and validation rows for the final fit after hyperparameter tuning."""
    return in_splits(df, TRAIN, VALIDATION)


def assign_folds(
    df: DataFrame, keys: Sequence[str], n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 0-based ``fold`` column for cross-validation."""
    bounds = (fold / n_folds for fold in range(1, n_folds))
    return df.withColumn("fold", hash_bucket_by_bounds(keys, bounds, seed))
