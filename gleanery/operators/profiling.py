"""Counts and summary statistics for data with missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    posexplode,
    stddev_pop,
    when,
)

from gleanery.functions.arrays import finite_or_null
from gleanery.operators.ordering import add_rank


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count ``n`` for each distinct combination of ``columns``."""
    return df.groupBy(*columns).agg(count("*").alias("n"))


def ranked_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each value's count (``n``), fraction of all rows (``share``) and rank (``place``).

    Ties are broken by value, with nulls last.
    """
    counts = add_rank(value_counts(df, column), [desc("n"), asc_nulls_last(column)])
    return counts.withColumn("share", col("n") / counts.agg(F.sum("n")).scalar())


def feature_values(
    df: DataFrame, array_column: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode an array into ``feature`` (the index) and ``value`` (null unless finite)."""
    exploded = df.select(
        *keep_columns, posexplode(array_column).alias("feature", "value")
    )
    return exploded.withColumn("value", finite_or_null("value"))


def summary_columns() -> list[Column]:
    """Build aggregates of ``value``: n, n_missing, mean, population stdev, min_value, max_value."""
    min_value = F.min("value")
    max_value = F.max("value")
    return [
        count("value").alias("n"),
        (count("*") - count("value")).alias("n_missing"),
        when(min_value == max_value, min_value).otherwise(avg("value")).alias("mean"),
        when(min_value == max_value, 0.0).otherwise(stddev_pop("value")).alias("stdev"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    ]


def feature_stats(
    df: DataFrame, array_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize each position of an array column, per group, in one scan of a table or stream."""
    return (
        feature_values(df, array_column, by)
        .groupBy(*by, "feature")
        .agg(*summary_columns())
    )


def fill_missing_features(
    stats: DataFrame, n_features: int, count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each missing feature, with 0 in ``count_columns`` and null elsewhere."""
    features = stats.sparkSession.range(n_features, numPartitions=1)
    features = features.select(col("id").cast("int").alias("feature"))
    return features.join(stats, "feature", "left").fillna(0, list(count_columns))
