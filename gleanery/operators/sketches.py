"""Approximate aggregations using mergeable sketches whose size is independent of the input size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    spark_partition_id,
)

from gleanery.functions.arrays import array_sql, finite_or_null
from gleanery.runtime.parallel import get_shuffle_partitions

# 2^13 HyperLogLog buckets: 1.2% relative standard error, and nearly exact at low cardinality.
DISTINCT_PRECISION = 13
# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8000


def distinct_estimate(column: str) -> Column:
    """Return an aggregate expression for the approximate distinct count of ``column``."""
    return hll_sketch_estimate(hll_sketch_agg(column, DISTINCT_PRECISION))


def _salted_groups(df: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    """Group with a salt for two-stage aggregation, so no single task has to merge every sketch."""
    salt = spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    return df.withColumn("_salt", salt).groupBy(*by, "_salt")


def frequent_values(
    df: DataFrame, column: str, min_support: float, max_error: float
) -> DataFrame:
    """Find the values that occur in at least a ``min_support`` fraction of the rows.

    Returns each value with ``n_estimate`` and ``n_total``. Estimates never undercount, and overcount
    by less than ``max_error`` times the row count, so no frequent value is missed and none below
    ``min_support - max_error`` is reported. Takes one scan and does not shuffle by value.
    """
    # The sketch's error is at most 3.5 / slots, and its load factor is 0.75.
    max_tracked = math.ceil(0.75 * 3.5 / max_error)
    top_k = math.ceil(1 / (min_support - max_error))
    partial_sketches = _salted_groups(df).agg(
        expr(f"approx_top_k_accumulate({column}, {max_tracked})").alias("sketch"),
        count("*").alias("n"),
    )
    # Group by a constant so that empty input yields no row; Spark cannot estimate without a sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS ({column}, n_estimate)",
        "n_total",
    )
    return candidates.filter(col("n_estimate") / col("n_total") >= min_support)


def feature_percentiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles, returning one row per group, ``feature`` and ``percent``.

    ``n`` counts the finite values, and ``estimate`` is always one of them.
    """
    sketch_size = QUANTILE_SKETCH_SIZE
    sketches = array_sql(
        f"kll_sketch_agg_double({name}, {sketch_size})" for name in columns
    )
    quantiles = array_sql(f"{percentile}D / 100" for percentile in percentiles)
    estimates = f"kll_sketch_get_quantile_double(sketch, {quantiles})"
    return (
        _salted_groups(
            df.select(*by, *(finite_or_null(name).alias(name) for name in columns)), by
        )
        .agg(expr(sketches).alias("sketches"))
        .selectExpr(*by, "posexplode(sketches) AS (feature, sketch)")
        .groupBy(*by, "feature")
        .agg(expr(f"kll_merge_agg_double(sketch, {sketch_size})").alias("sketch"))
        .withColumn("n", expr("kll_sketch_get_n_double(sketch)"))
        .filter("n > 0")
        .selectExpr(*by, "feature", "n", f"posexplode({estimates}) AS (i, estimate)")
        .selectExpr(
            *by, "feature", f"{array_sql(percentiles)}[i] AS percent", "n", "estimate"
        )
    )
