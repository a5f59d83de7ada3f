"""Feature binning and split thresholds, computed from exact cumulative class counts.

A single scan aggregates the examples by feature and value; all later steps use those counts.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    posexplode,
    row_number,
    struct,
)

from gleanery.operators.ordering import running_totals

GAIN_TOLERANCE = 1e-12


def _value_counts(examples: DataFrame, n_classes: int) -> DataFrame:
    """Count rows by ``feature`` and ``value``: ``n`` in total, ``n_0``, ``n_1``, ... per label."""
    label_counts = (
        expr(f"count_if(label = {label}) AS n_{label}") for label in range(n_classes)
    )
    exploded = examples.select(
        "label", posexplode("features").alias("feature", "value")
    )
    return exploded.groupBy("feature", "value").agg(
        F.count("*").alias("n"), *label_counts
    )


def equal_size_bins(examples: DataFrame, n_bins: int, n_classes: int) -> DataFrame:
    """Discretize each feature into at most ``n_bins`` equal-frequency bins.

    Tied values can make bin sizes uneven. Each bin excludes the previous edge and includes its
    own ``upper_edge``.
    """
    counts = _value_counts(examples, n_classes)
    counts = running_totals(counts, ["value"], {"so_far": "n"}, by=["feature"])
    n_rows = counts.agg(F.max("so_far")).first()[0] or 1
    bin_window = Window.partitionBy("feature").orderBy("upper_edge")
    return (
        counts.groupBy("feature", expr(f"(so_far - n) * {n_bins} div {n_rows}"))
        .agg(
            F.max("value").alias("upper_edge"),
            array(*(F.sum(f"n_{label}") for label in range(n_classes))).alias(
                "class_counts"
            ),
        )
        .withColumn("bin_no", row_number().over(bin_window) - 1)
        .select("feature", "bin_no", "upper_edge", "class_counts")
    )


def best_splits(examples: DataFrame, n_classes: int) -> DataFrame:
    """Find each feature's best ``threshold`` and its ``gain`` for Gini impurity and entropy.

    Rows at or below the threshold go left. Gains within ``GAIN_TOLERANCE`` of the maximum are
    treated as ties, which are broken by the smallest threshold.
    """
    cumulative_cols = {f"left_{label}": f"n_{label}" for label in range(n_classes)}
    counts = running_totals(
        _value_counts(examples, n_classes), ["value"], cumulative_cols, by=["feature"]
    )
    left = list(cumulative_cols)
    totals = [f"{n or 0}L" for n in counts.agg(*map(F.max, left)).first()]
    right = [f"({total} - {count})" for total, count in zip(totals, left)]

    def gain_sql(impurity_sql: Callable[[Sequence[str]], str]) -> str:
        decrease = (
            f"{impurity_sql(totals)} - ({impurity_sql(left)} + {impurity_sql(right)})"
        )
        return f"try_divide({decrease}, {_sum_sql(totals)})"

    candidates = counts.filter(f"{_sum_sql(right)} > 0").selectExpr(
        "feature",
        f"stack(2, 'gini', {gain_sql(_weighted_gini_sql)}, 'entropy', {gain_sql(_weighted_entropy_sql)}) AS (impurity, gain)",
        "value AS threshold",
        f"{_sum_sql(left)} AS n_left",
        f"{_sum_sql(right)} AS n_right",
    )
    # Safe to broadcast: two rows per feature, regardless of input size.
    max_gains = candidates.groupBy("feature", "impurity").agg(
        F.max("gain").alias("greatest")
    )
    return (
        candidates.join(broadcast(max_gains), ["feature", "impurity"])
        .filter(col("gain") >= col("greatest") - GAIN_TOLERANCE)
        .groupBy("feature", "impurity")
        .agg(F.min(struct("threshold", "gain", "n_left", "n_right")).alias("best"))
        .select("feature", "impurity", "best.*")
    )


def _sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _weighted_gini_sql(counts: Sequence[str]) -> str:
    """Build SQL for the Gini impurity of class counts, weighted by their total."""
    sum_of_squares = _sum_sql(f"double({count}) * {count}" for count in counts)
    return f"({_sum_sql(counts)} - try_divide({sum_of_squares}, {_sum_sql(counts)}))"


def _weighted_entropy_sql(counts: Sequence[str]) -> str:
    """Build SQL for the entropy (in bits) of class counts, weighted by their total."""
    total_term, *class_terms = (
        f"{n} * log2(greatest({n}, 1))" for n in (_sum_sql(counts), *counts)
    )
    return f"({total_term} - {_sum_sql(class_terms)})"
