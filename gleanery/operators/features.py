"""Preprocess the ``features`` array column for models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, expr

from gleanery.functions.arrays import array_sql, one_hot_index
from gleanery.functions.once import evaluate_once
from gleanery.operators.profiling import feature_stats
from gleanery.runtime.frames import create_small_df

VECTOR = "_vector"
TARGET = "_target"


@dataclass(frozen=True)
class FeatureSpace:
    """Classifier input metadata: feature names, number of classes and categorical features.

    ``arities`` maps a feature name to its number of unordered categories, which are indexed from 0.
    """

    names: tuple[str, ...]
    n_classes: int
    arities: Mapping[str, int] = field(default_factory=dict)

    def vector(self) -> Column:
        """Return ``features`` as a vector with Spark ML metadata marking categorical features."""
        attributes: dict[str, list[dict]] = {}
        for position, name in enumerate(self.names):
            attribute_type = "numeric"
            attribute = {"idx": position, "name": name}
            if name in self.arities:
                attribute_type, attribute["num_vals"] = "nominal", self.arities[name]
            attributes.setdefault(attribute_type, []).append(attribute)
        metadata = {"ml_attr": {"num_attrs": len(self.names), "attrs": attributes}}
        return array_to_vector(col("features")).alias(VECTOR, metadata=metadata)

    def target(self) -> Column:
        """Return ``label`` with metadata declaring all classes, even those absent from a sample."""
        metadata = {"ml_attr": {"type": "nominal", "num_vals": self.n_classes}}
        return col("label").cast("double").alias(TARGET, metadata=metadata)


def collapse_one_hot(df: DataFrame, blocks: Sequence[range]) -> DataFrame:
    """Replace each of the one-hot ``blocks`` at the end of ``features`` with a category index.

    The index is the position of the block's first 1, or -1 if it has none.
    """
    numeric_features = F.slice("features", 1, blocks[0].start)
    categories = array(
        *(one_hot_index("features", block).cast("double") for block in blocks)
    )
    return df.withColumn(
        "features", evaluate_once(concat(numeric_features, categories))
    )


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation over ``n`` rows."""

    n: int
    means: tuple[float, ...]
    stdevs: tuple[float, ...]

    SCHEMA = "feature int, n bigint, mean double, stdev double"

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaler":
        """Compute the feature statistics in a single scan."""
        return cls.from_frame(feature_stats(df, "features"))

    @classmethod
    def from_frame(cls, stats: DataFrame) -> "Scaler":
        """Load a scaler from ``to_frame`` output, such as a table saved by an earlier run."""
        rows = sorted(stats.select("feature", "n", "mean", "stdev").collect())
        n = max((row.n for row in rows), default=0)
        return cls(n, tuple(row.mean for row in rows), tuple(row.stdev for row in rows))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        rows = (
            (i, self.n, *stats) for i, stats in enumerate(zip(self.means, self.stdevs))
        )
        return create_small_df(spark, rows, self.SCHEMA)

    def merge(self, other: "Scaler") -> "Scaler":
        """Combine two scalers as if fitted on the union of their rows."""
        if not self.n or not other.n:
            return self if self.n else other
        frac = other.n / (self.n + other.n)
        delta = np.subtract(other.means, self.means)
        within_var = (1 - frac) * np.square(self.stdevs) + frac * np.square(
            other.stdevs
        )
        means = self.means + frac * delta
        stdevs = np.sqrt(within_var + frac * (1 - frac) * delta**2)
        return Scaler(self.n + other.n, tuple(means.tolist()), tuple(stdevs.tolist()))

    def to_scale(self, points: np.ndarray) -> np.ndarray:
        """Standardize a small matrix of points; the NumPy equivalent of ``standardize``."""
        return (points - self.means) / np.where(self.stdevs, self.stdevs, np.inf)

    def to_units(self, points: np.ndarray) -> np.ndarray:
        """Convert standardized points back to their original units."""
        return points * self.stdevs + self.means

    def standardize(self, df: DataFrame) -> DataFrame:
        """Subtract the means and divide by the standard deviations. Constant features become 0."""
        scaled = array_sql(
            (
                f"(features[{i}] - double('{mean!r}')) / double('{stdev!r}')"
                if stdev
                else "0D"
            )
            for i, (mean, stdev) in enumerate(zip(self.means, self.stdevs))
        )
        return df.withColumn("features", expr(scaled).cast("array<double>"))
