"""Per-label centroids, stored in a DataFrame because their number depends on the data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, least, struct

from gleanery.functions.arrays import array_sql
from gleanery.operators.clustering import (
    MAX_ITERATIONS,
    assign_clusters,
    centers_matrix,
    refine_centers,
)
from gleanery.operators.ordering import add_row_numbers
from gleanery.operators.profiling import value_counts
from gleanery.runtime.frames import create_small_df
from gleanery.runtime.scratch import stage

# Maximum centers sent to the tasks at once (about 6 MB at 38 features); more require extra passes.
CENTERS_PER_PASS = 20_000
CENTROID_SCHEMA = "cluster_no int, label string, center array<double>"


@dataclass(frozen=True)
class Centroids:
    """A table of ``size`` centroids, with ``cluster_no`` assigned by label in code-point order."""

    table: DataFrame
    size: int

    @classmethod
    def of_labels(cls, points: DataFrame, label: str, width: int) -> "Centroids":
        """Compute the mean feature vector for each non-null label."""
        labelled = points.filter(col(label).isNotNull())
        means = labelled.groupBy(col(label).alias("label")).agg(
            _mean_vector(width).alias("center")
        )
        first_rows = means.orderBy("label").take(CENTERS_PER_PASS + 1)
        if len(first_rows) <= CENTERS_PER_PASS:
            rows = [(cluster_no, *row) for cluster_no, row in enumerate(first_rows)]
            return cls(
                create_small_df(points.sparkSession, rows, CENTROID_SCHEMA), len(rows)
            )
        table, size = add_row_numbers(means, ["label"], "cluster_no")
        return cls(table.select(col("cluster_no").cast("int"), "label", "center"), size)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``cluster_no`` (lowest on ties) and its ``distance``."""
        assigned = self._assign_from(points, 0)
        for start in range(CENTERS_PER_PASS, self.size, CENTERS_PER_PASS):
            nearest = struct("distance", "cluster_no")
            staged = stage(assigned.select(*points.columns, nearest.alias("_best")))
            merged = self._assign_from(staged, start).withColumn(
                "_best", least("_best", nearest)
            )
            assigned = merged.select(
                *points.columns, "_best.cluster_no", "_best.distance"
            )
        return assigned

    def _assign_from(self, points: DataFrame, start: int) -> DataFrame:
        batch = self.table.filter(
            col("cluster_no").between(start, start + CENTERS_PER_PASS - 1)
        )
        assigned = assign_clusters(points, centers_matrix(batch))
        return assigned.withColumn("cluster_no", col("cluster_no") + start)

    def refine(
        self, points: DataFrame, width: int, iterations: int = MAX_ITERATIONS
    ) -> DataFrame:
        """Run k-means from these centers and return the updated table with cluster sizes ``n``."""
        if self.size <= CENTERS_PER_PASS:
            centers, sizes = refine_centers(
                points, centers_matrix(self.table), iterations
            )
            keys = sorted(self.table.select("cluster_no", "label").collect())
            rows = [
                (*key, *values) for key, *values in zip(keys, centers.tolist(), sizes)
            ]
            return create_small_df(
                points.sparkSession, rows, f"{CENTROID_SCHEMA}, n bigint"
            )
        current, points = self, points.select("features")
        for _ in range(iterations):
            means = (
                current.assign(points)
                .groupBy("cluster_no")
                .agg(_mean_vector(width).alias("mean"))
            )
            joined = current.table.join(means, "cluster_no", "left")
            updated = joined.withColumn("center", coalesce("mean", "center")).drop(
                "mean"
            )
            current = Centroids(stage(updated), self.size)
        sizes = value_counts(current.assign(points), "cluster_no")
        return current.table.join(sizes, "cluster_no", "left").fillna(0, ["n"])


def _mean_vector(width: int) -> Column:
    return expr(array_sql(f"avg(features[{i}])" for i in range(width)))
