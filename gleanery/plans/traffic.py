"""Network connection queries: feature profiling and centroids per traffic label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gleanery.functions.arrays import all_finite, array_sql
from gleanery.functions.text import format_right_aligned
from gleanery.operators.centroids import Centroids
from gleanery.operators.features import Scaler
from gleanery.operators.joins import lookup_join
from gleanery.operators.profiling import (
    feature_stats,
    ranked_value_counts,
    value_counts,
)
from gleanery.operators.sketches import feature_percentiles
from gleanery.runtime.scratch import scratch_path, stage
from gleanery.sources.sinks import write_report, write_text
from gleanery.sources.tables import CONNECTION_MEASURES, NET_CONNECTIONS

LABEL = "traffic_label"
PERCENTS = (1, 25, 50, 75, 99)
# Column names and widths for the fixed-width cluster report.
REPORT_COLUMN_WIDTHS = {"cluster_no": 1, LABEL: 18, "n": 8}


def with_features(connections: DataFrame) -> DataFrame:
    """Replace the 38 numeric feature columns with a single ``features`` array."""
    features = expr(array_sql(CONNECTION_MEASURES))
    return connections.withColumn("features", features).drop(*CONNECTION_MEASURES)


def read_points(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read ``conn_id``, label and ``features`` of archived connections with all-finite features."""
    valid_df = NET_CONNECTIONS.read_path(spark, archive_path).filter(
        all_finite(CONNECTION_MEASURES)
    )
    return with_features(valid_df).select("conn_id", LABEL, "features")


def compute_label_centroids(points: DataFrame) -> Centroids:
    """Compute the mean feature vector for each traffic label."""
    return Centroids.of_labels(points, LABEL, len(CONNECTION_MEASURES))


def write_cluster_report(assignments: DataFrame, path: str) -> DataFrame:
    """Write row counts as a fixed-width report, grouped and sorted by cluster and label."""
    counts = stage(value_counts(assignments, "cluster_no", LABEL))
    report = counts.withColumn(
        "report_line", format_right_aligned(REPORT_COLUMN_WIDTHS)
    )
    write_text(report, "report_line", path, ["cluster_no", LABEL])
    return report


def run_standardize(
    spark: SparkSession, archive_path: str, output_path: str
) -> DataFrame:
    """Standardize the features and save their means and standard deviations for new data."""
    points = read_points(spark, archive_path)
    scaler = Scaler.fit(points)
    write_report(scaler.to_frame(spark), output_path, ["feature"])
    return scaler.standardize(points)


def run_profile_report(
    spark: SparkSession, archive_path: str, output_path: str
) -> DataFrame:
    """Assign labelled connections to the nearest label centroid and write the counts as text."""
    labelled = read_points(spark, archive_path).filter(col(LABEL).isNotNull())
    return write_cluster_report(
        compute_label_centroids(labelled).assign(labelled), output_path
    )


def connection_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections per traffic label, ranked by descending frequency."""
    counts = ranked_value_counts(NET_CONNECTIONS.read(spark, data_dir), LABEL)
    return counts.select(col("place").cast("int"), LABEL, "n", "share")


def connection_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature statistics per label to show which features would dominate distances."""
    labelled = NET_CONNECTIONS.read(spark, data_dir).filter(col(LABEL).isNotNull())
    return feature_stats(with_features(labelled), "features", [LABEL])


def approx_connection_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles per feature and protocol, since outliers distort the means."""
    connections = NET_CONNECTIONS.read(spark, data_dir).filter("protocol IS NOT NULL")
    return feature_percentiles(connections, CONNECTION_MEASURES, ["protocol"], PERCENTS)


def connection_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete connections with features scaled to zero mean and unit variance."""
    return run_standardize(
        spark, NET_CONNECTIONS.path(data_dir), scratch_path(spark, "scaler")
    )


def connection_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest label centroid and its distance for each complete connection."""
    points = read_points(spark, NET_CONNECTIONS.path(data_dir))
    centroids = compute_label_centroids(points)
    centroid_labels = centroids.table.selectExpr(
        "cluster_no", "label AS centroid_label"
    )
    assignments = lookup_join(centroids.assign(points), centroid_labels, "cluster_no")
    return assignments.select("conn_id", "cluster_no", "centroid_label", "distance")


def connection_centroid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections by nearest label centroid and actual traffic label."""
    return run_profile_report(
        spark, NET_CONNECTIONS.path(data_dir), scratch_path(spark, "report")
    )


def connection_refine_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters after 20 k-means iterations initialized from the label centroids."""
    points = read_points(spark, NET_CONNECTIONS.path(data_dir))
    refined = compute_label_centroids(points).refine(points, len(CONNECTION_MEASURES))
    return refined.withColumnRenamed("label", "start_label")
