"""DuckDB SQL for the connection queries that need no model training."""

from gleanery.plans.linkage_sql import VALUE_SUMMARY_STATS
from gleanery.sources.tables import CONNECTION_MEASURES

WITH_CENTROIDS = f"""
WITH connections AS (
    SELECT conn_id, traffic_label, [{", ".join(CONNECTION_MEASURES)}] AS raw,
        [CASE WHEN isfinite(x) THEN x END FOR x IN raw] AS features
    FROM net_connections
), points AS (
    SELECT conn_id, traffic_label, features FROM connections WHERE list_count(features) = 38
), cells AS (
    SELECT conn_id, traffic_label, unnest(range(38)) AS feature, unnest(features) AS value
    FROM points
), centroids AS (
    SELECT (row_number() OVER (ORDER BY traffic_label) - 1)::INTEGER AS cluster_no,
        traffic_label AS centroid_label, list(mean ORDER BY feature) AS center
    FROM (SELECT traffic_label, feature, avg(value) AS mean FROM cells GROUP BY ALL)
    WHERE traffic_label IS NOT NULL GROUP BY traffic_label
)"""


def nearest_centroid_sql(points: str) -> str:
    """Build SQL that joins each point to its nearest row in ``centroids`` and adds ``distance``."""
    return f"""(
    SELECT * FROM {points} JOIN LATERAL (
        SELECT cluster_no, centroid_label, list_distance(features, center) AS distance
        FROM centroids ORDER BY distance, cluster_no LIMIT 1
    ) ON true
)"""


def _right_align_sql(value: str, width: int) -> str:
    return f"repeat(' ', greatest(0, {width} - length({value}::VARCHAR))) || {value}"


LABEL_COUNTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, traffic_label NULLS LAST)::INTEGER AS place,
    traffic_label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM net_connections GROUP BY traffic_label
"""

FEATURE_PROFILE = f"""
{WITH_CENTROIDS}
SELECT traffic_label, feature, {VALUE_SUMMARY_STATS}
FROM (
    SELECT traffic_label, unnest(range(38))::INTEGER AS feature, unnest(features) AS value
    FROM connections WHERE traffic_label IS NOT NULL
)
GROUP BY ALL
"""

STANDARDIZED_FEATURES = f"""
{WITH_CENTROIDS}
SELECT conn_id, traffic_label,
    list(if(min_value = max_value, 0, (value - mean) / stdev) ORDER BY feature) AS features
FROM cells JOIN (SELECT feature, {VALUE_SUMMARY_STATS} FROM cells GROUP BY feature) USING (feature)
GROUP BY ALL
"""

NEAREST_CENTROIDS = f"""
{WITH_CENTROIDS}
SELECT conn_id, cluster_no, centroid_label, distance FROM {nearest_centroid_sql("points")}
"""

CENTROID_REPORT = f"""
{WITH_CENTROIDS}
SELECT cluster_no, traffic_label, count(*) AS n,
    cluster_no || {_right_align_sql("traffic_label", 18)} || {_right_align_sql("n", 8)} AS report_line
FROM {nearest_centroid_sql("points")} WHERE traffic_label IS NOT NULL GROUP BY 1, 2
"""
