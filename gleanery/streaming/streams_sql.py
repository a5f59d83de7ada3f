"""DuckDB reference queries for the streaming results after all input has been processed."""

from gleanery.plans.ingest_sql import CONNECTIONS
from gleanery.plans.linkage_sql import (
    SCORED_LINES,
    VALUE_SUMMARY_STATS,
    explode_scores_sql,
)
from gleanery.plans.listening_sql import DELIVERED_RATINGS
from gleanery.plans.traffic_sql import WITH_CENTROIDS, nearest_centroid_sql

PAIR_PROFILE = f"""
SELECT is_match, feature, {VALUE_SUMMARY_STATS} FROM {explode_scores_sql(SCORED_LINES)} GROUP BY ALL
"""

PAIR_MATCHES = f"""
SELECT DISTINCT least(id_1, id_2) AS low_id, greatest(id_1, id_2) AS high_id
FROM {SCORED_LINES} WHERE score >= 4 AND id_1 <> id_2
"""

ARTIST_TOTALS = f"""
SELECT artist_id, count(*) AS n_ratings, sum(play_count)::BIGINT AS total_plays
FROM ({DELIVERED_RATINGS}) GROUP BY artist_id
"""

DAILY_LISTENING = """
SELECT user_id, reported_at::DATE AS play_date, count(*) AS n_reports,
    sum(play_count)::BIGINT AS total_plays
FROM (SELECT DISTINCT * FROM plays WHERE COLUMNS(*) IS NOT NULL) GROUP BY ALL
"""

HOURLY_LABEL_COUNTS = """
SELECT date_trunc('hour', seen_at) AS hour_start, traffic_label, count(*) AS n,
    min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM net_connections WHERE seen_at IS NOT NULL AND traffic_label IS NOT NULL GROUP BY ALL
"""

CONNECTION_ALERTS = f"""
{WITH_CENTROIDS}, covered AS (
    SELECT distance FROM {nearest_centroid_sql("points")}
    QUALIFY 100 * count(*) OVER (ORDER BY distance) >= 99 * count(*) OVER ()
), arrived AS MATERIALIZED ({CONNECTIONS}), judged AS (
    SELECT line_id, cluster_no, distance, (SELECT min(distance) FROM covered) AS threshold
    FROM {nearest_centroid_sql("arrived")}
)
SELECT * FROM judged WHERE distance > threshold
"""
