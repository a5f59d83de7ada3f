"""DuckDB SQL for the expected contents of the stored tables after a merge."""

from gleanery.plans.ingest_sql import PAIRS
from gleanery.plans.linkage_sql import CLEAN_ARCHIVE
from gleanery.plans.listening_sql import DELIVERED_RATINGS, RATINGS

MERGED_PAIRS = f"""
WITH archive AS {CLEAN_ARCHIVE}, latest AS (
    SELECT * EXCLUDE (line_id) FROM ({PAIRS})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id_1, id_2)
)
SELECT *, 'kept' AS outcome FROM archive ANTI JOIN latest USING (id_1, id_2)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN archive USING (id_1, id_2)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN archive USING (id_1, id_2)
"""

MERGED_PLAY_TOTALS = f"""
SELECT user_id, artist_id, sum(play_count)::BIGINT AS total_plays,
    CASE WHEN bool_and(archived) THEN 'kept' WHEN bool_or(archived) THEN 'updated' ELSE 'inserted'
    END AS outcome
FROM (
    SELECT *, true AS archived FROM ({RATINGS}) UNION ALL SELECT *, false FROM ({DELIVERED_RATINGS})
)
GROUP BY user_id, artist_id
"""
