"""DuckDB SQL for the linkage queries."""

from gleanery.plans.ingest_sql import PAIRS

VALUE_SUMMARY_STATS = """
    count(value) AS n, count(*) - count(value) AS n_missing, avg(value) AS mean,
    stddev_pop(value) AS stdev, min(value) AS min_value, max(value) AS max_value
"""
_SCORE = " + ".join(f"coalesce(scores[{position}], 0)" for position in (3, 6, 7, 8, 9))

CLEAN_ARCHIVE = """(
    SELECT id_1, id_2,
        [CASE WHEN isfinite(scores[i]) THEN scores[i] END FOR i IN range(1, 10)] AS scores, is_match
    FROM compared_pairs
)"""
SCORED_LINES = f"(SELECT *, {_SCORE} AS score FROM ({PAIRS}))"
_SCORED = f"(SELECT *, {_SCORE} AS score FROM {CLEAN_ARCHIVE})"
_REVIEWED = f"(SELECT * FROM {_SCORED} WHERE is_match IS NOT NULL)"
_FEATURES = "(SELECT range::INTEGER AS feature FROM range(9))"


def explode_scores_sql(pairs: str) -> str:
    """Build SQL that explodes ``scores`` into one row per pair and feature index."""
    return f"""(
    SELECT is_match, unnest(range(9))::INTEGER AS feature, unnest(scores) AS value FROM {pairs}
)"""


def _separation_sql(pairs: str) -> str:
    return f"""
SELECT * REPLACE (coalesce(n, 0) AS n, coalesce(n_missing, 0) AS n_missing)
FROM {_FEATURES} LEFT JOIN (
    SELECT feature, {VALUE_SUMMARY_STATS},
        avg(value) FILTER (is_match) - avg(value) FILTER (NOT is_match) AS mean_gap
    FROM {explode_scores_sql(pairs)} GROUP BY feature
) USING (feature)
"""


def _cutoff_counts_sql(pairs: str) -> str:
    return f"""
SELECT cutoff, is_match, count(*) AS n
FROM (SELECT is_match, score, unnest([4, 2]::DOUBLE[]) AS cutoff FROM {pairs})
WHERE score >= cutoff GROUP BY ALL
"""


LINKAGE_REPORT = f"""
WITH pairs AS {SCORED_LINES}, summary AS ({_separation_sql("pairs")})
SELECT 'stats' AS section, feature::VARCHAR AS item, * EXCLUDE (feature, mean_gap) FROM summary
UNION ALL BY NAME
SELECT 'separation' AS section, feature::VARCHAR AS item, n_missing, mean_gap AS mean FROM summary
UNION ALL BY NAME
SELECT 'matches' AS section, is_match::VARCHAR AS item, count(*) AS n FROM pairs GROUP BY ALL
UNION ALL BY NAME
SELECT 'cutoffs' AS section, cutoff || ':' || is_match AS item, n FROM ({_cutoff_counts_sql("pairs")})
"""

STATS_BY_MATCH = f"""
SELECT CASE is_match WHEN true THEN 'match' WHEN false THEN 'non_match' ELSE 'unreviewed' END
    AS pair_class, feature, {VALUE_SUMMARY_STATS}
FROM {explode_scores_sql(CLEAN_ARCHIVE)} GROUP BY ALL
"""

FEATURE_SEPARATION = (
    f"SELECT feature, n_missing, mean_gap FROM ({_separation_sql(_REVIEWED)})"
)

CUTOFF_COUNTS = _cutoff_counts_sql(_SCORED)

PAIRS_ABOVE_CUTOFF = f"""
SELECT id_1, id_2, is_match, score, if(score >= 4, 4, 2)::DOUBLE AS cutoff
FROM {_SCORED} WHERE score >= 2
"""

CUTOFF_CURVE = f"""
WITH curve AS (
    SELECT DISTINCT dense_rank() OVER falling AS place, score AS cutoff,
        count(*) FILTER (is_match) OVER falling AS true_matches,
        count(*) FILTER (NOT is_match) OVER falling AS false_matches
    FROM {_REVIEWED} WINDOW falling AS (ORDER BY score DESC)
)
SELECT *, true_matches / (true_matches + false_matches) AS "precision",
    coalesce(true_matches / nullif(max(true_matches) OVER (), 0), 0) AS recall
FROM curve
"""

FEATURE_AUC = f"""
WITH levels AS (
    SELECT feature, is_match, value, count(*) AS n
    FROM {explode_scores_sql(_REVIEWED)} WHERE value IS NOT NULL GROUP BY ALL
), sizes AS (
    SELECT feature, coalesce(sum(n) FILTER (is_match), 0)::BIGINT AS n_match,
        coalesce(sum(n) FILTER (NOT is_match), 0)::BIGINT AS n_non_match
    FROM {_FEATURES} LEFT JOIN levels USING (feature) GROUP BY feature
), shares AS (
    SELECT feature,
        sum(t.n * f.n * (t.value > f.value)::INTEGER) / sum(t.n * f.n) AS auc,
        sum(t.n * f.n * (t.value = f.value)::INTEGER) / sum(t.n * f.n) AS tie_share
    FROM levels t JOIN levels f USING (feature) WHERE t.is_match AND NOT f.is_match GROUP BY feature
)
SELECT * FROM sizes LEFT JOIN shares USING (feature)
"""

SCORE_SUBSETS = f"""
WITH subsets AS (
    SELECT [i FOR i IN range(9) IF mask & (1 << i) > 0] AS chosen
    FROM range(512) masks(mask) WHERE bit_count(mask) = 5
), counts AS (
    SELECT array_to_string(chosen, ',') AS features,
        count(*) FILTER (is_match) AS true_matches, count(*) FILTER (NOT is_match) AS false_matches
    FROM subsets LEFT JOIN {_REVIEWED}
        ON {" + ".join(f"coalesce(scores[chosen[{i}] + 1], 0)" for i in range(1, 6))} >= 4
    GROUP BY chosen
), rated AS (
    SELECT *, coalesce(2 * true_matches / nullif(
        true_matches + false_matches + (SELECT count(*) FROM compared_pairs WHERE is_match), 0
    ), 0) AS f1
    FROM counts
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, features)::INTEGER AS place FROM rated
"""

_SYMMETRIC_PAIRS = f"""(
    SELECT unnest([id_1, id_2]) AS record_id, unnest([id_2, id_1]) AS other_id, score
    FROM {_SCORED} WHERE id_1 <> id_2
)"""

BEST_MATCHES = f"""
SELECT record_id, first(other_id ORDER BY score DESC, other_id) AS partner_id, max(score) AS score,
    count(DISTINCT other_id) AS n_partners
FROM {_SYMMETRIC_PAIRS} WHERE score >= 2 GROUP BY record_id
"""

ENTITIES = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM {_SYMMETRIC_PAIRS} WHERE score >= 4),
reached(record_id, source) AS (
    SELECT id, id FROM (SELECT unnest([id_1, id_2]) AS id FROM compared_pairs) WHERE id IS NOT NULL
    UNION
    SELECT other_id, source FROM reached JOIN links USING (record_id) WHERE source < other_id
)
SELECT record_id, min(source) AS entity_id, count(*) OVER (PARTITION BY min(source)) AS entity_size
FROM reached GROUP BY record_id
"""

ENTITY_CONFLICTS = f"""
WITH members AS MATERIALIZED ({ENTITIES}), verdicts AS (
    SELECT a.entity_id, b.entity_id AS other_entity, bool_and(is_match) AS confirmed
    FROM (FROM compared_pairs UNION ALL SELECT id_2, id_1, scores, is_match FROM compared_pairs)
    JOIN members a ON a.record_id = id_1 JOIN members b ON b.record_id = id_2
    WHERE id_1 != id_2 GROUP BY id_1, id_2, a.entity_id, b.entity_id
)
SELECT entity_id, entity_size AS n_records,
    count(*) FILTER (entity_id = other_entity AND confirmed) // 2 AS n_confirmed,
    count(*) FILTER (entity_id = other_entity AND NOT confirmed) // 2 AS n_rejected,
    n_records * (n_records - 1) // 2 - n_confirmed - n_rejected AS n_unreviewed,
    count(*) FILTER (entity_id != other_entity AND confirmed) AS n_missed
FROM members JOIN verdicts USING (entity_id)
WHERE record_id = entity_id AND entity_size > 1 GROUP BY entity_id, entity_size
"""
