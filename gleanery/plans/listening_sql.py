"""DuckDB SQL for the listening queries. Uses direct comparisons where Spark relies on counts."""

from gleanery.plans.ingest_sql import ALIASES, ARTIST_NAMES, PLAYS


def unit_hash_sql(*keys: str) -> str:
    """Build SQL that hashes the keys to a value in [0, 1), used to assign a row to a split."""
    return f"('0x' || md5(concat_ws(':', 42, {', '.join(keys)}))[1:8])::BIGINT / 4294967296"


def _ratings_sql(plays: str) -> str:
    return f"""
SELECT user_id, artist_id AS raw_artist_id, coalesce(canonical_id, artist_id) AS artist_id,
    play_count
FROM {plays} LEFT JOIN ({ALIASES}) ON artist_id = alias_id
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL
"""


RATINGS = _ratings_sql("plays")
DELIVERED_RATINGS = _ratings_sql(f"({PLAYS})")

_WITH_SPLIT = f"""
WITH ratings AS MATERIALIZED (
    SELECT *, {unit_hash_sql("user_id", "artist_id")} < 0.9 AS trained FROM ({RATINGS})
), held_out AS (
    SELECT user_id, artist_id, count(*) AS n_ratings FROM ratings WHERE NOT trained GROUP BY ALL
), catalogue AS (
    SELECT artist_id, sum(play_count)::BIGINT AS total_plays,
        sum(if(trained, play_count, 0))::BIGINT AS score, count(DISTINCT user_id) AS n_listeners
    FROM ratings GROUP BY artist_id
)"""

PLAYS_OF_DELIVERED_USERS = (
    f"SELECT * FROM plays WHERE user_id IN (SELECT user_id FROM ({PLAYS}))"
)

HISTORY_NAMES = f"""
SELECT DISTINCT user_id, line_id, artist_id, artist_name
FROM plays JOIN ({ARTIST_NAMES}) USING (artist_id) WHERE user_id IS NOT NULL
"""

ARTIST_RANKING = f"""
{_WITH_SPLIT}
SELECT artist_id, artist_name, total_plays, n_listeners,
    row_number() OVER (ORDER BY total_plays DESC, artist_id) AS place
FROM catalogue LEFT JOIN (
    SELECT artist_id, arg_max(artist_name, line_id) AS artist_name FROM ({ARTIST_NAMES}) GROUP BY 1
) USING (artist_id)
"""

SPLIT_COVERAGE = f"""
{_WITH_SPLIT}, members AS (
    SELECT user_id, artist_id, unnest(['all', if(trained, 'train', 'held_out')]) AS split,
        user_id NOT IN (SELECT user_id FROM ratings WHERE trained)
            OR artist_id NOT IN (SELECT artist_id FROM ratings WHERE trained) AS cold
    FROM ratings
)
SELECT split, count(user_id) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT artist_id) AS n_artists, count(DISTINCT user_id || ':' || artist_id) AS n_pairs,
    count(*) FILTER (cold) AS n_cold
FROM (SELECT unnest(['train', 'held_out', 'all']) AS split) LEFT JOIN members USING (split)
GROUP BY split
"""

HELD_OUT_LISTS = f"""
{_WITH_SPLIT}
SELECT user_id, list(artist_id ORDER BY artist_id) AS artist_ids, count(*) AS n_artists,
    sum(n_ratings)::BIGINT AS n_ratings
FROM held_out GROUP BY user_id
"""

POPULARITY_SCORES = f"""
{_WITH_SPLIT}
SELECT user_id, artist_id, n_ratings, score FROM held_out JOIN catalogue USING (artist_id)
"""

POPULARITY_RECOMMENDATIONS = f"""
{_WITH_SPLIT}, heard AS (SELECT user_id, list(artist_id) AS artists FROM ratings GROUP BY user_id)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY total_plays DESC, artist_id)::INTEGER AS place,
    artist_id, total_plays
FROM heard JOIN catalogue ON NOT list_contains(artists, artist_id)
QUALIFY place <= 5
"""

ALIAS_CHAIN_ENDS = f"""
WITH RECURSIVE aliases AS MATERIALIZED ({ALIASES}),
moves AS (SELECT alias_id AS here, canonical_id FROM aliases WHERE alias_id <> canonical_id),
walks(alias_id, here, visited) AS (
    SELECT alias_id, alias_id, [alias_id] FROM aliases
    UNION ALL
    SELECT alias_id, canonical_id, list_append(visited, canonical_id)
    FROM walks JOIN moves USING (here) WHERE NOT list_contains(visited, canonical_id)
)
SELECT alias_id, canonical_id AS next_id, here AS final_id, (len(visited) - 1)::INTEGER AS hops
FROM aliases LEFT JOIN (FROM walks ANTI JOIN moves USING (here)) USING (alias_id)
"""

POPULARITY_USER_AUC = f"""
{_WITH_SPLIT}, users AS (
    SELECT user_id, list(artist_id) AS artists, list(score) AS scores
    FROM ratings JOIN catalogue USING (artist_id) WHERE NOT trained GROUP BY user_id
)
SELECT user_id, any_value(len(scores)) AS n_positive, count(*) AS n_negative,
    sum(len([own FOR own IN scores IF own > score]))::BIGINT AS n_correct,
    n_correct / (n_positive * n_negative) AS auc
FROM users JOIN catalogue ON NOT list_contains(artists, artist_id) GROUP BY user_id
"""

SIMILAR_AUDIENCES = f"""
WITH listens AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS size
    FROM (SELECT DISTINCT user_id, artist_id FROM ({RATINGS}))
), shared AS (
    SELECT a.artist_id, b.artist_id AS similar_id, count(*) AS n_shared,
        n_shared / (a.size + b.size - n_shared) AS similarity
    FROM listens a JOIN listens b ON a.user_id = b.user_id AND a.artist_id != b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.size, b.size HAVING n_shared >= 2
)
SELECT artist_id,
    row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_id)::INT AS place,
    similar_id, n_shared, similarity
FROM shared QUALIFY place <= 5
"""
