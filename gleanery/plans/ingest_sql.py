"""DuckDB reference SQL for the loaders.

These queries validate each field individually, whereas the Spark loaders match whole lines.
"""


def _is_integer_sql(field: str, sql_type: str = "BIGINT") -> str:
    is_castable = f"try_cast({field} AS {sql_type}) IS NOT NULL"
    return f"(regexp_full_match({field}, '[+-]?[0-9]+') AND {is_castable})"


def _all_numeric_sql(fields: str, otherwise: str = "false") -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    is_finite = "coalesce(isfinite(try_cast(x AS DOUBLE)), false)"
    is_valid = f"regexp_full_match(x, '{pattern}') AND {is_finite} OR {otherwise}"
    return f"list_bool_and([{is_valid} FOR x IN {fields}])"


def _line_status_sql(
    table: str, separator: str, valid: str, skipped: str = "false"
) -> str:
    return f"""(
    SELECT *, '{table}' AS table_name,
        CASE WHEN {skipped} THEN 'skipped' WHEN {valid} THEN 'valid' ELSE 'malformed' END AS status
    FROM (SELECT *, string_split(rtrim(raw_line, {separator}), {separator}) AS f FROM {table})
)"""


_HAS_TWO_IDS = f"{_is_integer_sql('f[1]')} AND {_is_integer_sql('f[2]')}"
_HAS_VALID_SCORES = _all_numeric_sql("f[3:11]", otherwise="x IN ('?', 'NaN')")
_HAS_ID_AND_NAME = f"contains(raw_line, chr(9)) AND {_is_integer_sql('f[1]')}"

_PAIR_LINES = _line_status_sql(
    "pair_lines",
    "','",
    valid=f"{_HAS_TWO_IDS} AND {_HAS_VALID_SCORES} AND lower(f[12]) IN ('true', 'false')",
    skipped="contains(raw_line, 'id_1')",
)
_COVER_LINES = _line_status_sql(
    "cover_lines",
    "','",
    f"len(f) = 55 AND {_all_numeric_sql('f')} AND try_cast(f[55] AS DOUBLE) IN (1, 2, 3, 4, 5, 6, 7)",
)
_CONNECTION_LINES = _line_status_sql(
    "connection_lines",
    "','",
    f"len(f) = 42 AND {_all_numeric_sql('(f[1:1] || f[5:41])')}",
)
_PLAY_LINES = _line_status_sql(
    "play_lines",
    "' '",
    f"len(f) = 3 AND {_HAS_TWO_IDS} AND {_is_integer_sql('f[3]', 'INTEGER')}",
)
_ARTIST_LINES = _line_status_sql(
    "artist_lines", "chr(9)", valid="true", skipped=f"NOT ({_HAS_ID_AND_NAME})"
)
_ALIAS_LINES = _line_status_sql(
    "alias_lines", "chr(9)", valid=_HAS_TWO_IDS, skipped="f[1] = ''"
)

PAIRS = f"""
SELECT line_id, try_cast(f[1] AS BIGINT) AS id_1, try_cast(f[2] AS BIGINT) AS id_2,
    [try_cast(nullif(x, 'NaN') AS DOUBLE) FOR x IN f[3:11]] AS scores,
    lower(f[12]) = 'true' AS is_match
FROM {_PAIR_LINES} WHERE status = 'valid'
"""

COVER = f"""
SELECT line_id, try_cast(try_cast(f[55] AS DOUBLE) AS INTEGER) - 1 AS label,
    try_cast(f[1:54] AS DOUBLE[]) AS features
FROM {_COVER_LINES} WHERE status = 'valid'
"""

CONNECTIONS = f"""
SELECT line_id, f[2] AS protocol, f[3] AS service_name, f[4] AS end_flag, f[42] AS traffic_label,
    try_cast(f[1:1] || f[5:41] AS DOUBLE[]) AS features
FROM {_CONNECTION_LINES} WHERE status = 'valid'
"""

PLAYS = f"""
SELECT line_id, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS artist_id,
    try_cast(f[3] AS INTEGER) AS play_count
FROM {_PLAY_LINES} WHERE status = 'valid'
"""

ARTIST_NAMES = rf"""
SELECT line_id, try_cast(f[1] AS BIGINT) AS artist_id,
    regexp_replace(raw_line[len(f[1]) + 2:], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS artist_name
FROM {_ARTIST_LINES} WHERE status = 'valid'
"""

ALIASES = f"""
SELECT try_cast(f[1] AS BIGINT) AS alias_id,
    arg_max(try_cast(f[2] AS BIGINT), line_id) AS canonical_id
FROM {_ALIAS_LINES} WHERE status = 'valid' GROUP BY 1
"""

CITATION_RECORDS = """
SELECT file_id, generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS record_xml
FROM (
    SELECT file_id,
        regexp_extract_all(xml_text, '(?s)<MedlineCitation .*?</MedlineCitation>') AS records
    FROM citation_files
)
"""

_ALL_LINES = " UNION ALL ".join(
    (
        _PAIR_LINES,
        _COVER_LINES,
        _CONNECTION_LINES,
        _PLAY_LINES,
        _ARTIST_LINES,
        _ALIAS_LINES,
    )
)

FILE_AUDIT = f"""
SELECT table_name, file_name,
    count(*) FILTER (status = 'valid') AS n_valid,
    count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status = 'malformed') AS n_malformed,
    min(line_id) FILTER (status = 'malformed') AS first_malformed
FROM ({_ALL_LINES}) GROUP BY ALL
"""
