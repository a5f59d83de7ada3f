"""DuckDB equivalents of the text queries that can be expressed in SQL."""

_WITH_WORDS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
)"""


def _repeated_positions_sql(ngram_size: int, partition_by: str) -> str:
    """Build SQL for word positions in n-grams that repeat within a ``partition_by`` group."""
    return f"""(
    SELECT DISTINCT row, unnest(range(place, place + {ngram_size})) AS place
    FROM (
        FROM (
            SELECT row, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
            WINDOW ahead AS (
                PARTITION BY row ORDER BY place ROWS BETWEEN 0 PRECEDING AND {ngram_size - 1} FOLLOWING
            )
            QUALIFY count(*) OVER ahead = {ngram_size}
        )
        QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1
    )
)"""


QUALITY_VERDICTS = rf"""{_WITH_WORDS}, measures AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
        len([word FOR word IN words IF regexp_matches(word, '\pL')]) AS n_letter_words
    FROM docs LEFT JOIN (
        SELECT row, count(*) AS n FROM {_repeated_positions_sql(3, "row, phrase")} GROUP BY row
    ) USING (row)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed
        AND 20 * n_dup_lines <= 7 * len(lines)
        AND 10 * n_symbols <= n_words
        AND 10 * n_capitals <= 3 * word_chars
        AND 5 * n_letter_words >= 4 * n_words
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words AS kept
FROM measures
"""

WORDS_OUTSIDE_REPEATS = f"""{_WITH_WORDS}, kept AS (
    SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder
    FROM words ANTI JOIN {_repeated_positions_sql(35, "phrase")} USING (row, place)
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(remainder, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (row)
"""
