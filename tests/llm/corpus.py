"""Helpers for small synthetic test corpora generated from random syllables."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from gleanery.runtime.frames import create_small_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouäé"]
CLASHING_COLUMN_NAMES = (
    "_key",
    "_fields",
    "_salt",
    "_place",
    "_spans",
    "_row",
    "key",
    "count",
    "a.b`c",
)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the library's definition of a word."""
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def generate_text(seed: object, n_words: int) -> str:
    """Generate random words that rarely repeat. Texts with the same seed share a prefix."""
    rng = random.Random(repr(seed))
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return (ID, text) rows with nulls, duplicates, empty or long text and unusual whitespace."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f "),
        (-4, "One"),
        (-5, "\n two\u00a0halves É\x1c\x00😀 \n"),
        (None, generate_text("no id", 70)),
        (None, generate_text("no id either", 70)),
        (None, None),
        (-6, generate_text("first of an id", 70)),
        (-6, generate_text("second of an id", 70)),
        *[(-7, generate_text("repeated row", 70))] * 3,
        (2**63 - 1, generate_text("long", 170_000)),
        (-(2**63), "x" * 30_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable, clashing_cols: Iterable[str] = ()
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return with_extra_columns(df, clashing_cols)


def with_extra_columns(df: DataFrame, clashing_cols: Iterable[str] = ()) -> DataFrame:
    """Add columns set to ``extra``, plus a map column, which Spark cannot hash or compare."""
    extra_cols = dict.fromkeys([*CLASHING_COLUMN_NAMES, *clashing_cols], lit("extra"))
    return df.withColumns({**extra_cols, "tags": create_map(lit(1), lit(2))})


def assert_extra_columns_unchanged(rows: Iterable) -> None:
    """Assert that the default string columns added by ``with_extra_columns`` are unchanged."""
    assert {row[name] for row in rows for name in CLASHING_COLUMN_NAMES} == {"extra"}
