"""Record layouts of the input text files.

Lines are split on every separator, without quoting or trimming, and trailing empty fields are
ignored. Spark's CSV reader and casts are more permissive than that (they parse ``yes`` as true and
`` 12`` as 12), so each field's syntax is defined explicitly here.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from gleanery.functions.arrays import array_sql
from gleanery.operators.linkage import N_SCORES
from gleanery.sources.tables import CONNECTION_MEASURES, N_COVER_TYPES, PLOT_FEATURES


class FieldSyntax(NamedTuple):
    """A field's valid format, as a description and as a Java regular expression."""

    description: str
    pattern: str


# Possessive quantifiers prevent backtracking, so matching a malformed line takes linear time.
INTEGER = FieldSyntax("an integer", r"[+-]?+[0-9]++")
NUMBER = FieldSyntax(
    "a number", r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
)
SCORE = FieldSyntax("a number, ? or NaN", rf"(?:{NUMBER.pattern}|\?|NaN)")
BOOLEAN = FieldSyntax("true or false", "(?i:true|false)")
TEXT = FieldSyntax("text", "[^,]*+")
LABEL = FieldSyntax("a label", "[^,]++")
NAME = FieldSyntax("a name", r"[^\t]*+")


@dataclass(frozen=True)
class Layout:
    """Specifies how to parse the lines of one file format into typed rows.

    Attributes:
        separator: The field delimiter character.
        fields: The syntax of each field.
        columns: The SQL expression for each typed column, over ``raw_line`` and the ``fields`` array.
        rules: Checks beyond syntax, mapping an error message to a SQL predicate for valid rows.
        skip: A SQL predicate that matches lines without data, such as headers.
        extra_fields: Whether extra fields are ignored instead of making the line malformed.
        lenient: Whether invalid lines are skipped instead of being marked as malformed.
    """

    separator: str
    fields: tuple[FieldSyntax, ...]
    columns: Mapping[str, str]
    rules: Mapping[str, str]
    skip: str = "false"
    extra_fields: bool = False
    lenient: bool = False


def _id_sql(position: int) -> str:
    return f"try_cast(fields[{position}] AS bigint)"


def _score_sql(position: int) -> str:
    return f"if(fields[{position}] IN ('?', 'NaN'), NULL, double(fields[{position}]))"


def _double_array_sql(start: int, length: int) -> str:
    return f"cast(slice(fields, {start + 1}, {length}) AS array<double>)"


def _id_overflow_rule(*columns: str) -> dict[str, str]:
    return {
        "an id does not fit 64 bits": " AND ".join(
            f"{name} IS NOT NULL" for name in columns
        )
    }


def _number_overflow_rule(array_col: str) -> dict[str, str]:
    max_abs = f"greatest(array_max({array_col}), -array_min({array_col}), 0D)"
    return {"a number is too large": f"{max_abs} < double('inf')"}


def numeric_layout(n_features: int) -> Layout:
    """Build a layout that parses headerless, comma-separated numbers into the ``features`` array."""
    return Layout(
        separator=",",
        fields=(NUMBER,) * n_features,
        columns={"features": _double_array_sql(0, n_features)},
        rules=_number_overflow_rule("features"),
    )


def labelled_layout(n_features: int, n_classes: int) -> Layout:
    """Build a numeric layout ending in a class from 1 to ``n_classes``; ``label`` is zero-based."""
    valid_classes = f"cast(sequence(1, {n_classes}) AS array<double>)"
    return Layout(
        separator=",",
        fields=(NUMBER,) * (n_features + 1),
        columns={
            "label": f"int(array_position({valid_classes}, double(fields[{n_features}]))) - 1",
            "features": _double_array_sql(0, n_features),
        },
        rules={
            f"the class is not one of 1 to {n_classes}": "label >= 0",
            **_number_overflow_rule("features"),
        },
    )


PAIRS = Layout(
    separator=",",
    fields=(INTEGER, INTEGER, *(SCORE,) * N_SCORES, BOOLEAN),
    columns={
        "id_1": _id_sql(0),
        "id_2": _id_sql(1),
        "scores": array_sql(_score_sql(2 + i) for i in range(N_SCORES)),
        "is_match": f"boolean(fields[{2 + N_SCORES}])",
    },
    rules={**_id_overflow_rule("id_1", "id_2"), **_number_overflow_rule("scores")},
    skip="contains(raw_line, 'id_1')",
    extra_fields=True,
)

COVER = labelled_layout(len(PLOT_FEATURES), N_COVER_TYPES)

CONNECTIONS = Layout(
    separator=",",
    fields=(
        NUMBER,
        TEXT,
        TEXT,
        TEXT,
        *(NUMBER,) * (len(CONNECTION_MEASURES) - 1),
        LABEL,
    ),
    columns={
        "protocol": "fields[1]",
        "service_name": "fields[2]",
        "end_flag": "fields[3]",
        "traffic_label": f"fields[{len(CONNECTION_MEASURES) + 3}]",
        "features": f"concat({_double_array_sql(0, 1)}, {_double_array_sql(4, len(CONNECTION_MEASURES) - 1)})",
    },
    rules=_number_overflow_rule("features"),
)

PLAYS = Layout(
    separator=" ",
    fields=(INTEGER, INTEGER, INTEGER),
    columns={
        "user_id": _id_sql(0),
        "artist_id": _id_sql(1),
        "play_count": "try_cast(fields[2] AS int)",
    },
    rules={
        **_id_overflow_rule("user_id", "artist_id"),
        "the count does not fit 32 bits": "play_count IS NOT NULL",
    },
)

_AFTER_FIRST_TAB = "substr(raw_line, len(fields[0]) + 2)"
# Matches leading and trailing control characters and spaces; other whitespace is preserved.
_NAME_PADDING = r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"

ARTIST_NAMES = Layout(
    separator="\t",
    fields=(INTEGER, NAME),
    columns={
        "artist_id": _id_sql(0),
        "artist_name": f"regexp_replace({_AFTER_FIRST_TAB}, r'{_NAME_PADDING}', '')",
    },
    rules=_id_overflow_rule("artist_id"),
    extra_fields=True,
    lenient=True,
)

ALIASES = Layout(
    separator="\t",
    fields=(INTEGER, INTEGER),
    columns={"alias_id": _id_sql(0), "canonical_id": _id_sql(1)},
    rules=_id_overflow_rule("alias_id", "canonical_id"),
    skip="raw_line = '' OR startswith(raw_line, '\t')",
    extra_fields=True,
)
