"""Shuffle-free validation and parsing of lines against a layout, for batch and streaming input."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    when,
)

from gleanery.functions.once import expand_struct_once
from gleanery.sources.layouts import Layout
from gleanery.sources.sinks import MALFORMED, SKIPPED, VALID, write_by_status
from gleanery.sources.store import Commit


def validate_lines(lines: DataFrame, layout: Layout, strict: bool = False) -> DataFrame:
    """Add the layout's typed columns, a ``status`` and, for malformed lines, the ``reason``.

    With ``strict``, the first malformed line fails the job, reporting the file name and the reason.
    """
    fields = when(
        col("raw_line").rlike(_build_line_pattern(layout)), _fields("raw_line", layout)
    )
    typed_struct = struct(
        col("fields").isNotNull().alias("_fits"),
        *(expr(sql).alias(name) for name, sql in layout.columns.items()),
    )
    parsed = lines.withColumn("fields", fields).select(
        *lines.columns, expand_struct_once(typed_struct)
    )

    is_valid = expr(
        " AND ".join(["_fits", *(f"({rule})" for rule in layout.rules.values())])
    )
    reason = _fault(layout)
    if layout.lenient:
        on_invalid = lit(SKIPPED)
    elif strict:
        message = format_string(
            "Malformed line in %s (%s): %s", "file_name", reason, "raw_line"
        )
        on_invalid = raise_error(message)
    else:
        on_invalid = lit(MALFORMED)
    status = (
        when(expr(layout.skip), SKIPPED).when(is_valid, VALID).otherwise(on_invalid)
    )
    return (
        parsed.withColumn("status", status)
        .withColumn("reason", when(col("status") == MALFORMED, reason))
        .drop("_fits")
    )


def parse_lines(lines: DataFrame, layout: Layout, strict: bool = False) -> DataFrame:
    """Return ``line_id`` and the typed columns of every valid line."""
    validated = validate_lines(lines, layout, strict)
    return validated.filter(col("status") == VALID).select("line_id", *layout.columns)


def get_malformed_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return every malformed line with its file name and the ``reason``."""
    malformed = validate_lines(lines, layout).filter(col("status") == MALFORMED)
    return malformed.select("line_id", "file_name", "raw_line", "reason")


def ingest_lines(
    lines: DataFrame, layout: Layout, path: str, strict: bool = False
) -> DataFrame:
    """Write the typed table and quarantined lines in one pass, and return the typed table."""
    return ingest_validated_lines(validate_lines(lines, layout, strict), layout, path)


def ingest_validated_lines(
    validated: DataFrame, layout: Layout, path: str
) -> DataFrame:
    """Like ``ingest_lines``, for lines that already have a ``status``."""
    return write_by_status(_select_output_rows(validated, layout), path).select(
        "line_id", *layout.columns
    )


def parse_and_quarantine_lines(
    lines: DataFrame, layout: Layout, commit: Commit, strict: bool = False
) -> DataFrame:
    """Like ``parse_lines``, but also quarantines the malformed lines in ``commit``."""
    validated = _select_output_rows(validate_lines(lines, layout, strict), layout)
    return commit.admit(validated).select("line_id", *layout.columns)


def _select_output_rows(validated: DataFrame, layout: Layout) -> DataFrame:
    """Drop skipped lines, keeping parsed values for valid lines and raw text for rejected ones."""
    is_valid = col("status") == VALID
    return validated.filter(col("status") != SKIPPED).select(
        "line_id",
        *(when(is_valid, col(name)).alias(name) for name in layout.columns),
        "file_name",
        when(~is_valid, col("raw_line")).alias("raw_line"),
        "reason",
        "status",
    )


def _fields(text: Column | str, layout: Layout) -> Column:
    return split(text, re.escape(layout.separator))


def _build_line_pattern(layout: Layout) -> str:
    separator = re.escape(layout.separator)
    end_pattern = rf"(?:{separator}|\z)" if layout.extra_fields else rf"{separator}*+\z"
    return (
        r"\A" + separator.join(field.pattern for field in layout.fields) + end_pattern
    )


def _fault(layout: Layout) -> Column:
    """Describe a line's first error: failed rule, empty line, wrong field count or invalid field."""
    expected_count = len(layout.fields)
    actual_count = size(_fields(rtrim("raw_line", lit(layout.separator)), layout))
    has_wrong_count = (
        actual_count < expected_count
        if layout.extra_fields
        else actual_count != expected_count
    )

    valid_prefix_pattern = ""
    for field in reversed(layout.fields[:-1]):
        valid_prefix_pattern = (
            f"(?:{field.pattern}{re.escape(layout.separator)}{valid_prefix_pattern})?"
        )
    position = (
        size(_fields(regexp_extract("raw_line", valid_prefix_pattern, 0), layout)) - 1
    )
    descriptions = split(
        lit("|".join(field.description for field in layout.fields)), r"\|"
    )

    return coalesce(
        *(
            when(col("_fits") & ~expr(rule), reason)
            for reason, rule in layout.rules.items()
        ),
        when(col("raw_line") == "", "the line is empty"),
        when(
            has_wrong_count,
            format_string(f"expected {expected_count} fields, found %d", actual_count),
        ),
        format_string("field %d is not %s", position, descriptions[position]),
    )
