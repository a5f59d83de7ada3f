"""Column expressions that format lines for plain-text reports."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, concat, greatest, length, lit, lpad


def format_right_aligned(widths: dict[str, int]) -> Column:
    """Concatenate columns, left-padding each to its width. Longer values are never truncated."""
    cells = []
    for name, width in widths.items():
        text = col(name).cast("string")
        cells.append(lpad(text, greatest(length(text), lit(width)), " "))
    return concat(*cells)


def format_arrow_list(key_col: str, items_col: str) -> Column:
    """Format a key and an array as a line like ``7 -> 12, 5, 40``."""
    items_text = array_join(col(items_col).cast("array<string>"), ", ")
    return concat(col(key_col).cast("string"), lit(" -> "), items_text)
