"""Optimizer barriers that stop downstream filters from re-evaluating an expensive expression.

Predicate pushdown moves a filter below a projection by inlining the projected expression. Spark
cannot do this through a generator, even one that produces exactly one row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row. A select can contain only one such column."""
    return explode(array(value))


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct once per row."""
    return inline(array(struct))
