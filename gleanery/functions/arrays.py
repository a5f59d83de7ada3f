"""Column expressions for numeric arrays.

Operations on short arrays are unrolled because Spark has no codegen for higher-order functions.
Long arrays must not be unrolled: the JVM never JIT-compiles a generated method larger than 8 KB.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    expr,
    lit,
    zip_with,
)


def array_sql(items: Iterable[object]) -> str:
    """Build SQL for an array. Parsing one string is far cheaper than a JVM call per item."""
    return f"array({', '.join(map(str, items))})"


def _finite_sql(value: str) -> str:
    # Spark orders NaN above infinity, so one comparison rejects both.
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(_finite_sql(column))


def all_finite(columns: Iterable[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    checks = (f"{name} IS NOT NULL AND abs({name}) < double('inf')" for name in columns)
    return expr(" AND ".join(checks))


def finite_values(array: str, width: int) -> Column:
    """Return exactly ``width`` elements, using null for missing or non-finite values."""
    return expr(array_sql(_finite_sql(f"get({array}, {i})") for i in range(width)))


def sum_at(
    array: str, indices: Iterable[int | str], only_positive: bool = False
) -> Column:
    """Sum the elements at ``indices`` in order, treating missing or non-finite values as 0.

    Each index is a zero-based integer or a SQL expression that evaluates to one.
    """
    values = (_finite_sql(f"get({array}, {index})") for index in indices)
    sql_function = "greatest" if only_positive else "coalesce"
    return expr(" + ".join(f"{sql_function}({value}, 0D)" for value in values))


def one_hot_index(array: str, block: range) -> Column:
    """Return the offset of the first 1 within a one-hot ``block`` of indices, or -1 if absent."""
    return array_position(F.slice(array, block.start + 1, len(block)), 1.0) - 1


def arg_max(array: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return (array_position(array, array_max(array)) - 1).cast("int")


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length arrays in double precision."""
    return array_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))


def array_sum(array: Column | str) -> Column:
    """Return the sum of an array's elements as a double."""
    return aggregate(array, lit(0.0), lambda acc, x: acc + x)


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal."""
    return expr(array_sql(values)).cast("array<bigint>")


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal without losing precision."""
    return expr(array_sql(f"'{float(value)!r}'" for value in values)).cast(
        "array<double>"
    )
