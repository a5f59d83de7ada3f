"""Ranks, running totals and order statistics that never move a whole table or group to one task.

Rows are range-partitioned into blocks. Each block is processed independently, and one summary row
per block provides the offsets for the blocks that follow.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from gleanery.functions.arrays import long_array
from gleanery.runtime.scratch import stage

Order = Sequence[Column | str]

BLOCK, GROUP, ROW = "_block", "_group", "_row"
# monotonically_increasing_id stores a row's index within its partition in this many low bits.
ROW_BITS = 33
QUANTILE_SKETCH_ACCURACY = 1000


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    size: int


def add_row_numbers(
    df: DataFrame, order_by: Order, output_column: str, first: int = 0
) -> NumberedRows:
    """Add consecutive row numbers starting at ``first``. ``order_by`` must not produce ties."""
    sorted_df = stage(
        df.orderBy(*order_by).withColumn(output_column, monotonically_increasing_id())
    )
    block_id = shiftright(output_column, ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(block_id).count().collect())
    offsets = accumulate(
        (sizes.get(b, 0) for b in range(max(sizes, default=0))), initial=first
    )
    row_number = long_array(offsets)[block_id] + col(output_column).bitwiseAND(
        2**ROW_BITS - 1
    )
    return NumberedRows(
        sorted_df.withColumn(output_column, row_number), sum(sizes.values())
    )


def add_rank(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``place``, a consecutive 1-based rank, to a DataFrame of any size."""
    return add_row_numbers(df, order_by, "place", first=1).rows


def top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``place``. Each task emits only its local top ``n``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("place", rank)


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def sort_into_blocks(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Sort into blocks of roughly equal size, and add the hash of the ``by`` keys as ``GROUP``."""
    return df.orderBy(*by, *order_by).withColumn(GROUP, xxhash64(lit(0), *by))


def group_starts(groups: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``GROUP`` values."""
    return np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))


def segmented_cumsum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute cumulative sums that reset at each index in ``starts``."""
    sums = np.cumsum(values)
    return sums - np.repeat(
        (sums - values)[starts], np.diff(starts, append=len(values))
    )


def running_totals(
    df: DataFrame, order_by: Order, sum_columns: dict[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add cumulative sums, including the current row, in a single shuffle.

    ``sum_columns`` maps output names to non-null integer columns. The sums reset for each group of
    the ``by`` keys, which must be non-null. Ties in ``order_by`` are broken arbitrarily.
    """

    def add_block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_group, prev_sums = None, {}
        for batch in batches:
            groups = batch[GROUP].to_numpy()
            for name, column in sum_columns.items():
                values = batch[column].to_numpy().astype(np.int64)
                values[0] += prev_sums[name] if groups[0] == prev_group else 0
                sums = segmented_cumsum(values, group_starts(groups))
                batch, prev_sums[name] = (
                    batch.append_column(name, pa.array(sums)),
                    sums[-1],
                )
            prev_group = groups[-1]
            yield batch

    sorted_df = sort_into_blocks(df, by, order_by).withColumn(
        ROW, monotonically_increasing_id()
    )
    schema = StructType(
        [*sorted_df.schema, *(StructField(name, LongType()) for name in sum_columns)]
    )
    blocks = stage(sorted_df.mapInArrow(add_block_sums, schema))
    blocks = blocks.withColumn(BLOCK, shiftright(ROW, ROW_BITS).cast("int"))
    groups, *prefix_sums = (
        long_array(values)[col(BLOCK)]
        for values in _block_prefix_sums(blocks, sum_columns)
    )
    offsets = (
        when(col(GROUP) == groups, prefix_sum).otherwise(0)
        for prefix_sum in prefix_sums
    )
    return blocks.withColumns(
        {name: col(name) + offset for name, offset in zip(sum_columns, offsets)}
    ).drop(GROUP, ROW, BLOCK)


def _block_prefix_sums(
    blocks: DataFrame, sum_columns: Collection[str]
) -> list[tuple[int, ...]]:
    """Return the group carried into each block, then its prefix sums, all indexed by block id."""
    last_row = array(*(max_by(name, ROW) for name in (GROUP, *sum_columns)))
    last_row_by_block = dict(blocks.groupBy(BLOCK).agg(last_row).collect())
    prefixes = [[0] * (1 + len(sum_columns))]
    for block_id in range(max(last_row_by_block, default=0)):
        prev_group, *prev_sums = prefixes[-1]
        group, *sums = last_row_by_block.get(
            block_id, [prev_group] + [0] * len(sum_columns)
        )
        if group == prev_group:
            sums = [
                prev_sum + block_sum for prev_sum, block_sum in zip(prev_sums, sums)
            ]
        prefixes.append([group, *sums])
    return list(zip(*prefixes))


def exact_quantile(df: DataFrame, column: str, quantile: float) -> float | None:
    """Return the smallest value whose empirical CDF is at least ``quantile``, or None if no values.

    A quantile sketch bounds the result, so only the values within those bounds are sorted.
    """
    values = stage(df.select(col(column).alias("value")))
    margin = 5 / QUANTILE_SKETCH_ACCURACY
    quantile_range = [max(0.0, quantile - margin), min(1.0, quantile + margin)]
    bounds_expr = percentile_approx("value", quantile_range, QUANTILE_SKETCH_ACCURACY)
    n, bounds = values.agg(count("value"), bounds_expr).first()
    if not n:
        return None
    low, high = bounds
    clamped = greatest("value", lit(low)).alias("value")
    counts = values.filter(col("value") <= high).groupBy(clamped).count()
    target_rank = math.ceil(Fraction(str(quantile)) * n)
    cumulative_counts = running_totals(counts, ["value"], {"reached": "count"})
    return (
        cumulative_counts.filter(col("reached") >= target_rank)
        .agg(F.min("value"))
        .first()[0]
    )
