"""Skew-aware joins against lookup tables that grow with the data."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from gleanery.functions.hashing import hash_bucket, row_hash
from gleanery.operators.sketches import frequent_values
from gleanery.runtime.frames import (
    estimate_size_bytes,
    needs_shuffle,
    unique_column_name,
)
from gleanery.runtime.parallel import get_shuffle_partitions
from gleanery.runtime.scratch import stage

# The session's broadcast threshold is meant for compressed file sizes, so a measured in-memory size
# may exceed it by this factor (120 MB with Spark's default threshold).
MEASURED_SIZE_ALLOWANCE = 12
ROW_OVERHEAD_BYTES = 32
# Salt bucket size for hot keys: relative to an average partition, with a floor relative to all rows.
SALT_BUCKETS_PER_PARTITION = 16
MIN_SALT_BUCKET_FRACTION = 5e-5

JoinStrategy = Literal["merge", "shuffle_hash"]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    strategy: JoinStrategy = "merge",
    skew_proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per join key.

    The lookup table is broadcast only if it is small enough; its size is measured when Spark's
    estimate exceeds the threshold. If it is too large, or broadcast joins are disabled, a salted
    shuffle join with ``strategy`` is used. ``how`` is inner, left, left_semi or left_anti.
    ``skew_proxy_df`` is a cheaper DataFrame with the same hot keys; it avoids staging a wide ``df``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_df, threshold = stage_if_large(lookup_df), _broadcast_threshold(lookup_df)
    if estimate_size_bytes(lookup_df) <= threshold or (
        threshold > 0
        and _measure_table_bytes(lookup_df) <= threshold * MEASURED_SIZE_ALLOWANCE
    ):
        return df.join(broadcast(lookup_df), join_keys, how)
    return salted_join(df, lookup_df, join_keys, how, strategy, skew_proxy_df)


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage a lookup table for reuse, unless it is small or can be computed without a shuffle."""
    is_large = estimate_size_bytes(df) > _broadcast_threshold(df)
    return stage(df) if is_large and needs_shuffle(df) else df


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    strategy: JoinStrategy = "merge",
    skew_proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key into buckets much smaller than a partition.

    Only lookup rows for hot keys are replicated, once per bucket. The salt is derived from a row's
    values and input partition, so duplicate rows are spread too and task retries are deterministic.
    Detecting hot keys takes an extra pass, so an input that is expensive to compute is staged.
    """
    if df.select(*join_keys).dtypes != lookup_df.select(*join_keys).dtypes:
        raise TypeError(f"The keys {join_keys} must have the same types on both sides.")
    if skew_proxy_df is None:
        skew_proxy_df = df = stage(df) if needs_shuffle(df) else df
    n_buckets = _salt_buckets_per_key(skew_proxy_df, join_keys)
    bucket = hash_bucket(n_buckets, spark_partition_id(), row_hash(df))
    salt_column = unique_column_name("salt", df, lookup_df)
    salted = df.withColumn(salt_column, when(n_buckets > 1, bucket).otherwise(0))
    replicated = lookup_df.withColumn(
        salt_column, explode(sequence(lit(0), n_buckets - 1))
    )
    return salted.join(replicated.hint(strategy), [*join_keys, salt_column], how).drop(
        salt_column
    )


def _salt_buckets_per_key(df: DataFrame, join_keys: list[str]) -> Column:
    """Return the number of salt buckets for each row's join key, based on a frequency sketch.

    Rounding up to powers of two keeps this to a few set lookups, however many keys are hot.
    """
    key_hash = f"xxhash64({', '.join(join_keys)})"
    bucket_fraction = max(
        MIN_SALT_BUCKET_FRACTION,
        1 / (SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)),
    )
    hot_keys = frequent_values(
        df.selectExpr(f"{key_hash} AS key"), "key", bucket_fraction, bucket_fraction / 2
    )
    tiers = defaultdict(list)
    for key, n_rows, n_total in hot_keys.collect():
        tiers[2 ** math.ceil(math.log2(n_rows / n_total / bucket_fraction))].append(
            str(key)
        )
    bucket_counts = (
        when(expr(f"{key_hash} IN ({', '.join(tiers[n])})"), n) for n in tiers
    )
    return coalesce(*bucket_counts, lit(1))


def _measure_table_bytes(df: DataFrame) -> int:
    row_bytes = sum(
        (_value_bytes(field) for field in df.schema), lit(ROW_OVERHEAD_BYTES)
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _value_bytes(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(field.name)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(field.name) * 8
    elif data_type.typeName() in ("array", "map", "struct"):
        payload_bytes = octet_length(to_json(field.name)) * 4
    else:
        payload_bytes = lit(0)
    return coalesce(payload_bytes, lit(0)).cast("long") + 8
