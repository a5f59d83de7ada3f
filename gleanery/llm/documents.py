"""Shared Spark helpers for the text operators: batched UDFs, document keys and staging."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gleanery.functions.hashing import row_hash
from gleanery.functions.once import evaluate_once
from gleanery.llm.words import SLICE_BYTES, bounded_slices
from gleanery.runtime.frames import unique_column_name
from gleanery.runtime.scratch import scratch_path, scratch_scope

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def map_text_batches(
    batch_fn: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to a ``schema_ddl`` struct. ``batch_fn`` maps texts to one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in bounded_slices(texts, slice_bytes):
                arrays = batch_fn(texts[row_slice])
                yield pa.StructArray.from_arrays(arrays, schema.names).cast(arrow_type)

    return process_batches(sanitized_text())


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any of the same name."""
    struct_col = unique_column_name("fields", df)
    struct_df = df.withColumn(struct_col, evaluate_once(struct))
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def document_key() -> Column:
    """Build a key for joining results back to documents, even if ids are null or duplicated.

    The key is independent of partitioning, so it is stable when a task is recomputed. Rows share a
    key only if they have the same id and the same text.
    """
    return F.struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("content"))


def deduplicate_by_key(
    df: DataFrame, *keys: str, order: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key by ``order``, then row hash. Tasks shuffle one row per key."""
    row_number_col = unique_column_name("place", df)
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order, row_hash(df))
    )
    return (
        df.withColumn(row_number_col, row_number)
        .where(col(row_number_col) == 1)
        .drop(row_number_col)
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as it finishes.

    Otherwise the files remain until garbage collection, and a job with several staged steps
    accumulates the shuffle files of all of them.
    """
    # Only the context that enabled the setting disables it, so contexts may overlap in any order.
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    if was_disabled:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, False)


def stage_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_fn``, then remove its intermediate tables and shuffle files."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark), releasing_shuffles(spark):
        result = build_fn()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
