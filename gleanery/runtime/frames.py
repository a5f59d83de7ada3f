"""Helpers for creating small DataFrames from Python values and inspecting query plans."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python stage."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan has an Exchange, making ``df`` worth staging for reuse."""
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Pin a scan's input splits so each row has the same partition and position on every pass.

    Otherwise Spark recomputes the splits for each query, based on the current number of cores.
    """
    spark = scan.sparkSession
    plan = scan._jdf.queryExecution()
    jdf = spark._jsparkSession.internalCreateDataFrame(
        plan.toRdd(), scan._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def quoted(name: str) -> str:
    """Quote a column name so Spark reads it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
