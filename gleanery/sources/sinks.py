"""Output sinks. They never overwrite data: writing to an existing path is an error."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nvl2, when

# Input row statuses: accepted, contains no data, unparseable, or well-formed but unusable by the job.
VALID = "valid"
SKIPPED = "skipped"
MALFORMED = "malformed"
SET_ASIDE = "set_aside"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet and return the written table, so that downstream steps don't recompute it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_report(
    rows: DataFrame, path: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Write a small, fixed-size table as a single sorted Parquet file, and return it."""
    return write_table(rows.repartition(1).sortWithinPartitions(*order_by), path)


def write_text(
    rows: DataFrame, column: str, path: str, order_by: Sequence[Column | str]
) -> None:
    """Write one column as text, globally sorted by ``order_by`` across the part files."""
    rows.orderBy(*order_by).select(column).write.text(path)


def set_aside(rows: DataFrame, reject_rules: Mapping[str, Column]) -> DataFrame:
    """Mark rows that match ``reject_rules`` as ``set_aside``, with the first match as ``reason``.

    Rows rejected by an earlier check keep their ``status`` and ``reason``.
    """
    if "status" not in rows.columns:
        rows = rows.withColumns(
            {"status": lit(VALID), "reason": lit(None).cast("string")}
        )
    first_reason = coalesce(
        *(when(condition, reason) for reason, condition in reject_rules.items())
    )
    return rows.withColumn("_fault", when(col("status") == VALID, first_reason)).select(
        *(name for name in rows.columns if name not in ("reason", "status")),
        coalesce("reason", "_fault").alias("reason"),
        nvl2("_fault", lit(SET_ASIDE), "status").alias("status"),
    )


def write_by_status(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows partitioned by ``status`` in a single pass, and return the valid ones.

    The ``status=malformed`` partition serves as the quarantine.
    """
    return (
        write_table(rows, path, ["status"])
        .filter(col("status") == VALID)
        .drop("status")
    )
