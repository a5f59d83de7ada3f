"""Readers that load text as rows of ``line_id``, ``file_name``, ``file_path`` and ``raw_line``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import running_totals
from gleanery.runtime.frames import with_fixed_splits
from gleanery.runtime.parallel import repartition_if_small
from gleanery.sources.tables import LINE_SCHEMA, is_table_path

LINE_COLUMNS = ("line_id", "file_name", "file_path", "raw_line")
SPLIT_START = "split_start"


def read_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read a text file, folder or glob pattern, or a ``.parquet`` table of raw lines.

    Assigning line ids takes an extra pass over the text. Jobs that don't depend on line order can
    pass ``numbered=False``, which leaves ``line_id`` null.
    """
    if is_table_path(path):
        return lines_from_table(
            repartition_if_small(
                spark.read.schema(LINE_SCHEMA).parquet(path), "line_id"
            )
        )
    lines = lines_from_text(spark.read.text(path))
    return assign_line_ids(lines) if numbered else lines.select(*LINE_COLUMNS)


def lines_from_table(scan: DataFrame) -> DataFrame:
    """Select the line columns from a table scan, using ``file_name`` as ``file_path``."""
    return scan.withColumn("file_path", col("file_name")).select(*LINE_COLUMNS)


def lines_from_text(scan: DataFrame) -> DataFrame:
    """Select lines from a batch or streaming text scan, ready for ``assign_line_ids`` to number."""
    return scan.select(
        lit(None).cast("long").alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_path").alias("file_path"),
        col("value").alias("raw_line"),
        col("_metadata.file_block_start").alias(SPLIT_START),
    )


def assign_line_ids(lines: DataFrame, first: int = 1) -> DataFrame:
    """Assign consecutive ids by file path, then position, regardless of how Spark splits the files.

    A first pass counts the lines in each split, so no text is copied. Lines read from a table keep
    their existing ids.
    """
    if SPLIT_START not in lines.columns:
        return lines
    split_key = ["file_path", SPLIT_START]
    scanned = with_fixed_splits(
        lines.withColumn("line_id", monotonically_increasing_id())
    )
    split_stats = scanned.groupBy(*split_key).agg(
        count("*").alias("n"), F.max("line_id").alias("last")
    )
    offsets = running_totals(split_stats, split_key, {"so_far": "n"}).select(
        *split_key, (col("so_far") + (first - 1) - col("last")).alias("shift")
    )
    numbered_lines = lookup_join(scanned, offsets, split_key).withColumn(
        "line_id", expr("line_id + shift")
    )
    return numbered_lines.select(*LINE_COLUMNS)
