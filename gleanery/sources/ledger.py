"""Tracking of the input files that a store has merged, to make ingestion idempotent.

A file is identified by its name and content checksum, regardless of its folder. A copy in another
folder is therefore skipped, while a file with the same name but different content is merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, xxhash64

from gleanery.operators.joins import lookup_join
from gleanery.sources.store import Commit, StoredTable
from gleanery.sources.tables import is_table_path
from gleanery.sources.xml_records import read_xml

MERGED_TEXT_FILES = StoredTable(
    "merged_files", "file string, checksum decimal(38, 0), file_path string"
)
MERGED_XML_FILES = StoredTable(
    "merged_files", "file string, checksum decimal(38, 0), file_id bigint"
)


def register_new_lines(commit: Commit, lines: DataFrame, ordered: bool) -> DataFrame:
    """Register the files that the store hasn't merged yet, and return their lines.

    With ``ordered``, the checksum covers line positions, so a reordered file counts as new.
    """
    checksum_cols = [col("raw_line")]
    checksum_input = lines
    if ordered:
        first_line_ids = lines.groupBy("file_path").agg(
            F.min("line_id").alias("first_id")
        )
        checksum_input = lookup_join(lines, first_line_ids, "file_path")
        checksum_cols.append(col("line_id") - col("first_id"))
    new_files = _register_new_files(
        commit,
        MERGED_TEXT_FILES,
        checksum_input,
        "file_path",
        ["file_name"],
        checksum_cols,
    )
    return lookup_join(lines, new_files, "file_path", "left_semi")


def register_new_records(commit: Commit, *paths: str) -> DataFrame:
    """Register the XML files that the store hasn't merged yet, and return their records.

    File ids continue from the highest id in the ledger, so later files supersede earlier ones.
    Files in a ``.parquet`` table keep their own ids, which are treated as part of their names.
    """
    last_id = commit.store.read(MERGED_XML_FILES).agg(F.max("file_id")).first()[0] or 0
    records = read_xml(commit.store.spark, *paths, first_id=last_id + 1).records
    name_cols = ["file_id", "file_name"] if is_table_path(paths[0]) else ["file_name"]
    checksum_cols = ["record_no", "record_xml"]
    new_files = _register_new_files(
        commit, MERGED_XML_FILES, records, "file_id", name_cols, checksum_cols
    )
    return lookup_join(records, new_files, "file_id", "left_semi")


def _register_new_files(
    commit: Commit,
    ledger: StoredTable,
    df: DataFrame,
    key_col: str,
    name_cols: Sequence[str],
    checksum_cols: Sequence[Column | str],
) -> DataFrame:
    """Register each new (name, checksum) pair and return the lowest ``key_col`` among its copies."""
    checksum = F.sum(xxhash64(*checksum_cols).cast("decimal(28, 0)")).alias("checksum")
    new_files = (
        df.groupBy(concat_ws(" ", *name_cols).alias("file"), key_col)
        .agg(checksum)
        .join(commit.store.read(ledger), ["file", "checksum"], "left_anti")
        .groupBy("file", "checksum")
        .agg(F.min(key_col).alias(key_col))
    )
    return commit.write(ledger, new_files).select(key_col)
