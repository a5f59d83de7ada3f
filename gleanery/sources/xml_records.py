"""Splitting of XML files into records, each spanning a start tag through the next end tag."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    decode,
    encode,
    expr,
    instr,
    is_valid_utf8,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    replace,
    reverse,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import running_totals
from gleanery.runtime.frames import create_small_df, with_fixed_splits
from gleanery.runtime.parallel import repartition_if_small
from gleanery.runtime.scratch import stage
from gleanery.sources.tables import CITATION_FILES, is_table_path

RECORD_KEY = ("file_id", "file_name", "record_no")
BYTE_CHARSET = "ISO-8859-1"
# Spark formats a file URI that has no host with either three slashes or one.
EMPTY_HOST = ":///"


@dataclass(frozen=True)
class RecordTags:
    """The literal start and end tags that delimit a record."""

    start: str
    end: str

    def __post_init__(self):
        if not self.start or len(self.end) < 2 or self.end[0] in self.end[1:]:
            raise ValueError(
                "An end tag must begin with a character that it doesn't repeat."
            )


# The trailing space prevents the start tag from matching the enclosing <MedlineCitationSet>.
CITATION_TAGS = RecordTags("<MedlineCitation ", "</MedlineCitation>")


class XmlDataset(NamedTuple):
    """Three views of the same files, each with a ``file_id`` column.

    Attributes:
        files: Every file with its ``file_name``, including empty files.
        records: Each record's verbatim ``record_xml`` and one-based ``record_no`` within its file. A
            nested start tag is treated as content, and an unclosed one produces no record.
        gaps: The ``text`` outside all records, split at records and at unmatched end tags.
    """

    files: DataFrame
    records: DataFrame
    gaps: DataFrame


def read_records(
    spark: SparkSession, path: str, tags: RecordTags = CITATION_TAGS
) -> DataFrame:
    """Like ``read_xml``, but returns only the ``records``."""
    return read_xml(spark, path, tags=tags).records


def read_xml(
    spark: SparkSession,
    *paths: str,
    tags: RecordTags = CITATION_TAGS,
    first_id: int = 1,
) -> XmlDataset:
    """Read plain or compressed XML files of any size, or a ``.parquet`` table of whole files.

    Files are read in chunks delimited by the end tag and never fully loaded into memory. They are
    numbered from ``first_id`` in natural sort order of their paths (digits compare numerically).
    """
    if is_table_path(paths[0]):
        table = spark.read.schema(CITATION_FILES.schema).parquet(*paths)
        return split_xml_table(repartition_if_small(table, "file_id"), tags)
    scan = _scan_chunks(spark, paths, tags.end)
    files = _assign_file_ids(spark, scan.inputFiles(), first_id)
    # This counter is only evaluated, and so only incremented, for chunks that contain a start tag.
    opened_no = when(col("piece").contains(tags.start), monotonically_increasing_id())
    chunks = with_fixed_splits(scan.withColumn("opened_no", opened_no))
    splits = stage(_count_records(chunks, paths, tags).join(files, "file_path"))

    numbered_chunks = lookup_join(chunks, splits, ["file_path", "split_start"])
    numbered_chunks = numbered_chunks.withColumn(
        "record_no", expr("int(opened_no + shift)")
    )
    is_record = col("record_no") <= col("n_records")
    return XmlDataset(
        files.drop("file_path"),
        numbered_chunks.filter(is_record).select(
            *RECORD_KEY, _extract_record("piece", tags)
        ),
        numbered_chunks.select("file_id", _extract_gap("piece", is_record, tags)),
    )


def split_xml_table(files: DataFrame, tags: RecordTags = CITATION_TAGS) -> XmlDataset:
    """Split the whole files stored in ``xml_text`` into records and gaps, without a shuffle."""
    # Every chunk but the last was closed by an end tag, and holds a record if it has a start tag.
    chunked = files.withColumn("pieces", _split_on_tag("xml_text", tags.end))
    closed_chunks = F.slice("pieces", 1, size("pieces") - 1)
    record_chunks = F.filter(closed_chunks, lambda chunk: chunk.contains(tags.start))
    records = chunked.select("file_id", "file_name", posexplode(record_chunks)).select(
        "file_id",
        "file_name",
        (col("pos") + 1).alias("record_no"),
        _extract_record("col", tags),
    )
    reversed_chunks = chunked.select("file_id", posexplode(reverse("pieces")))
    gaps = reversed_chunks.select("file_id", _extract_gap("col", col("pos") > 0, tags))
    return XmlDataset(files.select("file_id", "file_name"), records, gaps)


def _split_on_tag(text_col: str, tag: str) -> Column:
    """Split text on a tag. Invalid UTF-8 is split as bytes, because ``split`` would mask it."""
    as_bytes = decode(col(text_col).cast("binary"), BYTE_CHARSET)
    byte_chunks = split(as_bytes, rf"\Q{tag.encode().decode(BYTE_CHARSET)}\E")
    restored = transform(
        byte_chunks, lambda chunk: encode(chunk, BYTE_CHARSET).cast("string")
    )
    return when(is_valid_utf8(text_col), split(text_col, rf"\Q{tag}\E")).otherwise(
        restored
    )


def _extract_record(chunk_col: str, tags: RecordTags) -> Column:
    from_start_tag = substr(chunk_col, instr(chunk_col, tags.start))
    return concat(from_start_tag, lit(tags.end)).alias("record_xml")


def _extract_gap(chunk_col: str, is_closed: Column, tags: RecordTags) -> Column:
    before_record = substring_index(chunk_col, tags.start, 1)
    return when(is_closed, before_record).otherwise(col(chunk_col)).alias("text")


def _assign_file_ids(spark: SparkSession, uris: list[str], first_id: int) -> DataFrame:
    def natural_sort_key(uri: str) -> tuple:
        parts = re.split("([0-9]+)", unquote(uri))
        return [int(part) if i % 2 else part for i, part in enumerate(parts)], uri

    rows = (
        (file_id, unquote(uri.rpartition("/")[2]), uri.replace(EMPTY_HOST, ":/"))
        for file_id, uri in enumerate(sorted(uris, key=natural_sort_key), first_id)
    )
    return create_small_df(
        spark, rows, "file_id bigint, file_name string, file_path string"
    )


def _scan_chunks(
    spark: SparkSession, paths: Sequence[str], separator: str
) -> DataFrame:
    return spark.read.text(list(paths), lineSep=separator).select(
        replace("_metadata.file_path", lit(EMPTY_HOST), lit(":/")).alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("piece"),
    )


def _count_records(
    chunks: DataFrame, paths: Sequence[str], tags: RecordTags
) -> DataFrame:
    """Return each split's offset from ``opened_no`` to ``record_no``, and its file's record count."""
    splits = (
        chunks.withColumn("row", monotonically_increasing_id())
        .groupBy("file_path", "split_start")
        .agg(
            count("opened_no").alias("n"),
            F.max("opened_no").alias("last"),
            max_by(isnotnull("opened_no"), "row").alias("ends_opened"),
        )
    )
    splits = running_totals(splits, ["split_start"], {"so_far": "n"}, by=["file_path"])
    file_stats = splits.groupBy("file_path").agg(
        F.max("so_far"), max_by("ends_opened", "split_start")
    )
    file_stats = file_stats.collect()
    files_to_check = [path for path, _, ends_opened in file_stats if ends_opened]
    truncated_files = (
        _find_files_not_ending_with(
            chunks.sparkSession, paths, files_to_check, tags.end
        )
        if files_to_check
        else ()
    )
    record_counts = [
        (path, n_opened - (path in truncated_files)) for path, n_opened, _ in file_stats
    ]
    return splits.selectExpr("file_path", "split_start", "so_far - last AS shift").join(
        create_small_df(
            chunks.sparkSession, record_counts, "file_path string, n_records bigint"
        ),
        "file_path",
    )


def _find_files_not_ending_with(
    spark: SparkSession, paths: Sequence[str], files: list[str], tag: str
) -> set[str]:
    """Rescan ``files`` to find those not ending in ``tag``, which the first scan can't detect.

    Splitting on ``tag[:-1]`` leaves ``tag[-1]`` as the last chunk of a file that ends in the tag.
    """
    chunks = _scan_chunks(spark, paths, tag[:-1]).filter(col("file_path").isin(files))
    file_endings = (
        chunks.withColumn("row", monotonically_increasing_id())
        .groupBy("file_path", "split_start")
        .agg(max_by(col("piece") == tag[-1], "row").alias("is_closed"))
        .groupBy("file_path")
        .agg(max_by("is_closed", "split_start"))
    )
    return {path for path, is_closed in file_endings.collect() if not is_closed}
