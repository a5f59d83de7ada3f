"""Read and parse WARC crawl archives (ISO 28500) and the HTTP responses they contain."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    col,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
    when,
    zeroifnull,
)

from gleanery.functions.once import evaluate_once
from gleanery.runtime.frames import unique_column_name

BLANK_LINE = "\r\n\r\n"
RECORD_START = "WARC/1."
# This encoding maps each byte to one character, so character offsets equal byte offsets.
BYTE_ENCODING = "ISO-8859-1"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzip WARC files into the ``parse_records`` columns plus the source ``file``.

    Files are read record by record, and uncompressed files can be split across tasks. An archive
    nested in a payload stays part of that payload unless a split boundary falls inside it, in
    which case ``is_complete`` is false for the outer record.
    """
    chunks = spark.read.text(path, lineSep=BLANK_LINE + RECORD_START).select(
        col("_metadata.file_path").alias("file"),
        col("value").cast("binary").alias("record"),
    )
    return parse_records(chunks.mapInArrow(_reassemble_records, chunks.schema))


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Restore the prefix removed by splitting and merge chunks within a record's Content-Length."""
    prefix = RECORD_START.encode()
    blank_line = BLANK_LINE.encode()
    buffer: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if (
                buffer
                and buffer[-1]["file"] == row["file"]
                and _is_truncated(buffer[-1]["record"])
            ):
                buffer[-1]["record"] += blank_line + prefix + row["record"]
            else:
                buffer.append(
                    {**row, "record": prefix + row["record"].removeprefix(prefix)}
                )
        yield pa.RecordBatch.from_pylist(buffer[:-1], batch.schema)
        buffer = buffer[-1:]
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, batch.schema)


def _is_truncated(record: bytes) -> bool:
    header_size = record.find(BLANK_LINE.encode()) + len(BLANK_LINE)
    length_match = re.search(
        rb"(?i)\nContent-Length:[ \t]*([0-9]{1,18})", record[:header_size]
    )
    return bool(length_match) and len(record) < header_size + int(length_match[1])


def parse_records(df: DataFrame) -> DataFrame:
    """Replace the binary ``record`` column with its parsed fields.

    The WARC header provides ``record_id``, ``record_type``, ``url``, ``fetched_at``, ``profile``
    and ``payload_digest``. An embedded HTTP response provides ``status`` and ``headers``, an array
    of structs with a lowercase ``name`` and a ``value``. ``payload`` holds the remaining raw bytes.
    ``is_complete`` is true if the record has its declared length and isn't marked as truncated.

    Missing or malformed fields are null, including for null records, and no rows are dropped. The
    parsed fields overwrite input columns with the same names.
    """
    headers_col = unique_column_name("heads", df)
    df = df.withColumn(
        headers_col, evaluate_once(_extract_header_blocks(col("record")))
    )
    warc_header = get(headers_col, 0)
    http_header = get(headers_col, 1)
    http_header = when(http_header.startswith("HTTP/"), http_header)

    def extract_field(name: str) -> Column:
        return regexp_extract(warc_header, rf"\n(?i:{name}):[ \t]*([^\r\n]*[^\s])", 1)

    def extract_text(name: str, trim_chars: str = " ") -> Column:
        value = make_valid_utf8(
            encode(extract_field(name), BYTE_ENCODING).cast("string")
        )
        return get(array_remove(array(btrim(value, lit(trim_chars))), ""), 0)

    block_start = length(warc_header) + len(BLANK_LINE)
    block_size = extract_field("Content-Length").try_cast("int")
    http_header_size = zeroifnull(length(http_header) + len(BLANK_LINE))
    has_all_bytes = block_size.between(0, length("record") - block_start)
    payload_size = greatest(block_size, http_header_size) - http_header_size
    fields = {
        "record_id": extract_text("WARC-Record-ID"),
        "record_type": lower(extract_text("WARC-Type")),
        "url": extract_text("WARC-Target-URI", "<>"),
        "fetched_at": try_to_timestamp(extract_field("WARC-Date")),
        "profile": extract_text("WARC-Profile", "<>"),
        "payload_digest": extract_text("WARC-Payload-Digest"),
        "is_complete": has_all_bytes.eqNullSafe(True)
        & (extract_field("WARC-Truncated") == ""),
        "status": regexp_extract(http_header, r"\A\S+ +([0-9]{3})", 1).try_cast("int"),
        "headers": _parse_headers(http_header),
        "payload": substring(
            "record", block_start + http_header_size + 1, payload_size
        ),
    }
    return df.withColumns(fields).drop("record", headers_col)


def _extract_header_blocks(record: Column) -> Column:
    """Decode only the WARC header and the block that follows it, up to the next blank line."""
    header_bytes = substring_index(record.cast("string"), BLANK_LINE, 2).cast("binary")
    return split(decode(header_bytes, BYTE_ENCODING), BLANK_LINE)


def _parse_headers(header_block: Column) -> Column:
    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(lower(trim(name)).alias("name"), value.alias("value"))

    unfolded = regexp_replace(header_block, r"\r\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)")), parse_line
    )
