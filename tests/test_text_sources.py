"""Tests for reading, numbering, validating and ingesting text files."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException
from gleanery.runtime.frames import create_small_df
from gleanery.sources import layouts
from gleanery.sources.lines import read_lines
from gleanery.sources.parsing import validate_lines, parse_lines
from gleanery.sources.tables import LINE_SCHEMA
from tests.support import to_sorted_tuples, write_files

SCORES = "1,1,1,1,1,1,1,1,1"


def create_lines_df(spark, raw_lines):
    rows = [(line_id, "made_up.txt", line) for line_id, line in enumerate(raw_lines)]
    return create_small_df(spark, rows, LINE_SCHEMA)


def test_reports_first_error_for_each_malformed_line(spark):
    # Synthetic lines, each with a single defect.
    expected = {
        f"1,2,{SCORES},true,ignored": ("valid", None),
        f"1,2,{SCORES},true,id_1": ("skipped", None),
        "": ("malformed", "the line is empty"),
        "1,2,3,,,": ("malformed", "expected 12 fields, found 3"),
        f"1x,2,{SCORES},true": ("malformed", "field 0 is not an integer"),
        f"1,2,1,{SCORES[1:]},true": ("malformed", "field 3 is not a number, ? or NaN"),
        f"1,2,{SCORES},yes": ("malformed", "field 11 is not true or false"),
        f"1,{2**63},{SCORES},true": ("malformed", "an id does not fit 64 bits"),
        f"1,2,{SCORES}e999,true": ("malformed", "a number is too large"),
    }
    validated_rows = validate_lines(
        create_lines_df(spark, expected), layouts.PAIRS
    ).collect()
    assert {
        row.raw_line: (row.status, row.reason) for row in validated_rows
    } == expected


def test_numeric_layout_supports_custom_field_count(spark):
    lines_df = create_lines_df(spark, ["1,-2.5,3e2,,", "1,2", "1,2,3,4", "1, 2,3"])
    assert to_sorted_tuples(parse_lines(lines_df, layouts.numeric_layout(3))) == [
        (0, [1.0, -2.5, 300.0])
    ]


def test_long_lines_are_fully_validated_in_linear_time(spark):
    almost_valid_line = ",".join(["1234567890" * 3] * 55) + "x"
    assert parse_lines(
        create_lines_df(spark, [almost_valid_line]), layouts.COVER
    ).isEmpty()
    name = "a" + " " * 500_000 + "b"
    names_df = parse_lines(
        create_lines_df(spark, [f"1\t {name} "]), layouts.ARTIST_NAMES
    )
    assert names_df.first().artist_name == name


def test_strict_parsing_error_includes_file_name_and_reason(spark):
    lines_df = create_lines_df(spark, ["1 2 3", "1 2"])
    with pytest.raises(
        SparkRuntimeException, match=r"made_up.txt \(expected 3 fields, found 2\)"
    ):
        parse_lines(lines_df, layouts.PLAYS, strict=True).count()


def test_strict_parsing_tolerates_skipped_lines(spark):
    aliases_df = parse_lines(
        create_lines_df(spark, ["", "\t3", "1\t2"]), layouts.ALIASES, strict=True
    )
    names_df = parse_lines(
        create_lines_df(spark, ["no tab", "1\tA"]), layouts.ARTIST_NAMES, strict=True
    )
    assert (aliases_df.count(), names_df.count()) == (1, 1)


def test_lines_are_numbered_in_file_order_regardless_of_partitioning(spark, tmp_path):
    raw_lines = [f"line {i}" for i in range(1, 601)]
    files = {
        "b.txt": "\r\n".join(raw_lines[300:590]),
        "a.txt": "\n".join(raw_lines[:300]) + "\n",
        "c": "",
    }
    input_dir = write_files(tmp_path, files)
    (tmp_path / "d.txt.gz").write_bytes(
        gzip.compress("\n".join(raw_lines[590:]).encode())
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    numbered_df = read_lines(session, input_dir).select("line_id", "raw_line")
    assert to_sorted_tuples(numbered_df) == list(enumerate(raw_lines, 1))
