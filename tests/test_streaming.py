"""Test that streams reach the same final state regardless of batching or mid-batch failures."""

import gzip
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from gleanery.sources import tables
from gleanery.streaming import citations, linkage
from gleanery.streaming.runner import Schedule
from tests import odd_tables
from tests.support import to_sorted_tuples, write_files

SINGLE_FILE_SCHEDULE = Schedule(files_per_batch=1)


def simulate_uncommitted_batch(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash right after the sink writes."""
    for pattern in (str(batch_id), f".{batch_id}.crc"):
        for commit_file in output_dir.glob(f"_checkpoints/*/commits/{pattern}"):
            commit_file.unlink()


def test_streams_xml_files_from_directory(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"c [9].xml": odd_tables.make_citation_xml("1", "Old")}
    )
    compressed = gzip.compress(
        odd_tables.make_citation_xml("1", "New").strip().encode()
    )
    (tmp_path / "in" / "c [10].xml.gz").write_bytes(compressed)
    assert to_sorted_tuples(
        citations.run_topic_count_stream(spark, input_dir, f"{tmp_path}/out")
    ) == [("New", 1)]


def test_rejects_text_files_that_spark_would_read_twice(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", dict.fromkeys(["a[1].csv", "a[2].csv"], "1,2\n")
    )
    with pytest.raises(StreamingQueryException, match="Rename"):
        linkage.run_pair_profile_stream(spark, input_dir, f"{tmp_path}/out")
