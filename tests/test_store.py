"""Test that stored tables and merges stay consistent under replays, reordering and interruptions."""

from collections import Counter

import pytest

from gleanery.plans import merges
from gleanery.sources import tables
from tests import odd_tables
from tests.support import to_sorted_tuples, write_files


def count_partitions_by_value(store, table):
    return Counter(sum(store.manifest().tables[table.name].values(), []))


def get_scanned_partitions(df):
    return {file.split("/")[-2] for file in df.inputFiles()}


def stop(*_):
    raise InterruptedError


def test_replayed_pair_batch_does_not_overwrite_newer_data(spark, tmp_path):
    for day, is_match in enumerate(["false", "true", "false"]):
        lines = [(1, "block.csv", f"1,2,1,1,1,1,1,1,1,1,1,{is_match}")]
        batch_path = odd_tables.write_parquet(
            tmp_path / f"{day}.parquet", tables.PAIR_LINES, lines
        )
        merged_df = merges.run_merge_pairs(spark, batch_path, f"{tmp_path}/store")
    assert to_sorted_tuples(merged_df.drop("scores")) == [(1, 2, True, "inserted")]


def test_reordered_pair_lines_are_treated_as_new_batch(spark, tmp_path):
    lines = [f"1,2,1,1,1,1,1,1,1,1,1,{is_match}\n" for is_match in ("true", "false")]
    for day, batch_lines in enumerate([lines, lines[::-1], lines]):
        files = {"a.csv": "id_1\n" * day, "block.csv": "".join(batch_lines)}
        batch_path = write_files(tmp_path / f"day{day}", files)
        merged_df = merges.run_merge_pairs(spark, batch_path, f"{tmp_path}/store")
    assert to_sorted_tuples(merged_df.select("is_match")) == [(True,)]


def test_file_ids_follow_natural_sort_order_and_continue_across_batches(
    spark, tmp_path
):
    batches = [
        ("d_20231231235959_00000001.xml", "d_20240101000000_00000002.xml"),
        ("c_20240101_10.xml", "c_20240102_9.xml", "c_20240102_10.xml"),
    ]
    for file_names, n_versions in zip(batches, [2, 5]):
        input_dir = write_files(
            tmp_path / "in",
            {name: odd_tables.make_citation_xml("1", name) for name in file_names},
        )
        merged_df = merges.run_merge_citations(spark, input_dir, f"{tmp_path}/store")
        assert to_sorted_tuples(merged_df) == [
            ("1", n_versions, file_names[-1], 1, n_versions, [file_names[-1]])
        ]
