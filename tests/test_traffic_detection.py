"""Tests for decision tree classification of captured connections not seen in training."""

from collections import Counter
from statistics import fmean

from gleanery.plans import ingest_sql
from gleanery.plans.traffic_detection import (
    connection_traffic_classification,
    run_traffic_classification,
)
from gleanery.sources.tables import NET_CONNECTIONS
from tests.odd_tables import write_parquet
from tests.support import read_rows, run_sql, to_sorted_tuples, write_files


def test_meets_accuracy_and_common_class_recall_thresholds(spark, sample_dir):
    rows = to_sorted_tuples(connection_traffic_classification(spark, sample_dir))
    expected_labels = run_sql(sample_dir, ingest_sql.CONNECTIONS).select(
        ["line_id", "traffic_label"]
    )
    assert [row[:2] for row in rows] == to_sorted_tuples(expected_labels)
    assert fmean(actual == predicted for _, actual, predicted in rows) >= 0.95
    label_counts = Counter(
        row["traffic_label"] for row in read_rows(sample_dir, "net_connections")
    )
    for label, count in label_counts.items():
        if label is not None and count >= label_counts.total() / 100:
            assert (
                fmean(
                    predicted == label
                    for _, actual, predicted in rows
                    if actual == label
                )
                >= 0.8
            )


def test_uses_categorical_features_and_handles_null_or_unseen_values(spark, tmp_path):
    # Synthetic connections that differ only in their service.
    label_by_service = {"web": "usual.", None: "blank.", "mail": "spam."}
    training_rows = [
        (0, None, "tcp", service, "DONE", *[0.0] * 38, label)
        for service, label in label_by_service.items()
    ]
    archive_path = write_parquet(
        tmp_path / "archive.parquet", NET_CONNECTIONS, training_rows * 3
    )
    lines = (
        f"0,tcp,{service},DONE,{'0,' * 37}own."
        for service in ("mail", "", "web", "unseen")
    )
    captures_dir = write_files(tmp_path / "in", {"1.csv": "\n".join(lines)})
    rows = to_sorted_tuples(
        run_traffic_classification(spark, captures_dir, archive_path, f"{tmp_path}/out")
    )
    assert [row[2] for row in rows[:3]] == ["spam.", "blank.", "usual."]
    assert rows[3][2] in label_by_service.values()


def test_handles_edge_case_and_empty_tables(large_spark, odd_dir, empty_dir):
    predictions_df = connection_traffic_classification(large_spark, odd_dir).dropna()
    assert predictions_df.count() == run_sql(odd_dir, ingest_sql.CONNECTIONS).num_rows
    assert connection_traffic_classification(large_spark, empty_dir).isEmpty()
