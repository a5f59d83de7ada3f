"""Test jobs end to end, from raw input files to outputs, including reuse of saved models."""

import numpy as np
import pytest
from gleanery.operators.features import Scaler
from gleanery.operators.splits import refit_set
from gleanery.plans import (
    cover,
    cover_studies,
    linkage,
    traffic,
)
from gleanery.sources import tables
from tests import odd_tables
from tests.support import to_sorted_tuples, write_files

LINKAGE_BLOCK_CSV = """\
id_1,id_2,s0,s1,s2,s3,s4,s5,s6,s7,s8,is_match
1,2,1,?,1,?,1,1,1,1,1,TRUE
3,4,0.5,?,1,?,1,1,1,1,?,true
id_1,id_2,s0,s1,s2,s3,s4,s5,s6,s7,s8,is_match
5,6,0,?,0,1,0,1,1,0,0,FALSE
7,8,?,?,0.5,?,1,?,?,?,0,true,extra
"""


def write_input_dir(tmp_path, name, lines):
    return write_files(tmp_path / name, {f"{name}.txt": "\n".join(lines)})


def test_linkage_report(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"block_1.csv": LINKAGE_BLOCK_CSV})
    linkage.run_linkage_report(spark, input_dir, f"{tmp_path}/out", strict=True)
    rows = spark.read.parquet(f"{tmp_path}/out/report").collect()
    assert [row[:3] for row in rows[:2]] == [
        ("matches", "true", 3),
        ("matches", "false", 1),
    ]
    report = {row[:2]: row[2:] for row in rows}
    assert report["stats", "0"] == pytest.approx((3, 1, 0.5, 0.408248, 0, 1), abs=1e-6)
    assert report["stats", "1"] == (0, 4, None, None, None, None)
    assert [report["separation", item][2] for item in "03"] == [0.75, None]
    assert [row[1:3] for row in rows[-3:]] == [
        ("2.0:false", 1),
        ("2.0:true", 2),
        ("4.0:true", 2),
    ]


def test_decision_tree_evaluation_metrics_are_consistent(spark, tmp_path):
    input_dir = write_input_dir(tmp_path, "plots", odd_tables.cover_lines())
    first_stage_df = cover_studies.run_tree_study(
        spark, input_dir, f"{tmp_path}/out"
    ).filter("stage = 'first'")
    confusion_matrix, class_metrics = (
        spark.read.parquet(f"{tmp_path}/out/{name}").collect()
        for name in ("confusion_matrix", "precision_recall")
    )
    assert (len(confusion_matrix), len(class_metrics)) == (49, 7)
    assert first_stage_df.first()[3:5] == (
        sum(cell.n for cell in confusion_matrix),
        class_metrics[0].accuracy,
    )


def test_random_forest_job_distinguishes_malformed_from_unusable_rows(
    spark, odd_dir, tmp_path
):
    input_dir = write_input_dir(tmp_path, "plots", odd_tables.cover_lines()[-45:])
    plots_path = tables.COVER_PLOTS.path(odd_dir)
    predictions_df = cover_studies.run_forest_classification(
        spark, input_dir, plots_path, f"{tmp_path}/out"
    )
    lines_df, plots_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("lines", "plots")
    )
    status_counts = dict(lines_df.groupBy("status").count().collect())
    assert status_counts == {"valid": 35, "set_aside": 1, "malformed": 8}
    reason_counts = dict(plots_df.groupBy("reason").count().collect())
    assert reason_counts == {
        None: predictions_df.count(),
        "a feature is null": 6,
        cover_studies.UNSET_BLOCK_REASON: 6,
    }


def test_saved_scaler_reproduces_standardized_output(spark, odd_dir, tmp_path):
    input_path = tables.NET_CONNECTIONS.path(odd_dir)
    scaled_df = traffic.run_standardize(spark, input_path, f"{tmp_path}/scaler")
    scaler = Scaler.from_frame(spark.read.parquet(f"{tmp_path}/scaler"))
    assert to_sorted_tuples(
        scaler.standardize(traffic.read_points(spark, input_path))
    ) == to_sorted_tuples(scaled_df)


def test_refit_set_and_written_test_split_cover_all_rows(spark, odd_dir, tmp_path):
    split_df = cover.run_plot_split(
        spark, tables.COVER_PLOTS.path(odd_dir), f"{tmp_path}/sets"
    )
    test_df = spark.read.parquet(f"{tmp_path}/sets/split=test")
    assert refit_set(split_df).count() + test_df.count() == split_df.count()
    assert len(test_df.first().features) == 54
