"""Test that multi-step text operators return the same rows after executor loss."""

import pytest
from pyspark.sql import DataFrameWriter

from gleanery.llm import queries
from gleanery.llm.documents import SHUFFLE_CLEANUP_SETTING
from tests.support import assert_same_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passage_removal,
        queries.simhash_components,
        queries.language_model_scores,
    ],
)
def test_executor_loss_after_each_step_preserves_results(
    spark, small_dir, monkeypatch, query
):
    expected = query(spark, small_dir).collect()
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    result_df = query(spark, small_dir)
    for _ in range(2):
        assert_same_rows(result_df.collect(), expected)
        simulate_executor_loss(spark)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
