"""Test that queries that number or salt rows by partition remain correct after executor loss."""

import pytest
from pyspark.sql import DataFrameWriter

from gleanery.plans import linkage, linkage_sql, listening, listening_sql
from tests.support import assert_same_rows, run_sql

SQL_EQUIVALENTS = {
    listening.popularity_user_auc: listening_sql.POPULARITY_USER_AUC,
    listening.popular_unheard_artists: listening_sql.POPULARITY_RECOMMENDATIONS,
    linkage.pair_cutoff_curve: linkage_sql.CUTOFF_CURVE,
    linkage.linked_entities: linkage_sql.ENTITIES,
}


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing the only executor.

    This bypasses the scheduler, so it is only safe while no job is running.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_executor_loss_after_each_write_does_not_change_results(
    large_spark, small_dir, monkeypatch, query
):
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(large_spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    result_df = query(large_spark, small_dir)
    expected = run_sql(small_dir, SQL_EQUIVALENTS[query])
    assert_same_rows(result_df.collect(), expected)
    # Force the already executed plan to recompute every shuffle it reads.
    simulate_executor_loss(large_spark)
    assert_same_rows(result_df.collect(), expected)
