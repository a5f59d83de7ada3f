"""Test ranks, running totals, quantiles and AUC counts across multiple range partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc
from gleanery.operators.ordering import (
    exact_quantile,
    add_row_numbers,
    running_totals,
    top_per_group,
)
from gleanery.runtime.frames import create_small_df
from tests.support import get_physical_plan, to_sorted_tuples


@pytest.fixture(scope="module")
def short_batches(large_spark):
    """Yield a session with small Arrow batches, so a group spans multiple batches in a task."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    large_spark.conf.set(config_key, 7)
    yield large_spark
    large_spark.conf.unset(config_key)


def test_row_numbers_are_consecutive(large_spark):
    values = random.Random(1).sample(range(10**6), 500)
    df = create_small_df(large_spark, zip(values), "value bigint").repartition(3)
    result = add_row_numbers(df, [desc("value")], "number", first=1)
    assert result.size == 500
    assert to_sorted_tuples(result.rows.select("number", "value")) == list(
        enumerate(sorted(values)[::-1], 1)
    )


def test_running_totals_accumulate_across_partitions_for_hot_key(short_batches):
    groups = {"a": range(5), "hot": range(-50, 400), "z": range(30)}
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = create_small_df(short_batches, rows, "name string, value int")
    totals_df = running_totals(df, ["value"], {"total": "value"}, by=["name"])
    expected = [total for values in groups.values() for total in accumulate(values)]
    assert [total for *_, total in to_sorted_tuples(totals_df)] == expected


def test_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS key", "id")
    assert "Partial" in get_physical_plan(top_per_group(df, ["key"], ["id"], 3))


@pytest.mark.parametrize(
    ("n", "n_distinct"), [(1, 1), (100, 10**9), (20_000, 10**9), (900, 3)]
)
def test_quantile_is_exact(large_spark, n, n_distinct):
    values = sorted(map(float, random.Random(n).choices(range(n_distinct), k=n)))
    df = create_small_df(large_spark, zip(values), "x double")
    assert exact_quantile(df, "x", 0.99) == values[-(-99 * n // 100) - 1]
