"""Range-partitioned scans match plain window functions without creating one skewed task."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, spark_partition_id, when

from dimsync.plans.ordered import (
    following,
    with_row_numbers,
    preceding,
    with_running_aggregates,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.settings import spark_settings

ROW_COUNT = 6000


def create_skewed_df(spark, hot_key):
    """Give half the rows the hot key. Seq values are unevenly spaced, and the first is null."""
    row_id = col("id")
    key = when(row_id % 2 == 0, lit(hot_key)).otherwise(row_id % 501)
    value = when(row_id % 700 == 0, row_id)
    seq = when(row_id > 0, row_id * row_id * row_id - 10**9)
    return spark.range(ROW_COUNT).select(
        key.alias("key"), seq.alias("seq"), value.alias("value")
    )


@pytest.mark.parametrize("hot_key", [-1, None])
def test_running_aggregates_match_window_functions(spark, hot_key):
    df = create_skewed_df(spark, hot_key)
    value = col("value")
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["seq"],
        previous=preceding(F.max, col("seq")),
        total=preceding(F.sum, value),
        upcoming=following(F.min, value),
    )
    window = Window.partitionBy("key").orderBy("seq")
    expected_df = df.select(
        "*",
        lag("seq").over(window),
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_rows(result_df, collect_rows(expected_df))


def test_hot_key_is_spread_over_tasks(spark):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        running_count = preceding(F.sum, lit(1))
        result_df = with_running_aggregates(
            create_skewed_df(spark, -1), ["key"], ["seq"], earlier=running_count
        )
        by_partition = result_df.withColumn("task", spark_partition_id()).groupBy(
            "task"
        )
        partition_sizes = [
            size for _, size in collect_rows(by_partition.agg(count("earlier")))
        ]
    assert max(partition_sizes) < ROW_COUNT / 4


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    names_df = spark.range(ROW_COUNT).select(col("id").cast("STRING").alias("name"))
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_numbers(names_df, ["name"], "place")
    assert_rows(
        numbered_df.select("place", "name"),
        enumerate(sorted(map(str, range(ROW_COUNT))), 1),
    )
