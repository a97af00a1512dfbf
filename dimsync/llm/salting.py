"""Salted joins and group aggregations that keep partitions balanced when keys are skewed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, **aggs: AggregateSpec
) -> DataFrame:
    """Add per-key aggregates (``F.sum``, ``F.min`` or ``F.max``) to each row.

    Rows are salted by the ``spread_by`` column, so the final aggregation for a key only combines
    one partial result per salt. The partial aggregation and the join share one shuffle of the rows.
    """
    salted_df = _with_salt(rows, spread_by).repartition(key, "_salt")
    partial_aggs = (
        agg_func(column).alias(name) for name, (agg_func, column) in aggs.items()
    )
    key_window = Window.partitionBy(key)
    final_aggs = {
        name: agg_func(name).over(key_window) for name, (agg_func, _) in aggs.items()
    }
    aggregated_df = (
        salted_df.groupBy(key, "_salt").agg(*partial_aggs).withColumns(final_aggs)
    )
    return salted_df.join(aggregated_df, [key, "_salt"]).drop("_salt")


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, replicating rows only for the salts in use."""
    salted_df = _with_salt(rows, spread_by)
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(n_salts)))
