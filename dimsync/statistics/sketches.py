"""Profile the feed and dimensions with cardinality sketches, lag quantiles and key split points."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_millis,
    xxhash64,
)

from dimsync.functions.casts import from_epoch_seconds
from dimsync.functions.times import to_utc_date
from dimsync.operators.cells import ROW_KEY_COLUMNS
from dimsync.plans.ordered import with_row_numbers
from dimsync.plans.small import broadcast_metadata

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8 percent.
_HLL_PRECISION = 14
# Quantile rank error is at most 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def daily_key_sketches(changes: DataFrame) -> DataFrame:
    """Compute the change count and a HyperLogLog sketch of row IDs per table and arrival day."""
    sketch = hll_sketch_agg(xxhash64("row_id"), _HLL_PRECISION)
    return (
        changes.dropna(subset=["source_table", "row_id"])
        .groupBy("source_table", to_utc_date("arrived_at").alias("arrival_day"))
        .agg(count("*").alias("changes"), sketch.alias("id_sketch"))
    )


def estimate_distinct_keys_by_period(
    sketches: DataFrame, period_name: Column
) -> DataFrame:
    """Merge daily sketches to estimate distinct keys per table and ``period_name``."""
    return sketches.groupBy("source_table", period_name.alias("period_name")).agg(
        F.sum("changes").alias("changes"),
        hll_sketch_estimate(hll_union_agg("id_sketch")).alias("distinct_ids"),
    )


def estimate_distinct_keys_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct keys changed per table in an inclusive date range."""
    in_range = sketches.filter(col("arrival_day").between(start_date, end_date))
    return estimate_distinct_keys_by_period(in_range, lit(f"{start_date}/{end_date}"))


def estimate_lag_quantiles(changes: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of commit (``ts``) to arrival lag per table, in ms."""
    lag_ms = unix_millis("arrived_at") - unix_millis(from_epoch_seconds(col("ts")))
    quantiles = percentile_approx("lag", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        changes.select("source_table", lag_ms.alias("lag"))
        .dropna()
        .groupBy("source_table")
        .agg(
            count("*").alias("changes"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("lag").alias("max_ms"),
        )
    )


def compute_key_splits(df: DataFrame, num_ranges: int) -> DataFrame:
    """Return the row keys that split each sink table into ``num_ranges`` evenly sized ranges.

    Tables with fewer than ``num_ranges`` rows are skipped.
    """
    numbered = with_row_numbers(df.select(*ROW_KEY_COLUMNS), ROW_KEY_COLUMNS, "row_no")
    sink_stats = numbered.groupBy("sink_table").agg(
        count("*").alias("table_rows"), F.min("row_no").alias("first_row_no")
    )
    row_offset = col("row_no") - col("first_row_no")

    def count_full_ranges(row_count: Column) -> Column:
        return call_function("div", row_count * num_ranges, col("table_rows"))

    split_no = count_full_ranges(row_offset + 1)
    is_range_end = split_no > count_full_ranges(row_offset)
    return (
        numbered.join(broadcast_metadata(sink_stats), "sink_table")
        .filter(
            (col("table_rows") >= num_ranges) & is_range_end & (split_no < num_ranges)
        )
        .select(
            "sink_table",
            split_no.cast("INT").alias("split_no"),
            col("row_key").alias("split_key"),
            "table_rows",
        )
    )
