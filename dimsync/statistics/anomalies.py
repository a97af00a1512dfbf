"""Detect hourly anomalies in each source table and in the feed as a whole.

Each hour has several *signals*, each comparing an observed count with an expected count:

- ``volume``: change count versus the table's median for that hour of day, scaled by the feed's
  relative volume that day. Hours with no changes are included to detect stalled capture.
- ``inserts``, ``updates``, ``deletes``, ``bootstraps``: versus the table's baseline operation mix.
- ``delayed``: changes that arrived late or have no commit time, versus their baseline rate.
- ``nulls``: null payload values versus the baseline null rate.

The score is the Poisson deviance residual, which is stable for small counts. It is divided by the
signal's robust standard deviation when that exceeds what Poisson noise alone would produce.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    map_values,
    median,
    pmod,
    sequence,
    signum,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from dimsync.functions.casts import from_epoch_seconds
from dimsync.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    period_start,
)
from dimsync.operators.envelopes import (
    TYPE_COUNTERS,
    count_by_type,
    read_change_headers,
)
from dimsync.plans.staging import materialize
from dimsync.statistics.forecast import HOURS_PER_DAY

WHOLE_FEED = "*"

# Maps each ratio signal to its denominator column.
_RATIO_DENOMINATORS = {
    **dict.fromkeys(TYPE_COUNTERS, "changes"),
    "delayed": "changes",
    "nulls": "cells",
}
_COUNT_COLUMNS = ("changes", "cells", *_RATIO_DENOMINATORS)
# Converts median absolute deviation (MAD) to standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826


def compute_hourly_counts(
    messages: DataFrame, database: str, max_delay: timedelta
) -> DataFrame:
    """Aggregate counts by arrival hour for each table and for the whole feed."""
    delay = micros_between(from_epoch_seconds(col("ts")), "arrived_at")
    non_null_count = size(array_compact(map_values("data")))
    table_counts = (
        read_change_headers(messages, database, members=["ts"])
        .filter(col("source_table").isNotNull())
        .groupBy("source_table", period_index("arrived_at", HOUR).alias("hour_no"))
        .agg(
            count("*").alias("changes"),
            F.sum("column_count").alias("cells"),
            *count_by_type(),
            count_if(delay.isNull() | (delay > to_micros(max_delay))).alias("delayed"),
            F.sum(col("column_count") - non_null_count).alias("nulls"),
        )
    )
    rollup_levels = array_distinct(array("source_table", lit(WHOLE_FEED)))
    return _add_up(table_counts.withColumn("source_table", explode(rollup_levels)))


def detect_anomalies(
    messages: DataFrame,
    database: str,
    threshold: float = 5.0,
    max_delay: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Return one row per table, hour and signal whose absolute ``score`` is at least ``threshold``."""
    hourly_counts = _fill_missing_hours(
        materialize(compute_hourly_counts(messages, database, max_delay))
    )
    scored = _compute_signals(hourly_counts).withColumn(
        "deviance", _deviance_residual(col("observed"), col("expected"))
    )
    signal_window = Window.partitionBy("source_table", "signal")
    robust_stddev = _MAD_TO_SIGMA * median(F.abs("deviance")).over(signal_window)
    return scored.select(
        "source_table",
        period_start(col("hour_no"), HOUR).alias("hour_start"),
        "signal",
        "observed",
        F.round("expected", 3).alias("expected"),
        F.round(col("deviance") / greatest(robust_stddev, lit(1.0)), 3).alias("score"),
    ).filter(F.abs("score") >= threshold)


def _add_up(counts: DataFrame) -> DataFrame:
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    return counts.groupBy("source_table", "hour_no").agg(*totals)


def _fill_missing_hours(counts: DataFrame) -> DataFrame:
    """Zero-fill missing hours between each table's first change and the feed's last change."""
    (last_hour,) = counts.agg(F.max("hour_no")).first()
    hour_range = sequence(F.min("hour_no"), lit(last_hour).cast("BIGINT")).alias(
        "hours"
    )
    table_hours = counts.groupBy("source_table").agg(hour_range)
    hour_spine = table_hours.select("source_table", explode("hours").alias("hour_no"))
    return _add_up(counts.unionByName(hour_spine, allowMissingColumns=True))


def _compute_signals(hourly_counts: DataFrame) -> DataFrame:
    """Compute the observed and expected count of each signal.

    Each window holds only one row per table and hour, regardless of change volume.
    """
    table_window = Window.partitionBy("source_table")
    hour_of_day_window = Window.partitionBy(
        "source_table", pmod("hour_no", lit(HOURS_PER_DAY))
    )
    day_window = Window.partitionBy(floor(col("hour_no") / HOURS_PER_DAY))
    feed_ratio = when(col("source_table") == WHOLE_FEED, try_divide("changes", "usual"))
    # The lower bound prevents a stall lasting most of a day from being treated as low traffic.
    day_factor = greatest(
        coalesce(median(feed_ratio).over(day_window), lit(1.0)), lit(0.5)
    )

    def compute_baseline_rate(metric: str, denominator: str) -> Column:
        # Exclude the current hour so that a spike, such as a bulk delete, cannot inflate its own baseline.
        smoothed_count = F.sum(metric).over(table_window) - col(metric) + 0.5
        return smoothed_count / (
            F.sum(denominator).over(table_window) - col(denominator) + 1
        )

    expected = {
        metric: col(denominator) * compute_baseline_rate(metric, denominator)
        for metric, denominator in _RATIO_DENOMINATORS.items()
    }
    observed = {
        "volume": "changes",
        **{metric: metric for metric in _RATIO_DENOMINATORS},
    }
    signals = (
        struct(
            lit(name).alias("signal"),
            col(metric).alias("observed"),
            col(f"expected_{metric}").alias("expected"),
        )
        for name, metric in observed.items()
    )
    return (
        hourly_counts.withColumn("usual", median("changes").over(hour_of_day_window))
        .withColumn("expected_changes", greatest("usual", lit(0.5)) * day_factor)
        .withColumns(
            {f"expected_{metric}": value for metric, value in expected.items()}
        )
        .select("source_table", "hour_no", inline(array(*signals)))
        .filter(col("expected") > 0)
    )


def _deviance_residual(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, which is roughly standard normal absent anomalies."""
    log_ratio_term = when(observed > 0, observed * log(observed / expected)).otherwise(
        0
    )
    return signum(observed - expected) * sqrt(
        2 * F.abs(log_ratio_term - (observed - expected))
    )
