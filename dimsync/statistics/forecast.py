"""Forecast hourly change volume for each source table.

The model multiplies three components: the table's daily volume, its hour-of-day profile, and a
calendar factor for trend and weekend effects that is shared by all tables.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
)

from dimsync.functions.times import EPOCH, HOUR, period_index, period_start
from dimsync.operators.envelopes import is_change, parse_headers
from dimsync.plans.small import collect_metadata
from dimsync.plans.staging import materialize

HOURS_PER_DAY = 24

# Calendar effects within this many standard errors of zero are dropped; larger ones are shrunk.
_SIGNIFICANCE = 2.0


def forecast_volume(
    messages: DataFrame, database: str, start_date: date, days: int
) -> DataFrame:
    """Fit on arrivals before ``start_date`` and forecast hourly volume for ``days`` days from then.

    ``actual`` holds the count in ``messages`` for comparison; it never influences ``predicted``.
    """
    source_table = when(is_change(database), col("source_table")).alias("source_table")
    counts = materialize(
        parse_headers(messages)
        .groupBy(source_table, period_index("arrived_at", HOUR).alias("hour_no"))
        .agg(count("*").alias("changes"))
    )
    start_day_no = (start_date - EPOCH.date()).days
    history = counts.filter(col("hour_no") < start_day_no * HOURS_PER_DAY)
    change_count = when(col("source_table").isNotNull(), col("changes")).otherwise(0)
    daily_counts = history.groupBy(floor(col("hour_no") / HOURS_PER_DAY)).agg(
        F.sum(change_count)
    )
    daily_totals = dict(collect_metadata(daily_counts, "days"))
    factors = estimate_calendar_factors(
        daily_totals, range(start_day_no, start_day_no + days)
    )
    hour_no = (start_day_no + col("days_ahead")) * HOURS_PER_DAY + col("hour_of_day")
    return (
        estimate_hourly_profiles(
            history.filter(col("source_table").isNotNull()), len(daily_totals)
        )
        .select("*", posexplode(lit(factors)).alias("days_ahead", "factor"))
        .withColumn("hour_no", hour_no)
        .join(counts, ["source_table", "hour_no"], "left")
        .select(
            "source_table",
            period_start(col("hour_no"), HOUR).alias("hour_start"),
            F.round(col("typical") * col("factor"), 6).alias("predicted"),
            coalesce("changes", lit(0)).alias("actual"),
        )
    )


def estimate_hourly_profiles(counts: DataFrame, days: int) -> DataFrame:
    """Estimate each table's ``typical`` count per ``hour_of_day`` from counts per ``hour_no``.

    Hourly means are noisy for small or reloaded tables, so they are shrunk towards the feed-wide
    profile by the fraction of their squared deviation that sampling variance explains.
    """
    all_hours = explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))).alias("hour_no")
    zero_counts = (
        counts.select("source_table").distinct().select("*", all_hours, lit(0))
    )
    total = F.sum("changes")
    sum_squares = F.sum(F.pow("changes", 2))
    days = max(days, 1)
    hourly_means = (
        counts.select("source_table", "hour_no", "changes")
        .union(zero_counts)
        .groupBy(
            "source_table", pmod("hour_no", lit(HOURS_PER_DAY)).alias("hour_of_day")
        )
        .agg(
            (total / days).alias("mean"),
            ((sum_squares - F.pow(total, 2) / days) / (days * max(days - 1, 1))).alias(
                "noise"
            ),
        )
    )
    table_window = Window.partitionBy("source_table")
    mean = col("mean")
    feed_share = col("feed_mean") / F.sum("feed_mean").over(table_window)
    deviation = mean - col("pooled")
    noise_ratio = try_divide(
        F.sum("noise").over(table_window), F.sum(deviation**2).over(table_window)
    )
    shrinkage = least(greatest(noise_ratio, lit(0.0)), lit(1.0))
    return (
        hourly_means.withColumn(
            "feed_mean", F.sum(mean).over(Window.partitionBy("hour_of_day"))
        )
        .withColumn("pooled", F.sum(mean).over(table_window) * feed_share)
        .select(
            "source_table",
            "hour_of_day",
            (mean - shrinkage * deviation).alias("typical"),
        )
    )


def estimate_calendar_factors(
    daily_totals: Mapping[int, int], future_days: Sequence[int]
) -> list[float]:
    """Estimate each future day's volume relative to the historical mean. Days are epoch days.

    Regresses the feed's daily totals on a linear trend and a weekend indicator. With no residual
    degrees of freedom the variance cannot be estimated, so all coefficients are set to zero.
    """
    if not any(daily_totals.values()):
        return [1.0] * len(future_days)
    days, totals = np.array(sorted(daily_totals.items()), dtype=float).T
    feature_means = _calendar_features(days).mean(axis=0)
    features = _calendar_features(days) - feature_means
    target = totals / totals.mean() - 1
    gram_inverse = np.linalg.pinv(features.T @ features)
    coefs = gram_inverse @ features.T @ target
    residual_dof = len(days) - 1 - np.linalg.matrix_rank(features)
    residual_variance = np.sum((target - features @ coefs) ** 2) / max(residual_dof, 1)
    shrinkage = (
        _SIGNIFICANCE**2
        * residual_variance
        * np.diag(gram_inverse)
        / np.maximum(coefs**2, 1e-18)
    )
    shrunk_coefs = coefs * np.clip(1 - shrinkage, 0, 1) * (residual_dof > 0)
    future_features = (
        _calendar_features(np.array(future_days, dtype=float)) - feature_means
    )
    return np.maximum(1 + future_features @ shrunk_coefs, 0).tolist()


def _calendar_features(days: np.ndarray) -> np.ndarray:
    is_weekend = (days + EPOCH.weekday()) % 7 >= 5
    return np.column_stack([days, is_weekend])
