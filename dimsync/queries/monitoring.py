"""Monitor the change feed, publish derived feeds and forecast change volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dimsync.operators.envelopes import read_change_headers
from dimsync.queries.shop import DATABASE, Shop, create_job_settings, create_namespace
from dimsync.statistics import sketches
from dimsync.statistics.anomalies import detect_anomalies
from dimsync.statistics.forecast import forecast_volume
from dimsync.statistics.hot_keys import HotKeys
from dimsync.streaming.feeds import CellChangefeed, ChangeDeduplicator
from dimsync.streaming.monitors import (
    BootstrapRuns,
    ChangeRates,
    FeedSilences,
    UpdateBursts,
)

FORECAST_START = date(2025, 3, 15)


def stream_change_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count changes per table in sliding commit-time windows, separating out late events."""
    return ChangeRates(
        create_job_settings(spark, "change_rates"), Shop(spark, folder).feed()
    ).catch_up()


def stream_update_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of rapid updates to the same row."""
    return UpdateBursts(
        create_job_settings(spark, "update_bursts"), Shop(spark, folder).feed()
    ).catch_up()


def stream_bootstrap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Track table bootstrap runs in the feed and report which completed."""
    return BootstrapRuns(
        create_job_settings(spark, "bootstrap_runs"), Shop(spark, folder).feed()
    ).catch_up()


def stream_feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert when a source table produces no messages for over two hours."""
    return FeedSilences(
        create_job_settings(spark, "feed_silences"), Shop(spark, folder).feed()
    ).catch_up()


def stream_drop_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the change stream and count the occurrences of each change."""
    return ChangeDeduplicator(
        create_job_settings(spark, "drop_resends"), Shop(spark, folder).feed()
    ).catch_up()


def stream_cell_changefeed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish dimension cell changes with old and new values, skipping no-op writes."""
    shop = Shop(spark, folder)
    settings = create_job_settings(spark, "cell_changefeed")
    return CellChangefeed(
        settings, shop.feed(), shop.rules(), shop.initial_cells()
    ).catch_up()


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hot keys with over one percent of a day's changes, without a counter for every key."""
    return HotKeys(
        create_job_settings(spark, "hot_keys"), Shop(spark, folder).feed()
    ).catch_up()


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct changed keys per table, daily and overall, from stored sketches."""
    changes_df = read_change_headers(Shop(spark, folder).messages(), DATABASE)
    daily_sketches_df = sketches.daily_key_sketches(changes_df)
    stored_df = create_namespace(spark, "sketches").replace(
        "daily_key_sketches", daily_sketches_df
    )
    daily_counts_df = sketches.estimate_distinct_keys_by_period(
        stored_df, col("arrival_day").cast("STRING")
    )
    return daily_counts_df.union(
        sketches.estimate_distinct_keys_by_period(stored_df, lit("all"))
    )


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of commit-to-arrival lag for each table."""
    changes_df = read_change_headers(Shop(spark, folder).messages(), DATABASE, ["ts"])
    return sketches.estimate_lag_quantiles(changes_df)


def approx_key_splits(spark: SparkSession, folder: str, ranges: int = 16) -> DataFrame:
    """Compute row key split points that divide each dimension table into evenly sized ranges."""
    rows_df = Shop(spark, folder).replay().rows(columns=(), has_decimals=False)
    return sketches.compute_key_splits(rows_df, ranges)


def forecast_change_volume(
    spark: SparkSession, folder: str, first_day: date = FORECAST_START, days: int = 2
) -> DataFrame:
    """Forecast each table's hourly change counts from the preceding days."""
    return forecast_volume(Shop(spark, folder).messages(), DATABASE, first_day, days)


def detect_feed_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag hours with anomalies in volume, change type distribution, nulls or lag."""
    return detect_anomalies(Shop(spark, folder).messages(), DATABASE)
