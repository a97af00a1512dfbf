"""Detect each day's hot keys (heavy hitters) using a fixed number of counters per day.

The counters are a Misra-Gries summary, merged with each batch as described by Agarwal et al.,
"Mergeable Summaries" (PODS 2012).
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    row_number,
    struct,
    when,
)

from dimsync.functions.times import to_utc_date
from dimsync.operators.envelopes import read_change_headers
from dimsync.plans.pruning import build_range_filter
from dimsync.plans.staging import cached
from dimsync.sinks.tables import UpsertTable
from dimsync.sources.archive import ParquetFeed
from dimsync.streaming.job import JobSettings, StreamJob

_KEY_COLUMNS = ("arrival_day", "source_table", "row_id")
_SUMMARY_SCHEMA = (
    "arrival_day DATE, day_changes BIGINT, "
    "counters ARRAY<STRUCT<source_table: STRING, row_id: STRING, changes: BIGINT>>"
)


class HotKeys(StreamJob):
    """Report every key that accounts for at least ``min_share`` of a day's changes.

    Keys below 3/4 of ``min_share`` are never reported. Counts are never overestimated, and are
    underestimated by at most ``min_share / 4`` of the daily total.
    """

    def __init__(
        self, settings: JobSettings, feed: ParquetFeed, min_share: float = 0.01
    ):
        super().__init__(settings)
        self._feed = feed
        self._share = min_share
        self.counters_per_day = math.ceil(4 / min_share)
        summaries = UpsertTable(
            self.namespace, "hot_key_summaries", _SUMMARY_SCHEMA, ["arrival_day"]
        )
        self.summaries = self.owns(summaries)

    def stream(self) -> DataFrame:
        changes = read_change_headers(self._feed.stream(), self.database)
        return (
            changes.withColumn("arrival_day", to_utc_date("arrived_at"))
            .select(*_KEY_COLUMNS)
            .dropna()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.groupBy(*_KEY_COLUMNS).agg(count("*").alias("changes"))
        ) as counts:
            existing = self.summaries.rows(batch_id).filter(
                build_range_filter(counts, "arrival_day")
            )
            daily_totals = (
                existing.select("arrival_day", "day_changes")
                .union(counts.select("arrival_day", "changes"))
                .groupBy("arrival_day")
                .agg(F.sum("day_changes").alias("day_changes"))
            )
            merged_counts = counts.unionByName(
                existing.select("arrival_day", inline("counters"))
            )
            summaries = daily_totals.join(
                self._shrink(merged_counts), "arrival_day", "left"
            )
            self.summaries.upsert(summaries, batch_id)

    def result(self) -> DataFrame:
        counters = self.summaries.rows().select(
            "arrival_day", inline("counters"), "day_changes"
        )
        is_hot = col("changes") >= 0.75 * self._share * col("day_changes")
        return counters.filter(is_hot).withColumnRenamed("changes", "estimated_changes")

    def _shrink(self, counts: DataFrame) -> DataFrame:
        """Keep each day's top counters and decrement them by the largest evicted count."""
        cutoff_rank = self.counters_per_day + 1
        day_window = Window.partitionBy("arrival_day")
        decrement = F.max(
            when(col("rank") == cutoff_rank, col("changes")).otherwise(0)
        ).over(day_window)
        return (
            counts.groupBy(*_KEY_COLUMNS)
            .agg(F.sum("changes").alias("changes"))
            .withColumn("rank", row_number().over(day_window.orderBy(desc("changes"))))
            .filter(col("rank") <= cutoff_rank)
            .withColumn("changes", col("changes") - decrement)
            .filter(col("changes") > 0)
            .groupBy("arrival_day")
            .agg(
                collect_list(struct("source_table", "row_id", "changes")).alias(
                    "counters"
                )
            )
        )
