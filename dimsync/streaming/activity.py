"""Sessionize a stream: group events into sessions separated by inactivity gaps."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from dimsync.functions.times import to_micros, period_index
from dimsync.plans.staging import cached
from dimsync.sinks.tables import RetractableTable
from dimsync.streaming.job import StreamJob

_METRICS_SCHEMA = (
    "start_micros BIGINT, end_micros BIGINT, events BIGINT, last_seq BIGINT"
)


class Sessionizer:
    """Maintain sessions per key. A gap of exactly ``max_gap`` continues the session.

    Unlike a session window with a watermark, this exposes open sessions and accepts arbitrarily
    late events. Each batch reads only the stored sessions within ``max_gap`` of its time range.
    """

    def __init__(self, job: StreamJob, keys: Sequence[str], max_gap: timedelta):
        self._keys = keys
        self._max_pause = max_gap
        schema = ", ".join([*(f"{key} STRING" for key in keys), _METRICS_SCHEMA])
        self.stretches = job.owns(
            RetractableTable(job.state, "stretches", schema, ["end_micros"])
        )

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Merge events into the sessions. Requires the key columns, ``arrived_at`` and ``seq``."""
        # A key's events in the same ``max_gap``-wide time bucket always share a session.
        # Pre-aggregating leaves one row per key and bucket, regardless of event volume.
        time_bucket = period_index("arrived_at", self._max_pause)
        arrival_micros = unix_micros("arrived_at")
        event_metrics = {
            "start_micros": arrival_micros,
            "end_micros": arrival_micros,
            "events": lit(1),
        }
        partial_sessions = self._merge(
            events.withColumns({**event_metrics, "last_seq": col("seq")}), time_bucket
        )
        with cached(partial_sessions):
            candidates = self._stretches_near(partial_sessions, batch_id)
            self.stretches.revise(
                candidates,
                self._join_up(partial_sessions.unionByName(candidates)),
                batch_id,
            )

    def _stretches_near(self, sessions: DataFrame, batch_id: int) -> DataFrame:
        gap_micros = to_micros(self._max_pause)
        lower_bound, upper_bound = sessions.agg(
            F.min("start_micros") - gap_micros, F.max("end_micros") + gap_micros
        ).first()
        return self.stretches.rows(before=batch_id).filter(
            (col("end_micros") >= lit(lower_bound))
            & (col("start_micros") <= lit(upper_bound))
        )

    def _join_up(self, sessions: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self._keys).orderBy("start_micros")
        previous_end = F.max("end_micros").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("start_micros") - previous_end > to_micros(self._max_pause)
        numbered = sessions.withColumn("follows_pause", is_new_session).withColumn(
            "pauses", count_if("follows_pause").over(key_window)
        )
        return self._merge(numbered, col("pauses"))

    def _merge(self, sessions: DataFrame, group_key: Column) -> DataFrame:
        merged = sessions.groupBy(*self._keys, group_key.alias("_group")).agg(
            F.min("start_micros").alias("start_micros"),
            F.max("end_micros").alias("end_micros"),
            F.sum("events").alias("events"),
            F.max("last_seq").alias("last_seq"),
        )
        return merged.drop("_group")
