"""Streaming feed monitors: change rates, update bursts, table bootstraps and inactivity alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    explode,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from dimsync.functions.casts import from_epoch_seconds
from dimsync.functions.times import HOUR, MINUTE, to_micros, micros_between
from dimsync.operators import envelopes
from dimsync.operators.envelopes import parse_headers, read_change_headers
from dimsync.plans.concurrent import run_concurrently
from dimsync.plans.ordered import preceding, with_running_aggregates
from dimsync.plans.small import broadcast_if_small
from dimsync.plans.staging import materialize, precomputed
from dimsync.sinks.tables import AppendTable, RetractableTable, TotalsTable
from dimsync.sources.archive import MESSAGE_SCHEMA, ParquetFeed
from dimsync.streaming.activity import Sessionizer
from dimsync.streaming.job import JobSettings, StreamJob


class ChangeRates(StreamJob):
    """Count each table's changes by type in sliding windows of commit time.

    Changes that have no commit time, or arrive more than ``max_delay`` after it, are written to
    ``too_late_changes`` instead. Lateness is evaluated per change because a watermark would depend
    on batch boundaries, and a single future commit time would advance it too far.
    """

    def __init__(
        self,
        settings: JobSettings,
        feed: ParquetFeed,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
        max_delay: timedelta = HOUR,
    ):
        super().__init__(settings)
        self._feed = feed
        self._window = window("commit_time", window_duration, slide_duration)
        self._max_delay = max_delay
        key_schema = "window_start TIMESTAMP, source_table STRING"
        counters = [*envelopes.TYPE_COUNTERS]
        self._rates = self.owns(
            TotalsTable(self.namespace, "change_rates", key_schema, counters)
        )
        self.too_late = self.owns(
            AppendTable(self.namespace, "too_late_changes", MESSAGE_SCHEMA)
        )

    def stream(self) -> DataFrame:
        changes = read_change_headers(self._feed.stream(), self.database, ["ts"])
        commit_time = from_epoch_seconds(col("ts"))
        delay = micros_between(commit_time, "arrived_at")
        is_late = delay.isNull() | (delay > to_micros(self._max_delay))
        return changes.filter(col("source_table").isNotNull()).select(
            "seq",
            "arrived_at",
            "source_table",
            "op_type",
            commit_time.alias("commit_time"),
            is_late.alias("is_late"),
            when(is_late, col("value")).alias("value"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with precomputed(batch):
            counts = (
                batch.filter(~col("is_late"))
                .groupBy(self._window["start"].alias("window_start"), "source_table")
                .agg(*envelopes.count_by_type())
            )
            run_concurrently(
                self.spark,
                lambda: self._rates.write(counts, batch_id),
                lambda: self.too_late.write(batch.filter("is_late"), batch_id),
            )

    def result(self) -> DataFrame:
        return self._rates.read()


class UpdateBursts(StreamJob):
    """Detect bursts of at least ``min_updates`` updates to a row, with no gap over ``max_gap``."""

    def __init__(
        self,
        settings: JobSettings,
        feed: ParquetFeed,
        max_gap: timedelta = 10 * MINUTE,
        min_updates: int = 3,
    ):
        super().__init__(settings)
        self._feed = feed
        self._min_updates = min_updates
        self._activity = Sessionizer(self, ["source_table", "row_id"], max_gap)
        schema = (
            "source_table STRING, row_id STRING, burst_start TIMESTAMP, burst_end TIMESTAMP, "
            "updates BIGINT, last_seq BIGINT"
        )
        bursts = RetractableTable(self.namespace, "update_bursts", schema, ["last_seq"])
        self._bursts = self.owns(bursts)

    def stream(self) -> DataFrame:
        changes = read_change_headers(self._feed.stream(), self.database)
        updates = changes.filter(col("op_type") == envelopes.UPDATE)
        return updates.select("source_table", "row_id", "arrived_at", "seq").dropna()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._activity.add(batch, batch_id)
        session_changes = self._activity.stretches.written_by(batch_id).withColumns(
            {
                "burst_start": timestamp_micros("start_micros"),
                "burst_end": timestamp_micros("end_micros"),
                "updates": col("events"),
            }
        )
        self._bursts.write(
            session_changes.filter(col("updates") >= self._min_updates), batch_id
        )

    def result(self) -> DataFrame:
        return self._bursts.rows()


class FeedSilences(StreamJob):
    """Raise an alert when a source table sends no changes for longer than ``max_gap``.

    The current time is the latest arrival time of any message in the feed. An alert is written
    once when it is raised, and updated once when the table resumes.
    """

    def __init__(
        self, settings: JobSettings, feed: ParquetFeed, max_gap: timedelta = 2 * HOUR
    ):
        super().__init__(settings)
        self._feed = feed
        self._max_pause = max_gap
        self._activity = Sessionizer(self, ["source_table"], max_gap)
        schema = "source_table STRING, silent_since TIMESTAMP, resumed_at TIMESTAMP"
        alerts = RetractableTable(
            self.namespace, "silence_alerts", schema, ["source_table"]
        )
        self.alerts = self.owns(alerts)

    def stream(self) -> DataFrame:
        # Non-change messages get a null table: they advance feed time without resolving any alert.
        table = when(envelopes.is_change(self.database), col("source_table"))
        messages = parse_headers(self._feed.stream())
        return messages.select(table.alias("source_table"), "arrived_at", "seq")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._activity.add(batch, batch_id)
        table_window = Window.partitionBy("source_table").orderBy("start_micros")
        gap_micros = coalesce("resumed_micros", lit(self._now())) - col("end_micros")
        alerts = (
            self._activity.stretches.rows()
            .filter(col("source_table").isNotNull())
            .withColumn("resumed_micros", lead("start_micros").over(table_window))
            .filter(gap_micros > to_micros(self._max_pause))
            .withColumn("silent_since", timestamp_micros("end_micros"))
            .withColumn("resumed_at", timestamp_micros("resumed_micros"))
        )
        self.alerts.revise(self.alerts.rows(before=batch_id), alerts, batch_id)

    def result(self) -> DataFrame:
        """Return the alerts with their durations, measuring open ones up to current feed time."""
        end_micros = coalesce(unix_micros("resumed_at"), lit(self._now()))
        seconds = call_function(
            "div", end_micros - unix_micros("silent_since"), lit(1_000_000)
        )
        return self.alerts.rows().withColumn("silent_seconds", seconds)

    def _now(self) -> int | None:
        return self._activity.stretches.entries().agg(F.max("end_micros")).first()[0]


class BootstrapRuns(StreamJob):
    """Track table bootstraps, each from its start marker to the same table's next marker.

    A run is ``complete``, ``restarted`` or still ``open``. ``rows_sent`` counts its bootstrap rows
    and ``live_changes`` counts the table's other changes during the run.

    A late change is simply added to its run's counts. A late marker moves run boundaries, so the
    job stores the table and seq of every change to recompute them without parsing messages again.
    """

    def __init__(self, settings: JobSettings, feed: ParquetFeed):
        super().__init__(settings)
        self._feed = feed
        run_schema = (
            "start_seq BIGINT, source_table STRING, end_seq BIGINT, status STRING, "
            "rows_sent BIGINT, live_changes BIGINT"
        )
        self._runs = self.owns(
            RetractableTable(self.namespace, "bootstrap_runs", run_schema, ["status"])
        )
        event_schema = "source_table STRING, seq BIGINT, marker STRING, rows_sent INT, live_changes INT"
        self._log = self.owns(
            AppendTable(self.state, "steps", event_schema, sort_by=["seq"])
        )

    def stream(self) -> DataFrame:
        return self._steps(self._feed.stream())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._log.write(batch, batch_id)
        events = self._log.written_by(batch_id)
        affected_runs = self._runs.rows(before=batch_id)
        if not self._log.is_unwritten(before=batch_id):
            first_marker_seq = F.min(when(col("marker").isNotNull(), col("seq"))).alias(
                "cut_seq"
            )
            min_seqs = events.groupBy("source_table").agg(
                F.min("seq").alias("since"), first_marker_seq
            )
            min_seqs = materialize(min_seqs)
            is_affected = col("end_seq").isNull() | (col("end_seq") > col("since"))
            affected_runs = materialize(
                affected_runs.join(min_seqs, "source_table").filter(is_affected)
            )
            replayed_events = self._overtaken_steps(min_seqs, batch_id)
            events = events.unionByName(replayed_events).unionByName(
                _runs_to_markers(affected_runs, replayed_events)
            )
        self._runs.revise(affected_runs, _aggregate_runs(events), batch_id)

    def result(self) -> DataFrame:
        return self._runs.rows()

    def _overtaken_steps(self, min_seqs: DataFrame, batch_id: int) -> DataFrame:
        """Return logged events that follow a new marker for their table and may change runs."""
        (min_cutoff_seq,) = min_seqs.agg(F.min("cut_seq")).first()
        later_events = self._log.entries(before=batch_id).filter(
            col("seq") > lit(min_cutoff_seq)
        )
        joined = later_events.join(broadcast_if_small(min_seqs), "source_table")
        return joined.filter(col("seq") > col("cut_seq")).select(*later_events.columns)

    def _steps(self, messages: DataFrame) -> DataFrame:
        """Extract marker and change events, each with its contribution to the run's counts."""
        op_type = col("op_type")
        is_marker = op_type.isin(
            envelopes.BOOTSTRAP_START, envelopes.BOOTSTRAP_COMPLETE
        )
        is_bootstrap_insert = op_type == envelopes.BOOTSTRAP_INSERT
        return (
            parse_headers(messages)
            .filter(
                envelopes.is_from_database(self.database)
                & col("source_table").isNotNull()
            )
            .filter(is_marker | envelopes.is_change(self.database))
            .select(
                "source_table",
                "seq",
                when(is_marker, op_type).alias("marker"),
                is_bootstrap_insert.cast("BIGINT").alias("rows_sent"),
                (~is_marker & ~is_bootstrap_insert)
                .cast("BIGINT")
                .alias("live_changes"),
            )
        )


def _runs_to_markers(runs: DataFrame, replayed_events: DataFrame) -> DataFrame:
    """Convert stored runs to markers. Start markers hold the counts minus ``replayed_events``."""

    def is_before_cutoff(seq_col: str) -> Column:
        return col("cut_seq").isNull() | (col(seq_col) < col("cut_seq"))

    count_cols = "rows_sent", "live_changes"
    started_runs = runs.filter(is_before_cutoff("start_seq"))
    # At most one run per table spans the cutoff.
    spanning_runs = started_runs.filter(
        col("end_seq").isNull() | ~is_before_cutoff("end_seq")
    ).drop(*count_cols)
    retractions = (
        replayed_events.join(broadcast_if_small(spanning_runs), "source_table")
        .filter(col("end_seq").isNull() | (col("seq") < col("end_seq")))
        .select("source_table", "start_seq", *(-col(name) for name in count_cols))
    )
    start_markers = (
        started_runs.select("source_table", col("start_seq").alias("seq"), *count_cols)
        .union(retractions)
        .groupBy("source_table", "seq", lit(envelopes.BOOTSTRAP_START).alias("marker"))
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    completed_runs = started_runs.filter(
        (col("status") == "complete") & is_before_cutoff("end_seq")
    )
    end_marker_cols = lit(envelopes.BOOTSTRAP_COMPLETE), lit(0), lit(0)
    return start_markers.union(
        completed_runs.select("source_table", "end_seq", *end_marker_cols)
    )


def _aggregate_runs(events: DataFrame) -> DataFrame:
    marker = when(col("marker").isNotNull(), struct("seq", "marker"))
    with_last_marker = with_running_aggregates(
        events, ["source_table"], ["seq"], last=preceding(F.max, marker)
    )
    is_start = col("marker") == envelopes.BOOTSTRAP_START
    open_run_seq = when(
        col("last.marker") == envelopes.BOOTSTRAP_START, col("last.seq")
    )
    # A start marker belongs to two runs if it also ends the previous one.
    start_seqs = array_compact(array(open_run_seq, when(is_start, col("seq"))))
    is_end = col("marker").isNotNull() & (col("seq") != col("start_seq"))
    status = when(is_end & is_start, "restarted").when(is_end, "complete")
    return (
        with_last_marker.withColumn("start_seq", explode(start_seqs))
        .groupBy("start_seq", "source_table")
        .agg(
            F.max(when(is_end, col("seq"))).alias("end_seq"),
            coalesce(F.max(status), lit("open")).alias("status"),
            F.sum(when(~is_end, col("rows_sent"))).alias("rows_sent"),
            F.sum(when(~is_end, col("live_changes"))).alias("live_changes"),
        )
    )
