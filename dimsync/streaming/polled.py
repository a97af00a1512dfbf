"""Dimension sync for feeds fetched in numbered polls, with sink sizes monitored through SQL."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    length,
    lit,
    max_by,
    struct,
    when,
)

from dimsync.plans.small import collect_metadata, create_local_dataframe
from dimsync.plans.staging import cached
from dimsync.sinks.dimensions import ORDER_TYPE
from dimsync.sinks.tables import AppendTable
from dimsync.sources.archive import ParquetFeed
from dimsync.streaming.job import JobSettings
from dimsync.streaming.sync import SyncJob

POLLED_MESSAGE_SCHEMA = (
    "poll_no BIGINT, topic_partition BIGINT, topic_offset BIGINT, value STRING"
)
POLLED_RULE_SCHEMA = "poll_no BIGINT, event_no BIGINT, value STRING"

_TABLE_SIZE_FIELDS = (
    "sink_table: STRING, row_count: BIGINT, cell_count: BIGINT, value_chars: BIGINT"
)
_POLLS_SCHEMA = f"step BIGINT, batch_id BIGINT, poll_no BIGINT, sizes ARRAY<STRUCT<{_TABLE_SIZE_FIELDS}>>"
_EVENTS_PER_STEP = 10**6


class PolledSync(SyncJob):
    """Apply each poll in order: rule events by number, then messages by partition and offset.

    A micro-batch may contain many polls. Each is written as a separate *step*, after which the job
    queries every existing sink by name, as a SQL client would, and records the sizes. That record
    is also the step's commit marker, so a retried micro-batch resumes at the next poll. Rows that
    arrive in a later micro-batch than the rest of their poll form an additional step.
    """

    def __init__(
        self,
        settings: JobSettings,
        change_feed: ParquetFeed,
        rule_feed: ParquetFeed,
        preload: DataFrame,
    ):
        # Writes are versioned by step rather than by micro-batch, so compaction runs by step too.
        super().__init__(replace(settings, compact_every=None), ORDER_TYPE)
        self._compact_every = settings.compact_every
        self._change_feed = change_feed
        self._rule_feed = rule_feed
        self._preload = preload
        self._polls = self.owns(AppendTable(self.state, "polls", _POLLS_SCHEMA))

    def before_first_start(self) -> None:
        self._begin_with(self._preload)

    def stream(self) -> DataFrame:
        messages = self._change_feed.stream()
        events = self._rule_feed.stream()
        return messages.unionByName(events, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        max_poll_no = F.max(when(col("batch_id") == batch_id, col("poll_no")))
        next_step, last_committed_poll = (
            self._polls.read().agg(count("*"), max_poll_no).first()
        )
        is_event = col("event_no").isNotNull()
        with cached(
            batch
            if last_committed_poll is None
            else batch.filter(col("poll_no") > last_committed_poll)
        ) as pending:
            metadata = pending.select(
                "poll_no", "event_no", when(is_event, col("value"))
            )
            metadata_rows = collect_metadata(
                metadata.distinct(), "polls and rule events in one batch"
            )
            for step, poll_no in enumerate(
                sorted({row.poll_no for row in metadata_rows}), next_step
            ):
                events = sorted(
                    row
                    for row in metadata_rows
                    if row.poll_no == poll_no and row.event_no is not None
                )
                messages = pending.filter((col("poll_no") == poll_no) & ~is_event)
                self._take_step(step, [text for *_, text in events], messages)
                step_fields = {"step": step, "batch_id": batch_id, "poll_no": poll_no}
                record = self._sizes().withColumns(
                    {name: lit(value) for name, value in step_fields.items()}
                )
                self._polls.write(record, step)

    def result(self) -> DataFrame:
        """Return the row, cell and character counts of each existing sink after each poll."""
        latest = (
            self._polls.read()
            .groupBy("poll_no")
            .agg(max_by("sizes", "step").alias("sizes"))
        )
        return latest.select("poll_no", inline("sizes"))

    def _take_step(self, step: int, events: list[str], messages: DataFrame) -> None:
        self.compact(step, self._compact_every)
        self._follow_rule_events(list(enumerate(events, step * _EVENTS_PER_STEP)), step)
        order_key = array(lit(step), "topic_partition", "topic_offset")
        self._apply(messages.select(order_key.alias("seq"), "value"), step)

    def _sizes(self) -> DataFrame:
        """Return one row with all sink sizes. Placeholder rows ensure empty sinks are included."""
        sinks = self.dimensions.names()
        placeholders = create_local_dataframe(
            self.spark, [(sink,) for sink in sinks], "sink_table STRING"
        )
        if sinks:
            queries = (
                f"SELECT * FROM {self.namespace.sql_name(sink)}" for sink in sinks
            )
            cells = self.spark.sql(" UNION ALL ".join(queries))
        else:
            cells = self.dimensions.cells()
        by_sink = cells.unionByName(placeholders, allowMissingColumns=True).groupBy(
            "sink_table"
        )
        sizes = by_sink.agg(
            count_distinct("row_key").alias("row_count"),
            count("row_key").alias("cell_count"),
            coalesce(F.sum(length("value")), lit(0)).alias("value_chars"),
        )
        return sizes.agg(collect_list(struct("*")).alias("sizes"))
