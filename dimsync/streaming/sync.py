"""Dimension sync: keep one table per sink in sync with a change feed as routing rules change.

Changes and rule events are read as one tagged stream, so a single checkpoint tracks both and a
retried batch sees the same rules. Each batch then

1. appends its rule events to the rule history, and creates, truncates or drops tables to match;
2. parses its messages once and routes them using a broadcast of that history;
3. reduces the writes to their net effect and stores them, sending rejects to quarantine.

The cost of a batch depends on its own size rather than the size of the dimensions, no matter how
late its changes are. The job rereads earlier messages only when a rule event arrives after changes
it applies to.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, when

from dimsync.operators import rules
from dimsync.operators.envelopes import may_have_field_value, parse_envelopes_for_tables
from dimsync.operators.routing import (
    AsOfRouter,
    select_accepted,
    exclude_dropped_tables,
    select_rejected,
    source_tables,
)
from dimsync.plans.concurrent import run_concurrently
from dimsync.plans.pruning import build_key_filter
from dimsync.plans.small import (
    broadcast_if_small,
    collect_metadata,
    create_local_dataframe,
)
from dimsync.plans.staging import cached, precomputed
from dimsync.sinks.batched import Span
from dimsync.sinks.dimensions import (
    ORDER_TYPE,
    DimensionTables,
    collect_sink_names,
    with_scalar_seq,
)
from dimsync.sinks.quarantine import QUARANTINE
from dimsync.sinks.tables import WEIGHT_COLUMN, AppendTable, RetractableTable
from dimsync.sources.archive import ParquetFeed
from dimsync.sources.rule_capture import ArchivedRules, RuleTopic
from dimsync.sources.topics import Broker, Subscription, decode_records, record_order
from dimsync.streaming.job import JobSettings, StreamJob

_AFTER_ALL_EVENTS = 2**63 - 1
_BEFORE_ALL_CHANGES = -(2**63)
_DELIVERIES_SCHEMA = "batch_id BIGINT, file STRING, high_seq BIGINT"


class IncompleteRuleEvent(ValueError):
    """Raised when a rule event does not identify its table. Guessing could drop the wrong one."""


class SyncJob(StreamJob):
    """Base class that manages a sync's tables and rules, independent of the change source."""

    def __init__(self, settings: JobSettings, order_type: str):
        super().__init__(settings)
        self.dimensions = self.owns(DimensionTables(self.namespace))
        # Deduplicate, since a broker may redeliver a record in the same batch or a later one.
        events = AppendTable(self.state, "rule_events", rules.EVENT_SCHEMA, _distinct)
        quarantine_schema = (
            f"seq {order_type}, reason STRING, sink_table STRING, value STRING"
        )
        self.rule_events = self.owns(events)
        self.quarantine = self.owns(
            RetractableTable(self.state, QUARANTINE, quarantine_schema, ())
        )
        self._routing: tuple[AsOfRouter, list[str] | None] | None = None

    def _position(self) -> Column:
        """Return a change's position among the rule events; by default, after all received."""
        return lit(_AFTER_ALL_EVENTS)

    def _begin_with(self, initial_rules: DataFrame) -> None:
        """Adopt the namespace's existing tables, store the initial rules and create their sinks."""
        self.dimensions.take_over()
        events = rules.rules_to_preload_events(initial_rules)
        run_concurrently(
            self.spark,
            lambda: self.rule_events.load(events),
            lambda: self.dimensions.follow(rules.get_table_states(events)),
        )

    def _follow_rule_events(
        self, records: Sequence[tuple[int, str]], batch_id: int
    ) -> None:
        """Store and apply a batch's rule events, given as ``(seq, value)`` records."""
        if not records:
            return
        events = rules.parse_rule_log(
            create_local_dataframe(self.spark, records, "seq BIGINT, value STRING")
        )
        if incomplete_events := events.filter(~rules.is_complete()).collect():
            raise IncompleteRuleEvent(
                f"rule event {min(incomplete_events).seq} lacks its image, source_table, sink_table or "
                "sink_family"
            )
        self.rule_events.write(events.coalesce(1), batch_id)
        self.dimensions.follow(rules.get_table_states(self.rule_events.read()))
        self._routing = None

    def _triage(self, messages: DataFrame) -> DataFrame:
        """Classify messages as writes or rejects, caching the router until the next rule event."""
        if self._routing is None:
            events = self.rule_events.read()
            events = create_local_dataframe(
                self.spark, collect_metadata(events, "rule events"), events.schema
            )
            self._routing = AsOfRouter(events, self._position()), source_tables(events)
        router, routed_tables = self._routing
        return router.triage(
            parse_envelopes_for_tables(messages, routed_tables), self.database
        )

    def _apply(self, messages: DataFrame, batch_id: int) -> None:
        """Apply accepted messages to the dimension tables and quarantine the rejects."""
        with cached(self._triage(messages)) as classified:
            should_write = col("reason").isNull() & col("dropped_seq").isNull()
            target_sinks = collect_set(when(should_write, col("sink_table")))
            sinks, reject_count = classified.agg(target_sinks, count("reason")).first()
            tasks = []
            if sinks:
                writes = exclude_dropped_tables(select_accepted(classified))
                tasks.append(partial(self.dimensions.apply, writes, batch_id, sinks))
            if reject_count:
                rejects = (
                    select_rejected(classified)
                    .distinct()
                    .withColumn(WEIGHT_COLUMN, lit(1))
                )
                tasks.append(partial(self.quarantine.write, rejects, batch_id))
            run_concurrently(self.spark, *tasks)


class DimensionSync(SyncJob):
    """Sync job for changes and rule events that share a single ``seq`` ordering.

    Regardless of batch boundaries, the result matches processing both feeds row by row in that
    order, with rule events first on ties. A late change is routed as of its seq and stored as
    usual. A late rule event reprocesses the affected sinks from the earliest batch it applies to.

    ``preload`` holds the rules that apply until the rule feed has an event for a table.
    ``initial_cells`` overwrite the contents of their sinks. Both are read only on the first start.
    """

    def __init__(
        self,
        settings: JobSettings,
        change_feed: ParquetFeed,
        rule_feed: ParquetFeed,
        preload: DataFrame,
        initial_cells: DataFrame | None = None,
    ):
        super().__init__(settings, order_type="BIGINT")
        self._change_feed = change_feed
        self._rule_feed = rule_feed
        self._preload = preload
        self._initial_cells = initial_cells
        self._deliveries = self.owns(
            AppendTable(self.state, "deliveries", _DELIVERIES_SCHEMA)
        )

    def before_first_start(self) -> None:
        self._begin_with(self._preload)
        if self._initial_cells is not None:
            self.dimensions.load(
                self._initial_cells, collect_sink_names(self._initial_cells)
            )

    def stream(self) -> DataFrame:
        return _union_rule_events(
            _with_file_path(self._change_feed.stream()), self._rule_feed.stream()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # A single aggregation returns the rule events and, as extra rows, the max seq per file.
        metadata = batch.groupBy("event_seq", "event", "file").agg(
            F.max("seq").alias("high_seq")
        )
        metadata_rows = collect_metadata(metadata, "rule events and files in one batch")
        records = [
            (row.event_seq, row.event) for row in metadata_rows if row.file is None
        ]
        files = [
            (batch_id, row.file, row.high_seq) for row in metadata_rows if row.file
        ]
        self._follow_rule_events(records, batch_id)
        affected_sinks = self._disturbed_sinks([seq for seq, _ in records], batch_id)
        write_batch = (
            partial(self._redo, affected_sinks) if affected_sinks else self._apply
        )
        deliveries = create_local_dataframe(
            self.spark, files, self._deliveries.schema
        ).coalesce(1)
        run_concurrently(
            self.spark,
            lambda: write_batch(
                batch.dropna(subset="seq").select("seq", "value"), batch_id
            ),
            lambda: self._deliveries.write(deliveries, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the stored cells, each with the ``seq`` of its latest put."""
        return with_scalar_seq(self.dimensions.cells())

    def _position(self) -> Column:
        return col("seq")

    def _disturbed_sinks(self, event_seqs: list[int], batch_id: int) -> dict[str, int]:
        """Map each sink affected by late rule events to the earliest affected seq."""
        if not event_seqs or not batch_id:
            return {}
        (max_seq,) = (
            self._deliveries.read(before=batch_id).agg(F.max("high_seq")).first()
        )
        late_seqs = [
            seq for seq in event_seqs if max_seq is not None and seq <= max_seq
        ]
        if not late_seqs:
            return {}
        return dict(
            collect_metadata(
                rules.find_affected_sinks(self.rule_events.read(), late_seqs), "sinks"
            )
        )

    def _redo(
        self, affected_sinks: dict[str, int], messages: DataFrame, batch_id: int
    ) -> None:
        """Write a batch and replace the affected sinks' stale output from earlier batches."""
        since_seq = min(affected_sinks.values())
        is_affected = col("sink_table").isin(*affected_sinks)
        deliveries = self._deliveries.read(before=batch_id)
        (first_batch_id,) = (
            deliveries.filter(col("high_seq") >= since_seq)
            .agg(F.min("batch_id"))
            .first()
        )
        spans_by_sink = self.dimensions.spans(tables=list(affected_sinks))
        span = Span(first_batch_id, batch_id).widened_over(
            sum(spans_by_sink.values(), [])
        )
        files = deliveries.filter(col("batch_id") >= span.first)
        replayed = self._triage(self._delivered(files, is_affected, since_seq)).filter(
            is_affected
        )
        is_reclassified = is_affected & (col("seq") >= since_seq)
        stale_rejects = self.quarantine.rows(before=batch_id).filter(is_reclassified)
        replayed = replayed.filter(col("reason").isNull() | is_reclassified)
        with precomputed(self._triage(messages).unionByName(replayed)) as classified:
            writes = exclude_dropped_tables(select_accepted(classified))
            self.dimensions.apply(writes.filter(is_affected), span, list(spans_by_sink))
            self.dimensions.apply(writes.filter(~is_affected), batch_id)
            self.quarantine.revise(stale_rejects, select_rejected(classified), batch_id)

    def _delivered(
        self, files: DataFrame, is_affected: Column, since_seq: int
    ) -> DataFrame:
        """Read the messages in ``files`` that may still apply to the affected sinks."""
        events = self.rule_events.read().filter(is_affected)
        earliest_truncation = F.min(coalesce("emptied_seq", lit(_BEFORE_ALL_CHANGES)))
        (min_truncation_seq,) = (
            rules.get_table_states(events).agg(earliest_truncation).first()
        )
        messages = _with_file_path(self._change_feed.history())
        messages = messages.filter(col("seq") >= min(since_seq, min_truncation_seq))
        if (tables := source_tables(events)) is not None:
            messages = messages.filter(may_have_field_value("table", tables))
        file_paths = broadcast_if_small(files.select("file"))
        return (
            messages.filter(build_key_filter(files, "file"))
            .join(file_paths, "file")
            .drop("file")
        )


class TopicSync(SyncJob):
    """Sync job for raw broker records, ordered by append time, partition and offset.

    ``rule_feed`` is an archive or the name of another topic on the same broker. If omitted, the
    rules in ``preload`` apply from the first start onward. Each sink has one column family, set by
    its first rule in source table order; puts to any other family are quarantined.

    The rule feed and the topic have no common ordering. Rule events are applied in their own
    order, before the changes in the same micro-batch, and never affect earlier batches. Events
    from before the subscription's start only determine the initial rules: they do not truncate
    tables, since the changes that would repopulate them are skipped too.
    """

    def __init__(
        self,
        settings: JobSettings,
        broker: Broker,
        subscription: Subscription,
        preload: DataFrame,
        rule_feed: ParquetFeed | str | None = None,
    ):
        super().__init__(settings, ORDER_TYPE)
        self._broker = broker
        self._subscription = subscription
        self._preload = preload
        self._capture: ArchivedRules | RuleTopic | None = None
        if isinstance(rule_feed, str):
            self._capture = RuleTopic(broker, rule_feed, subscription, self.state)
        elif rule_feed:
            self._capture = ArchivedRules(rule_feed, subscription.start, self.state)

    def before_first_start(self) -> None:
        capture, preload = self._capture, self._preload
        self._begin_with(capture.take_snapshot(preload) if capture else preload)

    def stream(self) -> DataFrame:
        records = decode_records(self._broker.subscribe(self._subscription, self.state))
        messages = records.select(record_order().alias("seq"), "value")
        return (
            _union_rule_events(messages, self._capture.stream())
            if self._capture
            else messages
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._capture:
            records = (
                batch.select("event_seq", "event").dropna(subset="event_seq").distinct()
            )
            self._follow_rule_events(collect_metadata(records, "rule events"), batch_id)
        self._apply(batch.dropna(subset="seq"), batch_id)

    def result(self) -> DataFrame:
        """Return the stored cells, each with its put's time, partition and offset as ``seq``."""
        return self.dimensions.cells()


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _with_file_path(messages: DataFrame) -> DataFrame:
    return messages.select("seq", "value", col("_metadata.file_path").alias("file"))


def _union_rule_events(messages: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Union both streams. Rows have either ``seq`` and ``value``, or ``event_seq`` and ``event``."""
    events = rule_log.select(col("seq").alias("event_seq"), col("value").alias("event"))
    return messages.unionByName(events, allowMissingColumns=True)
