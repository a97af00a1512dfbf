"""Feeds derived from the change feed: deduplicated messages and cell-level value changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, struct

from dimsync.operators.cells import (
    CELL_GROUPING_COLUMNS,
    CELL_KEY_COLUMNS,
    ROW_KEY_COLUMNS,
    WRITE_COLUMNS,
    cells_to_entries,
    lookup_cells,
    compact_writes,
    settle,
    drop_tombstones,
)
from dimsync.operators.envelopes import read_change_headers
from dimsync.operators.routing import read_writes
from dimsync.operators.transitions import cell_changes, drop_unchanged_values
from dimsync.plans.concurrent import run_concurrently
from dimsync.plans.small import broadcast_if_small, collect_metadata
from dimsync.plans.staging import cached, materialize
from dimsync.sinks.dimensions import CELL_SCHEMA
from dimsync.sinks.tables import AppendTable, RetractableTable, UpsertTable, net_weights
from dimsync.sources.archive import MESSAGE_SCHEMA, ParquetFeed, source_file
from dimsync.streaming.first_seen import message_digest
from dimsync.streaming.job import JobSettings, StreamJob


class ChangeDeduplicator(StreamJob):
    """Emit each distinct change once, so that a stale duplicate cannot overwrite newer data.

    Writes the feed to ``distinct_changes`` and occurrence counts to ``change_copies``. The state
    store holds a digest of each change, never its payload. A change is emitted by the first batch
    that contains it; a later duplicate with a lower ``seq`` only updates ``change_copies``.
    """

    output_mode = "update"

    def __init__(self, settings: JobSettings, feed: ParquetFeed):
        super().__init__(settings)
        self._feed = feed
        copies_schema = (
            "digest BINARY, seq BIGINT, source_table STRING, op_type STRING, row_id STRING, "
            "copies BIGINT, last_seq BIGINT"
        )
        self.copies = self.owns(
            UpsertTable(self.namespace, "change_copies", copies_schema, ["digest"])
        )
        self.output = self.owns(
            AppendTable(self.namespace, "distinct_changes", MESSAGE_SCHEMA)
        )

    def stream(self) -> DataFrame:
        messages = self._feed.stream()
        digest_stats = (
            read_change_headers(messages, self.database)
            # In a streaming query this is the micro-batch timestamp, which is stable across retries.
            .withColumn("batch_time", current_timestamp())
            .groupBy(message_digest(), "source_table", "op_type", "row_id")
            .agg(
                F.min("seq").alias("seq"),
                count("*").alias("copies"),
                F.max("seq").alias("last_seq"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )
        # The batch is cached, so union the aggregate with source file names rather than full payloads.
        files = messages.select(source_file().alias("file"))
        return digest_stats.unionByName(files, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            digest_stats = batch.filter(col("digest").isNotNull())
            self.copies.upsert(digest_stats, batch_id)
            files = collect_metadata(
                batch.select("file").dropna().distinct(), "files in one batch"
            )
            messages = self._feed.history().filter(
                source_file().isin([file for (file,) in files])
            )
            self.output.write(
                digest_stats.filter("is_new").select("seq").join(messages, "seq"),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.copies.rows().drop("digest")

    def output_feed(self) -> ParquetFeed:
        """Return the deduplicated changes as a feed for a downstream job."""
        if self.settings.compact_every is not None:
            raise ValueError(
                "compaction rewrites files; set compact_every=None to follow them"
            )
        path = (
            f"{self.namespace.folder.location}/{self.namespace.path(self.output.name)}"
        )
        return ParquetFeed(self.spark, path, options={"recursiveFileLookup": "true"})


class CellChangefeed(StreamJob):
    """Publish each dimension cell value change, with old and new values, to ``cell_changes``.

    The job maintains its own cell state, seeded from ``initial_cells``, and a write log. Each batch
    looks up the affected rows by key. A late write retracts the later changes to its row and
    recomputes them from the log, so no message is parsed twice.
    """

    def __init__(
        self,
        settings: JobSettings,
        feed: ParquetFeed,
        rules: DataFrame,
        initial_cells: DataFrame,
    ):
        super().__init__(settings)
        self._feed = feed
        self._rules = rules
        self._initial_cells = initial_cells
        base_schema = "seq BIGINT, sink_table STRING, row_key STRING, family STRING"
        change_schema = (
            f"{base_schema}, qualifier STRING, old_value STRING, new_value STRING"
        )
        write_schema = f"{base_schema}, op_type STRING, kept MAP<STRING, STRING>"
        entry_schema = f"{CELL_SCHEMA}, seq BIGINT"
        self._output = self.owns(
            RetractableTable(self.namespace, "cell_changes", change_schema, ["seq"])
        )
        self._log = self.owns(
            AppendTable(self.state, "writes", write_schema, sort_by=["seq"])
        )
        self._cells = self.owns(
            AppendTable(self.state, "cells", entry_schema, settle, ["row_key"])
        )

    def before_first_start(self) -> None:
        super().before_first_start()
        self._cells.load(cells_to_entries(self._initial_cells))

    def stream(self) -> DataFrame:
        return read_writes(self._feed.stream(), self._rules, self.database).select(
            *WRITE_COLUMNS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._log.write(batch, batch_id)
        new_writes = self._log.written_by(batch_id)
        affected_rows = materialize(
            new_writes.groupBy(*ROW_KEY_COLUMNS).agg(F.min("seq").alias("since"))
        )
        (min_seq,), min_seq_by_row = affected_rows.agg(
            F.min("since")
        ).first(), broadcast_if_small(affected_rows)

        def read_later_entries(table: AppendTable) -> DataFrame:
            candidates = table.entries(before=batch_id).filter(
                col("seq") > lit(min_seq)
            )
            return (
                candidates.join(min_seq_by_row, list(ROW_KEY_COLUMNS))
                .filter("seq > since")
                .select(*candidates.columns)
            )

        retractions = materialize(net_weights(read_later_entries(self._output)))
        cells = lookup_cells(self._cells.entries(before=batch_id), affected_rows)
        writes = drop_unchanged_values(
            new_writes.unionByName(read_later_entries(self._log))
        )
        changes = cell_changes(
            materialize(_roll_back_cells(retractions, cells)), writes
        )
        run_concurrently(
            self.spark,
            lambda: self._output.revise(retractions, changes, batch_id),
            lambda: self._cells.write(compact_writes(writes), batch_id),
        )

    def result(self) -> DataFrame:
        return self._output.rows()


def _roll_back_cells(changes: DataFrame, cells: DataFrame) -> DataFrame:
    """Roll back each changed cell to the ``old_value`` of its earliest change."""
    old_values = changes.select(
        *CELL_KEY_COLUMNS, lit(0).alias("step"), "seq", col("old_value").alias("value")
    )
    current_values = cells.withColumn("step", lit(1))
    earliest_value = F.min(struct("step", "seq", "value"))["value"].alias("value")
    return drop_tombstones(
        old_values.unionByName(current_values)
        .groupBy(*CELL_GROUPING_COLUMNS)
        .agg(earliest_value)
    )
