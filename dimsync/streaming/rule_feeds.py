"""Streaming jobs that consume only the rule feed."""

from datetime import datetime

from pyspark.sql import DataFrame

from dimsync.operators import rules
from dimsync.plans.ordered import with_row_numbers
from dimsync.sinks.tables import AppendTable, UpsertTable
from dimsync.sources.archive import ParquetFeed
from dimsync.sources.rule_capture import ArchivedRules
from dimsync.sources.topics import LATEST
from dimsync.streaming.job import JobSettings, StreamJob


class CurrentRules(StreamJob):
    """Upsert rule events to maintain the current rule for each source table."""

    output_mode = "update"

    def __init__(self, settings: JobSettings, rule_feed: ParquetFeed):
        super().__init__(settings)
        self._feed = rule_feed
        table_args = (
            rules.EVENT_SCHEMA,
            ["source_table"],
            f"op IS DISTINCT FROM '{rules.REMOVE}'",
        )
        self._latest = self.owns(
            UpsertTable(self.namespace, "current_rules", *table_args)
        )

    def stream(self) -> DataFrame:
        return rules.get_latest_events(rules.parse_valid_events(self._feed.stream()))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._latest.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._latest.rows().select(*rules.RULE_COLUMNS, "op", "seq")


class RuleCapture(StreamJob):
    """Read a consistent snapshot of the rule table, then stream subsequent change events.

    The snapshot is taken on the first start, as of ``start``, and is not retaken on restart.
    """

    def __init__(
        self,
        settings: JobSettings,
        rule_feed: ParquetFeed,
        preload: DataFrame,
        start: str | datetime = LATEST,
    ):
        super().__init__(settings)
        self._capture = ArchivedRules(rule_feed, start, self.state)
        self._preload = preload
        self._records = self.owns(
            AppendTable(self.namespace, "rule_records", rules.EVENT_SCHEMA)
        )

    def before_first_start(self) -> None:
        super().before_first_start()
        snapshot = self._capture.take_snapshot(self._preload)
        self._records.load(rules.rules_to_preload_events(snapshot))

    def stream(self) -> DataFrame:
        return rules.parse_valid_events(self._capture.stream())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._records.write(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the records captured so far, numbered in the order they should be applied."""
        numbered = with_row_numbers(
            self._records.read(), ["seq", "source_table"], "record_no"
        )
        return numbered.select("record_no", "seq", "op", *rules.RULE_COLUMNS)
