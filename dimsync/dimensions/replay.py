"""Compute the state of dimension tables by replaying part of the change feed in one batch."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dimsync.operators import routing
from dimsync.operators.cells import apply_writes, is_delete
from dimsync.operators.envelopes import DELETE, may_have_field_value
from dimsync.operators.rows import RowTracker, final_rows
from dimsync.operators.rules import RULE_SCHEMA, is_table_drop, rule_events
from dimsync.plans.small import broadcast_metadata
from dimsync.plans.staging import create_empty_dataframe
from dimsync.sources.archive import MESSAGE_SCHEMA


@dataclass(frozen=True)
class Replay:
    """Stored cells, and the messages to apply to them under a fixed set of rules."""

    initial_cells: DataFrame
    messages: DataFrame
    rules: DataFrame
    database: str

    @classmethod
    def of_stored(cls, cells: DataFrame) -> "Replay":
        """Wrap stored cells with no messages, so views and audits can run on maintained tables."""
        spark = cells.sparkSession
        messages = create_empty_dataframe(spark, MESSAGE_SCHEMA)
        rules = create_empty_dataframe(spark, RULE_SCHEMA)
        return cls(cells.drop("seq"), messages, rules, database="")

    def only(self, *sinks: str) -> "Replay":
        """Restrict the replay to the given sinks. Messages for other sinks are not parsed."""
        sink_filter = col("sink_table").isin(*sinks)
        cells = self.initial_cells.filter(sink_filter)
        rules = self.rules.filter(sink_filter)
        return replace(self, initial_cells=cells, rules=rules)

    def writes(
        self, *fields: str, exact_only: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the routed writes. See ``parse_envelopes`` for the arguments."""
        return routing.read_writes(
            self.messages, self.rules, self.database, fields, exact_only
        )

    def deletes(self) -> DataFrame:
        """Return the deletes, prefiltering messages to avoid parsing other writes."""
        candidates = self.messages.filter(may_have_field_value("type", [DELETE]))
        return replace(self, messages=candidates).writes().filter(is_delete())

    def cells(self) -> DataFrame:
        """Return the final cells, each with the ``seq`` of its latest write."""
        return apply_writes(self.initial_cells, self.writes())

    def rows(self, columns: Sequence[str], has_decimals: bool = True) -> DataFrame:
        """Return the final rows, with the given columns as strings.

        ``has_decimals=False`` gives the same result, but is faster if decimals are rare.
        """
        writes = self.writes(exact_only=None if has_decimals else columns)
        return final_rows(self.initial_cells, writes, RowTracker(columns))


@dataclass(frozen=True)
class SyncHistory:
    """The inputs of the live sync, in which rule changes create and drop tables."""

    initial_cells: DataFrame
    messages: DataFrame
    preload: DataFrame
    rule_log: DataFrame
    database: str

    def before(self, cutoff: datetime) -> "SyncHistory":
        """Keep only the messages and rule changes that arrived before ``cutoff``."""
        is_before_cutoff = col("arrived_at") < lit(cutoff)
        messages = self.messages.filter(is_before_cutoff)
        rule_log = self.rule_log.filter(is_before_cutoff)
        return replace(self, messages=messages, rule_log=rule_log)

    def events(self) -> DataFrame:
        """Return the rule events, including preloaded rules."""
        return rule_events(self.preload, self.rule_log)

    def changes(self, exact_only: Sequence[str] | None = None) -> DataFrame:
        """Return the change records of all tables that ever had a rule."""
        events = self.events()
        return routing.read_changes_for_rules(
            self.messages, events, self.database, (), exact_only
        )

    def writes(self, changes: DataFrame) -> DataFrame:
        """Return the writes the sync applies, with the ``dropped_seq`` of any later table drop."""
        return routing.select_accepted(
            routing.AsOfRouter(self.events()).triage(changes, self.database)
        )

    def stored(self) -> DataFrame:
        """Return the initial cells, with the ``dropped_seq`` of their table's first drop event."""
        drops = self.events().filter(is_table_drop())
        first_drops = drops.groupBy("sink_table").agg(F.min("seq").alias("dropped_seq"))
        return self.initial_cells.join(
            broadcast_metadata(first_drops), "sink_table", "left"
        )

    def cells(self) -> DataFrame:
        """Return the final cells of the sync, each with the ``seq`` of its latest write."""
        writes = self.writes(self.changes())
        return apply_writes(
            routing.exclude_dropped_tables(self.stored()),
            routing.exclude_dropped_tables(writes),
        )
