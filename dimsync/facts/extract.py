"""Read business events and the dimensions that describe them in a single pass over the feed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dimsync.dimensions.replay import Replay
from dimsync.facts.events import (
    EVENT_KEY,
    EventSpec,
    get_event_columns,
    extract_events_from_changes,
)
from dimsync.functions.text import encode_name_set
from dimsync.operators import routing, rows
from dimsync.operators.envelopes import deduplicate_by_first_seq, read_changes
from dimsync.plans.staging import materialize


class FeedExtract:
    """The subset of the feed that a fact table needs: selected insert events and sink columns.

    ``events`` holds the deduplicated events, keeping the first occurrence of each.
    """

    def __init__(
        self,
        replay: Replay,
        events: Sequence[EventSpec],
        columns: Mapping[str, Sequence[str]],
    ):
        self._replay = replay.only(*columns)
        self._columns = columns
        self._changes = materialize(self._read(events))
        self.events = deduplicate_by_first_seq(
            extract_events_from_changes(self._changes, *events), *EVENT_KEY
        )

    def final_rows(self, sink: str) -> DataFrame:
        """Return a sink's rows after applying the whole feed."""
        return rows.final_rows(*self._history_of(sink))

    def look_up_as_of(
        self, facts: DataFrame, join_key: str, sink: str, alias: str
    ) -> DataFrame:
        """Add the dimension row as of just before each fact's ``seq``, as the struct ``alias``."""
        return rows.look_up_as_of(facts, join_key, *self._history_of(sink), alias)

    def _history_of(self, sink: str) -> tuple[DataFrame, DataFrame, rows.RowTracker]:
        dimension = self._replay.only(sink)
        writes = routing.filter_keyed_writes(
            routing.Router(dimension.rules).route(self._changes)
        )
        return dimension.initial_cells, writes, rows.RowTracker(self._columns[sink])

    def _read(self, events: Sequence[EventSpec]) -> DataFrame:
        replay = self._replay
        tables = routing.source_tables(replay.rules)
        key_columns = routing.collect_row_key_columns(replay.rules)
        if tables is not None:
            tables += [event.table for event in events]
        data = col("data")
        if key_columns is not None:
            lookup_columns = (
                column for columns in self._columns.values() for column in columns
            )
            required_columns = lit(
                [*key_columns, *lookup_columns, *get_event_columns(*events)]
            )
            data = routing.project_payload(data, encode_name_set(required_columns))
        changes = read_changes(replay.messages, replay.database, tables, ["ts"])
        return changes.select(
            "seq", "arrived_at", *EVENT_KEY, "op_type", "ts", data.alias("data")
        )
