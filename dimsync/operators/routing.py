"""Route changes to their sink tables and project them to the columns listed in their rule.

A routed change has ``sink_table``, ``family``, ``kept`` (the projected payload) and ``row_key``,
the value of the projected column named by ``key_name``. It is a *write* if the row key is neither
null nor empty. Routing is a map-side join and needs no shuffle.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    map_filter,
    nullif,
    try_element_at,
    when,
)

from dimsync.functions.text import is_in_name_set, encode_name_set, split_names
from dimsync.operators.envelopes import DELETE, is_change, read_changes
from dimsync.operators.rules import build_rule_versions, build_table_lifetimes
from dimsync.plans.small import broadcast_metadata

# A source column with this name is always dropped, because consumers read it as the change type.
RESERVED_COLUMN = "op_type"

# Reject reasons.
MALFORMED = "malformed"
MISSING_ROW_KEY = "missing_row_key"
MISSING_TABLE = "missing_table"
UNKNOWN_FAMILY = "unknown_family"

# Above this many rules, checking messages for their table or key names costs more than it saves.
_MAX_LISTED_RULES = 1000


class Router:
    """Routes changes using a fixed set of rules. Create it once and reuse it across batches."""

    def __init__(self, rules: DataFrame, *extra_columns: Column | str):
        name_set = encode_name_set(parse_sink_columns(col("sink_columns")))
        key_name = col("sink_row_key")
        self._routes = broadcast_metadata(
            rules.select(
                col("source_table").alias("_ruled_table"),
                "sink_table",
                col("sink_family").alias("family"),
                name_set.alias("_names"),
                when(is_in_name_set(key_name, name_set), key_name).alias("key_name"),
                *extra_columns,
            )
        )

    def route(self, changes: DataFrame) -> DataFrame:
        """Route changes, dropping those without a rule."""
        return self._join(changes, self._applies(), "inner")

    def route_all(self, envelopes: DataFrame, database: str) -> DataFrame:
        """Route all parsed messages. Non-changes and changes without a rule get a null sink."""
        return self._join(envelopes, self._applies() & is_change(database), "left")

    def triage(self, envelopes: DataFrame, database: str) -> DataFrame:
        """Classify parsed messages as writes or rejects.

        Rejects have a ``reason`` and keep their raw ``value``; both are null for writes.
        Well-formed messages that are not changes, or have no matching rule, are dropped.
        """
        return _with_reject_reason(
            self.route_all(envelopes, database), _parse_error_reason()
        )

    def _applies(self) -> Column:
        return col("source_table") == col("_ruled_table")

    def _join(self, df: DataFrame, condition: Column, how: str) -> DataFrame:
        row_key = nullif(try_element_at("data", "key_name"), lit(""))
        projected = project_payload(col("data"), col("_names"))
        joined = df.join(self._routes, condition, how)
        return joined.withColumns({"row_key": row_key, "kept": projected}).drop(
            "_ruled_table", "_names"
        )


class AsOfRouter(Router):
    """Routes each change using the rule version that was active when it arrived.

    ``rule_seq`` identifies that version's event. ``position`` orders a change relative to the seqs
    of the rule ``events`` and defaults to the change's own ``seq``. Rule events come first on ties.
    """

    def __init__(self, events: DataFrame, position: Column | None = None):
        super().__init__(
            build_rule_versions(events), col("from_seq").alias("rule_seq"), "to_seq"
        )
        self._events = events
        self._position = col("seq") if position is None else position

    def triage(self, envelopes: DataFrame, database: str) -> DataFrame:
        """Classify messages, also rejecting writes to missing tables and puts to unknown families.

        Rule events create and drop the sink tables. ``dropped_seq`` identifies the event, if any,
        that later drops the write's table.
        """
        table_exists = self._is_between("created_seq", "dropped_seq")
        with_lifetimes = self.route_all(envelopes, database).join(
            self._lives, (col("sink_table") == col("_sink")) & table_exists, "left"
        )
        is_family_mismatch = (col("op_type") != DELETE) & (
            col("family") != col("table_family")
        )
        reason = (
            _parse_error_reason()
            .when(col("_sink").isNull(), MISSING_TABLE)
            .when(is_family_mismatch, UNKNOWN_FAMILY)
        )
        return _with_reject_reason(with_lifetimes, reason, "dropped_seq")

    @cached_property
    def _lives(self) -> DataFrame:
        lifetimes = build_table_lifetimes(self._events)
        return broadcast_metadata(lifetimes.withColumnRenamed("sink_table", "_sink"))

    def _applies(self) -> Column:
        return super()._applies() & self._is_between("rule_seq", "to_seq")

    def _is_between(self, start: str, end: str) -> Column:
        has_started = col(start).isNull() | (col(start) <= self._position)
        return has_started & (col(end).isNull() | (self._position < col(end)))


def parse_sink_columns(sink_columns: Column) -> Column:
    """Parse a rule's column list into an array of names, excluding the reserved column."""
    return array_remove(split_names(sink_columns), RESERVED_COLUMN)


def project_payload(data: Column, name_set: Column) -> Column:
    """Keep the payload fields in ``name_set`` (see ``encode_name_set``), including null values."""
    return map_filter(data, lambda name, _: is_in_name_set(name, name_set))


def read_changes_for_rules(
    messages: DataFrame,
    rules: DataFrame,
    database: str,
    members: Sequence[str] = (),
    exact_only: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``read_changes`` for the tables that have a rule, always parsing row keys exactly."""
    if exact_only is not None:
        key_columns = collect_row_key_columns(rules)
        exact_only = None if key_columns is None else [*exact_only, *key_columns]
    return read_changes(messages, database, source_tables(rules), members, exact_only)


def read_writes(
    messages: DataFrame,
    rules: DataFrame,
    database: str,
    members: Sequence[str] = (),
    exact_only: Sequence[str] | None = None,
) -> DataFrame:
    """Parse and route messages using a fixed set of rules, and return the resulting writes."""
    changes = read_changes_for_rules(messages, rules, database, members, exact_only)
    return filter_keyed_writes(Router(rules).route(changes))


def source_tables(rules: DataFrame) -> list[str] | None:
    """Return the tables that have a rule, or ``None`` if there are too many rules to collect."""
    return _collect_distinct_if_small(rules, "source_table")


def collect_row_key_columns(rules: DataFrame) -> list[str] | None:
    """Return the rules' row key columns, or ``None`` if there are too many rules to collect."""
    return _collect_distinct_if_small(rules, "sink_row_key")


def filter_keyed_writes(routed: DataFrame) -> DataFrame:
    """Return the routed changes that have a row key."""
    return routed.filter(col("row_key").isNotNull())


def select_accepted(classified: DataFrame) -> DataFrame:
    """Return the accepted writes from the output of ``triage``."""
    return classified.filter(col("reason").isNull()).drop("reason", "value")


def select_rejected(classified: DataFrame) -> DataFrame:
    """Return the rejects from the output of ``triage``, in the quarantine table schema."""
    return classified.filter(col("reason").isNotNull()).select(
        "seq", "reason", "sink_table", "value"
    )


def exclude_dropped_tables(df: DataFrame) -> DataFrame:
    """Filter out writes or cells whose table is dropped by a later event."""
    return df.filter(col("dropped_seq").isNull())


def _collect_distinct_if_small(rules: DataFrame, column: str) -> list[str] | None:
    rows = rules.select(column).dropna().take(_MAX_LISTED_RULES + 1)
    return (
        sorted({value for (value,) in rows}) if len(rows) <= _MAX_LISTED_RULES else None
    )


def _parse_error_reason() -> Column:
    return when(col("malformed"), MALFORMED).when(
        col("row_key").isNull(), MISSING_ROW_KEY
    )


def _with_reject_reason(
    routed: DataFrame, reason: Column, *extra_columns: str
) -> DataFrame:
    return routed.filter(col("malformed") | col("sink_table").isNotNull()).select(
        "seq",
        reason.alias("reason"),
        when(reason.isNotNull(), col("value")).alias("value"),
        "source_table",
        "op_type",
        "sink_table",
        "family",
        "row_key",
        "kept",
        *extra_columns,
    )
