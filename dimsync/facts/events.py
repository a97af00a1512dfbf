"""Define business events and extract them from the change feed.

The feed redelivers messages and reloads tables, so events are deduplicated by row ID, keeping the
change with the lowest ``seq``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, map_contains_key, unix_micros

from dimsync.functions.casts import MONEY_TYPE, from_epoch_seconds, safe_cast
from dimsync.operators.envelopes import (
    INSERT,
    UPDATE,
    deduplicate_by_first_seq,
    read_changes,
)

EVENT_KEY = ("source_table", "row_id")


@dataclass(frozen=True)
class EventSpec:
    """An event defined by a row insert or, given ``becomes``, a status transition to a value."""

    table: str
    columns: Sequence[str]
    becomes: tuple[str, str] | None = None

    def matches(self) -> Column:
        """Return a predicate for change records that match this event."""
        if self.becomes is None:
            return self.is_own_row() & (col("op_type") == INSERT)
        column, status = self.becomes
        is_transition = (col("data")[column] == status) & map_contains_key(
            "old", column
        )
        return self.is_own_row() & (col("op_type") == UPDATE) & is_transition

    def is_own_row(self) -> Column:
        """Return a predicate for rows from this event's source table."""
        return col("source_table") == self.table

    def pick(
        self, events_df: DataFrame, id_alias: str, *columns: Column | str
    ) -> DataFrame:
        """Select this event's rows from ``events_df``, aliasing the row ID to ``id_alias``."""
        return events_df.filter(self.is_own_row()).select(
            col("row_id").alias(id_alias), *columns
        )


ORDER = EventSpec("order_info", ("user_id", "province_id"))
ORDER_LINE = EventSpec(
    "order_detail", ("order_id", "sku_id", "sku_num", "order_price", "create_time")
)
CANCELLATION = EventSpec("order_info", ("user_id",), ("order_status", "cancelled"))
PAYMENT = EventSpec(
    "payment_info", ("order_id", "payment_type"), ("payment_status", "success")
)
REFUND = EventSpec(
    "refund_info", ("order_id", "sku_id", "reason_code", "refund_amount")
)
PAYOUT = EventSpec(
    "refund_payment", ("refund_id", "total_amount"), ("refund_status", "success")
)
COMMENT = EventSpec(
    "comment_info", ("user_id", "sku_id", "order_id", "appraise", "comment_txt")
)
REGISTRATION = EventSpec("user_info", ("create_time",))


def get_event_columns(*events: EventSpec) -> list[str]:
    """Return the distinct source columns used by the given events."""
    return list(dict.fromkeys(column for event in events for column in event.columns))


def extract_events(messages: DataFrame, database: str, *events: EventSpec) -> DataFrame:
    """Extract events, including duplicates, in a single pass over a batch or stream.

    Each event spec must have a different source table.
    """
    fields = ["ts", "old"] if any(event.becomes for event in events) else ["ts"]
    changes = read_changes(
        messages, database, [event.table for event in events], fields
    )
    return extract_events_from_changes(changes, *events)


def extract_events_from_changes(changes: DataFrame, *events: EventSpec) -> DataFrame:
    """Like :func:`extract_events`, for changes that are already parsed."""
    is_event = reduce(or_, (event.matches() for event in events))
    return changes.filter(col("row_id").isNotNull() & is_event).select(
        *EVENT_KEY,
        "seq",
        unix_micros("arrived_at").alias("arrived_micros"),
        from_epoch_seconds(col("ts")).alias("commit_time"),
        *(col("data")[column].alias(column) for column in get_event_columns(*events)),
    )


def extract_deduplicated_events(
    messages: DataFrame, database: str, *events: EventSpec
) -> DataFrame:
    """Extract events from a batch of messages, keeping the first occurrence of each."""
    return deduplicate_by_first_seq(
        extract_events(messages, database, *events), *EVENT_KEY
    )


def units() -> Column:
    """Return the quantity of an order line."""
    return safe_cast(col("sku_num"), "INT")


def unit_price() -> Column:
    """Return the unit price of an order line."""
    return safe_cast(col("order_price"), MONEY_TYPE)


def line_amount() -> Column:
    """Return quantity times unit price, or null if either is missing or invalid."""
    return units() * unit_price()
