"""Change data capture for the rule feed: a consistent snapshot, then the subsequent events."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from dimsync.functions.text import decode_utf8
from dimsync.operators.rules import final_rules, rule_events
from dimsync.sinks.namespace import Namespace
from dimsync.sinks.tables import AppendTable
from dimsync.sources.archive import ParquetFeed
from dimsync.sources.topics import Broker, Subscription, precedes_start


class ArchivedRules:
    """Reads an archived rule feed from ``start``: ``"earliest"``, ``"latest"`` or a timestamp.

    The snapshot position is persisted in the job's ``state`` namespace.
    """

    def __init__(self, feed: ParquetFeed, start: str | datetime, state: Namespace):
        self._feed = feed
        self._start = start
        self._position = AppendTable(state, "snapshot_position", "seq BIGINT")

    def take_snapshot(self, preload_df: DataFrame) -> DataFrame:
        """Record the snapshot position and return the rules active at that point."""
        history_df = self._feed.history()
        before_start_df = history_df.filter(
            precedes_start(col("arrived_at"), self._start)
        )
        self._position.load(before_start_df.agg(F.max("seq").alias("seq")))
        snapshot_records_df = history_df.filter(col("seq") <= lit(self._snapshot_seq()))
        return final_rules(rule_events(preload_df, snapshot_records_df))

    def stream(self) -> DataFrame:
        """Stream the records (``seq`` and ``value``) after the snapshot position."""
        records_df = self._feed.stream()
        snapshot_seq = self._snapshot_seq()
        return (
            records_df
            if snapshot_seq is None
            else records_df.filter(col("seq") > snapshot_seq)
        )

    def _snapshot_seq(self) -> int | None:
        position = self._position.read().first()
        return position and position.seq


class RuleTopic:
    """Reads the rule feed from a topic, reusing the group and start position of ``subscription``.

    Rule events require a total order, so the topic must have a single partition.
    """

    def __init__(
        self, broker: Broker, topic: str, subscription: Subscription, state: Namespace
    ):
        self._broker = broker
        self._subscription = replace(subscription, topic=topic)
        self._state = state

    def take_snapshot(self, preload_df: DataFrame) -> DataFrame:
        """Return the preloaded rules as the snapshot, since a topic's history cannot be queried."""
        return preload_df

    def stream(self) -> DataFrame:
        """Stream records with their offset as ``seq``, dropping tombstones that follow deletes."""
        records_df = self._broker.subscribe(self._subscription, self._state).dropna(
            subset="value"
        )
        partition_error = raise_error(
            f"{self._subscription.topic} has more than one partition"
        )
        seq = when(col("topic_partition") == 0, col("topic_offset")).otherwise(
            partition_error
        )
        return records_df.select(
            seq.alias("seq"), decode_utf8(col("value")).alias("value")
        )
