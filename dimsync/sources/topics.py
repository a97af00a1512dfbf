"""Subscribe to a topic, on a Kafka cluster or in a Parquet archive of its records."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    is_valid_utf8,
    lit,
    unix_micros,
    when,
)

from dimsync.functions.text import decode_utf8
from dimsync.plans.small import broadcast_metadata
from dimsync.sinks.namespace import Namespace
from dimsync.sinks.tables import AppendTable
from dimsync.sources.archive import ParquetFeed

RECORD_SCHEMA = (
    "topic STRING, topic_partition BIGINT, topic_offset BIGINT, appended_at TIMESTAMP, "
    "msg_key BINARY, value BINARY"
)
RECORD_ID_COLUMNS = ("topic", "topic_partition", "topic_offset")

LATEST, EARLIEST = "latest", "earliest"
# Default maximum records per micro-batch. The rest are deferred to the next one.
BATCH_RECORDS = 5_000_000

# Kafka's LogAppendTime timestamp type: set by the broker rather than the producer.
_LOG_APPEND_TIME = 1


@dataclass(frozen=True)
class Subscription:
    """A consumer group's subscription to one topic.

    ``start`` is ``"latest"``, ``"earliest"``, or a timestamp, meaning the latest offsets as of that
    time. It applies only to a job's first run; later runs resume where the job stopped.
    """

    topic: str
    group: str
    start: str | datetime = LATEST

    def __post_init__(self):
        if not isinstance(self.start, datetime) and self.start not in (
            LATEST,
            EARLIEST,
        ):
            raise ValueError(
                f"start must be {LATEST}, {EARLIEST} or a time, not {self.start!r}"
            )


class Broker(Protocol):
    """Interface for sources that stream the records of a topic."""

    repeats_records: bool

    def subscribe(self, subscription: Subscription, state: Namespace) -> DataFrame:
        """Return a stream of ``RECORD_SCHEMA`` rows. ``state`` is the job's own state namespace."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    # Spark checkpoints the offset range of every batch, and so fetches each offset once.
    repeats_records = False

    def reader_options(self, subscription: Subscription) -> dict[str, str]:
        """Build the options for Spark's Kafka source."""
        if isinstance(subscription.start, datetime):
            start_options = {
                "startingTimestamp": str(int(subscription.start.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        else:
            start_options = {"startingOffsets": subscription.start}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": subscription.topic,
            "groupIdPrefix": subscription.group,
            "maxOffsetsPerTrigger": str(BATCH_RECORDS),
            **start_options,
            **self.options,
        }

    def subscribe(self, subscription: Subscription, state: Namespace) -> DataFrame:
        reader = state.spark.readStream.format("kafka").options(
            **self.reader_options(subscription)
        )
        return from_kafka_columns(reader.load())


@dataclass(frozen=True)
class TopicArchive:
    """A Parquet archive of records from any number of topics. By default it may have duplicates.

    An archive has no consumer groups, so each job persists its own starting offsets.
    """

    records: ParquetFeed
    repeats_records: bool = True

    def subscribe(self, subscription: Subscription, state: Namespace) -> DataFrame:
        schema = "topic_partition BIGINT, skip_through BIGINT"
        offsets_table = AppendTable(state, f"start_of_{subscription.topic}", schema)
        if offsets_table.is_unwritten():
            offsets_table.load(self._offsets_to_skip(subscription))
        is_new = col("skip_through").isNull() | (
            col("topic_offset") > col("skip_through")
        )
        records_df = self.records.stream().filter(col("topic") == subscription.topic)
        joined_df = records_df.join(
            broadcast_metadata(offsets_table.read()), "topic_partition", "left"
        )
        return joined_df.filter(is_new).select(*records_df.columns)

    def _offsets_to_skip(self, subscription: Subscription) -> DataFrame:
        is_before_start = precedes_start(col("appended_at"), subscription.start)
        before_start_df = self.records.history().filter(
            (col("topic") == subscription.topic) & is_before_start
        )
        return before_start_df.groupBy("topic_partition").agg(
            F.max("topic_offset").alias("skip_through")
        )


def precedes_start(timestamp: Column, start: str | datetime) -> Column:
    """Return whether an existing record that arrived at ``timestamp`` precedes ``start``."""
    return (
        timestamp < lit(start) if isinstance(start, datetime) else lit(start == LATEST)
    )


def from_kafka_columns(records_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``RECORD_SCHEMA``.

    By default a record carries the producer's timestamp, which does not reflect log order. In that
    case ``appended_at`` is null.
    """
    return records_df.select(
        "topic",
        col("partition").cast("BIGINT").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        when(col("timestampType") == _LOG_APPEND_TIME, col("timestamp")).alias(
            "appended_at"
        ),
        col("key").alias("msg_key"),
        "value",
    )


def record_order() -> Column:
    """Return a record's sort key in its topic: broker timestamp if known, partition and offset."""
    appended_at_micros = coalesce(unix_micros("appended_at"), lit(0))
    return array(appended_at_micros, "topic_partition", "topic_offset")


def decode_records(records_df: DataFrame) -> DataFrame:
    """Decode ``value`` to a string and flag valid UTF-8 in the ``well_formed`` column."""
    value = col("value")
    return records_df.withColumns(
        {
            "value": decode_utf8(value),
            "well_formed": is_valid_utf8(value.cast("STRING")),
        }
    )
