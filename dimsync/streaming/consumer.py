"""Consume a topic with exactly-once delivery, even if the source redelivers records."""

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, shiftright, unix_micros

from dimsync.plans.staging import cached, create_empty_dataframe
from dimsync.sinks.tables import AppendTable
from dimsync.sources.topics import (
    RECORD_ID_COLUMNS,
    RECORD_SCHEMA,
    Broker,
    Subscription,
)
from dimsync.streaming.job import JobSettings, StreamJob

_OFFSET_BITMAP_SCHEMA = (
    "topic_partition BIGINT, word BIGINT, bits BIGINT, latest_micros BIGINT"
)


class TopicConsumer(StreamJob):
    """Base class for jobs that must process each record of a topic exactly once.

    If the broker can redeliver records, delivered offsets are tracked in a bitmap, 64 per row.
    Duplicates keep their original append time, so each batch reads only the bitmap rows that are
    at least as recent as its oldest record.
    """

    def __init__(
        self, settings: JobSettings, broker: Broker, subscription: Subscription
    ):
        super().__init__(settings)
        self._broker = broker
        self._subscription = subscription
        offset_table = AppendTable(
            self.state, "delivered", _OFFSET_BITMAP_SCHEMA, _merge, ["latest_micros"]
        )
        self._ledger = self.owns(offset_table)

    @abstractmethod
    def deliver(self, records: DataFrame, batch_id: int) -> None:
        """Write the records that were not delivered in an earlier batch."""

    def stream(self) -> DataFrame:
        return self._broker.subscribe(self._subscription, self.state)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self._broker.repeats_records:
            self.deliver(batch, batch_id)
            return
        records = batch.dropDuplicates(list(RECORD_ID_COLUMNS)).withColumns(
            {
                "word": shiftright("topic_offset", 6),
                "bits": expr("shiftleft(1L, int(topic_offset & 63))"),
                "latest_micros": unix_micros("appended_at"),
            }
        )
        with cached(records):
            new_records = self._undelivered(records, batch_id)
            self.deliver(new_records.select(*batch.columns), batch_id)
            self._ledger.write(_merge(records), batch_id)

    def _undelivered(self, records: DataFrame, batch_id: int) -> DataFrame:
        if self._ledger.is_unwritten(before=batch_id):
            return records
        (oldest_micros,) = records.agg(F.min("latest_micros")).first()
        recent_bitmaps = self._ledger.entries(batch_id).filter(
            col("latest_micros") >= lit(oldest_micros)
        )
        delivered = _merge(recent_bitmaps).select(
            "topic_partition", "word", col("bits").alias("seen")
        )
        is_new = col("seen").isNull() | (col("seen").bitwiseAND(col("bits")) == 0)
        return records.join(delivered, ["topic_partition", "word"], "left").filter(
            is_new
        )


class TopicIngestion(TopicConsumer):
    """Ingest a topic's raw records into a table named after the topic.

    ``transform`` is applied to each micro-batch before it is written, which makes this the
    simplest way to build a custom job.
    """

    def __init__(
        self,
        settings: JobSettings,
        broker: Broker,
        subscription: Subscription,
        transform: Callable[[DataFrame], DataFrame] = lambda records: records,
    ):
        super().__init__(settings, broker, subscription)
        self._transform = transform
        schema = transform(create_empty_dataframe(self.spark, RECORD_SCHEMA)).schema
        self._landed = self.owns(
            AppendTable(self.namespace, subscription.topic, schema)
        )

    def deliver(self, records: DataFrame, batch_id: int) -> None:
        self._landed.write(self._transform(records), batch_id)

    def result(self) -> DataFrame:
        return self._landed.read()


def _merge(words: DataFrame) -> DataFrame:
    return words.groupBy("topic_partition", "word").agg(
        bit_or("bits").alias("bits"), F.max("latest_micros").alias("latest_micros")
    )
