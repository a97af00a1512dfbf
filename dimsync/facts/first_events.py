"""Streaming fact tables derived from single change events: registrations and cart additions."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_subtract, when

from dimsync.facts.events import REGISTRATION, extract_events
from dimsync.functions.casts import from_epoch_seconds, safe_cast
from dimsync.functions.times import to_utc_date
from dimsync.operators.envelopes import INSERT, UPDATE, read_changes
from dimsync.sinks.tables import UpsertTable
from dimsync.sources.archive import ParquetFeed
from dimsync.streaming.first_seen import stream_first_seen, message_digest
from dimsync.streaming.job import JobSettings, StreamJob


class FirstEventFacts(StreamJob):
    """Deduplicate facts by ``key``, keeping the lowest ``seq``, and upsert them into ``table``."""

    output_mode = "update"
    table: str
    key: str
    schema: str

    def __init__(self, settings: JobSettings, feed: ParquetFeed):
        super().__init__(settings)
        self._feed = feed
        self.facts = self.owns(
            UpsertTable(self.namespace, self.table, self.schema, [self.key])
        )

    @abstractmethod
    def candidates(self, messages: DataFrame) -> DataFrame:
        """Return a row matching ``schema`` for each relevant message, including duplicates."""

    def stream(self) -> DataFrame:
        return stream_first_seen(self.candidates(self._feed.stream()), [self.key])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.facts.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.facts.rows()


class Registrations(FirstEventFacts):
    """Record one registration per new user, ignoring reloads, redeliveries and reinserts."""

    table = "dwd_user_register"
    key = "user_id"
    schema = "user_id STRING, seq BIGINT, register_time TIMESTAMP, register_day DATE"

    def candidates(self, messages: DataFrame) -> DataFrame:
        inserts = extract_events(messages, self.database, REGISTRATION)
        create_time = safe_cast(col("create_time"), "TIMESTAMP")
        return inserts.filter(col("row_id") != "").select(
            col("row_id").alias("user_id"),
            "seq",
            create_time.alias("register_time"),
            to_utc_date(create_time).alias("register_day"),
        )


class CartAdds(FirstEventFacts):
    """Record each cart addition, either a new cart item or a quantity increase."""

    table = "dwd_trade_cart_add"
    key = "digest"
    schema = (
        "digest BINARY, seq BIGINT, cart_id STRING, user_id STRING, sku_id STRING, "
        "added_units BIGINT, add_time TIMESTAMP"
    )

    def candidates(self, messages: DataFrame) -> DataFrame:
        changes = read_changes(messages, self.database, ["cart_info"], ["ts", "old"])
        new_units, old_units = (
            safe_cast(col(image)["sku_num"], "BIGINT") for image in ("data", "old")
        )
        op_type = col("op_type")
        added_units = when(op_type == INSERT, new_units).when(
            op_type == UPDATE, try_subtract(new_units, old_units)
        )
        return changes.filter(added_units > 0).select(
            message_digest(),
            "seq",
            col("row_id").alias("cart_id"),
            col("data")["user_id"].alias("user_id"),
            col("data")["sku_id"].alias("sku_id"),
            added_units.alias("added_units"),
            from_epoch_seconds(col("ts")).alias("add_time"),
        )

    def result(self) -> DataFrame:
        return super().result().drop(self.key)
