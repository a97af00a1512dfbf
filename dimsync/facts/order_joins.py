"""Streaming fact tables that join order lines to another event, regardless of arrival order."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from dimsync.facts import events
from dimsync.facts.events import EVENT_KEY, ORDER, ORDER_LINE, PAYMENT, EventSpec
from dimsync.functions.casts import MONEY_TYPE, safe_cast
from dimsync.functions.times import DAY, to_micros
from dimsync.plans.pruning import build_key_filter, build_range_filter
from dimsync.sinks.tables import WEIGHT_COLUMN, RetractableTable, net_weights
from dimsync.sources.archive import ParquetFeed
from dimsync.streaming.first_seen import stream_first_seen, write_first_seen
from dimsync.streaming.job import JobSettings, StreamJob


class OrderLineJoin(StreamJob):
    """Maintain ``table`` as the join of order lines and ``partner`` events on ``order_id``.

    The state store is used only for deduplication. Deduplicated events are buffered in a table, and
    each micro-batch is joined to the buffered events that pass :meth:`could_match`. These are batch
    joins, so Spark can split a skewed order with many lines, which a stream-stream join cannot.
    """

    output_mode = "update"
    partner: EventSpec
    table: str
    schema: str

    def __init__(self, settings: JobSettings, feed: ParquetFeed):
        super().__init__(settings)
        self._feed = feed
        string_columns = (
            *EVENT_KEY,
            *events.get_event_columns(ORDER_LINE, self.partner),
        )
        schema = ", ".join(f"{column} STRING" for column in string_columns)
        schema += ", seq BIGINT, arrived_micros BIGINT, commit_time TIMESTAMP"
        buffer_table = RetractableTable(self.state, "waiting", schema, ["order_id"])
        fact_table = RetractableTable(
            self.namespace, self.table, self.schema, ["order_id"]
        )
        self._waiting, self.facts = self.owns(buffer_table), self.owns(fact_table)

    def could_match(self, new_events: DataFrame) -> Column:
        """Build a file-pruning predicate that keeps every possible match for the new events."""
        return build_key_filter(new_events, "order_id")

    @abstractmethod
    def to_facts(self, joined: DataFrame) -> DataFrame:
        """Add the ``schema`` columns to lines whose matched event is in the ``partner`` struct."""

    def stream(self) -> DataFrame:
        event_stream = events.extract_events(
            self._feed.stream(), self.database, ORDER_LINE, self.partner
        )
        order_id = when(ORDER.is_own_row(), col("row_id")).otherwise(col("order_id"))
        return stream_first_seen(
            event_stream.withColumn("order_id", order_id), EVENT_KEY
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_events = write_first_seen(self._waiting, batch, EVENT_KEY, batch_id)
        if self._waiting.is_unwritten(before=batch_id):
            self.facts.write(self._join(new_events, new_events), batch_id)
            return
        buffered = self._waiting.entries(before=batch_id).filter(
            self.could_match(new_events)
        )
        deltas = self._join(new_events, buffered.unionByName(new_events)).unionByName(
            self._join(buffered, new_events)
        )
        self.facts.write(net_weights(deltas), batch_id)

    def result(self) -> DataFrame:
        return self.facts.rows()

    def _join(self, lines: DataFrame, partners: DataFrame) -> DataFrame:
        partner_events = partners.filter(self.partner.is_own_row())
        joined = lines.filter(ORDER_LINE.is_own_row()).join(
            partner_events.select("order_id", struct("*").alias("partner")), "order_id"
        )
        common_columns = {
            "line_id": col("row_id"),
            "amount": events.line_amount(),
            WEIGHT_COLUMN: col(WEIGHT_COLUMN) * col("partner")[WEIGHT_COLUMN],
        }
        return self.to_facts(joined.withColumns(common_columns)).select(
            *self.facts.schema.names
        )


class OrderDetails(OrderLineJoin):
    """Enrich each order line with its order's buyer and province, with no limit on arrival gap."""

    partner = ORDER
    table = "dwd_trade_order_detail"
    schema = (
        "line_id STRING, order_id STRING, user_id STRING, province_id STRING, sku_id STRING, "
        f"sku_num INT, order_price {MONEY_TYPE}, amount DECIMAL(27,2), create_time TIMESTAMP"
    )

    def to_facts(self, joined: DataFrame) -> DataFrame:
        return joined.withColumns(
            {
                "user_id": col("partner.user_id"),
                "province_id": col("partner.province_id"),
                "sku_num": events.units(),
                "order_price": events.unit_price(),
                "create_time": safe_cast(col("create_time"), "TIMESTAMP"),
            }
        )


class PaidLines(OrderLineJoin):
    """Join each successful payment to its order's lines that arrived within ``max_wait`` of it."""

    partner = PAYMENT
    table = "dwd_trade_order_payment_success"
    schema = (
        "payment_id STRING, line_id STRING, order_id STRING, sku_id STRING, payment_type STRING, "
        "amount DECIMAL(27,2), pay_time TIMESTAMP"
    )

    def __init__(
        self, settings: JobSettings, feed: ParquetFeed, max_wait: timedelta = DAY
    ):
        super().__init__(settings, feed)
        self._max_wait = to_micros(max_wait)

    def could_match(self, new_events: DataFrame) -> Column:
        in_time_range = build_range_filter(
            new_events, "arrived_micros", margin=self._max_wait
        )
        return super().could_match(new_events) & in_time_range

    def to_facts(self, joined: DataFrame) -> DataFrame:
        arrival_gap = F.abs(col("arrived_micros") - col("partner.arrived_micros"))
        return joined.filter(arrival_gap <= self._max_wait).withColumns(
            {
                "payment_id": col("partner.row_id"),
                "payment_type": col("partner.payment_type"),
                "pay_time": col("partner.commit_time"),
            }
        )
