"""Split the raw app log into five traffic tables: starts, pages, errors, actions and displays."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, when

from dimsync.functions import json_text
from dimsync.functions.casts import from_epoch_millis, safe_cast
from dimsync.functions.json_text import parse_array, members, text_of
from dimsync.functions.text import decode_utf8
from dimsync.plans.concurrent import run_concurrently
from dimsync.plans.staging import evaluate_once, precomputed
from dimsync.sinks.quarantine import QUARANTINE
from dimsync.sinks.tables import AppendTable
from dimsync.sources.topics import RECORD_SCHEMA, Broker, Subscription
from dimsync.streaming.consumer import TopicConsumer
from dimsync.streaming.job import JobSettings

_POSITION_SCHEMA = "topic_partition BIGINT, topic_offset BIGINT, element_no INT"
_CONTEXT_SCHEMA = (
    "mid STRING, uid STRING, channel STRING, page_id STRING, event_time TIMESTAMP"
)


@dataclass(frozen=True)
class TrafficOutput:
    """An output table for one JSON member of a log record. The first field is its main detail."""

    table: str
    member: str
    fields: Sequence[str]
    is_list: bool = False

    @property
    def schema(self) -> str:
        """The DDL schema: topic position and context columns, followed by this output's fields."""
        return ", ".join(
            [
                _POSITION_SCHEMA,
                _CONTEXT_SCHEMA,
                *(f"{field} STRING" for field in self.fields),
            ]
        )

    def rows(self, logs: DataFrame) -> DataFrame:
        """Return one row per element of an array member, or a single row for an object member."""
        member = col("log")[self.member]
        singleton_array = when(json_text.is_object(member), array(member))
        items = posexplode(parse_array(member) if self.is_list else singleton_array)
        return (
            logs.select("*", items.alias("element_no", "item"))
            .withColumn("item", evaluate_once(members(col("item"))))
            .withColumns({field: text_of(col("item")[field]) for field in self.fields})
        )


OUTPUTS = (
    TrafficOutput("dwd_traffic_start", "start", ("entry", "load_ms")),
    TrafficOutput("dwd_traffic_page", "page", ("stay_ms",)),
    TrafficOutput("dwd_traffic_err", "err", ("code", "msg")),
    TrafficOutput(
        "dwd_traffic_action", "actions", ("action_id", "sku_id"), is_list=True
    ),
    TrafficOutput("dwd_traffic_display", "displays", ("sku_id", "slot"), is_list=True),
)


def parse_logs(records: DataFrame) -> DataFrame:
    """Parse records into ``log`` and context columns, flagging invalid ones as ``malformed``."""
    member_names = ("common", "ts", *(output.member for output in OUTPUTS))
    schema = ", ".join(f"`{name}` STRING" for name in member_names)
    parsed = json_text.parse_object(
        json_text.wrap_literals(decode_utf8(col("value"))), schema
    )
    log = col("log")
    common = col("common")
    page = col("page")
    return (
        records.withColumn("log", evaluate_once(parsed))
        .withColumn("common", evaluate_once(members(log["common"])))
        .withColumn("page", evaluate_once(members(log["page"])))
        .withColumns(
            {
                "malformed": json_text.is_invalid(log),
                **{name: text_of(common[name]) for name in ("mid", "uid", "channel")},
                "page_id": text_of(page["page_id"]),
                "event_time": from_epoch_millis(
                    safe_cast(text_of(log["ts"]), "BIGINT")
                ),
            }
        )
        .drop("common", "page")
    )


class TrafficSplitter(TopicConsumer):
    """Route each log record to its matching output tables, or to quarantine if it is malformed."""

    def __init__(
        self, settings: JobSettings, broker: Broker, subscription: Subscription
    ):
        super().__init__(settings, broker, subscription)
        self.quarantine = self.owns(AppendTable(self.state, QUARANTINE, RECORD_SCHEMA))
        self.tables = {
            output.table: self.owns(
                AppendTable(self.namespace, output.table, output.schema)
            )
            for output in OUTPUTS
        }

    def deliver(self, records: DataFrame, batch_id: int) -> None:
        rejected_value = when(col("malformed"), col("value"))
        with precomputed(
            parse_logs(records).withColumn("value", rejected_value)
        ) as logs:
            valid_logs = logs.filter(~col("malformed"))
            writes = [
                (self.tables[output.table], output.rows(valid_logs))
                for output in OUTPUTS
            ]
            writes.append((self.quarantine, logs.filter("malformed")))
            run_concurrently(
                self.spark,
                *(partial(table.write, df, batch_id) for table, df in writes),
            )

    def result(self) -> DataFrame:
        """Union all five outputs into a common schema, with each one's first field as ``detail``."""
        output_dfs = (
            self.tables[output.table]
            .read()
            .select(
                lit(output.table).alias("output_name"),
                "topic_partition",
                "topic_offset",
                "element_no",
                "mid",
                "uid",
                "page_id",
                "event_time",
                col(output.fields[0]).alias("detail"),
            )
            for output in OUTPUTS
        )
        return reduce(DataFrame.union, output_dfs)
