"""Layout of a shop's data directory, and helpers to create isolated output locations per run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dimsync.dimensions.replay import Replay, SyncHistory
from dimsync.operators.rules import RULE_SCHEMA, rule_events
from dimsync.plans.staging import fresh_folder
from dimsync.sinks.dimensions import CELL_SCHEMA
from dimsync.sinks.namespace import Namespace
from dimsync.sources.archive import MESSAGE_SCHEMA, ParquetFeed
from dimsync.sources.topics import RECORD_SCHEMA, TopicArchive
from dimsync.streaming.job import JobSettings
from dimsync.streaming.polled import POLLED_MESSAGE_SCHEMA, POLLED_RULE_SCHEMA

DATABASE = "shop"
# Topics for database change events and app logs.
CHANGE_TOPIC, LOG_TOPIC = "topic_db", "topic_log"

SCHEMAS = {
    "change_log": MESSAGE_SCHEMA,
    "rule_log": MESSAGE_SCHEMA,
    "rule_snapshot": RULE_SCHEMA,
    "fact_rules": f"{RULE_SCHEMA}, source_type STRING, sink_type STRING",
    "dim_cells": CELL_SCHEMA,
    "topic_records": RECORD_SCHEMA,
    "outlet_log": POLLED_MESSAGE_SCHEMA,
    "outlet_rules": POLLED_RULE_SCHEMA,
    "user_info": (
        "id BIGINT, login_name STRING, name STRING, nick_name STRING, phone_num STRING, "
        "email STRING, user_level INT, birthday DATE, gender STRING, province_id BIGINT, "
        "balance DECIMAL(16,2), last_login TIMESTAMP, create_time TIMESTAMP, operate_time TIMESTAMP"
    ),
    "sku_info": (
        "id BIGINT, spu_id BIGINT, name STRING, price DECIMAL(16,2), stock INT, brand_id BIGINT, "
        "category_id BIGINT, is_sale BOOLEAN, attrs STRING, description STRING, "
        "operate_time TIMESTAMP"
    ),
}


@dataclass(frozen=True)
class Shop:
    """Reader for a directory with a ``<name>.parquet`` file or subdirectory per table in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def feed(self, table_name: str = "change_log") -> ParquetFeed:
        """Return a table as a Parquet feed."""
        return ParquetFeed(
            self.spark, f"{self.folder}/{table_name}.parquet", SCHEMAS[table_name]
        )

    def table(self, table_name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.feed(table_name).history()

    def messages(self) -> DataFrame:
        """Read the archived change feed."""
        return self.table("change_log")

    def rules(self) -> DataFrame:
        """Read the preloaded routing rules."""
        return self.table("rule_snapshot")

    def initial_cells(self) -> DataFrame:
        """Read the snapshot of dimension cells that precedes the change feed."""
        return self.table("dim_cells")

    def rule_events(self) -> DataFrame:
        """Return the full history of rule events."""
        return rule_events(self.rules(), self.table("rule_log"))

    def broker(self) -> TopicArchive:
        """Return the topic archive."""
        return TopicArchive(self.feed("topic_records"))

    def replay(self) -> Replay:
        """Return a replay of the change feed over the initial cells, using the preloaded rules."""
        return Replay(self.initial_cells(), self.messages(), self.rules(), DATABASE)

    def history(self) -> SyncHistory:
        """Return a replay of the change feed over the initial cells, applying rule changes."""
        rule_log_df = self.table("rule_log")
        return SyncHistory(
            self.initial_cells(), self.messages(), self.rules(), rule_log_df, DATABASE
        )


def create_namespace(spark: SparkSession, prefix: str) -> Namespace:
    """Create an empty namespace in the checkpoint directory, with a name starting with ``prefix``."""
    location = fresh_folder(spark, prefix)
    return Namespace(spark, location.rpartition("/")[2], location)


def create_job_settings(spark: SparkSession, prefix: str) -> JobSettings:
    """Create streaming job settings with a new checkpoint location and an empty output namespace."""
    namespace = create_namespace(spark, prefix)
    return JobSettings(
        namespace.name, fresh_folder(spark, "checkpoints"), namespace, DATABASE
    )
