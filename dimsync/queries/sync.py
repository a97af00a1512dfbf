"""Create, load and maintain the dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from dimsync.dimensions import loading
from dimsync.dimensions.daily_merge import DailyMerge
from dimsync.operators import cells
from dimsync.operators.cells import CELL_COLUMNS, ROW_KEY_COLUMNS
from dimsync.operators.rules import (
    final_rules,
    rules_to_preload_events,
    get_table_states,
)
from dimsync.plans.staging import fresh_folder
from dimsync.queries.shop import (
    CHANGE_TOPIC,
    DATABASE,
    Shop,
    create_job_settings,
    create_namespace,
)
from dimsync.sinks.dimensions import (
    DimensionTables,
    collect_sink_names,
    with_scalar_seq,
)
from dimsync.sources.archive import ParquetFeed
from dimsync.sources.topics import EARLIEST, Subscription
from dimsync.streaming.polled import PolledSync
from dimsync.streaming.sync import DimensionSync, TopicSync


def sync_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the dimension tables from the change feed, applying rule changes as they occur."""
    shop = Shop(spark, folder)
    feeds = shop.feed("change_log"), shop.feed("rule_log")
    job = DimensionSync(
        create_job_settings(spark, "dimensions"),
        *feeds,
        shop.rules(),
        shop.initial_cells()
    )
    return job.catch_up().select(*CELL_COLUMNS)


def sync_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the dimension tables from raw change topic records, using the preloaded rules."""
    return _sync_topic(Shop(spark, folder), rule_feed=None)


def sync_unordered_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Sync from the change topic and a rule feed, with no ordering guarantee between them."""
    shop = Shop(spark, folder)
    return _sync_topic(shop, shop.feed("rule_log"))


def serve_dimension_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the outlet feeds and report the state visible to SQL clients after each poll."""
    shop = Shop(spark, folder)
    feeds = shop.feed("outlet_log"), shop.feed("outlet_rules")
    return PolledSync(
        create_job_settings(spark, "dimensions"), *feeds, shop.rules()
    ).catch_up()


def backfill_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all dimension tables from the archived feed using the current rules."""
    shop = Shop(spark, folder)
    rules_df = final_rules(shop.rule_events())
    output = create_namespace(spark, "dimensions")
    quarantine = create_namespace(spark, "rejects")
    dim_tables = loading.backfill(
        shop.messages(), rules_df, DATABASE, output, quarantine
    )
    return dim_tables.cells().select(*CELL_COLUMNS)


def bootstrap_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full load of the user and article tables by converting their rows to feed messages."""
    shop = Shop(spark, folder)
    source_dfs = {table: shop.table(table) for table in ("user_info", "sku_info")}
    output = create_namespace(spark, "dimensions")
    messages_dir = fresh_folder(spark, "bootstrap")
    dim_tables = loading.bootstrap(
        source_dfs, shop.rules(), DATABASE, output, messages_dir
    )
    return dim_tables.cells().select(*CELL_COLUMNS)


def merge_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each day's changes into the dimension tables and return a per-day merge report."""
    shop = Shop(spark, folder)
    output = _store(shop, shop.initial_cells()).namespace
    job = DailyMerge(
        shop.rules(), DATABASE, output, create_namespace(spark, "merge_runs")
    )
    job.merge_pending(shop.messages())
    return job.report()


def table_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Create, truncate and drop tables in response to rule events, and report which exist."""
    shop = Shop(spark, folder)
    dim_tables = DimensionTables(create_namespace(spark, "dimensions"))
    table_states_df = get_table_states(shop.rule_events())
    dim_tables.follow(get_table_states(rules_to_preload_events(shop.rules())))
    dim_tables.follow(table_states_df)
    return table_states_df.drop("emptied_seq")


def create_dim_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing sink tables for the current rules, preserving data in existing tables."""
    shop = Shop(spark, folder)
    dim_tables = _store(shop, shop.initial_cells())
    dim_tables.follow(
        get_table_states(rules_to_preload_events(final_rules(shop.rule_events())))
    )
    return dim_tables.inventory()


def drop_dim_table(spark: SparkSession, folder: str) -> DataFrame:
    """Drop tables that are no longer the sink of any rule, and list the remaining tables."""
    shop = Shop(spark, folder)
    dim_tables = _store(shop, shop.initial_cells())
    for sink in set(dim_tables.names()) - set(
        collect_sink_names(final_rules(shop.rule_events()))
    ):
        dim_tables.drop_sink(sink)
    return dim_tables.inventory()


def upsert_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Apply puts to the dimension tables as column-level upserts, ignoring deletes."""
    shop = Shop(spark, folder)
    merged_df = cells.upsert_cells(shop.initial_cells(), shop.replay().writes())
    return _store(shop, merged_df).cells().select(*CELL_COLUMNS)


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delete every dimension row that has a delete event in the feed."""
    shop = Shop(spark, folder)
    remaining_df = cells.delete_rows(shop.initial_cells(), shop.replay().deletes())
    return _store(shop, remaining_df).cells().select(*CELL_COLUMNS)


def apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply puts and deletes to the dimensions, recording each cell's last write sequence number."""
    shop = Shop(spark, folder)
    stored_df = with_scalar_seq(_store(shop, shop.replay().cells()).cells())
    return stored_df.withColumnRenamed("seq", "written_seq")


def compact_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the write log, dropping superseded entries and retaining tombstones."""
    shop = Shop(spark, folder)
    compacted_tables = DimensionTables(create_namespace(spark, "compacted"))
    compacted_tables.load(
        cells.compact_writes(shop.replay().writes()), collect_sink_names(shop.rules())
    )
    entry_type = when(col("value").isNull(), "delete").otherwise("put").alias("entry")
    entries_df = with_scalar_seq(compacted_tables.read()).fillna(
        "", ["family", "qualifier"]
    )
    return entries_df.select(
        *ROW_KEY_COLUMNS, entry_type, "family", "qualifier", "value", "seq"
    )


def _sync_topic(shop: Shop, rule_feed: ParquetFeed | None) -> DataFrame:
    settings = create_job_settings(shop.spark, "dimensions")
    subscription = Subscription(CHANGE_TOPIC, settings.name, start=EARLIEST)
    job = TopicSync(settings, shop.broker(), subscription, shop.rules(), rule_feed)
    return job.catch_up().select(*CELL_COLUMNS)


def _store(shop: Shop, cells_df: DataFrame) -> DimensionTables:
    """Write cells to a new namespace, with a table per sink in the initial cells or preloaded rules."""
    dim_tables = DimensionTables(create_namespace(shop.spark, "dimensions"))
    dim_tables.load(cells_df, collect_sink_names(shop.initial_cells(), shop.rules()))
    return dim_tables
