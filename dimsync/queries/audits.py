"""Data quality audits for the change feed, routing rules and dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from dimsync.audits import contents, feed, rule_changes, schemas, topics, writes
from dimsync.audits.contents import ForeignKey
from dimsync.dimensions.names import (
    ARTICLES,
    BRANDS,
    CATEGORIES,
    PRODUCTS,
    PROVINCES,
    USERS,
)
from dimsync.operators.rules import final_rules
from dimsync.queries.shop import CHANGE_TOPIC, DATABASE, Shop

FOREIGN_KEYS = (
    ForeignKey(ARTICLES, "spu_id", PRODUCTS),
    ForeignKey(ARTICLES, "brand_id", BRANDS),
    ForeignKey(ARTICLES, "category_id", CATEGORIES),
    ForeignKey(PRODUCTS, "brand_id", BRANDS),
    ForeignKey(CATEGORIES, "parent_id", CATEGORIES),
    ForeignKey(USERS, "province_id", PROVINCES),
)
RECONCILED_USER_COLUMNS = ("name", "email", "user_level", "province_id", "balance")
RECONCILED_ARTICLE_COLUMNS = ("name", "price", "stock", "brand_id", "is_sale")


def message_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages by day, table and outcome (routed, or the check that dropped them)."""
    shop = Shop(spark, folder)
    return feed.count_message_outcomes(shop.messages(), shop.rule_events(), DATABASE)


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List out-of-order changes that arrived after a newer change to the same row."""
    return feed.late_changes(Shop(spark, folder).messages(), DATABASE)


def lost_update_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find updates whose before image does not match the row's previous state in the feed."""
    return feed.find_lost_updates(Shop(spark, folder).messages(), DATABASE)


def assemble_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Group changes by source transaction and flag which transactions are complete."""
    return feed.summarize_transactions(Shop(spark, folder).messages(), DATABASE)


def resolve_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve chains of primary key changes to each row's final key."""
    return feed.resolve_key_changes(Shop(spark, folder).messages(), DATABASE)


def payload_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the columns and types of each source table from the feed."""
    return schemas.payload_schema(Shop(spark, folder).messages(), DATABASE)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report when columns were added to or dropped from source tables."""
    return schemas.schema_drift(Shop(spark, folder).messages(), DATABASE)


def rule_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each rule's column list against the feed for typos and silently dropped columns."""
    shop = Shop(spark, folder)
    return schemas.audit_rule_columns(
        shop.messages(), final_rules(shop.rule_events()), DATABASE
    )


def partition_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each topic partition for missing offsets and duplicate fetches."""
    return topics.audit_offsets(Shop(spark, folder).table("topic_records"))


def keys_across_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys in the change topic whose messages span multiple partitions."""
    return topics.find_cross_partition_keys(
        Shop(spark, folder).table("topic_records"), CHANGE_TOPIC
    )


def dimension_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every stored dimension column."""
    return contents.profile_columns(Shop(spark, folder).replay().cells())


def reconcile_with_source(spark: SparkSession, folder: str) -> DataFrame:
    """List missing rows, extra rows and value mismatches in the user and article dimensions."""
    shop = Shop(spark, folder)
    source_dfs = {
        USERS: shop.table("user_info").select("id", *RECONCILED_USER_COLUMNS),
        ARTICLES: shop.table("sku_info").select("id", *RECONCILED_ARTICLE_COLUMNS),
    }
    return contents.reconcile(shop.replay(), source_dfs)


def stale_null_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale dimension values that have been set to null in the source."""
    return contents.find_stale_null_cells(Shop(spark, folder).replay())


def key_change_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned rows left under an old key after a primary key change in the source."""
    return contents.find_key_change_orphans(Shop(spark, folder).replay())


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys with no matching row in the referenced dimension."""
    return contents.find_dangling_foreign_keys(
        Shop(spark, folder).replay(), FOREIGN_KEYS
    )


def commit_order_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """List cells where applying changes in arrival order and commit order gives different values."""
    return contents.find_commit_order_mismatches(Shop(spark, folder).replay())


def write_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Count writes by outcome, including no-op writes."""
    return writes.count_write_outcomes(Shop(spark, folder).replay())


def hot_row_keys(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Rank the most frequently written rows in each dimension table."""
    return writes.find_hot_rows(Shop(spark, folder).replay().writes(exact_only=()), top)


def shared_sink_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows written by multiple source tables whose rules share a sink."""
    shop = Shop(spark, folder)
    return writes.find_shared_sink_collisions(
        shop.messages(), shop.rule_events(), DATABASE
    )


def rule_change_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the data lost to each rule update or deletion, and how much was recovered."""
    return rule_changes.summarize_rule_change_losses(Shop(spark, folder).history())


def rows_needing_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows that are missing because their rule was added late or their table was truncated."""
    return rule_changes.find_rows_needing_bootstrap(Shop(spark, folder).history())
