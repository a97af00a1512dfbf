"""Publish dimension views, snapshots and history for downstream consumers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit

from dimsync.dimensions import categories, history, views
from dimsync.dimensions.names import ARTICLES, USERS
from dimsync.dimensions.snapshots import DailySnapshots
from dimsync.facts.events import COMMENT, extract_deduplicated_events
from dimsync.functions.casts import MONEY_TYPE
from dimsync.functions.times import parse_utc
from dimsync.operators.cells import CELL_COLUMNS, ROW_KEY_COLUMNS
from dimsync.queries.shop import DATABASE, Shop, create_namespace
from dimsync.sinks.dimensions import DimensionTables, collect_sink_names

USER_COLUMNS = {
    "login_name": "STRING",
    "name": "STRING",
    "email": "STRING",
    "user_level": "INT",
    "birthday": "DATE",
    "gender": "STRING",
    "province_id": "BIGINT",
    "balance": MONEY_TYPE,
    "create_time": "TIMESTAMP",
    "operate_time": "TIMESTAMP",
}
TRACKED_USER_COLUMNS = ("user_level", "province_id")
SNAPSHOT_COLUMNS = {
    "price": MONEY_TYPE,
    "stock": "BIGINT",
    "is_sale": "BOOLEAN",
    "brand_id": "STRING",
}

RESTORE_POINT = parse_utc("2025-03-10 12:00")
LAST_EXPORT = parse_utc("2025-03-07")
NEXT_EXPORT = parse_utc("2025-03-14")


def user_dimension_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the user dimension as a wide table with typed columns."""
    users_df = views.build_typed_view(Shop(spark, folder).replay(), USERS, USER_COLUMNS)
    return create_namespace(spark, "published").replace("dim_user_wide", users_df)


def sku_dimension_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Publish articles denormalized with their product, brand and category names."""
    articles_df = views.denormalize_articles(Shop(spark, folder).replay())
    return create_namespace(spark, "published").replace("dim_sku_flat", articles_df)


def sku_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each article's JSON attributes into queryable name-value pairs."""
    return views.explode_article_attributes(Shop(spark, folder).replay())


def dimensions_as_of(
    spark: SparkSession, folder: str, moment: datetime = RESTORE_POINT
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of all dimension tables in the live sync."""
    return Shop(spark, folder).history().before(moment).cells().select(*CELL_COLUMNS)


def dimension_diff(
    spark: SparkSession,
    folder: str,
    earlier: datetime = LAST_EXPORT,
    later: datetime = NEXT_EXPORT,
) -> DataFrame:
    """Export the net changes to all dimensions between two timestamps."""
    return history.diff_snapshots(Shop(spark, folder).replay(), earlier, later)


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish SCD Type 2 user history, tracking changes to level and province."""
    history_df = history.build_scd2_history(
        Shop(spark, folder).replay(), USERS, TRACKED_USER_COLUMNS
    )
    return create_namespace(spark, "published").replace("dim_user_history", history_df)


def sku_daily_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Publish full end-of-day snapshots of the article dimension, partitioned by day."""
    output_namespace = create_namespace(spark, "published")
    snapshots = DailySnapshots(
        output_namespace, "dim_sku_daily", ARTICLES, "sku_id", SNAPSHOT_COLUMNS
    )
    return snapshots.publish(Shop(spark, folder).replay())


def lookup_dimension_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dimension tables and look up each comment's author and article by row key."""
    shop = Shop(spark, folder)
    dim_tables = DimensionTables(create_namespace(spark, "dimensions"))
    dim_tables.load(
        shop.replay().cells(), collect_sink_names(shop.initial_cells(), shop.rules())
    )
    comments_df = extract_deduplicated_events(shop.messages(), DATABASE, COMMENT)
    lookup_keys = create_map(lit(USERS), "user_id", lit(ARTICLES), "sku_id")
    return dim_tables.look_up(
        comments_df.select(explode(lookup_keys).alias(*ROW_KEY_COLUMNS))
    )


def category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each category's path in the hierarchy, flagging orphans and cycles."""
    return categories.build_category_paths(Shop(spark, folder).replay())


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up article counts and stock through the category hierarchy."""
    return categories.build_category_rollup(Shop(spark, folder).replay())
