"""Typed, denormalized and exploded views of the dimension tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, btrim, coalesce, col, explode, lit, posexplode

from dimsync.dimensions.names import ARTICLES, BRANDS, CATEGORIES, PRODUCTS
from dimsync.dimensions.replay import Replay
from dimsync.functions import json_text
from dimsync.functions.casts import MONEY_TYPE, safe_cast
from dimsync.plans.staging import materialize


def build_typed_view(
    replay: Replay, sink: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Return a sink as a typed table. Cells that are missing or cannot be cast become null."""
    typed_columns = (
        safe_cast(col(name), sql_type).alias(name)
        for name, sql_type in column_types.items()
    )
    return replay.only(sink).rows(list(column_types)).select("row_key", *typed_columns)


def select_sink(rows: DataFrame, sink: str, key: str, **columns: str) -> DataFrame:
    """Select one sink's rows, aliasing the row key to ``key`` and each column to its keyword."""
    aliased_columns = (col(column).alias(alias) for alias, column in columns.items())
    return rows.filter(col("sink_table") == sink).select(
        col("row_key").alias(key), *aliased_columns
    )


def denormalize_articles(replay: Replay) -> DataFrame:
    """Enrich each article with the names of its product, brand, category and parent category."""
    foreign_keys = ("spu_id", "brand_id", "category_id")
    dimensions = replay.only(ARTICLES, PRODUCTS, BRANDS, CATEGORIES)
    rows = materialize(dimensions.rows(["name", "price", "parent_id", *foreign_keys]))
    parent_categories = select_sink(
        rows, CATEGORIES, "parent_id", parent_category_name="name"
    )
    categories = select_sink(
        rows, CATEGORIES, "category_id", category_name="name", parent_id="parent_id"
    ).join(parent_categories, "parent_id", "left")
    return (
        rows.filter(col("sink_table") == ARTICLES)
        .join(select_sink(rows, PRODUCTS, "spu_id", spu_name="name"), "spu_id", "left")
        .join(
            select_sink(rows, BRANDS, "brand_id", brand_name="name"), "brand_id", "left"
        )
        .join(categories.drop("parent_id"), "category_id", "left")
        .select(
            col("row_key").alias("sku_id"),
            col("name").alias("sku_name"),
            safe_cast(col("price"), MONEY_TYPE).alias("price"),
            "spu_id",
            "spu_name",
            "brand_id",
            "brand_name",
            "category_id",
            "category_name",
            "parent_category_name",
        )
    )


def explode_article_attributes(replay: Replay) -> DataFrame:
    """Explode each article's ``attrs`` object into one row per field or array element."""
    attrs = json_text.wrap_literals(btrim("attrs", lit(json_text.WHITESPACE)))
    fields = json_text.members(attrs)
    values = coalesce(json_text.parse_array(col("member")), array("member"))
    return (
        replay.only(ARTICLES)
        .rows(["attrs"])
        .select("row_key", explode(fields).alias("name", "member"))
        .select("row_key", "name", posexplode(values).alias("element_no", "value"))
        .select(
            col("row_key").alias("sku_id"),
            json_text.unwrap_literals(col("name")).alias("attr_name"),
            "element_no",
            json_text.text_of(col("value")).alias("attr_value"),
        )
    )
