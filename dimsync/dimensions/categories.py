"""Category hierarchy paths and rollups. Replicated data may contain orphans and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, get, lit, when

from dimsync.dimensions.names import ARTICLES, CATEGORIES
from dimsync.dimensions.replay import Replay
from dimsync.dimensions.views import select_sink
from dimsync.functions.casts import safe_cast
from dimsync.operators.links import total_subtrees, walk_to_end
from dimsync.plans.staging import materialize


def build_category_paths(replay: Replay) -> DataFrame:
    """Return each category's path from the root and status: ``rooted``, ``orphan`` or ``cycle``."""
    nodes = _build_hierarchy(
        materialize(replay.only(CATEGORIES).rows(["parent_id"], has_decimals=False))
    )
    root_status = when(col("parent_id").isNull(), "rooted").otherwise("orphan")
    paths = walk_to_end(
        nodes.withColumn("as_top", root_status), "as_top", with_path=True
    )
    return paths.select(
        col("node").alias("category_id"),
        coalesce("end", lit("cycle")).alias("status"),
        get("path", 0).alias("top_id"),
        col("steps").cast("INT").alias("depth"),
        array_join("path", "/").alias("id_path"),
    )


def build_category_rollup(replay: Replay) -> DataFrame:
    """Roll up category counts, SKU counts and stock over each category's subtree."""
    dimensions = replay.only(CATEGORIES, ARTICLES)
    rows = materialize(
        dimensions.rows(["parent_id", "category_id", "stock"], has_decimals=False)
    )
    direct_totals = (
        rows.filter(col("sink_table") == ARTICLES)
        .groupBy(col("category_id").alias("node"))
        .agg(
            count("*").alias("articles"),
            F.sum(safe_cast(col("stock"), "INT")).alias("stock"),
        )
    )
    nodes = (
        _build_hierarchy(rows)
        .join(direct_totals, "node", "left")
        .fillna(0)
        .withColumn("nodes", lit(1))
    )
    return total_subtrees(nodes, ["nodes", "articles", "stock"]).select(
        col("node").alias("category_id"),
        col("total_nodes").alias("category_count"),
        col("total_articles").alias("sku_count"),
        col("articles").alias("direct_sku_count"),
        "total_stock",
    )


def _build_hierarchy(rows: DataFrame) -> DataFrame:
    """Build category nodes, setting ``parent`` to ``parent_id`` only if that category exists."""
    parents = select_sink(rows, CATEGORIES, "parent_id", parent="row_key")
    nodes = select_sink(rows, CATEGORIES, "node", parent_id="parent_id")
    return nodes.join(parents, "parent_id", "left")
