"""Physical plan checks for scalability: shuffles, pushdown, broadcasts and skew handling."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count

from dimsync.dimensions.names import ARTICLES, BRANDS, CATEGORIES, PRODUCTS
from dimsync.dimensions.replay import Replay
from dimsync.dimensions.views import denormalize_articles
from dimsync.facts.trade import build_cancelled_lines
from dimsync.operators import links
from dimsync.plans.small import broadcast_if_small, broadcast_metadata, collect_metadata
from dimsync.plans.staging import materialize, get_checkpoint_dir
from dimsync.queries import audits, dimensions
from dimsync.queries.shop import DATABASE, Shop
from tests.support.settings import spark_settings
from tests.support.tables import build_feed_rows, message, write_shop

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    settings = {**NO_AUTO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    with spark_settings(spark, settings):
        yield explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_writes_are_partially_aggregated_before_shuffle(spark, sample_shop, plan_of):
    replay = Shop(spark, sample_shop.folder).replay()
    cells_plan = plan_of(replay.cells())
    rows_plan = plan_of(replay.only("dim_sku_info").rows(["name"]))
    assert (count_shuffles(cells_plan), count_shuffles(rows_plan)) == (2, 1)
    assert "partial_max" in cells_plan
    assert "partial_max" in rows_plan
    assert "EqualTo(sink_table,dim_sku_info)" in rows_plan


def test_as_of_filter_is_pushed_down(spark, sample_shop, plan_of):
    for query in (dimensions.dimensions_as_of, dimensions.dimension_diff):
        assert "LessThan(arrived_at" in plan_of(query(spark, sample_shop.folder))


def test_top_n_uses_partial_window_group_limit(spark, sample_shop, plan_of):
    plan = plan_of(audits.hot_row_keys(spark, sample_shop.folder))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    ("broadcast", "limit"),
    [
        (broadcast_if_small, {"max_bytes": 99}),
        (broadcast_metadata, {"max_bytes": 99}),
        (broadcast_metadata, {"max_rows": 99}),
    ],
)
def test_broadcasts_only_within_size_limit(spark, plan_of, broadcast, limit):
    left_df = spark.range(1000)
    right_df = spark.range(100)
    assert "BroadcastHashJoin" in plan_of(left_df.join(broadcast(right_df), "id"))
    joined_df = left_df.join(broadcast(right_df, **limit), "id")
    assert "Broadcast" not in plan_of(joined_df)
    assert joined_df.agg(count("*")).first()[0] == 100


def test_cancelled_lines_use_skew_join_for_large_order(spark, plan_of, tmp_path):
    def build_order_line(seq):
        return message(
            "order_detail", "insert", {"id": seq, "order_id": max(seq % 400 - 200, 0)}
        )

    def build_cancellation(order_id):
        data = {"id": order_id, "order_status": "cancelled"}
        return message("order_info", "update", data, old={"order_status": "unpaid"})

    payloads = {
        seq: build_cancellation(seq) if seq < 200 else build_order_line(seq)
        for seq in range(8200)
    }
    shop = Shop(
        spark, write_shop(tmp_path, change_log=build_feed_rows(payloads)).folder
    )
    with spark_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        lines_df = build_cancelled_lines(shop.messages(), DATABASE)
        assert len(lines_df.collect()) == 8000
    assert "skew=true" in plan_of(lines_df)


@pytest.mark.parametrize("common", ["'1'", "NULL"], ids=["one key", "no key"])
def test_articles_use_skew_joins_for_product_brand_and_category(spark, plan_of, common):
    qualifier_expr = (
        "explode(array('name', 'spu_id', 'brand_id', 'category_id')) AS qualifier"
    )
    sink_expr = (
        f"explode(array{(ARTICLES, PRODUCTS, BRANDS, CATEGORIES)}) AS sink_table"
    )
    value_expr = (
        f"IF(id % 2 = 0 AND qualifier <> 'name', {common}, string(id)) AS value"
    )
    key_exprs = sink_expr, "string(id) AS row_key", "'info' AS family", qualifier_expr
    cells_df = (
        spark.range(8000)
        .selectExpr("id", *key_exprs)
        .selectExpr("* EXCEPT (id)", value_expr)
    )
    with spark_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        articles_df = denormalize_articles(Replay.of_stored(cells_df.dropna()))
        assert len(articles_df.collect()) == 8000
    skewed_join_keys = re.findall(r"skew=true\) \[(\w+)", plan_of(articles_df))
    assert {"spu_id", "brand_id", "category_id"} <= set(skewed_join_keys)


@pytest.mark.parametrize(
    ("walk", "argument"),
    [(links.walk_to_end, "node"), (links.total_subtrees, ["node"])],
)
def test_traversal_uses_skew_join_for_shared_root(
    spark, plan_of, monkeypatch, walk, argument
):
    plans = []

    def capture_plan_and_materialize(df, pass_no):
        df.collect()
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(links, "materialize_pass", capture_plan_and_materialize)
    parent_expr = "CASE WHEN id % 4 = 1 THEN id + 1 WHEN id > 0 THEN 0 END AS parent"
    with spark_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert (
            walk(
                spark.range(8000).selectExpr("id AS node", parent_expr), argument
            ).count()
            == 8000
        )
    assert "skew=true" in plans[0]


def test_materialize_writes_to_checkpoint_dir(spark):
    def list_checkpoint_files():
        checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return set(Path(checkpoint_dir).rglob("part-*"))

    assert (
        get_checkpoint_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )
    files_before = list_checkpoint_files()
    df = materialize(spark.range(10, numPartitions=2))
    assert len(list_checkpoint_files() - files_before) == 2
    assert df.count() == 10


def test_collect_metadata_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 9 days"):
        collect_metadata(spark.range(10), "days", max_rows=9)


def test_cluster_requires_explicit_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(session)
