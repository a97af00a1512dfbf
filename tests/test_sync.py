"""Streaming sync: output tables, quarantine, and start, stop and resume behavior."""

import json
from datetime import timedelta

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from dimsync.queries.shop import CHANGE_TOPIC
from dimsync.sinks.batched import Span
from dimsync.sinks.dimensions import CELL_SCHEMA
from dimsync.sources.topics import EARLIEST, Subscription
from dimsync.streaming.sync import DimensionSync, TopicSync
from tests.model.shop import Rule
from tests.model.values import JsonNumber
from tests.support.compare import assert_rows, create_dataframe
from tests.support.delivery import Deployment, crash_after_writing
from tests.support.tables import (
    START,
    build_feed_rows,
    message,
    serialize_rule_event,
    write_shop,
)

USER_RULE = Rule("user_info", "dim_user", "id,name,level", "info", "id")
SKU_RULE = Rule("sku_info", "dim_sku", "id,name", "info", "id")
REGION_RULE = Rule("region", "dim_region", "id", "info", "id")

RULE_EVENTS = {
    2: serialize_rule_event("r", USER_RULE),
    9: serialize_rule_event("c", SKU_RULE),
    11: serialize_rule_event("u", SKU_RULE._replace(sink_columns="id, name,price")),
    13: serialize_rule_event("c", REGION_RULE),
    15: serialize_rule_event("d", REGION_RULE),
}
CHANGES = {
    1: message(
        "user_info", "insert", {"id": 1, "name": "Ann", "level": 1, "phone": "x"}
    ),
    3: message("user_info", "update", {"id": 1, "name": None, "level": 2}),
    4: message("user_info", "bootstrap-insert", {"id": 2, "name": "Bo", "level": 5}),
    5: message("user_info", "delete", {"id": 2}),
    6: message("user_info", "update", {"id": 2, "name": "Cy"}),
    7: message("user_info", "insert", {"name": "Di"}),
    8: message("sku_info", "insert", {"id": 7, "name": "cup"}),
    10: message("sku_info", "insert", {"id": 8, "name": "pen"}),
    12: message(
        "sku_info", "insert", {"id": 9, "name": "ink", "price": JsonNumber("10.50")}
    ),
    14: message("region", "insert", {"id": 1}),
    16: message("region", "insert", {"id": 2}),
}
FINAL_USERS = {
    "1": {"id": "1", "name": "Ann", "level": "2"},
    "2": {"id": "2", "name": "Cy"},
}
FINAL_TABLES = {
    "dim_user": FINAL_USERS,
    "dim_sku": {"9": {"id": "9", "price": "10.50"}},
}


@pytest.fixture
def deploy(spark, tmp_path_factory):
    def create_deployment(rule_events=RULE_EVENTS):
        records = [
            (
                CHANGE_TOPIC,
                0,
                seq,
                START + timedelta(seconds=seq),
                None,
                payload.encode(),
            )
            for seq, payload in CHANGES.items()
        ]
        model = write_shop(
            tmp_path_factory.mktemp("shop"),
            change_log=build_feed_rows(CHANGES),
            topic_records=records,
            rule_log=build_feed_rows(rule_events),
            rule_snapshot=[USER_RULE],
        )
        return Deployment(spark, model, tmp_path_factory.mktemp("deployment"))

    return create_deployment


def deliver(deployment, first, last, feeds=("change_log", "rule_log", "topic_records")):
    for name in feeds:
        offset = pc.field("topic_offset" if name == "topic_records" else "seq")
        deployment.deliver(
            **{name: deployment.feed(name).filter((offset >= first) & (offset <= last))}
        )


def create_dimension_sync(deployment, settings=None):
    shop = deployment.shop
    feeds = shop.feed(), shop.feed("rule_log")
    return DimensionSync(
        settings or deployment.settings(), *feeds, shop.rules(), shop.initial_cells()
    )


def create_topic_sync(deployment, rule_feed=None, **start):
    subscription = Subscription(CHANGE_TOPIC, "tests", **start)
    shop = deployment.shop
    return TopicSync(
        deployment.settings(), shop.broker(), subscription, shop.rules(), rule_feed
    )


def cells_to_tables(cells_df):
    tables = {}
    for cell in cells_df.collect():
        row = tables.setdefault(cell.sink_table, {}).setdefault(cell.row_key, {})
        row[cell.qualifier] = cell.value
    return tables


def test_running_job_applies_rule_changes_without_restart(spark, deploy):
    deployment = deploy()
    job = create_dimension_sync(
        deployment, deployment.settings(interval="100 milliseconds")
    )
    query = job.start()
    try:
        deliver(deployment, 1, 10)
        query.processAllAvailable()
        assert cells_to_tables(job.result())["dim_sku"] == {
            "8": {"id": "8", "name": "pen"}
        }
        deliver(deployment, 11, 16)
        query.processAllAvailable()
    finally:
        query.stop()
    assert cells_to_tables(job.result()) == FINAL_TABLES
    assert {table.name for table in spark.catalog.listTables(job.namespace.name)} == {
        *FINAL_TABLES
    }
    assert_rows(job.quarantine.rows(), [(7, "missing_row_key", "dim_user", CHANGES[7])])


def test_restart_replays_only_uncommitted_batch(deploy):
    deployment = deploy()
    deliver(deployment, 1, 6)
    create_dimension_sync(deployment).catch_up()
    deliver(deployment, 7, 12)
    crash_after_writing(create_dimension_sync(deployment))
    deployment.forget_catalog()
    deliver(deployment, 13, 16)
    job = create_dimension_sync(deployment)
    dropped_tables = []
    drop_table = job.namespace.drop_table
    job.namespace.drop_table = lambda table: dropped_tables.append(table) or drop_table(
        table
    )
    query = job.start(until_caught_up=True)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    assert "dim_sku" not in dropped_tables
    assert cells_to_tables(job.result()) == FINAL_TABLES
    assert job.quarantine.entries().count() == 1


def test_late_rules_reprocess_only_affected_sinks_and_batches(deploy):
    deployment = deploy()
    deliver(deployment, 1, 7)
    create_dimension_sync(deployment).catch_up()
    deliver(deployment, 8, 16, ["change_log"])
    assert cells_to_tables(create_dimension_sync(deployment).catch_up()) == {
        "dim_user": FINAL_USERS
    }
    deliver(deployment, 8, 16, ["rule_log"])
    job = create_dimension_sync(deployment)
    assert cells_to_tables(job.catch_up()) == FINAL_TABLES
    assert job.dimensions.spans() == {"dim_user": [Span(0, 0)], "dim_sku": [Span(1, 2)]}


@pytest.mark.parametrize(
    "record",
    [
        json.dumps({"op": "d", "before": None, "after": USER_RULE._asdict()}),
        serialize_rule_event("u", USER_RULE._replace(sink_family=None)),
    ],
    ids=["no image", "no family"],
)
def test_incomplete_rule_event_fails_job_before_modifying_tables(deploy, record):
    deployment = deploy({8: serialize_rule_event("d", USER_RULE), 9: record})
    deliver(deployment, 1, 7)
    create_dimension_sync(deployment).catch_up()
    deliver(deployment, 8, 16)
    with pytest.raises(StreamingQueryException, match="rule event 9 lacks"):
        create_dimension_sync(deployment).catch_up()
    assert cells_to_tables(create_dimension_sync(deployment).result()) == {
        "dim_user": FINAL_USERS
    }


def test_topic_sync_starts_at_latest_offsets_and_resumes_from_checkpoint(deploy):
    deployment = deploy()
    deliver(deployment, 1, 1)
    assert cells_to_tables(create_topic_sync(deployment).catch_up()) == {}
    deliver(deployment, 3, 3)
    deployment.forget_catalog()
    tables = cells_to_tables(create_topic_sync(deployment).catch_up())
    assert tables == {"dim_user": {"1": {"id": "1", "level": "2"}}}


def test_unordered_rules_apply_from_batch_start_and_are_not_retroactive(deploy):
    deployment = deploy({100: serialize_rule_event("c", SKU_RULE)})
    deliver(deployment, 1, 8)
    create_topic_sync(
        deployment, deployment.shop.feed("rule_log"), start=EARLIEST
    ).catch_up()
    deliver(deployment, 9, 100)
    tables = cells_to_tables(
        create_topic_sync(deployment, deployment.shop.feed("rule_log")).catch_up()
    )
    assert tables["dim_user"] == FINAL_USERS
    assert set(tables["dim_sku"]) == {"8", "9"}


def test_reads_rules_from_single_partition_topic(spark, tmp_path_factory):
    def build_record(topic, offset, payload, partition=0):
        return topic, partition, offset, START, None, payload and payload.encode()

    records = [
        *[build_record("rules", 1, serialize_rule_event("c", SKU_RULE))] * 2,
        *[build_record(CHANGE_TOPIC, seq, CHANGES[seq]) for seq in (7, 8, 10)],
        build_record("rules", 2, None),
        build_record("rules", 20, serialize_rule_event("d", SKU_RULE), partition=1),
    ]
    shop = write_shop(
        tmp_path_factory.mktemp("shop"),
        topic_records=records,
        rule_snapshot=[USER_RULE],
    )
    deployment = Deployment(spark, shop, tmp_path_factory.mktemp("deployment"))
    for last in (8, 10):
        deliver(deployment, 1, last)
        job = create_topic_sync(deployment, "rules", start=EARLIEST)
        job.catch_up()
    assert set(cells_to_tables(job.result())["dim_sku"]) == {"7", "8"}
    assert_rows(job.rule_events.read().select("seq"), [(None,), (1,)])
    assert_rows(job.quarantine.read().select("value"), [(CHANGES[7],)])
    deliver(deployment, 20, 20)
    with pytest.raises(
        StreamingQueryException, match="rules has more than one partition"
    ):
        create_topic_sync(deployment, "rules").catch_up()


def test_starting_at_latest_offsets_does_not_replay_old_rule_updates(deploy):
    deployment = deploy()
    deliver(deployment, 1, 16, ["rule_log"])
    job = create_topic_sync(deployment, deployment.shop.feed("rule_log"))
    backfill_df = create_dataframe(
        deployment.spark, [("dim_sku", "7", "info", "name", "cup")], CELL_SCHEMA
    )
    job.dimensions.load(backfill_df, ["dim_sku"])
    job.catch_up()
    deliver(deployment, 12, 12, ["topic_records"])
    articles = cells_to_tables(
        create_topic_sync(deployment, deployment.shop.feed("rule_log")).catch_up()
    )["dim_sku"]
    assert articles == {"7": {"name": "cup"}, "9": {"id": "9", "price": "10.50"}}


def test_new_job_reuses_tables_from_previous_job(deploy):
    deployment = deploy()
    deliver(deployment, 1, 1, ["topic_records"])
    create_topic_sync(deployment, start=EARLIEST).catch_up()
    deliver(deployment, 2, 16, ["change_log", "rule_log"])
    deployment.name = "successor"
    assert cells_to_tables(create_dimension_sync(deployment).catch_up()) == FINAL_TABLES


def test_rejects_are_quarantined_once_across_late_batches(spark, unruly_shop, tmp_path):
    deployment = Deployment(spark, unruly_shop, tmp_path)
    for batch in deployment.instalments(3, stragglers=0.3):
        deployment.deliver(**batch)
        create_dimension_sync(deployment).catch_up()
    expected = [(*reject, 1) for reject in unruly_shop.synced.rejects]
    assert_rows(create_dimension_sync(deployment).quarantine.read(), expected)
