"""Tests for batch job idempotency, failure recovery and selective sink updates."""

import json
from dataclasses import replace
from datetime import date

import pytest

from dimsync.dimensions.daily_merge import DailyMerge
from dimsync.dimensions.loading import backfill, bootstrap
from dimsync.dimensions.replay import Replay
from dimsync.dimensions.snapshots import DailySnapshots, list_arrival_days
from dimsync.dimensions.views import denormalize_articles
from dimsync.functions.times import to_utc_date
from dimsync.operators.cells import compact_writes, settle
from dimsync.operators.rules import final_rules, get_table_states
from dimsync.queries.dimensions import SNAPSHOT_COLUMNS
from dimsync.queries.shop import DATABASE, Shop, create_namespace
from dimsync.sinks.dimensions import DimensionTables, collect_sink_names
from tests.model import sync as expected
from tests.model.dimensions import sku_daily_snapshots, sku_dimension_flat
from tests.model.shop import route
from tests.support.compare import assert_rows, collect_rows


@pytest.fixture
def tables(spark, unruly_shop):
    return Shop(spark, unruly_shop.folder)


@pytest.fixture
def dimensions(tables, namespace):
    dimension_tables = DimensionTables(namespace)
    dimension_tables.load(
        tables.initial_cells(), collect_sink_names(tables.initial_cells())
    )
    return dimension_tables


def test_bootstrap_overwrites_only_loaded_sinks(
    unruly_shop, tables, dimensions, tmp_path
):
    sources = {"user_info": tables.table("user_info")}
    messages_dir = tmp_path / "messages"
    bootstrap(
        sources, tables.rules(), DATABASE, dimensions.namespace, str(messages_dir)
    )
    user_cells = [
        c for c in expected.bootstrap_dimensions(unruly_shop) if c[0] == "dim_user_info"
    ]
    other_cells = [
        cell for cell in unruly_shop.stored().cells() if cell[0] != "dim_user_info"
    ]
    assert_rows(dimensions.cells().drop("seq"), user_cells + other_cells)
    lines = b"".join(
        path.read_bytes() for path in sorted(messages_dir.glob("part-*"))
    ).splitlines()
    insert_ops = ["bootstrap-insert"] * len(unruly_shop.table("user_info"))
    op_types = [json.loads(line)["type"] for line in lines]
    assert op_types == ["bootstrap-start", *insert_ops, "bootstrap-complete"]


def test_daily_merge_resumes_and_is_idempotent(spark, unruly_shop, tables, dimensions):
    class FailingDailyMerge(DailyMerge):
        def record_run(self, days, run_no):
            raise InterruptedError

    job_args = (
        tables.rules(),
        DATABASE,
        dimensions.namespace,
        create_namespace(spark, "runs"),
    )
    with pytest.raises(InterruptedError):
        FailingDailyMerge(*job_args).merge_pending(tables.messages())
    job = DailyMerge(*job_args)
    assert job.report().count() == 0
    assert job.merge_pending(tables.messages(), until=date(2025, 3, 5))[-1] == date(
        2025, 3, 4
    )
    job.merge_pending(tables.messages(), days_per_run=7)
    assert job.merge_pending(tables.messages()) == []
    assert_rows(job.report(), expected.merge_daily_changes(unruly_shop))
    sorted_writes = sorted(
        unruly_shop.writes, key=lambda write: write.change.arrived_at.date()
    )
    assert_rows(
        dimensions.cells().drop("seq"),
        unruly_shop.stored().apply(*sorted_writes).cells(),
    )


def test_daily_merge_handles_late_days_and_appended_rows(
    spark, unruly_shop, tables, dimensions
):
    job = DailyMerge(
        tables.rules(), DATABASE, dimensions.namespace, create_namespace(spark, "runs")
    )
    messages_df = tables.messages()
    arrival_day = to_utc_date("arrived_at")
    late_day = date(2025, 3, 4)
    last_day = list_arrival_days(messages_df)[-1]
    partial_df = messages_df.filter(
        (arrival_day != last_day) | (messages_df.seq % 2 == 0)
    )
    job.merge_pending(partial_df.filter(arrival_day != late_day))
    assert job.merge_pending(partial_df) == [late_day]
    assert job.merge_pending(messages_df, since=late_day) == [last_day]
    assert_rows(job.report(), expected.merge_daily_changes(unruly_shop))
    sorted_writes = sorted(
        unruly_shop.writes, key=lambda write: write.change.arrived_at.date()
    )
    assert_rows(
        dimensions.cells().drop("seq"),
        unruly_shop.stored().apply(*sorted_writes).cells(),
    )


def test_daily_snapshots_are_incremental(unruly_shop, tables, namespace):
    snapshots = DailySnapshots(
        namespace, "daily", "dim_sku_info", "sku_id", SNAPSHOT_COLUMNS
    )
    replay = tables.replay()
    days = list_arrival_days(tables.messages())[4:6]
    snapshots.publish(replay, days[:1])
    day_replay = replace(
        replay, messages=replay.messages.filter(to_utc_date("arrived_at") == days[1])
    )
    for _ in range(2):
        published_df = snapshots.publish(day_replay, days[1:])
    assert_rows(
        published_df,
        [row for row in sku_daily_snapshots(unruly_shop) if row[0] in days],
    )


def test_namespace_matches_active_tables_after_rule_events(
    unruly_shop, tables, namespace
):
    dimensions = DimensionTables(namespace)
    events_df = tables.rule_events()
    midpoint_seq = unruly_shop.events[len(unruly_shop.events) // 2].seq
    dimensions.follow(
        get_table_states(events_df.filter(f"seq IS NULL OR seq < {midpoint_seq}"))
    )
    dimensions.follow(get_table_states(events_df))
    assert set(namespace.tables()) == set(unruly_shop.synced.creators)


def test_views_support_stored_tables(unruly_shop, tables, dimensions):
    dimensions.create_all(collect_sink_names(tables.rules()))
    dimensions.apply(tables.replay().writes(), batch=0)
    denormalized_df = denormalize_articles(Replay.of_stored(dimensions.cells()))
    assert_rows(denormalized_df, sku_dimension_flat(unruly_shop))


def test_compaction_is_idempotent(tables):
    entries_df = compact_writes(tables.replay().writes())
    assert_rows(settle(entries_df.union(entries_df)), collect_rows(entries_df))
