"""Test that late and out-of-order data produces the same results with minimal reparsing."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from dimsync.facts.province_summary import build_province_summary
from dimsync.queries.shop import Shop, create_job_settings
from dimsync.sources import archive
from dimsync.sources.archive import ParquetFeed
from dimsync.streaming.feeds import CellChangefeed, ChangeDeduplicator
from dimsync.streaming.monitors import BootstrapRuns
from dimsync.streaming.polled import PolledSync
from dimsync.streaming.sync import DimensionSync
from tests.model import facts, monitoring, sync
from tests.support.compare import assert_rows
from tests.support.delivery import Deployment, crash_after_writing


class CountingSync(DimensionSync):
    parsed = 0

    def _triage(self, messages_df):
        self.parsed += messages_df.count()
        return super()._triage(messages_df)


class StreamOnlyFeed(ParquetFeed):
    def history(self):
        raise AssertionError("the job read the archive again")


@pytest.fixture
def site(spark, sample_shop, tmp_path):
    return Deployment(spark, sample_shop, tmp_path)


def create_shuffled_feed(deployment, name, num_files):
    """Distribute rows randomly across files and return a feed reading one file per micro-batch."""
    rows = deployment.feed(name)
    indices = random.Random(1).sample(range(len(rows)), len(rows))
    for i in range(num_files):
        deployment.deliver(
            **{name: rows.take(pa.array(indices[i::num_files], pa.int64()))}
        )
    return replace(deployment.shop.feed(name), options={"maxFilesPerTrigger": "1"})


def create_counting_sync(deployment, feeds, **options):
    shop = deployment.shop
    return CountingSync(
        deployment.settings(**options), *feeds, shop.rules(), shop.initial_cells()
    )


def test_sync_parses_out_of_order_feeds_less_than_twice(site):
    job = create_counting_sync(
        site,
        [create_shuffled_feed(site, name, 16) for name in ("change_log", "rule_log")],
    )
    assert_rows(job.catch_up(), site.model.synced.tables.entries())
    assert_rows(
        job.quarantine.read(), [(*reject, 1) for reject in site.model.synced.rejects]
    )
    assert job.parsed < 2 * len(site.model.messages)


def test_sync_parses_only_the_late_change_after_compaction(site):
    rows = site.feed("change_log")
    feeds = [site.shop.feed(), site.shop.feed("rule_log")]
    is_late = pc.field("seq") == min(
        seq for *_, seq in site.model.synced.tables.entries() if seq
    )
    on_time_rows = rows.filter(~is_late)
    site.deliver(rule_log=site.feed("rule_log"))
    for batch in (on_time_rows[:5000], on_time_rows[5000:], rows.filter(is_late)):
        site.deliver(change_log=batch)
        job = create_counting_sync(site, feeds, compact_every=2)
        job.catch_up()
    assert job.parsed == 1
    assert_rows(job.result(), site.model.synced.tables.entries())


@pytest.mark.parametrize(
    ("job_class", "expected"),
    [
        (CellChangefeed, monitoring.stream_cell_changefeed),
        (BootstrapRuns, monitoring.stream_bootstrap_runs),
    ],
)
def test_ordered_jobs_never_reread_the_archive(
    spark, unruly_shop, tmp_path, job_class, expected
):
    site = Deployment(spark, unruly_shop, tmp_path)
    feed = StreamOnlyFeed(**vars(create_shuffled_feed(site, "change_log", 6)))
    extra_args = (
        [site.shop.rules(), site.shop.initial_cells()]
        if job_class is CellChangefeed
        else []
    )
    job = job_class(site.settings(compact_every=4), feed, *extra_args)
    assert_rows(job.catch_up(), expected(unruly_shop))


def test_deduplicates_changes_when_first_occurrence_arrives_late(
    spark, unruly_shop, tmp_path
):
    site = Deployment(spark, unruly_shop, tmp_path)
    job_args = site.settings(compact_every=None), create_shuffled_feed(
        site, "change_log", 3
    )
    crash_after_writing(ChangeDeduplicator(*job_args))
    job = ChangeDeduplicator(*job_args)
    assert_rows(job.catch_up(), monitoring.stream_drop_resends(unruly_shop))
    distinct_messages = {change.value for change in unruly_shop.changes}
    assert_rows(job.output_feed().history().select("value"), zip(distinct_messages))


def test_backlog_is_split_into_multiple_batches_by_default(site, monkeypatch):
    create_shuffled_feed(site, "change_log", 4)
    total_bytes = sum(
        path.stat().st_size for path in Path(site.shop.feed().path).iterdir()
    )
    monkeypatch.setattr(archive, "BATCH_BYTES", total_bytes * 2 // 3)
    query = BootstrapRuns(site.settings(), site.shop.feed()).start(until_caught_up=True)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [0, 1]


def test_province_summary_rerun_includes_late_arriving_facts(site):
    shop, rows = site.shop, site.feed("change_log")
    for batch in (rows[3000:], rows[:3000]):
        site.deliver(change_log=batch)
        inputs = shop.feed(), shop.rules(), shop.initial_cells()
        summary_df = build_province_summary(site.settings(), *inputs)
    assert_rows(summary_df, facts.trade_province_summary(site.model))


def test_polled_sync_resumes_from_failed_poll(spark, unruly_shop):
    class FailingPolledSync(PolledSync):
        def _take_step(self, step, *inputs):
            super()._take_step(step, *inputs)
            if step == 1:
                raise RuntimeError("planned crash")

    shop = Shop(spark, unruly_shop.folder)
    settings = replace(create_job_settings(spark, "polled"), compact_every=2)
    job_args = (
        settings,
        shop.feed("outlet_log"),
        shop.feed("outlet_rules"),
        shop.rules(),
    )
    with pytest.raises(StreamingQueryException, match="planned crash"):
        FailingPolledSync(*job_args).catch_up()
    assert_rows(
        PolledSync(*job_args).catch_up(), sync.serve_dimension_tables(unruly_shop)
    )
