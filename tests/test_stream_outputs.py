"""Side outputs and state that streaming jobs write in addition to their main result."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import length

from dimsync.facts.first_events import Registrations
from dimsync.facts.traffic import TrafficSplitter
from dimsync.queries.shop import CHANGE_TOPIC, LOG_TOPIC, Shop, create_job_settings
from dimsync.sources.topics import EARLIEST, Subscription, decode_records
from dimsync.streaming.consumer import TopicIngestion
from dimsync.streaming.feeds import ChangeDeduplicator
from dimsync.streaming.monitors import ChangeRates, FeedSilences
from dimsync.streaming.rule_feeds import RuleCapture
from dimsync.streaming.sync import DimensionSync
from tests.model.monitoring import is_too_late
from tests.model.shop import get_first_per_key, replay_rule_events
from tests.model.values import decode, parse
from tests.support.caching import measure_cached_bytes
from tests.support.compare import assert_rows, collect_rows
from tests.support.delivery import Deployment
from tests.support.tables import build_feed_rows, message, write_shop


@pytest.fixture
def site(spark, sample_shop, tmp_path):
    return Deployment(spark, sample_shop, tmp_path)


def run_incrementally(deployment, job_class, *job_args):
    for batch in deployment.instalments(3):
        deployment.deliver(**batch)
        job = job_class(deployment.settings(), *job_args)
        job.catch_up()
    return job


def test_each_distinct_change_is_written_once(site):
    job = run_incrementally(site, ChangeDeduplicator, site.shop.feed())
    unique_changes = get_first_per_key(site.model.changes, lambda change: change.value)
    assert_rows(
        job.output.entries().select("seq", "value"),
        [(c.seq, c.value) for c in unique_changes],
    )


def test_deduplicates_without_caching_payloads(spark, tmp_path):
    # Synthetic changes, each sent twice, in a directory whose name needs URI escaping.
    payloads = [
        message("user_info", "insert", {"id": n, "note": "x" * 20_000})
        for n in range(20)
    ]
    rows = build_feed_rows(dict(enumerate(payloads * 2)))
    data_dir = tmp_path / "100% of the feed"
    data_dir.mkdir()
    feed = Shop(spark, write_shop(data_dir, change_log=rows).folder).feed()
    job = ChangeDeduplicator(create_job_settings(spark, "resends"), feed)
    counts_df, cached_bytes = measure_cached_bytes(spark, job.catch_up)
    assert cached_bytes < sum(map(len, payloads)) / 10
    assert_rows(
        counts_df.select("seq", "copies", "last_seq"),
        [(n, 2, n + 20) for n in range(20)],
    )
    assert_rows(job.output.entries(), rows[:20])


def test_sync_can_consume_deduplicated_feed(spark, site):
    shop = site.shop
    sync_settings = create_job_settings(spark, "downstream")
    with pytest.raises(ValueError, match="compact_every"):
        ChangeDeduplicator(site.settings(), shop.feed()).output_feed()
    for batch in site.instalments(2):
        site.deliver(**batch)
        upstream = ChangeDeduplicator(site.settings(compact_every=None), shop.feed())
        upstream.catch_up()
        feeds = upstream.output_feed(), shop.feed("rule_log")
        cells_df = DimensionSync(
            sync_settings, *feeds, shop.rules(), shop.initial_cells()
        ).catch_up()
    unique_changes = get_first_per_key(site.model.changes, lambda change: change.value)
    assert_rows(
        cells_df, site.model.sync(site.model.events, unique_changes).tables.entries()
    )


def test_late_changes_go_to_the_side_output(site):
    job = run_incrementally(site, ChangeRates, site.shop.feed())
    late_changes = filter(is_too_late, site.model.table_changes)
    assert_rows(
        job.too_late.read(), [(c.seq, c.arrived_at, c.value) for c in late_changes]
    )


def test_no_alert_is_written_twice(site):
    entries = collect_rows(
        run_incrementally(site, FeedSilences, site.shop.feed()).alerts.entries()
    )
    assert entries
    assert len(entries) == len(set(entries))


def test_malformed_log_records_are_quarantined_once(site):
    subscription = Subscription(LOG_TOPIC, "tests", start=EARLIEST)
    job = run_incrementally(site, TrafficSplitter, site.shop.broker(), subscription)
    records = site.model.records(LOG_TOPIC)
    malformed = [
        row for row in records if not isinstance(parse(decode(row["value"])), dict)
    ]
    assert_rows(job.quarantine.read(), map(dict.values, malformed))
    assert job.tables["dwd_traffic_err"].read().columns[-2:] == ["code", "msg"]


def test_ingestion_applies_custom_transform_once_per_record(site):
    def compute_lengths(records_df):
        return decode_records(records_df).select(
            "topic_offset", length("value").alias("length")
        )

    subscription = Subscription(CHANGE_TOPIC, "tests", start=EARLIEST)
    for _ in range(2):
        site.deliver(topic_records=site.feed("topic_records"))
        ingested_df = TopicIngestion(
            site.settings(), site.shop.broker(), subscription, compute_lengths
        ).catch_up()
    records = site.model.records(CHANGE_TOPIC)
    payloads = [(row["topic_offset"], decode(row["value"])) for row in records]
    assert_rows(
        ingested_df,
        [
            (offset, None if payload is None else len(payload))
            for offset, payload in payloads
        ],
    )


def test_broker_without_redelivery_needs_no_deduplication_state(site):
    site.deliver(topic_records=site.feed("topic_records"))
    broker = replace(site.shop.broker(), repeats_records=False)
    job = TopicIngestion(
        site.settings(), broker, Subscription(LOG_TOPIC, "tests", start=EARLIEST)
    )
    records = [
        row for row in site.model.table("topic_records") if row["topic"] == LOG_TOPIC
    ]
    assert_rows(job.catch_up(), map(dict.values, records))
    assert job.state.read("delivered").count() == 0


def test_rule_capture_snapshots_only_once(site):
    job = run_incrementally(
        site, RuleCapture, site.shop.feed("rule_log"), site.shop.rules()
    )
    snapshot_offset = len(site.instalments(3)[0]["rule_log"])
    snapshot = sorted(
        replay_rule_events(
            site.model.preload + site.model.events[:snapshot_offset]
        ).values()
    )
    later_events = [
        (event.seq, event.op, *event.rule)
        for event in site.model.events[snapshot_offset:]
    ]
    records = collect_rows(job.result().orderBy("record_no").drop("record_no"))
    assert records == [(None, "r", *rule) for rule in snapshot] + later_events


def test_new_job_rejects_output_from_another_checkpoint(site):
    site.deliver(change_log=site.feed("change_log"))
    Registrations(site.settings(), site.shop.feed()).catch_up()
    with pytest.raises(ValueError, match="another checkpoint"):
        Registrations(
            replace(site.settings(), name="intruder"), site.shop.feed()
        ).catch_up()
