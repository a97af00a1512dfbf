"""Approximation error bounds, forecast accuracy on held-out days, and anomaly detection."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

from dimsync.operators.envelopes import read_change_headers
from dimsync.queries import monitoring
from dimsync.queries.shop import DATABASE, Shop
from dimsync.statistics.forecast import estimate_calendar_factors, forecast_volume
from dimsync.statistics.hot_keys import HotKeys
from dimsync.statistics.sketches import (
    daily_key_sketches,
    estimate_distinct_keys_between,
)
from tests.model.shop import group_by
from tests.model.values import utc
from tests.support.compare import assert_rows, collect_rows
from tests.support.delivery import Deployment, crash_after_writing
from tests.support.tables import START, build_feed_rows, message, write_shop

HOUR = timedelta(hours=1)
FORECAST_START = utc(2025, 3, 15)


def assert_distinct_ids(estimates_df, changes_by_period):
    rows = collect_rows(estimates_df)
    assert sorted(row[:2] for row in rows) == sorted(changes_by_period)
    for table, period, count, estimate in rows:
        changes = changes_by_period[table, period]
        exact = len({change.id for change in changes})
        assert count == len(changes)
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_keys_per_day_and_overall(spark, shop):
    by_day = group_by(shop.keyed_changes, lambda c: (c.table, str(c.arrived_at.date())))
    overall = group_by(shop.keyed_changes, lambda c: (c.table, "all"))
    assert_distinct_ids(
        monitoring.approx_distinct_keys(spark, shop.folder), by_day | overall
    )


def test_distinct_keys_for_date_range(spark, sample_shop):
    start_date = date(2025, 3, 5)
    end_date = date(2025, 3, 9)
    changes_df = read_change_headers(
        Shop(spark, sample_shop.folder).messages(), DATABASE
    )
    in_range = [
        c
        for c in sample_shop.keyed_changes
        if start_date <= c.arrived_at.date() <= end_date
    ]
    assert_distinct_ids(
        estimate_distinct_keys_between(
            daily_key_sketches(changes_df), start_date, end_date
        ),
        group_by(in_range, lambda change: (change.table, f"{start_date}/{end_date}")),
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, shop):
    by_table = group_by(
        (c for c in shop.table_changes if c.time), lambda change: change.table
    )
    rows = collect_rows(monitoring.approx_lag_quantiles(spark, shop.folder))
    assert sorted(row[0] for row in rows) == sorted(by_table)
    for table, count, *estimates, max_lag in rows:
        lags = sorted(
            (c.arrived_at - c.time) // timedelta(milliseconds=1)
            for c in by_table[table]
        )
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(lags, estimate) + 1, bisect_right(lags, estimate) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_key_splits_produce_balanced_ranges(spark, shop):
    expected = []
    for sink in {sink for sink, _ in shop.replayed}:
        keys = sorted(shop.replayed.keys_of(sink))
        if (size := len(keys)) >= 16:
            expected += [
                (sink, n, keys[math.ceil(size * n / 16) - 1], size)
                for n in range(1, 16)
            ]
    assert_rows(monitoring.approx_key_splits(spark, shop.folder), expected)


def assert_hot_keys(hot_keys_df, shop):
    counts = Counter((c.arrived_at.date(), c.table, c.id) for c in shop.keyed_changes)
    totals = Counter(change.arrived_at.date() for change in shop.keyed_changes)
    rows = {row[:3]: row[3:] for row in collect_rows(hot_keys_df)}
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= rows.keys()
    for key, (estimate, total) in rows.items():
        assert total == totals[key[0]]
        assert counts[key] >= 0.0075 * total
        assert 0 <= counts[key] - estimate <= 0.0025 * total


def test_hot_keys(spark, shop):
    assert_hot_keys(monitoring.approx_hot_keys(spark, shop.folder), shop)


def test_hot_key_counters_stay_bounded_at_high_cardinality(spark, tmp_path_factory):
    rng = random.Random(5)
    keys = (int(rng.paretovariate(0.12)) for _ in range(20_000))
    payloads = {
        seq: message("sku_info", "update", {"id": key}) for seq, key in enumerate(keys)
    }
    shop = write_shop(
        tmp_path_factory.mktemp("shop"), change_log=build_feed_rows(payloads)
    )
    deployment = Deployment(spark, shop, tmp_path_factory.mktemp("deployment"))
    for start in range(0, len(payloads), 7000):
        deployment.deliver(change_log=deployment.feed("change_log").slice(start, 7000))
        crash_after_writing(HotKeys(deployment.settings(), deployment.shop.feed()))
        job = HotKeys(deployment.settings(), deployment.shop.feed())
        job.catch_up()
    assert_hot_keys(job.result(), shop)
    assert len({change.id for change in shop.changes}) > 10 * job.counters_per_day
    assert len(job.summaries.rows().first().counters) <= job.counters_per_day


def test_forecast_is_no_worse_than_hourly_mean_baseline(spark, sample_shop):
    history = [
        change
        for change in sample_shop.table_changes
        if change.arrived_at < FORECAST_START
    ]
    history_days = len({change.arrived_at.date() for change in history})
    history_counts = Counter(
        (change.table, change.arrived_at.hour) for change in history
    )
    counts = Counter(
        (c.table, f"{c.arrived_at:%F %H}") for c in sample_shop.table_changes
    )
    rows = collect_rows(monitoring.forecast_change_volume(spark, sample_shop.folder))
    tables = {c.table for c in history}
    hours = [FORECAST_START + n * HOUR for n in range(48)]
    assert sorted(row[:2] for row in rows) == [
        (t, hour) for t in sorted(tables) for hour in hours
    ]
    forecast_error = baseline_error = 0
    for table, hour, predicted, actual in rows:
        assert actual == counts[table, f"{hour:%F %H}"]
        assert 0 <= predicted < math.inf
        forecast_error += (predicted - actual) ** 2
        baseline_error += (
            history_counts[table, hour.hour] / history_days - actual
        ) ** 2
    assert forecast_error <= baseline_error


def test_forecast_has_no_data_leakage(spark, shop):
    messages_df = Shop(spark, shop.folder).messages()

    def predict(input_df):
        return forecast_volume(input_df, DATABASE, FORECAST_START.date(), days=2).drop(
            "actual"
        )

    history_df = messages_df.filter(messages_df.arrived_at < FORECAST_START)
    assert_rows(predict(messages_df), collect_rows(predict(history_df)))


def test_calendar_factors_capture_trend_and_ignore_noise():
    growing = {day: 1000 + 50 * day for day in range(14)}
    assert math.isclose(estimate_calendar_factors(growing, [14])[0], 1700 / 1325)
    noisy = {day: 1000 + 90 * (-1) ** day for day in range(14)}
    assert estimate_calendar_factors(noisy, [14, 15]) == [1.0, 1.0]


def test_calendar_factors_use_same_model_for_short_history():
    growing = {day: 1000 + 50 * day for day in range(4)}
    assert math.isclose(estimate_calendar_factors(growing, [4])[0], 1200 / 1075)
    for totals in ({}, {0: 5}, {0: 5, 1: 900}):
        assert estimate_calendar_factors(totals, [7]) == [1.0]


def test_flags_exactly_the_injected_anomalies(spark, tmp_path):
    incidents = {40: "deletes", 90: "volume", 130: "nulls", 200: "delayed"}
    rng, payloads = random.Random(2), {}
    for hour in range(24 * 10):
        incident = incidents.get(hour)
        event_rate = 0 if incident == "volume" else 0.012 + 0.0005 * (hour % 24)
        for second in range(hour * 3600, (hour + 1) * 3600):
            if rng.random() < event_rate:
                is_delete = rng.random() < (0.5 if incident == "deletes" else 0.03)
                is_null = rng.random() < (0.9 if incident == "nulls" else 0.1)
                commit_ts = (
                    int(START.timestamp())
                    + second
                    - (900 if incident == "delayed" else 1)
                )
                data = {"id": second, "name": None if is_null else "x"}
                payloads[second] = message(
                    "t", "delete" if is_delete else "update", data, ts=commit_ts
                )
    shop = write_shop(tmp_path, change_log=build_feed_rows(payloads))
    anomalies_df = monitoring.detect_feed_anomalies(spark, shop.folder).filter(
        "source_table = 't'"
    )
    expected = [(START + hour * HOUR, signal) for hour, signal in incidents.items()]
    assert_rows(anomalies_df.select("hour_start", "signal"), expected)


def test_anomalies_are_rare_and_have_finite_scores(spark, shop):
    rows = collect_rows(monitoring.detect_feed_anomalies(spark, shop.folder))
    assert all(5 <= abs(row[-1]) < math.inf for row in rows)
    assert len(rows) <= 0.02 * len(
        {(c.table, f"{c.arrived_at:%F %H}") for c in shop.changes}
    )
