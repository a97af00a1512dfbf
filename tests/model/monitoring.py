from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from tests.model.shop import CHANGE_TYPES, group_by
from tests.model.values import from_epoch


def stream_change_rates(shop):
    windows = defaultdict(Counter)
    for change in (change for change in shop.table_changes if not is_too_late(change)):
        for slide_offset in range(4):
            window_start = from_epoch((change.ts // 900 - slide_offset) * 900)
            windows[window_start, change.table][change.type] += 1
    return [
        (*key, *(counts[op] for op in CHANGE_TYPES)) for key, counts in windows.items()
    ]


def is_too_late(change):
    return change.time is None or change.arrived_at - change.time > timedelta(hours=1)


def stream_update_bursts(shop):
    updates = [change for change in shop.keyed_changes if change.type == "update"]
    updates.sort(key=lambda change: change.arrived_at)
    for row, changes in group_by(
        updates, lambda change: (change.table, change.id)
    ).items():
        bursts = [changes[:1]]
        for previous, current in pairwise(changes):
            if current.arrived_at - previous.arrived_at > timedelta(minutes=10):
                bursts.append([])
            bursts[-1].append(current)
        for burst in (burst for burst in bursts if len(burst) >= 3):
            last_seq = max(change.seq for change in burst)
            yield *row, burst[0].arrived_at, burst[-1].arrived_at, len(burst), last_seq


def stream_bootstrap_runs(shop):
    end_statuses = {"bootstrap-start": "restarted", "bootstrap-complete": "complete"}
    open_runs = {}
    for m in (message for message in shop.messages if message.is_ours):
        if m.type in end_statuses and m.table in open_runs:
            start_seq, counts = open_runs.pop(m.table)
            yield start_seq, m.table, m.seq, end_statuses[m.type], counts[True], counts[
                False
            ]
        if m.type == "bootstrap-start" and m.table is not None:
            open_runs[m.table] = m.seq, Counter()
        elif m.is_change and m.table in open_runs:
            open_runs[m.table][1][m.type == "bootstrap-insert"] += 1
    for table, (start_seq, counts) in open_runs.items():
        yield start_seq, table, None, "open", counts[True], counts[False]


def stream_feed_silences(shop):
    latest_arrival = max(
        (message.arrived_at for message in shop.messages), default=None
    )
    for table, changes in group_by(
        shop.table_changes, lambda change: change.table
    ).items():
        for gap_start, gap_end in pairwise(
            [*sorted(change.arrived_at for change in changes), None]
        ):
            if (gap := (gap_end or latest_arrival) - gap_start) > timedelta(hours=2):
                yield table, gap_start, gap_end, gap // timedelta(seconds=1)


def stream_drop_resends(shop):
    for deliveries in group_by(shop.changes, lambda change: change.value).values():
        first = deliveries[0]
        yield first.seq, first.table, first.type, first.id, len(deliveries), deliveries[
            -1
        ].seq


def stream_cell_changefeed(shop):
    tables = shop.stored()
    for write in shop.writes:
        before = tables.values_of(write.row)
        after = tables.apply(write).values_of(write.row)
        for column in before.keys() | after.keys():
            if before.get(column) != after.get(column):
                yield write.seq, *write.row, *column, before.get(column), after.get(
                    column
                )
