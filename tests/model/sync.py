import json
from operator import itemgetter

from tests.model.shop import (
    RuleEvent,
    Message,
    SyncOutcome,
    Tables,
    group_by,
    parse_rule_event,
    get_keyed_writes,
)
from tests.model.values import to_source_text


def sync_dimensions(shop):
    return shop.synced.tables.cells()


def sync_topic_records(shop):
    family_by_sink = {
        rule.sink_table: rule.sink_family for rule in sorted(shop.rules.values())[::-1]
    }
    writes = get_keyed_writes(shop.topic_messages(), shop.rules)
    valid_writes = (
        write
        for write in writes
        if write.is_delete or write.family == family_by_sink[write.sink]
    )
    return Tables().apply(*valid_writes).cells()


def serve_dimension_tables(shop):
    outcome = SyncOutcome(Tables())
    for event in shop.preload:
        outcome.take_event(event)
    events = sorted(shop.table("outlet_rules"), key=itemgetter("event_no"))
    messages = sorted(
        shop.table("outlet_log"), key=itemgetter("topic_partition", "topic_offset")
    )
    for poll_no, rows in sorted(
        group_by(events + messages, itemgetter("poll_no")).items()
    ):
        for row in rows:
            if "event_no" in row:
                outcome.take_event(
                    RuleEvent(None, None, *parse_rule_event(row["value"]))
                )
            else:
                outcome.take_message(Message(None, None, row["value"]))
        cells_by_sink = group_by(outcome.tables.cells(), itemgetter(0))
        for sink in outcome.creators:
            keys, values = (
                [cell[index] for cell in cells_by_sink[sink]] for index in (1, 4)
            )
            yield poll_no, sink, len(set(keys)), len(keys), sum(map(len, values))


def sync_unordered_feeds(shop):
    outcome = SyncOutcome(Tables())
    for event in shop.preload + shop.events:
        outcome.take_event(event)
    for message in shop.topic_messages():
        outcome.take_message(message)
    return outcome.tables.cells()


def backfill_dimensions(shop):
    return Tables().apply(*get_keyed_writes(shop.changes, shop.final_rules)).cells()


def bootstrap_dimensions(shop):
    messages = []
    for table in ("user_info", "sku_info"):
        for row in sorted(shop.table(table), key=lambda row: row["id"]):
            data = {name: to_source_text(value) for name, value in row.items()}
            envelope = {
                "database": "shop",
                "table": table,
                "type": "bootstrap-insert",
                "data": data,
            }
            messages.append(Message(len(messages), None, json.dumps(envelope)))
    return Tables().apply(*get_keyed_writes(messages, shop.rules)).cells()


def merge_daily_changes(shop):
    tables = shop.stored()

    def build_snapshot(sink):
        return {key: tables.values_of((sink, key)) for key in tables.keys_of(sink)}

    daily_batches = group_by(
        shop.writes, lambda write: (write.change.arrived_at.date(), write.sink)
    )
    for (day, sink), writes in sorted(daily_batches.items()):
        before = build_snapshot(sink)
        tables.apply(*writes)
        after = build_snapshot(sink)
        added = len(after.keys() - before.keys())
        removed = len(before.keys() - after.keys())
        changed = sum(before[key] != after[key] for key in before.keys() & after.keys())
        yield day, sink, len(writes), added, removed, changed, len(after)


def table_lifecycle(shop):
    for sink, drop_count in shop.synced.drop_counts.items():
        if create_event := shop.synced.creators.get(sink):
            yield sink, True, create_event.rule.sink_family, create_event.seq, drop_count
        else:
            yield sink, False, None, None, drop_count


def create_dim_table(shop):
    return _inventory(shop, set.union)


def drop_dim_table(shop):
    return _inventory(shop, set.intersection)


def upsert_cells(shop):
    return (
        shop.stored()
        .apply(*(write for write in shop.writes if not write.is_delete))
        .cells()
    )


def delete_rows(shop):
    return (
        shop.stored()
        .apply(*(write for write in shop.writes if write.is_delete))
        .cells()
    )


def apply_changes(shop):
    return shop.replayed.entries()


def compact_change_log(shop):
    for row, seq in {
        write.row: write.seq for write in shop.writes if write.is_delete
    }.items():
        yield *row, "delete", "", "", None, seq
    for sink, key, *cell in Tables().apply(*shop.writes).entries():
        yield sink, key, "put", *cell


def _inventory(shop, set_op):
    tables = shop.stored()
    initial_sinks = {sink for sink, _ in tables} | {
        rule.sink_table for rule in shop.rules.values()
    }
    for sink in set_op(
        initial_sinks, {rule.sink_table for rule in shop.final_rules.values()}
    ):
        keys = tables.keys_of(sink)
        yield sink, len(keys), sum(len(tables[sink, key]) for key in keys)
