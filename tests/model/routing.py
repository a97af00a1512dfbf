from tests.model.shop import Rule, group_by, route, replay_rule_events
from tests.model.values import join_sorted_names, utc


def rule_cdc_source(shop):
    snapshot_seqs = [
        row["seq"]
        for row in shop.table("rule_log")
        if row["arrived_at"] < utc(2025, 3, 8)
    ]
    snapshot_events = [
        event
        for event in shop.events
        if snapshot_seqs and event.seq <= max(snapshot_seqs)
    ]
    snapshot = [
        (None, "r", *rule)
        for rule in sorted(replay_rule_events(shop.preload + snapshot_events).values())
    ]
    incremental = [
        (event.seq, event.op, *event.rule)
        for event in shop.events[len(snapshot_events) :]
    ]
    return [
        (event_no, *record) for event_no, record in enumerate(snapshot + incremental, 1)
    ]


def current_rules(shop):
    latest_events = {event.rule.source_table: event for event in shop.events}
    return [
        (*event.rule, event.op, event.seq)
        for event in latest_events.values()
        if event.op != "d"
    ]


def overlay_rules(shop):
    events_by_table = group_by(
        shop.preload + shop.events, lambda event: event.rule.source_table
    )
    for table, events in events_by_table.items():
        end_seqs = [event.seq for event in events[1:]] + [None]
        versions = [
            (event, end_seq)
            for event, end_seq in zip(events, end_seqs)
            if event.op != "d"
        ]
        for version, (event, end_seq) in enumerate(versions, 1):
            origin = "preload" if event.seq is None else "live"
            yield table, version, origin, event.seq, end_seq, *event.rule[1:]


def route_by_rule(shop):
    routed = route(shop.changes, shop.rules)
    return [
        (w.seq, w.change.table, w.change.type, w.sink, w.family, w.key) for w in routed
    ]


def route_as_of(shop):
    for w in shop.synced.routed:
        yield w.seq, w.change.table, w.change.type, w.rule_seq, w.sink, w.family, w.key


def project_by_rule(shop):
    for w in route(shop.changes, shop.rules):
        yield w.seq, w.sink, join_sorted_names(w.kept), join_sorted_names(
            w.change.data.keys() - w.kept.keys()
        )


def derive_row_key(shop):
    return [
        (write.seq, write.sink, write.rule.sink_row_key, write.key)
        for write in shop.writes
    ]


def to_cells(shop):
    return [
        (w.seq, *w.row, w.family, *cell) for w in shop.writes for cell in w.sets.items()
    ]


def quarantine_changes(shop):
    return shop.synced.rejects


def fan_out_sink(shop):
    for sink in {rule.sink_table for rule in shop.rules.values()}:
        writes = [write for write in shop.writes if write.sink == sink]
        delete_count = sum(write.is_delete for write in writes)
        seqs = [write.seq for write in writes]
        key_and_cell_counts = len({write.key for write in writes}), sum(
            len(write.sets) for write in writes
        )
        seq_range = min(seqs, default=None), max(seqs, default=None)
        yield sink, len(
            writes
        ) - delete_count, delete_count, *key_and_cell_counts, *seq_range


def route_fact_changes(shop):
    rules = [
        rule
        for rule in shop.table("fact_rules")
        if rule["sink_type"] == "dwd" and rule["sink_table"] is not None
    ]
    rules_by_source = group_by(
        rules, lambda rule: (rule["source_table"], rule["source_type"])
    )
    for change in shop.table_changes:
        matching_rules = map(Rule.of, rules_by_source[change.table, change.type])
        for sink, sink_rules in group_by(
            matching_rules, lambda rule: rule.sink_table
        ).items():
            projected_columns = {
                name for rule in sink_rules for name in rule.keep(change.data)
            }
            yield change.seq, sink, change.table, change.type, join_sorted_names(
                projected_columns
            )
