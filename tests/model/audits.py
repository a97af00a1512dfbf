from collections import Counter
from itertools import pairwise

from tests.model.shop import (
    CHANGE_TYPES,
    Tables,
    get_first_per_key,
    group_by,
    get_keyed_writes,
)
from tests.model.values import (
    JsonNumber,
    decode,
    join_sorted_names,
    nulls_first_key,
    to_source_text,
    text,
)


def message_outcomes(shop):
    routed = {write.seq: write for write in shop.synced.routed}

    def get_group_key(message):
        checks = {
            "malformed": message.malformed,
            "other_database": message.database != "shop",
            "other_type": message.type not in CHANGE_TYPES,
            "empty_payload": not message.data,
            "no_rule": message.seq not in routed,
            "missing_row_key": message.seq in routed
            and routed[message.seq].key is None,
        }
        outcome = next((name for name, failed in checks.items() if failed), "routed")
        return (
            message.arrived_at.date(),
            "" if message.malformed else message.table or "",
            outcome,
        )

    for key, messages in group_by(shop.messages, get_group_key).items():
        yield *key, len(messages), sum(
            len((message.value or "").encode()) for message in messages
        )


def late_changes(shop):
    latest_by_key = {}
    for c in (change for change in shop.keyed_changes if change.ts is not None):
        latest = latest_by_key.setdefault((c.table, c.id), c)
        if c.ts < latest.ts:
            yield c.seq, c.table, c.id, c.type, latest.ts - c.ts, latest.seq
        elif c.ts > latest.ts:
            latest_by_key[c.table, c.id] = c


def lost_update_gaps(shop):
    deduplicated = get_first_per_key(shop.keyed_changes, lambda change: change.value)
    for row, changes in group_by(
        deduplicated, lambda change: (change.table, change.id)
    ).items():
        for previous, change in pairwise(changes):
            before_image = change.data | change.old
            mismatched = [
                name
                for name, value in previous.data.items()
                if before_image.get(name, value) != value
            ]
            if change.type == "update" and previous.type == "delete":
                yield change.seq, *row, previous.seq, "after_delete", ""
            elif change.type == "update" and mismatched:
                yield change.seq, *row, previous.seq, "mismatch", join_sorted_names(
                    mismatched
                )


def assemble_transactions(shop):
    txn_changes = (
        change for change in shop.changes if None not in (change.xid, change.xoffset)
    )
    deduplicated = get_first_per_key(
        txn_changes, lambda change: (change.xid, change.xoffset)
    )
    for xid, changes in group_by(deduplicated, lambda change: change.xid).items():
        commit_sizes = [
            c.xoffset + 1 for c in changes if c.members.get("commit") == "true"
        ]
        expected_count = max(commit_sizes, default=None)
        is_complete = sorted(c.xoffset for c in changes) == list(
            range(expected_count or 0)
        )
        tables = join_sorted_names({c.table for c in changes} - {None})
        yield xid, len(changes), expected_count, is_complete, tables, changes[
            0
        ].seq, changes[-1].seq


def resolve_key_changes(shop):
    updates = (change for change in shop.keyed_changes if change.type == "update")
    key_changes = get_first_per_key(
        (c for c in updates if c.old.get("id") not in (None, c.id)), lambda c: c.value
    )
    for index, change in enumerate(key_changes):
        final_id, hops = change.id, 1
        for later in key_changes[index + 1 :]:
            if (later.table, later.old["id"]) == (change.table, final_id):
                final_id, hops = later.id, hops + 1
        yield change.seq, change.table, change.old["id"], change.id, final_id, hops


def payload_schema(shop):
    cells = (
        (c.table, *field) for c in shop.table_changes for field in c.raw["data"].items()
    )
    for column, group in group_by(cells, lambda cell: cell[:2]).items():
        type_counts = Counter(_kind(value) for *_, value in group)
        observed_types = set(type_counts) - {"null"} or {"unknown"}
        widened_type = (
            "decimal" if observed_types == {"integer", "decimal"} else "string"
        )
        max_length = max(
            (len(text(value)) for *_, value in group if value is not None), default=None
        )
        type_names = "null", "integer", "decimal", "boolean", "string", "nested"
        inferred_type = (
            observed_types.pop() if len(observed_types) == 1 else widened_type
        )
        yield *column, *(
            type_counts[name] for name in type_names
        ), inferred_type, max_length


def schema_drift(shop):
    for table, changes in group_by(
        shop.table_changes, lambda change: change.table
    ).items():
        previous = set(changes[0].data)
        changes_by_schema = group_by(changes, lambda change: frozenset(change.data))
        for version, (schema, group) in enumerate(changes_by_schema.items(), 1):
            drift = join_sorted_names(schema - previous), join_sorted_names(
                previous - schema
            )
            yield table, version, join_sorted_names(schema), len(group), group[
                0
            ].seq, group[-1].seq, *drift
            previous = schema


def rule_column_audit(shop):
    def normalize_name(name):
        return name.strip(" ").encode().lower()

    for table, rule in shop.final_rules.items():
        cells = [
            cell for c in shop.changes if c.table == table for cell in c.data.items()
        ]
        counts = Counter(name for name, _ in cells)
        non_null_counts = Counter(name for name, value in cells if value is not None)
        rule_columns = set(rule.listed()) - {""}
        for name in rule_columns | counts.keys():
            if name in counts:
                status = "kept" if name in rule_columns - {"op_type"} else "dropped"
            else:
                status = (
                    "misspelled"
                    if normalize_name(name) in map(normalize_name, counts)
                    else "unused"
                )
            yield table, name, status, name == rule.sink_row_key, counts[
                name
            ], non_null_counts[name]


def partition_offset_audit(shop):
    records = shop.table("topic_records")
    for key, rows in group_by(
        records, lambda row: (row["topic"], row["topic_partition"])
    ).items():
        size_by_offset = {row["topic_offset"]: len(row["value"] or b"") for row in rows}
        gaps = [
            high - low - 1
            for low, high in pairwise(sorted(size_by_offset))
            if high - low > 1
        ]
        offset_stats = (
            len(size_by_offset),
            len(rows) - len(size_by_offset),
            min(size_by_offset),
            max(size_by_offset),
        )
        yield *key, *offset_stats, len(gaps), sum(gaps), max(gaps, default=0), sum(
            size_by_offset.values()
        )


def keys_across_partitions(shop):
    for key, rows in group_by(
        shop.records("topic_db"), lambda row: decode(row["msg_key"])
    ).items():
        partitions = [row["topic_partition"] for row in rows]
        if key is not None and len(set(partitions)) > 1:
            yield key, len(set(partitions)), len(rows), _count_transitions(
                partitions
            ), partitions[-1]


def dimension_profile(shop):
    cells_by_column = group_by(
        shop.replayed.cells(), lambda cell: (cell[0], cell[2], cell[3])
    )
    for column, cells in cells_by_column.items():
        counts = Counter(cell[4] for cell in cells)
        top_value = min(counts, key=lambda value: (-counts[value], value))
        fill_rate = len(cells) / len(shop.replayed.keys_of(column[0]))
        length_range = min(map(len, counts)), max(map(len, counts))
        yield *column, len(cells), fill_rate, len(
            counts
        ), *length_range, top_value, counts[top_value]


def reconcile_with_source(shop):
    columns_by_table = {
        "user_info": ("name", "email", "user_level", "province_id", "balance"),
        "sku_info": ("name", "price", "stock", "brand_id", "is_sale"),
    }
    for table, columns in columns_by_table.items():
        sink = f"dim_{table}"
        source_rows = {str(row["id"]): row for row in shop.table(table)}
        sink_keys = set(shop.replayed.keys_of(sink))
        for key in source_rows.keys() ^ sink_keys:
            yield sink, key, "*", (
                "extra_row" if key in sink_keys else "missing_row"
            ), None, None
        for key in source_rows.keys() & sink_keys:
            for column in columns:
                pair = to_source_text(source_rows[key][column]), shop.replayed.value(
                    sink, key, column
                )
                if pair[0] != pair[1]:
                    yield sink, key, column, "wrong_value", *pair


def stale_null_cells(shop):
    nulled_at_seq = {}
    for write in (write for write in shop.writes if not write.is_delete):
        for name, value in write.kept.items():
            if value is None:
                nulled_at_seq.setdefault((*write.row, write.family, name), write.seq)
            else:
                nulled_at_seq.pop((*write.row, write.family, name), None)
    return [
        (*cell, nulled_at_seq[cell[:4]])
        for cell in shop.replayed.entries()
        if cell[:4] in nulled_at_seq
    ]


def key_change_leftovers(shop):
    key_changes = {}
    for write in (write for write in shop.writes if not write.is_delete):
        key_changes.pop(write.row, None)
        old_key = write.change.old.get(write.rule.sink_row_key)
        if write.change.type == "update" and old_key not in (None, write.key):
            key_changes[write.sink, old_key] = write
    tables = shop.replayed
    return [
        (*row, w.key, w.seq, len(tables[row]))
        for row, w in key_changes.items()
        if row in tables
    ]


def dangling_references(shop):
    foreign_keys = [
        ("sku", "spu_id", "spu"),
        ("sku", "brand_id", "brand"),
        ("sku", "category_id", "category"),
        ("spu", "brand_id", "brand"),
        ("category", "parent_id", "category"),
        ("user", "province_id", "province"),
    ]
    tables = shop.replayed
    deleted_at_seq = {write.row: write.seq for write in shop.writes if write.is_delete}
    for source, column, target in foreign_keys:
        sink, target_sink = f"dim_{source}_info", f"dim_{target}_info"
        counts = Counter(
            tables.value(sink, key, column) for key in tables.keys_of(sink)
        )
        for key, count in counts.items():
            if key is not None and (target_sink, key) not in tables:
                yield sink, column, key, count, deleted_at_seq.get((target_sink, key))


def commit_order_repairs(shop):
    def commit_order_key(write):
        return nulls_first_key(
            write.change.ts, write.change.xid, write.change.xoffset, write.seq
        )

    return shop.replayed.differences(
        shop.stored().apply(*sorted(shop.writes, key=commit_order_key))
    )


def write_effects(shop):
    tables = shop.stored()

    def apply_and_classify(write):
        before = tables.values_of(write.row)
        after = tables.apply(write).values_of(write.row)
        if write.is_delete:
            outcome = "deleted" if before else "nothing_to_delete"
        else:
            outcome = (
                "created"
                if not before
                else "changed" if after != before else "no_change"
            )
        return write.sink, write.change.type, outcome

    for key, writes in group_by(shop.writes, apply_and_classify).items():
        yield *key, len(writes), len({write.key for write in writes})


def hot_row_keys(shop):
    for sink, writes in group_by(shop.writes, lambda write: write.sink).items():
        writes_by_key = group_by(writes, lambda write: write.key)
        for rank, key in enumerate(
            sorted(writes_by_key, key=lambda key: (-len(writes_by_key[key]), key))[:10],
            1,
        ):
            writes_per_minute = Counter(
                f"{write.change.arrived_at:%F %R}" for write in writes_by_key[key]
            )
            count = len(writes_by_key[key])
            yield sink, rank, key, count, count / len(writes), max(
                writes_per_minute.values()
            )


def shared_sink_collisions(shop):
    for (sink, key), writes in group_by(
        shop.synced.routed, lambda write: write.row
    ).items():
        sources = [write.change.table for write in writes]
        if key is not None and len(set(sources)) > 1:
            yield sink, key, join_sorted_names(set(sources)), len(
                sources
            ), _count_transitions(sources), sources[-1]


def rule_change_losses(shop):
    for event, lost_rows in shop.synced.losses:
        sink = event.rule.sink_table
        restored_count = sum((sink, key) in shop.synced.tables for key in lost_rows)
        yield event.seq, event.op, sink, len(lost_rows), sum(
            map(len, lost_rows.values())
        ), restored_count


def rows_needing_bootstrap(shop):
    writes = get_keyed_writes(shop.changes, shop.final_rules)
    latest_changes = {write.row: write.change for write in writes}
    for row, cells in Tables().apply(*writes).items():
        if row not in shop.synced.tables:
            yield *row, latest_changes[row].table, latest_changes[row].seq, len(cells)


def _count_transitions(values):
    return sum(previous != current for previous, current in pairwise(values))


def _kind(value):
    if isinstance(value, JsonNumber):
        return "integer" if value.text.lstrip("-").isdigit() else "decimal"
    return {type(None): "null", bool: "boolean", str: "string"}.get(
        type(value), "nested"
    )
