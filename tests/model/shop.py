"""In-memory reference model of a shop's tables, with a sequential implementation of the sync."""

from collections import defaultdict
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.model.values import decode, from_epoch, parse, texts, whole

CHANGE_TYPES = ("insert", "update", "delete", "bootstrap-insert")


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_first_per_key(items, key):
    return [group[0] for group in group_by(items, key).values()]


class Message:
    def __init__(self, seq, arrived_at, value):
        self.seq = seq
        self.arrived_at = arrived_at
        self.value = value
        parsed = parse(value)
        self.raw = parsed if isinstance(parsed, dict) else {}
        has_valid_payload = isinstance(self.raw.get("data"), dict | None)
        self.malformed = not isinstance(parsed, dict) or not has_valid_payload
        self.members = texts(parsed)
        self.database, self.table, self.type = map(
            self.members.get, ("database", "table", "type")
        )
        self.ts, self.xid, self.xoffset = (
            whole(self.members.get(name)) for name in ("ts", "xid", "xoffset")
        )
        self.time = from_epoch(self.ts)
        self.data, self.old = texts(self.raw.get("data")), texts(self.raw.get("old"))
        self.id = self.data.get("id")
        self.is_ours = not self.malformed and self.database == "shop"
        self.is_change = self.is_ours and self.type in CHANGE_TYPES and bool(self.data)

    def size_of(self, field_name):
        row_image = self.raw.get(field_name)
        return len(row_image) if isinstance(row_image, dict) else None


class Rule(NamedTuple):
    source_table: str
    sink_table: str
    sink_columns: str
    sink_family: str
    sink_row_key: str

    @classmethod
    def of(cls, row):
        return cls(*map(row.get, cls._fields))

    def listed(self):
        return [] if self.sink_columns is None else self.sink_columns.split(",")

    def keep(self, data):
        return {
            name: data[name]
            for name in data
            if name in self.listed() and name != "op_type"
        }


class RuleEvent(NamedTuple):
    seq: int
    arrived_at: object
    op: str
    rule: Rule


class RoutedChange:
    def __init__(self, change, rule, rule_seq=None):
        self.change = change
        self.rule = rule
        self.rule_seq = rule_seq
        self.seq = change.seq
        self.sink = rule.sink_table
        self.family = rule.sink_family
        self.kept = rule.keep(change.data)
        self.key = self.kept.get(rule.sink_row_key) or None
        self.row = self.sink, self.key
        self.is_delete = change.type == "delete"
        self.sets = (
            {}
            if self.is_delete
            else {k: v for k, v in self.kept.items() if v is not None}
        )


class Tables(dict):
    """Sink table state, stored as {(sink, row key): {(family, qualifier): (value, seq)}}."""

    def apply(self, *writes):
        for write in writes:
            if write.is_delete:
                self.pop(write.row, None)
            for name, value in write.sets.items():
                self.setdefault(write.row, {})[write.family, name] = value, write.seq
        return self

    def values_of(self, row):
        return {column: value for column, (value, _) in self.get(row, {}).items()}

    def value(self, sink, key, column):
        return self.values_of((sink, key)).get(("info", column))

    def keys_of(self, sink):
        return [key for table, key in self if table == sink]

    def entries(self):
        return [
            (*row, *column, *self[row][column]) for row in self for column in self[row]
        ]

    def cells(self):
        return [entry[:5] for entry in self.entries()]

    def differences(self, other):
        left, right = (
            {cell[:4]: cell[4] for cell in tables.cells()} for tables in (self, other)
        )
        comparisons = (
            (*cell, left.get(cell), right.get(cell))
            for cell in left.keys() | right.keys()
        )
        return [
            comparison for comparison in comparisons if comparison[4] != comparison[5]
        ]


@dataclass
class SyncOutcome:
    tables: Tables
    creators: dict = field(default_factory=dict)
    drop_counts: dict = field(default_factory=dict)
    losses: list = field(default_factory=list)
    rejects: list = field(default_factory=list)
    routed: list = field(default_factory=list)
    in_force: dict = field(default_factory=dict)

    def take_event(self, event):
        sink = event.rule.sink_table
        self.drop_counts.setdefault(sink, 0)
        if event.op not in ("r", "c"):
            self.drop_counts[sink] += self.creators.pop(sink, None) is not None
            lost_rows = {
                key: self.tables.pop((sink, key)) for key in self.tables.keys_of(sink)
            }
            self.losses.append((event, lost_rows))
        if event.op == "d":
            self.in_force.pop(event.rule.source_table, None)
        else:
            self.in_force[event.rule.source_table] = event
            self.creators.setdefault(sink, event)

    def take_message(self, message):
        if message.malformed:
            self.rejects.append((message.seq, "malformed", None, message.value))
        elif message.is_change and (event := self.in_force.get(message.table)):
            write = RoutedChange(message, event.rule, event.seq)
            self.routed.append(write)
            if reject_reason := self._objection(write):
                self.rejects.append(
                    (message.seq, reject_reason, write.sink, message.value)
                )
            else:
                self.tables.apply(write)

    def _objection(self, write):
        if write.key is None:
            return "missing_row_key"
        if write.sink not in self.creators:
            return "missing_table"
        if (
            not write.is_delete
            and write.family != self.creators[write.sink].rule.sink_family
        ):
            return "unknown_family"
        return None


def parse_rule_event(text):
    record = parse(text)
    op = texts(record).get("op")
    row_image = isinstance(record, dict) and record.get(
        "before" if op == "d" else "after"
    )
    return op, Rule.of(texts(row_image))


def replay_rule_events(events):
    latest_events = {event.rule.source_table: event for event in events}
    return {
        table: event.rule for table, event in latest_events.items() if event.op != "d"
    }


def route(messages, rules):
    matched_changes = (
        message for message in messages if message.is_change and message.table in rules
    )
    return [RoutedChange(change, rules[change.table]) for change in matched_changes]


def get_keyed_writes(messages, rules):
    return [write for write in route(messages, rules) if write.key is not None]


class ShopModel:
    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def messages(self):
        rows = sorted(self.table("change_log"), key=lambda row: row["seq"])
        return [Message(row["seq"], row["arrived_at"], row["value"]) for row in rows]

    @cached_property
    def changes(self):
        return [message for message in self.messages if message.is_change]

    @cached_property
    def table_changes(self):
        return [change for change in self.changes if change.table is not None]

    @cached_property
    def keyed_changes(self):
        return [change for change in self.table_changes if change.id is not None]

    @cached_property
    def preload(self):
        rules = sorted(map(Rule.of, self.table("rule_snapshot")))
        return [RuleEvent(None, None, "r", rule) for rule in rules]

    @cached_property
    def events(self):
        events = []
        for row in sorted(self.table("rule_log"), key=lambda row: row["seq"]):
            op, rule = parse_rule_event(row["value"])
            if None not in (rule.source_table, rule.sink_table, rule.sink_family):
                events.append(RuleEvent(row["seq"], row["arrived_at"], op, rule))
        return events

    @cached_property
    def rules(self):
        return replay_rule_events(self.preload)

    @cached_property
    def final_rules(self):
        return replay_rule_events(self.preload + self.events)

    @cached_property
    def writes(self):
        return get_keyed_writes(self.changes, self.rules)

    @cached_property
    def replayed(self):
        return self.stored().apply(*self.writes)

    @cached_property
    def synced(self):
        return self.sync(self.events, self.messages)

    def stored(self):
        tables = Tables()
        for cell in self.table("dim_cells"):
            row = tables.setdefault((cell["sink_table"], cell["row_key"]), {})
            row[cell["family"], cell["qualifier"]] = cell["value"], None
        return tables

    def sync(self, events, messages):
        outcome = SyncOutcome(self.stored())
        for record in self.preload + sorted(
            events + messages, key=lambda record: record.seq
        ):
            (
                outcome.take_event
                if isinstance(record, RuleEvent)
                else outcome.take_message
            )(record)
        return outcome

    def records(self, topic=None):
        def get_position(row):
            return (
                row["appended_at"],
                row["topic_partition"],
                row["topic_offset"],
                row["topic"],
            )

        rows = (
            row for row in self.table("topic_records") if topic in (None, row["topic"])
        )
        return sorted(get_first_per_key(rows, get_position), key=get_position)

    def topic_messages(self):
        indexed_records = enumerate(self.records("topic_db"))
        return [
            Message(seq, row["appended_at"], decode(row["value"]))
            for seq, row in indexed_records
        ]

    def first_inserts(self, table):
        inserts = (
            c for c in self.keyed_changes if (c.table, c.type) == (table, "insert")
        )
        return {
            change.id: change
            for change in get_first_per_key(inserts, lambda change: change.id)
        }

    def first_turns(self, table, column, status):
        updates = (
            c for c in self.keyed_changes if (c.table, c.type) == (table, "update")
        )
        transitions = (
            c for c in updates if c.data.get(column) == status and column in c.old
        )
        return {
            change.id: change
            for change in get_first_per_key(transitions, lambda change: change.id)
        }

    def with_tables_before(self, facts):
        """Yield each fact with the replayed tables as they were just before it."""
        tables = self.stored()
        for record in sorted([*facts, *self.writes], key=lambda record: record.seq):
            if isinstance(record, RoutedChange):
                tables.apply(record)
            else:
                yield record, tables
