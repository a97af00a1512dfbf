"""Tests for compacting a write log to the latest cell entries."""

import random

from dimsync.operators.cells import compact_writes, get_latest_entries, settle
from tests.support.compare import assert_rows, create_dataframe, collect_rows
from tests.support.metrics import count_operator_output_rows

WRITES_SCHEMA = (
    "seq BIGINT, op_type STRING, sink_table STRING, row_key STRING, family STRING, "
    "kept MAP<STRING, STRING>"
)


def test_overwritten_puts_are_never_unpivoted(spark):
    def make_put(seq):
        values = {"id": "1", "stock": str(seq), "name": "lamp" if seq < 10 else None}
        return seq, "update", "articles", "1", "info", values

    writes_df = create_dataframe(spark, map(make_put, range(1000)), WRITES_SCHEMA)
    expected = [("id", "1", 999), ("stock", "999", 999), ("name", "lamp", 9)]
    assert_rows(compact_writes(writes_df).select("qualifier", "value", "seq"), expected)
    assert count_operator_output_rows(compact_writes(writes_df), "GenerateExec") == 6


def test_write_level_compaction_matches_cell_level_compaction(spark):
    pick = random.Random(1).choice

    def make_write():
        values = {
            name: pick([None, "", "x", "y"])
            for name in "abcd"
            if pick([True, True, False])
        }
        op_type = pick(["delete", *["insert", "update"] * 5])
        return (
            pick([None, *range(8)]),
            op_type,
            pick("st"),
            str(pick(range(80))),
            pick("fg"),
            values,
        )

    writes_df = create_dataframe(
        spark, [make_write() for _ in range(3000)], WRITES_SCHEMA
    )
    assert_rows(
        compact_writes(writes_df), collect_rows(settle(get_latest_entries(writes_df)))
    )
