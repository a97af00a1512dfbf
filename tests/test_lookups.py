"""Point lookups scan only a small fraction of a large table."""

import pytest
from pyspark.sql.functions import col

from dimsync.plans.pruning import build_key_filter
from dimsync.sinks.dimensions import DimensionTables
from dimsync.sinks.tables import AppendTable
from tests.support.compare import assert_rows, create_dataframe
from tests.support.metrics import count_scanned_rows

SIZE = 300_000


def test_lookups_scan_few_rows_after_writes_and_compaction(spark, namespace):
    def create_cells(qualifier):
        key_exprs = "'dim_a' AS sink_table", "string(id) AS row_key", "'info' AS family"
        cell_exprs = (
            f"'{qualifier}' AS qualifier",
            "string(-id) AS value",
            "array(1L) AS seq",
        )
        return spark.range(SIZE).repartition(2).selectExpr(*key_exprs, *cell_exprs)

    keys = ["7", "150000", "299999"]
    lookup_keys = [("dim_a", key) for key in (*keys, "7", "07", None)] + [
        ("dim_b", "7")
    ]
    requests_df = create_dataframe(
        spark, lookup_keys, "sink_table STRING, row_key STRING"
    )
    misses = [(*row, "", "", None, False) for row in (("dim_a", "07"), ("dim_b", "7"))]

    def assert_pruned_lookup(*qualifiers):
        hits = [
            ("dim_a", k, "info", name, f"-{k}", True)
            for k in keys
            for name in qualifiers
        ]
        assert_rows(dimensions.look_up(requests_df), hits + misses)
        assert (
            0
            < count_scanned_rows(dimensions.look_up(requests_df))
            < 0.03 * SIZE * len(qualifiers)
        )

    dimensions = DimensionTables(namespace)
    dimensions.load(create_cells("a"), ["dim_a"])
    assert_pruned_lookup("a")
    for batch_id, qualifier in enumerate("bc"):
        dimensions.write(create_cells(qualifier), batch_id)
    assert_pruned_lookup(*"abc")
    dimensions.compact_before(2, every=2)
    assert_pruned_lookup(*"abc")
    assert (
        count_scanned_rows(namespace.read("dim_a").filter("row_key = '7'"))
        < 0.01 * SIZE
    )


@pytest.mark.parametrize("count", [30, 3000])
def test_outlier_keys_do_not_widen_scan(spark, namespace, count):
    table = AppendTable(namespace, "lines", "order_id STRING", sort_by=["order_id"])
    table.load(spark.range(SIZE).select(col("id").cast("STRING").alias("order_id")))
    existing_keys = [str(key) for key in (7, 99_999, *range(250_000, 250_000 + count))]
    batch_df = create_dataframe(
        spark, zip([*existing_keys, "", "odd", None]), "order_id STRING"
    )
    pruned_df = table.read().filter(build_key_filter(batch_df, "order_id"))
    assert_rows(pruned_df.join(batch_df, "order_id"), zip(existing_keys))
    assert count_scanned_rows(pruned_df) < 0.03 * SIZE
