"""Tests for namespaces and batch-written tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from dimsync.sinks.batched import Span
from dimsync.sinks.dimensions import CELL_SCHEMA, DimensionTables
from dimsync.sinks.namespace import Namespace, to_safe_identifier
from dimsync.sinks.tables import AppendTable, RetractableTable, UpsertTable
from tests.support.compare import assert_rows, create_dataframe

KEY_VALUE_SCHEMA = "key BIGINT, value STRING"
EDGE_CASE_TABLE_NAMES = [
    "dim_a",
    "DIM_A",
    "../dim_a",
    "dim a`; DROP DATABASE x",
    "",
    "表",
    "a" * 300,
]


def get_namespace_path(namespace):
    return Path(namespace.folder.location.removeprefix("file:"))


def create_one_cell_per_sink(spark, sinks):
    return create_dataframe(
        spark, [(sink, "1", "info", "name", sink) for sink in sinks], CELL_SCHEMA
    )


def test_edge_case_names_map_to_distinct_tables_inside_namespace(spark, namespace):
    names = [*EDGE_CASE_TABLE_NAMES, to_safe_identifier("DIM_A")]
    dimensions = DimensionTables(namespace)
    dimensions.load(create_one_cell_per_sink(spark, names), names)
    assert len(spark.catalog.listTables(namespace.name)) == len(names)
    for name in names:
        assert_rows(namespace.read(name).select("value"), [(name,)])
        location = get_namespace_path(namespace) / namespace.path(name)
        assert location.resolve().parent == get_namespace_path(namespace).resolve()


def test_create_sink_preserves_data_and_drop_sink_deletes_it(spark, namespace):
    dimensions = DimensionTables(namespace)
    dimensions.load(create_one_cell_per_sink(spark, ["dim_a"]), ["dim_a"])
    dimensions.create_sink("dim_a", "other")
    assert dimensions.cells().count() == 1
    dimensions.drop_sink("dim_a")
    dimensions.drop_sink("dim_a")
    assert dimensions.names() == []
    assert not list(get_namespace_path(namespace).rglob("*.parquet"))
    dimensions.create_sink("dim_a", "it's \\ ${odd}")
    assert dimensions.cells().count() == 0
    properties = spark.sql(
        f"SHOW TBLPROPERTIES {namespace.sql_name('dim_a')}"
    ).collect()
    assert dict(properties)["family"] == "it's \\ ${odd}"


def test_drop_sink_rejects_non_dimension_table(spark, namespace):
    namespace.replace("report", spark.range(3))
    with pytest.raises(ValueError, match="not a dimension table"):
        DimensionTables(namespace).drop_sink("report")
    assert namespace.read("report").count() == 3


def test_externally_created_table_is_not_modified(spark, namespace):
    spark.range(3).write.saveAsTable(namespace.sql_name("theirs"))
    dimensions = DimensionTables(namespace)
    dimensions.drop_sink("theirs")
    with pytest.raises(ValueError, match="was not created here"):
        dimensions.create_sink("theirs", "info")
    assert namespace.read("theirs").count() == 3


def test_namespace_rejects_existing_database_at_different_location(
    spark, namespace, tmp_path
):
    with pytest.raises(ValueError, match="already exists outside"):
        Namespace(spark, namespace.name, str(tmp_path))


def test_namespace_with_spaces_in_location_can_be_reopened(spark, namespace, tmp_path):
    name = f"{namespace.name}_spaced"
    location = str(tmp_path / "my warehouse")
    AppendTable(Namespace(spark, name, location), "log", "id BIGINT").write(
        spark.range(2), 0
    )
    reopened = Namespace(spark, name, location + "/")
    assert_rows(AppendTable(reopened, "log", "id BIGINT").read(), [(0,), (1,)])
    assert reopened.read("log").count() == 2


def test_load_fails_on_rows_for_unknown_table(spark, namespace):
    with pytest.raises(Exception, match="no such table: dim_b"):
        DimensionTables(namespace).load(
            create_one_cell_per_sink(spark, ["dim_b"]), ["dim_a"]
        )


def test_failed_load_preserves_existing_data(spark, namespace):
    dimensions = DimensionTables(namespace)
    cells_df = create_one_cell_per_sink(spark, ["dim_a", "dim_b"])
    dimensions.load(cells_df, ["dim_a", "dim_b"])
    failing_expr = when(col("sink_table") == "dim_a", "new").otherwise(
        raise_error("stopped")
    )
    with pytest.raises(Exception, match="stopped"):
        dimensions.load(cells_df.repartition(2).withColumn("value", failing_expr))
    assert_rows(dimensions.cells().select("value"), [("dim_a",), ("dim_b",)])


def test_replace_partitions_overwrites_only_specified_partitions(spark, namespace):
    days = [date(2025, 3, day_of_month) for day_of_month in (1, 2, 3)]

    def replace_partitions(rows, partition_values):
        df = create_dataframe(spark, rows, "day DATE, note STRING")
        return namespace.replace_partitions("daily", df, "day", partition_values)

    replace_partitions([(day, "first") for day in days], days)
    result_df = replace_partitions([(days[0], "unasked"), (days[1], "again")], days[1:])
    assert_rows(result_df, [(days[0], "first"), (days[1], "again")])


@pytest.mark.parametrize("how", ["whole", "partitioned", "some partitions"])
def test_failed_replace_preserves_existing_data(spark, namespace, how):
    def replace_report(df):
        if how == "some partitions":
            return namespace.replace_partitions("report", df, "value", ["a/b", "c"])
        return namespace.replace(
            "report", df, "value" if how == "partitioned" else None
        )

    original_rows = [(1, "a/b"), (2, "c"), (3, "c")]
    original_df = create_dataframe(spark, original_rows, KEY_VALUE_SCHEMA).repartition(
        2
    )
    replace_report(original_df)
    with pytest.raises(Exception, match="stopped"):
        replace_report(
            original_df.withColumn(
                "key", expr("IF(key < 3, -key, raise_error('stopped'))")
            )
        )
    assert_rows(namespace.read("report"), original_rows)
    assert_rows(
        replace_report(namespace.read("report").filter("key = 1")), original_rows[:1]
    )


def test_sql_query_returns_only_current_cells_and_fails_for_dropped_sink(
    spark, namespace
):
    dimensions = DimensionTables(namespace)
    query = f"SELECT * FROM {namespace.name}.dim_a"
    dimensions.load(create_one_cell_per_sink(spark, ["dim_a"]), ["dim_a"])
    changes = [
        ("dim_a", "1", "info", "name", "new", [5]),
        ("dim_a", "1", "info", "name", "late", [4]),
        ("dim_a", "2", None, None, None, [7]),
        ("dim_a", "2", "info", "name", "deleted", [6]),
    ]
    for batch_id, change in enumerate(changes):
        dimensions.write(
            create_dataframe(spark, [change], f"{CELL_SCHEMA}, seq ARRAY<BIGINT>"),
            batch_id,
        )
    assert_rows(spark.sql(query), [changes[0][:5]])
    dimensions.drop_sink("dim_a")
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        spark.sql(query)


def test_replace_allows_schema_change(spark, namespace):
    namespace.replace("report", spark.range(3))
    assert_rows(namespace.replace("report", spark.range(1)), [(0,)])
    assert_rows(
        namespace.replace(
            "report", create_dataframe(spark, [(1, "a")], KEY_VALUE_SCHEMA)
        ),
        [(1, "a")],
    )


def test_compaction_preserves_rows_and_limits_partition_count(spark, namespace):
    table = AppendTable(namespace, "log", "id BIGINT")
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 9]:
        table.compact_before(batch_id, every=3)
        table.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert table.spans() == {"log": [Span(0, 8), Span(9, 9)]}
    assert_rows(table.read(), [(batch_id,) for batch_id in range(10)])
    assert namespace.read("log").count() == 10


def test_stale_partition_after_compaction_is_ignored_then_dropped(spark, namespace):
    table = AppendTable(namespace, "log", "id BIGINT")
    table.write(spark.range(2), Span(0, 1))
    table.write(spark.range(1), 0)
    assert_rows(table.read(), [(0,), (1,)])
    table.compact_before(2, every=2)
    assert_rows(namespace.read("log"), [(0,), (1,)])


def test_upsert_keeps_latest_row_per_key(spark, namespace):
    table = UpsertTable(namespace, "latest", KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_dataframe(spark, [(1, "z"), (2, "b")], KEY_VALUE_SCHEMA), 0)
    table.upsert(create_dataframe(spark, [(1, None)], KEY_VALUE_SCHEMA), 1)
    assert_rows(table.rows(), [(1, None), (2, "b")])
    assert_rows(table.rows(before=1), [(1, "z"), (2, "b")])


def test_revise_writes_only_changed_rows(spark, namespace):
    table = RetractableTable(namespace, "revised", KEY_VALUE_SCHEMA, ["key"])
    table.revise(
        table.rows(),
        create_dataframe(spark, [(1, "a"), (2, None)], KEY_VALUE_SCHEMA),
        0,
    )
    table.revise(
        table.rows(),
        create_dataframe(spark, [(1, "b"), (2, None)], KEY_VALUE_SCHEMA),
        1,
    )
    assert_rows(table.rows(), [(1, "b"), (2, None)])
    assert_rows(table.written_by(1), [(1, "a", -1), (1, "b", 1)])
