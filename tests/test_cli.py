"""End-to-end tests for the CLI commands."""

import pytest

from dimsync.cli import main
from dimsync.sinks.dimensions import DimensionTables
from tests.model import audits, sync
from tests.model.shop import Tables
from tests.support.compare import assert_rows

STREAM_ARGS = "--name nightly --checkpoints {scratch} --catch-up"
FEED_ARGS = "--changes {shop}/change_log.parquet --rule-feed {shop}/rule_log.parquet"
TOPIC_ARGS = "--archive {shop}/topic_records.parquet --topic topic_db --start earliest"
COMMANDS = {
    "sync": (
        f"{STREAM_ARGS} {FEED_ARGS} --initial-cells {{shop}}/dim_cells.parquet",
        sync.sync_dimensions,
    ),
    "sync-topic": (
        f"{STREAM_ARGS} {TOPIC_ARGS} --batch-bytes 1000000",
        sync.sync_topic_records,
    ),
    "backfill": (FEED_ARGS, sync.backfill_dimensions),
    "bootstrap": (
        "user_info={shop}/user_info.parquet sku_info={shop}/sku_info.parquet "
        "--messages {scratch}/messages",
        sync.bootstrap_dimensions,
    ),
    "merge-daily": (
        "--changes {shop}/change_log.parquet --until 2030-01-01",
        lambda shop: Tables().apply(*shop.writes).cells(),
    ),
}


@pytest.mark.parametrize("command", COMMANDS)
def test_command_populates_namespace(sample_shop, namespace, tmp_path, capsys, command):
    options, get_expected = COMMANDS[command]
    options += " --database shop --rules {shop}/rule_snapshot.parquet"
    args = [
        arg.format(shop=sample_shop.folder, scratch=tmp_path) for arg in options.split()
    ]
    namespace_args = [
        "--namespace",
        namespace.name,
        "--location",
        namespace.folder.location,
    ]
    main([command, *namespace_args, *args])
    assert_rows(
        DimensionTables(namespace).cells().drop("seq"), get_expected(sample_shop)
    )
    main(["show", *namespace_args])
    assert "dim_user_info" in capsys.readouterr().out
    main(["show", *namespace_args, "dim_sku_info", "1"])
    assert capsys.readouterr().out.count("price|") == 1


def test_lists_and_runs_builtin_queries(spark, sample_shop, tmp_path, capsys):
    main(["list"])
    assert "late_changes" in capsys.readouterr().out
    main(
        ["run", "late_changes", sample_shop.folder, "--output", str(tmp_path / "late")]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "late")), audits.late_changes(sample_shop)
    )
