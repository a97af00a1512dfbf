"""Every exact query matches the record-at-a-time reference model and its SQL equivalent."""

import importlib
from datetime import datetime, timezone

import duckdb
import pytest

from dimsync.queries import sql
from dimsync.queries.catalog import discover_queries
from dimsync.queries.shop import SCHEMAS
from tests.support.compare import assert_rows
from tests.support.parallel import started_ahead

QUERIES = discover_queries()
APPROXIMATE_QUERIES = {
    "approx_distinct_keys",
    "approx_hot_keys",
    "approx_key_splits",
    "approx_lag_quantiles",
    "detect_feed_anomalies",
    "forecast_change_volume",
}


def get_reference_model(name):
    module = QUERIES[name].__module__.replace("dimsync.queries", "tests.model")
    return getattr(importlib.import_module(module), name)


def assert_matches_sql(result_df, statement, data_dir):
    def as_utc(value):
        return (
            value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value
        )

    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        rows = connection.execute(statement).fetchall()
        assert result_df.columns == [column[0] for column in connection.description]
    assert_rows(result_df, (map(as_utc, row) for row in rows))


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_shop, unruly_shop, empty_shop):
    shops = {"sample": sample_shop, "unruly": unruly_shop, "empty": empty_shop}

    def check_query(name, data):
        result_df = QUERIES[name](spark, shops[data].folder)
        assert_rows(result_df, get_reference_model(name)(shops[data]))
        if data == "sample" and name in sql.names():
            assert_matches_sql(result_df, sql.build_statement(name), sample_shop.folder)

    with started_ahead(request, test_query_result, check_query) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "unruly", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
)
def test_query_result(request, outcomes, name, data):
    outcomes[request.node.nodeid].result()


def test_all_sql_belongs_to_an_exact_query():
    assert set(sql.names()) <= QUERIES.keys() - APPROXIMATE_QUERIES
