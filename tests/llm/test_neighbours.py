import math

import duckdb
import numpy as np
import pytest

from dimsync.llm import queries
from dimsync.llm.neighbours import (
    SearchPartitioning,
    replicate_to_blocks,
    top_inner_products,
)
from tests.llm.corpus import sample_folder, with_conflicting_columns
from tests.support.compare import assert_rows, create_dataframe

VECTOR_SCHEMA = "vec_id LONG, vector ARRAY<LONG>"
SMALL_TASK_LAYOUT = SearchPartitioning(
    pivots=40, queries_per_task=10, rows_per_task=100
)


def brute_force_neighbours(query_rows, data_rows, k, exclude_own=True):
    for query_id, query in query_rows:
        candidates = [
            row for row in data_rows if not (exclude_own and row[0] == query_id)
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in candidates
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def generate_vectors(distribution):
    rng = np.random.default_rng(1)
    datasets = {
        "clusters": 1000 * np.eye(8, dtype=int)[rng.integers(8, size=800)]
        + rng.integers(-20, 20, (800, 8)),
        "lengths": rng.integers(-9, 9, (800, 6)) * rng.integers(0, 50, (800, 1)),
        "ties": rng.integers(-1, 2, (800, 3)),
        "one_common": np.where(
            rng.random((800, 1)) < 0.6, 7, rng.integers(-9, 9, (800, 5))
        ),
    }
    return list(enumerate(datasets[distribution].tolist()))


@pytest.mark.parametrize("shape", ["clusters", "lengths", "ties", "one_common"])
def test_search_matches_brute_force(spark, shape):
    rows = generate_vectors(shape)
    data = create_dataframe(spark, rows, VECTOR_SCHEMA)
    actual = top_inner_products(
        data.filter("vec_id % 10 = 0"), data, 5, True, SMALL_TASK_LAYOUT
    )
    assert_rows(actual, brute_force_neighbours(rows[::10], rows, 5))


def test_pruning_limits_replication_of_clustered_data(spark):
    data = create_dataframe(spark, generate_vectors("clusters"), VECTOR_SCHEMA)
    blocks = replicate_to_blocks(
        data.filter("vec_id % 10 = 0"), data, 5, SMALL_TASK_LAYOUT
    )
    num_query_blocks = (
        blocks.filter("is_query").select("group", "query_block").distinct().count()
    )
    assert blocks.filter("NOT is_query").count() < 0.35 * num_query_blocks * 800


def test_frequent_vector_is_spread_across_blocks_to_avoid_skew(spark):
    data = create_dataframe(spark, generate_vectors("one_common"), VECTOR_SCHEMA)
    blocks = replicate_to_blocks(
        data.filter("vec_id % 5 = 0"), data, 5, SMALL_TASK_LAYOUT
    )
    block_sizes = blocks.groupBy("group", "query_block", "data_block").count()
    assert block_sizes.agg({"count": "max"}).first()[0] < 160


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, []),
        (2, [3]),
        (3, [2**30 + 1, 2**30 + 1, 5]),
        (4, [0, 0]),
    ]
    ignored_rows = [(5, None), (6, [1, None]), (None, [9, 9]), (0, [1, 2]), (2, [4])]
    data = with_conflicting_columns(
        create_dataframe(spark, valid_rows + ignored_rows, VECTOR_SCHEMA),
        "cell",
        "score",
        "group",
    )
    assert_rows(
        top_inner_products(data, data, 9),
        brute_force_neighbours(valid_rows, valid_rows, 9, False),
    )
    assert top_inner_products(data.limit(0), data, 5).count() == 0
    assert top_inner_products(data, data.limit(0), 5).count() == 0
    single_vector = data.filter("vec_id = 0")
    assert (
        top_inner_products(single_vector, single_vector, 5, exclude_own=True).count()
        == 0
    )


def test_scores_floats_as_doubles_and_ignores_non_finite_vectors(spark, tmp_path):
    valid_rows = [(0, [0.5, -0.25]), (1, [1.5, 2.0]), (2, [-0.001, 8.0])]
    rows = valid_rows + [
        (50, [math.nan, 1.0]),
        (3, [math.inf, 1.0]),
        (4, [None, 1.0]),
        (100, None),
    ]
    data = create_dataframe(spark, rows, "vec_id LONG, vector ARRAY<DOUBLE>")
    actual = top_inner_products(data.filter("vec_id = 0"), data, 2)
    assert_rows(
        actual, brute_force_neighbours(valid_rows[:1], valid_rows, 2, exclude_own=False)
    )
    data.toDF("vec_id", "embedding").write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(0, 1, 1, 128 * 384 - 64 * 512), (0, 2, 2, -128 - 64 * 2048)]
    assert_rows(queries.nearest_embeddings(spark, str(tmp_path)), expected)


def test_sample_embeddings_match_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_folder('sf0.1')}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.execute(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert_rows(queries.nearest_embeddings(spark, sample_folder("sf0.1")), expected)
