import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import array_append

from dimsync.llm import queries
from dimsync.llm.packing import (
    pack_best_fit,
    build_sequences,
    pack_documents,
    pack_texts,
    sequence_costs,
)
from dimsync.llm.tokenizing import count_tokens, tokenize, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs,
    generate_text,
    sample_folder,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, create_dataframe, collect_rows

LENGTH_SCHEMA = "doc_id LONG, n_tokens LONG"


def validate_and_get_fill_ratio(placements, lengths, costs):
    """Assert each token is placed once and each sequence uses the cheapest capacity; return the fill ratio."""
    sequences = defaultdict(list)
    placed_tokens = defaultdict(int)
    for piece in sorted(placements.collect()):
        assert (
            piece.doc_offset == placed_tokens[piece.doc_id]
            and piece.doc_offset % max(costs) == 0
        )
        placed_tokens[piece.doc_id] += piece.n_tokens
        sequences[piece.sequence_id].append(piece)
    assert placed_tokens == lengths
    for pieces in sequences.values():
        used_tokens = 0
        for piece in sorted(pieces, key=lambda piece: piece.sequence_offset):
            assert piece.sequence_offset == used_tokens
            used_tokens += piece.n_tokens
        cheapest_capacity = min(
            (size for size in costs if size >= used_tokens), key=costs.get
        )
        assert {piece.capacity for piece in pieces} == {cheapest_capacity}
    return sum(lengths.values()) / sum(
        pieces[0].capacity for pieces in sequences.values()
    )


def test_best_fit_opens_bins_with_lowest_cost_per_token_and_downsizes():
    bins, offsets, capacities = pack_best_fit([13, 7, 6, 4, 3, 3], {4: 6, 8: 9, 16: 24})
    assert bins.tolist() == [0, 1, 2, 3, 0, 3]
    assert offsets.tolist() == [0, 0, 0, 0, 13, 4]
    assert capacities.tolist() == [16, 8, 8, 8]
    assert pack_best_fit([7, 3], {4: 6, 8: 9, 16: 24})[2].tolist() == [8, 4]


def test_assigns_items_by_best_fit_not_first_fit():
    assert pack_best_fit([5, 6, 4, 1], {10: 1})[0].tolist() == [0, 1, 1, 0]


def test_sharded_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = {
        n: 700 if n % 3 == 0 else int(rng.lognormvariate(6, 1.3)) + 1
        for n in range(6000)
    }
    lengths_df = create_dataframe(spark, lengths.items(), LENGTH_SCHEMA)
    packed = pack_documents(lengths_df, pieces_per_task=1000)
    assert validate_and_get_fill_ratio(packed, lengths, sequence_costs()) > 0.98
    assert_rows(
        pack_documents(lengths_df.repartition(7), pieces_per_task=1000),
        collect_rows(packed),
    )


def test_handles_edge_case_lengths(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 5), (4, 8), (4, 8), (5, 2), (5, 17)]
    lengths_df = with_conflicting_columns(
        create_dataframe(spark, rows, LENGTH_SCHEMA), "shard", "total", "capacity"
    )
    validate_and_get_fill_ratio(
        pack_documents(lengths_df, {4: 5, 8: 9}), {4: 8, 5: 17}, {4: 5, 8: 9}
    )
    assert pack_documents(lengths_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="at least one"):
        pack_documents(lengths_df, {})


def test_built_sequences_preserve_all_tokens(spark):
    docs = make_docs(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(n, 3 * n) for n in range(30))]
    )
    tokens = tokenize(docs, get_tokenizer_path())
    tokens = tokens.withColumn("token_ids", array_append("token_ids", 1))
    placements = pack_texts(docs, get_tokenizer_path(), sequence_costs([32, 64, 128]))
    sequences = {
        row.sequence_id: row
        for row in build_sequences(placements, tokens, -1).collect()
    }
    reconstructed = defaultdict(list)
    for piece in sorted(placements.collect()):
        token_ids = sequences[piece.sequence_id].token_ids
        assert len(token_ids) == piece.capacity
        reconstructed[piece.doc_id] += token_ids[piece.sequence_offset :][
            : piece.n_tokens
        ]
    assert reconstructed == {
        n: row.token_ids for n, row in collect_by_id(tokens).items()
    }
    assert all(
        set(row.token_ids[sum(row.piece_lengths) :]) <= {-1}
        for row in sequences.values()
    )


def test_sample_corpus_is_fully_packed(spark):
    token_counts = count_tokens(
        queries.load_documents(spark, sample_folder()), get_tokenizer_path()
    )
    lengths = {
        n: count + 1
        for n, count in collect_rows(token_counts.select("doc_id", "n_tokens"))
    }
    packed = queries.packed_sequences(spark, sample_folder())
    assert validate_and_get_fill_ratio(packed, lengths, sequence_costs()) > 0.99
