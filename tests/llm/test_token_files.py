import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from dimsync.llm import queries
from dimsync.llm.batches import sizes_to_offsets
from dimsync.llm.frame_blocks import decode_blocks, encode_blocks
from dimsync.llm.token_files import read_token_files, write_token_files
from dimsync.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    generate_text,
    sample_folder,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, create_dataframe, collect_rows
from tests.support.settings import spark_settings


def stored(rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    offset = 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        yield doc_id, offset, len(token_ids), token_ids
        offset += len(token_ids)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), min_size=1, max_size=40),
    st.integers(1, 12),
    st.sampled_from([0.1, 50, 90, 100]),
)
def test_blocks_round_trip(pattern, repeats, percentile):
    values = np.array(pattern, np.uint32).repeat(repeats)
    encoded, sizes = encode_blocks(values, percentile)
    assert sizes.sum() == len(encoded)
    assert (
        decode_blocks(encoded, sizes_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_outliers_are_encoded_as_exceptions_without_increasing_bit_width():
    values = 1000 + np.arange(128) % 8
    values[[5, 77]] = 1000 + 8 * 300, 1000 + 8 * 2
    encoded, _ = encode_blocks(values, 90)
    assert bytes(encoded[:7]) == (1000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert bytes(encoded[7 + 3 * 16 :]) == bytes([5, 44, 1, 77, 2, 0])
    assert len(encode_blocks(values, 100)[0]) == 7 + 12 * 16


def test_edge_case_rows_round_trip_across_multiple_shards(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 10 * n) for n in range(40)),
        generate_text(1, 700_000),
    ]
    rows = [(7 * n % 52 - 10, text) for n, text in enumerate(texts)] + [
        (3, "twice")
    ] * 2
    docs = create_dataframe(
        spark, [*rows, (None, "no id")], "doc_id LONG, text STRING"
    ).repartition(3)
    output_dir = str(tmp_path / "a corpus")
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, small_batch_conf):
        docs = with_conflicting_columns(docs, "start", "file")
        manifest = write_token_files(
            docs, output_dir, get_tokenizer_path(), 1, shard_tokens=1000
        )
    expected = list(stored(rows))
    assert manifest.count() > 8
    assert sorted(collect_rows(read_token_files(spark, output_dir))) == expected
    rows_in_range = sorted(
        collect_rows(read_token_files(spark, output_dir, between=(3, 9)))
    )
    assert rows_in_range == [row for row in expected if 3 <= row[0] <= 9]


def test_range_partitioned_input_is_not_shuffled(spark, tmp_path):
    docs = spark.range(30, numPartitions=5).selectExpr(
        "100 - id AS doc_id", "string(id) AS text"
    )
    manifest = write_token_files(docs, str(tmp_path), get_tokenizer_path(), 1)
    assert_rows(
        manifest.select("first_doc_id", "n_docs"), [(n, 6) for n in range(71, 100, 6)]
    )
    assert sorted(collect_rows(read_token_files(spark, str(tmp_path)))) == list(
        stored(collect_rows(docs))
    )


def test_reads_only_complete_committed_shards(spark, tmp_path):
    docs = make_docs(spark, ["one", "two"])
    shard = write_token_files(docs, str(tmp_path), get_tokenizer_path(), 1).first()
    shard_bytes = (tmp_path / shard.file).read_bytes()
    # Truncate the file to simulate a partial write from a lost executor.
    (tmp_path / "shards" / "abandoned.pfor").write_bytes(shard_bytes[:-5])
    assert read_token_files(spark, str(tmp_path)).count() == 2
    with pytest.raises(FileExistsError, match="already exists"):
        write_token_files(docs, str(tmp_path), get_tokenizer_path(), 1)
    (tmp_path / shard.file).write_bytes(shard_bytes[:-5])
    with pytest.raises(PythonException, match="not a whole token file"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_corpus_round_trips(spark, tmp_path):
    assert (
        write_token_files(
            make_docs(spark, []), str(tmp_path), get_tokenizer_path(), 1
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_corpus_checksums_match_reference(spark):
    docs = collect_rows(
        queries.load_documents(spark, sample_folder()).select("doc_id", "text")
    )
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in stored(docs)]
    assert_rows(queries.stored_token_ids(spark, sample_folder()), expected)
