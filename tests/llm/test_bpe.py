import hashlib
import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimsync.llm import bpe, queries
from dimsync.llm.bpe import BpeCodec, decode_ids, encode_texts
from dimsync.llm.tokenizing import (
    TOKEN_IDS_TYPE,
    TokenIdCache,
    TextEncoder,
    get_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    noise,
    generate_text,
    sample_folder,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, create_dataframe, collect_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@cache
def codecs(name):
    path = get_tokenizer_path(name)
    return Tokenizer.from_file(path), BpeCodec(path), TextEncoder(path)


def reference_round_trip(name, text):
    tokenizer = codecs(name)[0]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text() | st.text("aeTh's1 \n.,<|>éÉß\u0301Σ"), min_size=1, max_size=5)
)
def test_codec_matches_reference_tokenizer(name, texts):
    _, codec, encoder = codecs(name)
    ids = codec.encode(pa.array(texts))
    expected = [reference_round_trip(name, text) for text in texts]
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == expected
    assert encoder.encode(pa.array(texts)) == ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_handles_edge_case_long_and_duplicate_rows(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        noise(2, 2000, "etaoinsh").replace(" ", ""),
    ]
    docs = with_conflicting_columns(make_docs(spark, texts), "token_ids", "decoded")
    path = get_tokenizer_path(name)
    result = decode_ids(encode_texts(docs.union(docs), path), path)
    expected = [
        (doc_id, *reference_round_trip(name, text)) for doc_id, text in enumerate(texts)
    ]
    assert sorted(
        collect_rows(result.select("doc_id", "token_ids", "decoded"))
    ) == sorted(expected * 2)
    assert encode_texts(docs.limit(0), path).count() == 0


def test_splits_word_at_unmergeable_byte_pairs(monkeypatch):
    codec = BpeCodec(get_tokenizer_path())
    fragments = []
    original_merge = bpe._merge
    monkeypatch.setattr(
        bpe, "_merge", lambda *args: fragments.append(args[0]) or original_merge(*args)
    )
    word = "theжandשing"
    num_splits = sum(not codec.joinable[pair] for pair in pairwise(word.encode()))
    assert codec.encode_each(pa.array([word])).to_pylist() == [
        reference_round_trip(TOKENIZER_FILES[0], word)[0]
    ]
    assert num_splits >= 2 and len(fragments) == num_splits + 1


def test_decode_skips_unknown_and_null_ids(spark):
    df = create_dataframe(
        spark, [(None,), ([],), ([320, None, -1, 10**6, 321],)], "token_ids ARRAY<INT>"
    )
    decoded = decode_ids(df, get_tokenizer_path()).select("decoded")
    assert_rows(decoded, [("",), ("",), ("a</w> b</w>",)])


def test_cache_resets_when_full_and_returns_correct_ids():
    cache_misses = []

    def encode(strings):
        cache_misses.extend(strings.to_pylist())
        return pa.array([[int(text)] for text in strings.to_pylist()], TOKEN_IDS_TYPE)

    token_cache = TokenIdCache(encode, max_bytes=1000)
    for numbers in (range(10), range(5, 15), range(500), range(3)):
        ids = token_cache.lookup(pa.array([str(n) for n in numbers]))
        assert ids.to_pylist() == [[n] for n in numbers]
    assert len(cache_misses) == 503


def test_rejects_unsupported_options(tmp_path):
    spec = json.loads(Path(get_tokenizer_path()).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(str(tmp_path / "dropout.json"))


def test_sample_corpus_digests_match_reference(spark):
    def build_expected_row(doc_id, text):
        ids, decoded = reference_round_trip(TOKENIZER_FILES[0], text)
        outputs = " ".join(map(str, ids)), decoded
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
        )

    docs = collect_rows(
        queries.load_documents(spark, sample_folder()).select("doc_id", "text")
    )
    assert_rows(
        queries.bpe_round_trip(spark, sample_folder()),
        [build_expected_row(*row) for row in docs],
    )
