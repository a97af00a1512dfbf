"""Tokenize texts with a ``tokenizers`` file, encoding each distinct word only once."""

import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers

from dimsync.llm.batches import (
    concat_list_segments,
    list_array,
    map_texts,
    sizes_to_offsets,
    broadcast_with_code,
    slice_by_size,
)
from dimsync.llm.words import hash_strings, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN_IDS_TYPE = pa.list_(pa.int32())

_CACHE_SLOTS = 1 << 22
_CACHE_BYTES = 40 << 20
_BYTES_PER_CALL = 8 << 10
_STEM = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_MARK = "[[:punct:]]"
# Used to detect whether a tokenizer is sensitive to whitespace, case or attached punctuation.
_PROBE_TEXT = (
    " It's\ta 12.\n\n'b\x0b!\x0c?\r e\u0301  \u0301x THE Été ÜBER?! "
    + " ".join(f"Word{punct}" for punct in string.punctuation)
)


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenIdCache:
    """Cache of token ids by string, backed by flat arrays and cleared when full."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = _CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._forget()

    def lookup(self, strings: pa.Array) -> pa.ListArray:
        """Return token ids for distinct, non-empty strings. Hash collisions only cause cache misses."""
        if self._strings.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        slots = hash_strings(strings) % _CACHE_SLOTS
        rows = self._rows[slots]
        keys = strings.cast(pa.binary())
        misses = np.flatnonzero(pc.not_equal(self._strings.take(rows), keys))
        if len(misses):
            rows[misses] = self._rows[slots[misses]] = len(self._ids) + np.arange(
                len(misses)
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(strings.take(misses))]
            )
            self._strings = pa.concat_arrays([self._strings, keys.take(misses)])
        return self._ids.take(rows)

    def lookup_words(self, texts: pa.Array) -> pa.ListArray:
        """Return the concatenated token ids of the words in each text."""
        words = split_words(texts)
        return concat_list_segments(
            self.lookup(words.vocabulary).take(words.codes), words.offsets
        )

    def _forget(self) -> None:
        self._rows = np.zeros(_CACHE_SLOTS, np.int32)
        self._strings = pa.array([b""])
        self._ids = pa.array([[]], TOKEN_IDS_TYPE)


class TextEncoder:
    """Encodes whole texts, without added special tokens, truncation or padding.

    The tokenizer file is read by the process that constructs the encoder. When broadcast, each
    Python worker reuses one copy, including its word cache, across all its tasks in a job.
    """

    def __init__(self, tokenizer_path: str):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._quickest_way(texts)

    def encode_each(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids of each string, bypassing the cache."""
        token_ids, token_counts = [], []
        for row_slice in slice_by_size(
            pc.binary_length(strings).to_numpy(), _BYTES_PER_CALL
        ):
            batch = strings[row_slice].to_numpy(zero_copy_only=False).tolist()
            encoding = self.library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.int32))
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return list_array(
            sizes_to_offsets(np.concatenate(token_counts)), np.concatenate(token_ids)
        )

    def encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode lowercase alphabetic strings directly with a byte-level model, bypassing the cache."""
        joined = " ".join(stems.to_numpy(zero_copy_only=False))
        to_byte_level = normalizers.ByteLevel().normalize_str
        tokenize_stem = self.library.model.tokenize
        normalized = to_byte_level(joined).split(to_byte_level(" "))
        return pa.array(
            [[token.id for token in tokenize_stem(stem)] for stem in normalized],
            TOKEN_IDS_TYPE,
        )

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        is_stem = np.asarray(pc.match_substring_regex(parts, f"^{_STEM}$"))
        stems = parts.filter(is_stem)
        non_stems = parts.filter(~is_stem)
        row_slices = slice_by_size(pc.binary_length(stems).to_numpy(), _BYTES_PER_CALL)
        token_ids = [self.encode_each(non_stems)] if len(non_stems) else []
        token_ids += [self.encode_stems(stems[row_slice]) for row_slice in row_slices]
        return pa.concat_arrays(token_ids).take(
            np.argsort(np.argsort(is_stem, kind="stable"))
        )

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying ``Tokenizer``, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _quickest_way(self) -> Callable[[pa.Array], pa.ListArray]:
        """The fastest strategy (by stem, word or full text) that encodes the probe text correctly."""
        stem_cache = TokenIdCache(self._encode_parts)
        probe = pa.array([_PROBE_TEXT])

        def encode_by_stem(texts: pa.Array) -> pa.ListArray:
            words = split_words(texts)
            token_ids = stem_cache.lookup_words(
                _normalize_case_and_punctuation(words.vocabulary)
            )
            return concat_list_segments(token_ids.take(words.codes), words.offsets)

        strategies = (
            encode_by_stem,
            TokenIdCache(self.encode_each).lookup_words,
            self.encode_each,
        )
        return next(
            strategy
            for strategy in strategies
            if strategy(probe) == self.encode_each(probe)
        )


def _normalize_case_and_punctuation(words: pa.Array) -> pa.Array:
    """Normalize "Word," to "word ,", halving the distinct strings an uncased tokenizer encodes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), _MARK, r" \0", max_replacements=1
    )
    is_plain_word = pc.match_substring_regex(words, f"^{_STEM}{_MARK}*$")
    return pc.if_else(is_plain_word, normalized, words)


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace the ``token_ids`` column. Null and empty texts produce no tokens."""
    encoder = broadcast_with_code(docs.sparkSession, TextEncoder(tokenizer_path))
    token_ids = map_texts(lambda texts: encoder.value.encode(texts), "ARRAY<INT>")
    return docs.withColumn("token_ids", token_ids)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``n_tokens``, the number of tokens that :func:`tokenize` would produce."""
    encoder = broadcast_with_code(docs.sparkSession, TextEncoder(tokenizer_path))

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts).value_lengths().cast(pa.int64())

    return docs.withColumn("n_tokens", map_texts(count_batch_tokens, "LONG"))
