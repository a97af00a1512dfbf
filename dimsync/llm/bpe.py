"""Byte-pair encoding (BPE) and decoding, with text pre-split at unmergeable boundaries.

Every merge produces a vocabulary token. If two bytes are never adjacent in any token, no merge can
join them, so the text can safely be split between them. The resulting segments are deduplicated
and encoded independently, and their token IDs are concatenated.
"""

import heapq
import json
import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from dimsync.llm.batches import (
    add_fields,
    concat_list_segments,
    list_array,
    map_texts,
    sizes_to_offsets,
    broadcast_with_code,
    struct_array,
)
from dimsync.llm.tokenizing import TOKEN_IDS_TYPE, TextEncoder

# Byte-level vocabularies map these bytes to themselves and all others to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = np.array([*range(256), *sorted(set(range(256)) - set(_VISIBLE_BYTES))])
_ALPHABET = [
    chr(codepoint) for codepoint in (*_VISIBLE_BYTES, *range(256, len(_CHAR_TO_BYTE)))
]


class BpeCodec(TextEncoder):
    """Byte-level BPE codec that loads a ``tokenizers`` file and matches that library's output.

    Only normalization and pre-tokenization are delegated to the library, because they depend on
    its Unicode tables. Raises ``ValueError`` if the file uses unsupported options.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__(tokenizer_path)
        spec = json.loads(self.definition)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merge_table = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        )

        self._inner_ids, self._final_ids = np.zeros((2, 256), np.int32)
        alphabet = _token_to_bytes("".join(_ALPHABET))
        self._inner_ids[alphabet] = [vocab[symbol] for symbol in _ALPHABET]
        self._final_ids[alphabet] = [vocab[symbol + suffix] for symbol in _ALPHABET]

        bigrams = {
            a + b for token in vocab for a, b in pairwise(token.removesuffix(suffix))
        }
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[tuple(_token_to_bytes("".join(bigrams)).reshape(-1, 2).T)] = True

        self._decodes_bytes = spec["decoder"] is not None
        id_to_bytes = {
            token_id: (
                _token_to_bytes(token).tobytes()
                if self._decodes_bytes
                else token.encode()
            )
            for token, token_id in vocab.items()
        } | {token_id: content.encode() for content, token_id in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 2)]
        )

    def encode_each(self, strings: pa.Array) -> pa.ListArray:
        """Split each string at unmergeable boundaries and concatenate the encoded segments."""
        pretokenized = [
            self._pieces(text) for text in strings.to_numpy(zero_copy_only=False)
        ]
        pieces = [piece for parts in pretokenized for piece in parts]
        added_ids = {
            i: piece for i, piece in enumerate(pieces) if isinstance(piece, int)
        }
        for i in added_ids:
            pieces[i] = _ALPHABET[0]
        piece_offsets = sizes_to_offsets([len(piece) for piece in pieces])
        text_bytes = _token_to_bytes("".join(pieces))

        symbols = self._inner_ids[text_bytes]
        symbols[piece_offsets[1:] - 1] = self._final_ids[
            text_bytes[piece_offsets[1:] - 1]
        ]
        symbols[piece_offsets[list(added_ids)]] = list(added_ids.values())

        is_boundary = np.ones(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[text_bytes[:-1], text_bytes[1:]]
        is_boundary[piece_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [
            None,
            pa.py_buffer((4 * boundaries).astype(np.int32)),
            pa.py_buffer(symbols),
        ]
        segments = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        distinct = (
            memoryview(raw).cast("i").tolist()
            for raw in segments.dictionary.to_pylist()
        )
        ids = pa.array(
            [_merge(segment, self._merges) for segment in distinct], TOKEN_IDS_TYPE
        )
        string_offsets = piece_offsets[
            sizes_to_offsets([len(parts) for parts in pretokenized])
        ]
        return concat_list_segments(
            ids.take(segments.indices), np.searchsorted(boundaries, string_offsets)
        )

    def encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode stems (runs of letters) with this codec instead of the library's model."""
        return self.encode_each(stems)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of IDs. If the tokenizer has no decoder, join tokens with spaces."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(np.asarray(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        if not self._decodes_bytes:
            return pc.binary_join(list_array(offsets, tokens), b" ").view(pa.string())
        joined = pc.binary_join(list_array(offsets, tokens), b"").to_pylist()
        return pa.array([raw.decode(errors="replace") for raw in joined], pa.string())

    def _pieces(self, text: str) -> list[str | int]:
        """Pre-tokenize text into byte-alphabet pieces, interleaved with added-token IDs."""
        normalizer, pre_tokenizer, added_token_re = self._front_end
        pieces: list[str | int] = []
        for i, part in enumerate(added_token_re.split(text)):
            if i % 2:
                pieces.append(self._added[part])
            elif part:
                normalized = (
                    normalizer.normalize_str(part) if normalizer is not None else part
                )
                pieces += [
                    piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pieces

    @cached_property
    def _front_end(self) -> tuple:
        longest_first = sorted(self._added, key=len, reverse=True)
        added_token_re = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        return self.library.normalizer, self.library.pre_tokenizer, added_token_re

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        ranked = enumerate(self._merge_table.tolist())
        return {(left, right): (rank, merged) for rank, (left, right, merged) in ranked}


def encode_texts(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` and, if ``with_decoded`` is set, the round-tripped text as ``decoded``.

    Runs without a shuffle and returns one row per input row, including duplicates. Null and empty
    texts produce no IDs and decode to an empty string. Long texts and words are not truncated.
    Merges of equal rank are applied left to right. Existing columns are preserved unless an output
    column has the same name.
    """
    codec = broadcast_with_code(docs.sparkSession, BpeCodec(tokenizer_path))

    def encode(texts: pa.Array) -> pa.StructArray:
        ids = codec.value.encode(texts)
        decoded = {"decoded": codec.value.decode(ids)} if with_decoded else {}
        return struct_array(token_ids=ids, **decoded)

    schema = (
        "token_ids ARRAY<INT>, decoded STRING"
        if with_decoded
        else "token_ids ARRAY<INT>"
    )
    return add_fields(docs, map_texts(encode, schema))


def decode_ids(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``decoded`` with the text of ``token_ids``, including special tokens.

    Null and unknown IDs are skipped, and a null list decodes to an empty string.
    """
    codec = broadcast_with_code(rows.sparkSession, BpeCodec(tokenizer_path))

    @arrow_udf("STRING")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    return rows.withColumn("decoded", decode("token_ids"))


def _merge(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply merges by rank, then left to right. A heap keeps long segments at O(n log n)."""
    heap = [
        (merges[pair], pos)
        for pos, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]
    heapq.heapify(heap)
    # Symbols removed by a merge are set to -1. A trailing -1 is the sentinel for both ends.
    symbols = [*symbols, -1]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    while heap:
        merge, pos = heapq.heappop(heap)
        right_pos = next_pos[pos]
        if merges.get((symbols[pos], symbols[right_pos])) is not merge:
            continue
        symbols[pos], symbols[right_pos] = merge[1], -1
        next_pos[pos] = next_pos[right_pos]
        prev_pos[next_pos[pos]] = pos
        if new_merge := merges.get((symbols[prev_pos[pos]], symbols[pos])):
            heapq.heappush(heap, (new_merge, prev_pos[pos]))
        if new_merge := merges.get((symbols[pos], symbols[next_pos[pos]])):
            heapq.heappush(heap, (new_merge, pos))
    return [symbol for symbol in symbols if symbol >= 0]


def _token_to_bytes(token: str) -> np.ndarray:
    return _CHAR_TO_BYTE[np.frombuffer(token.encode("utf-32-le"), "<u4")].astype(
        np.uint8
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    if model.get("type") != "BPE" or '"ByteLevel"' not in json.dumps(
        spec["pre_tokenizer"]
    ):
        raise ValueError("the tokenizer is not a byte-level BPE model")
    unsupported = list(
        filter(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in spec["added_tokens"]:
        unsupported += [
            key for key in ("single_word", "lstrip", "rstrip") if token[key]
        ]
        if token["normalized"] and spec["normalizer"]:
            unsupported.append("normalized")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(spec["decoder"]["type"])
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {sorted(set(unsupported))}")
