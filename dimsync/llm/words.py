"""Split a batch of texts into words and hash them, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dimsync.llm.batches import sizes_to_offsets


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``n`` is ``vocabulary[codes[offsets[n]:offsets[n + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.offsets])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    split_texts = pc.ascii_split_whitespace(texts)
    parts = split_texts.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    encoded = parts.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[split_texts.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each non-empty string or binary value, stable across processes."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    content = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    starts = bounds[:-1] - bounds[0]
    positions = np.arange(1, len(content) + 1) - np.repeat(starts, np.diff(bounds))
    return np.add.reduceat(mix_bits((positions << 8 | content).view(np.uint64)), starts)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each input bit affects all 64 output bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
