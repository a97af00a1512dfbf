"""Compute word shingle sets and fixed-size MinHash signatures for texts."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from dimsync.llm.batches import list_array, map_texts, sizes_to_offsets, struct_array
from dimsync.llm.words import hash_strings, mix_bits, split_words

SIGNATURE_SIZE = 128


def shingle_sets(size: int) -> Column:
    """Return the ``shingles`` of ``text`` as sorted 64-bit hashes, with the set's 128-bit ``digest``.

    A shingle is ``size`` consecutive lowercased words; a shorter text yields a single shingle. A
    text without words yields no shingles and a null digest.
    """
    return map_texts(
        partial(_compute_shingle_sets, size=size), "digest BINARY, shingles ARRAY<LONG>"
    )


def minhash_signatures(size: int) -> Column:
    """Return the ``digest`` from :func:`shingle_sets` and a MinHash ``signature`` of the set.

    The probability that two signatures match at a given position is at least the sets' Jaccard
    similarity. A signature stores the low byte of every MinHash value, followed by the second byte
    of every value, so its first half can be used as a coarser signature.
    """
    return map_texts(
        partial(_compute_minhash_signatures, size=size),
        "digest BINARY, signature BINARY",
    )


def _compute_shingle_sets(texts: pa.Array, size: int) -> pa.StructArray:
    words = split_words(pc.utf8_lower(texts))
    n_words = len(words.codes)
    word_counts = words.counts()
    word_hashes = np.pad(hash_strings(words.vocabulary)[words.codes], (0, size))
    words_remaining = np.repeat(words.offsets[1:], word_counts) - np.arange(n_words)
    shingle_hashes = np.zeros(n_words, np.uint64)
    for i in range(size):
        shingle_hashes = mix_bits(
            shingle_hashes + word_hashes[i : i + n_words] * (words_remaining > i)
        )

    hash_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        hashes = np.sort(shingle_hashes[start:end][: max(end - start - size + 1, 1)])
        hash_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    digests = [
        xxhash.xxh3_128_digest(hash_set) if len(hash_set) else None
        for hash_set in hash_sets
    ]
    shingles = list_array(
        sizes_to_offsets(list(map(len, hash_sets))),
        np.concatenate(hash_sets).view(np.int64),
    )
    return struct_array(digest=pa.array(digests, pa.binary()), shingles=shingles)


def _compute_minhash_signatures(texts: pa.Array, size: int) -> pa.StructArray:
    digests, hash_sets = _compute_shingle_sets(texts, size).flatten()
    shingle_hashes = hash_sets.flatten().to_numpy().astype(np.uint32)
    has_shingles = hash_sets.value_lengths().to_numpy() > 0
    starts = hash_sets.offsets.to_numpy()[:-1][has_shingles]
    signatures = np.zeros((len(texts), SIGNATURE_SIZE), np.uint32)
    multipliers = (
        mix_bits(np.arange(SIGNATURE_SIZE, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for i, multiplier in enumerate(multipliers):
        signatures[has_shingles, i] = np.minimum.reduceat(
            shingle_hashes * multiplier, starts
        )
    signature_bytes = np.hstack([signatures, signatures >> 8]).astype(np.uint8)
    return struct_array(
        digest=digests, signature=pa.array(map(bytes, signature_bytes), pa.binary())
    )
