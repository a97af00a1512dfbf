"""Filter out documents whose compression ratio is outside the expected range for prose."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    percentile,
    size,
    struct,
    when,
)

from dimsync.llm.batches import add_fields, map_texts, struct_array
from dimsync.llm.words import EncodedWords, split_words
from dimsync.plans.small import collect_metadata

_COMPRESSION_LEVEL = 3
# Each fitted band covers half an octave of text lengths, split into buckets about 1% wide.
_BANDS_PER_OCTAVE, _STEPS_PER_BAND = 2, 32
_METRICS_SCHEMA = (
    "n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG, "
    "ratio DOUBLE, min_ratio DOUBLE, max_ratio DOUBLE, "
    "repetitive_share DOUBLE, incompressible_share DOUBLE"
)

# Accepted zstandard ratios as (length in bytes, min ratio, max ratio). Short texts compress
# poorly, so both bounds decrease with length.
PROSE_COMPRESSION_BANDS = (
    (1, 0.55, 11.0),
    (16, 0.55, 1.70),
    (64, 0.55, 1.20),
    (256, 0.42, 1.00),
    (1024, 0.33, 0.76),
    (4096, 0.27, 0.68),
    (16384, 0.23, 0.66),
    (65536, 0.20, 0.65),
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Ratios are compressed size divided by original size."""

    bands: tuple[tuple[float, float, float], ...] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 2048
    max_outlier_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def limits(self, n_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max ratios, interpolated over log length and clamped at both ends."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        log_sizes = np.log(np.maximum(n_bytes, 1))
        knots = np.log(lengths)
        return np.interp(log_sizes, knots, min_ratios), np.interp(
            log_sizes, knots, max_ratios
        )


def fit_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = 3.0,
    margin: float = 0.1,
) -> QualityRules:
    """Raise the minimum ratios in ``rules`` toward the corpus's lower outlier fence at each length.

    The fence is ``iqr_multiplier`` interquartile ranges, and at least the fraction ``margin``,
    below the first quartile of the texts within the given bands. This also catches prose padded
    with markup. Length buckets are weighted equally so that duplicates cannot skew the quartiles.
    Bands with fewer non-empty buckets get a smaller adjustment. Writing systems that compress very
    differently should be fitted separately.
    """

    def measure_compression(texts: pa.Array) -> pa.StructArray:
        sizes, ratios = _sizes_and_ratios(texts.cast(pa.binary()).to_pylist())
        min_ratios, max_ratios = rules.limits(sizes)
        steps = np.log2(np.maximum(sizes, 1)) * _BANDS_PER_OCTAVE * _STEPS_PER_BAND
        is_in_band = (min_ratios <= ratios) & (ratios <= max_ratios)
        return struct_array(
            step=steps.astype(np.int32), ratio=ratios.round(3), in_band=is_in_band
        )

    weight = (
        1e6 * col("count") / F.sum("count").over(Window.partitionBy("step"))
    ).cast("long")
    quartiles = (
        add_fields(
            docs,
            map_texts(measure_compression, "step INT, ratio DOUBLE, in_band BOOLEAN"),
        )
        .filter("in_band")
        .groupBy("step", "ratio")
        .count()
        .withColumn("weight", weight)
        .groupBy(floor(col("step") / _STEPS_PER_BAND))
        .agg(
            percentile("ratio", [0.25, 0.75], col("weight")), size(collect_set("step"))
        )
    )
    lengths = 2 ** ((np.arange(32 * _BANDS_PER_OCTAVE) + 0.5) / _BANDS_PER_OCTAVE)
    min_ratios, max_ratios = rules.limits(lengths)
    for band, (q1, q3), n_steps in collect_metadata(quartiles, "bands"):
        lower_fence = min(q1 - iqr_multiplier * (q3 - q1), (1 - margin) * q1)
        min_ratios[band] += (
            max(lower_fence - min_ratios[band], 0) * (n_steps / _STEPS_PER_BAND) ** 2
        )
    return replace(
        rules,
        bands=tuple(zip(lengths.tolist(), min_ratios.tolist(), max_ratios.tolist())),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add word statistics, compression metrics, a ``kept`` flag and the rejection ``reason``.

    A document fails the base rules if it has too few words, or too many words in repeated
    trigrams. Otherwise it is kept if its ratio is within the band for its length, and at most
    ``max_outlier_share`` of its bytes are in chunks outside their own band. The per-chunk check
    catches repetitive and encoded sections that would cancel out in the overall ratio.

    Returns one row per input row, including duplicates, without a shuffle. Null text is treated as
    empty: it has no words and a null ratio, and is ``too_short``. Long texts are not truncated. A
    value equal to a threshold passes. Input columns are preserved unless an output column has the
    same name.
    """
    metrics_df = add_fields(
        docs, map_texts(partial(_compute_quality_metrics, rules=rules), _METRICS_SCHEMA)
    )
    n_words = col("n_words")
    too_short = n_words < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    outlier_share = col("repetitive_share") + col("incompressible_share")
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(col("ratio") < col("min_ratio"), "repetitive")
        .when(col("ratio") > col("max_ratio"), "incompressible")
        .when(outlier_share > rules.max_outlier_share, "outlying_chunks")
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns unchanged."""
    wrapped_df = docs.select("text", struct("*").alias("row"))
    return evaluate_quality(wrapped_df, rules).filter("kept").select("row.*")


def _compute_quality_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = split_words(texts)
    return struct_array(
        n_words=words.counts(),
        word_chars=words.sum_by_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        n_symbols=pc.count_substring_regex(texts, "[#*$%&|<>]").cast(pa.int64()),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=words.sum_by_text(_repeated_ngram_mask(words)),
        **_compute_compression_metrics(texts, rules),
    )


def _compute_compression_metrics(
    texts: pa.Array, rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    chunk_bytes = rules.chunk_bytes
    payloads = texts.cast(pa.binary()).to_pylist()
    sizes, ratios = _sizes_and_ratios(payloads)
    chunks = [
        payload[i : i + chunk_bytes]
        for payload in payloads
        for i in range(0, len(payload), chunk_bytes)
    ]
    chunk_sizes, chunk_ratios = _sizes_and_ratios(chunks)
    doc_indices = np.repeat(np.arange(len(payloads)), -(-sizes // chunk_bytes))

    def compute_byte_share(chunk_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            doc_indices, chunk_sizes * chunk_mask, len(payloads)
        ) / np.maximum(sizes, 1)

    min_ratios, max_ratios = rules.limits(sizes)
    chunk_min_ratios, chunk_max_ratios = rules.limits(chunk_sizes)
    return {
        "ratio": pa.array(ratios, mask=sizes == 0),
        "min_ratio": min_ratios,
        "max_ratio": max_ratios,
        "repetitive_share": compute_byte_share(chunk_ratios < chunk_min_ratios),
        "incompressible_share": compute_byte_share(chunk_ratios > chunk_max_ratios),
    }


def _sizes_and_ratios(payloads: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_content_size=False
    ).compress
    sizes = np.array([len(payload) for payload in payloads], np.int64)
    return sizes, np.array(
        [len(compress(payload)) for payload in payloads]
    ) / np.maximum(sizes, 1)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    doc_lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.match_substring_regex(doc_lines.flatten(), r"[^\x20\x09-\x0D]")
    doc_indices = doc_lines.value_parent_indices().filter(is_nonblank).to_numpy()
    line_codes = (
        doc_lines.flatten().filter(is_nonblank).dictionary_encode().indices.to_numpy()
    )
    sorted_keys = np.sort(doc_indices << 32 | line_codes)
    return np.bincount(
        sorted_keys[1:][np.diff(sorted_keys) == 0] >> 32, minlength=len(texts)
    )


def _repeated_ngram_mask(words: EncodedWords, ngram_size: int = 3) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once in the same text."""
    doc_indices = np.repeat(np.arange(len(words.offsets) - 1), words.counts())
    starts = np.flatnonzero(
        doc_indices[: 1 - ngram_size] == doc_indices[ngram_size - 1 :]
    )
    ngram_ids = doc_indices[starts]
    for offset in range(ngram_size):
        packed_keys = ngram_ids.astype(np.int64) << 32 | words.codes[starts + offset]
        ngram_ids = pa.array(packed_keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(doc_indices), bool)
    mask[repeated_starts[:, None] + np.arange(ngram_size)] = True
    return mask
