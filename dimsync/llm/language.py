"""Identify the language of documents with a byte-level recurrent network."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    struct,
    substring,
    xxhash64,
)

from dimsync.llm.batches import add_fields, map_texts, sanitize_text, struct_array
from dimsync.llm.descent import minimize_adam
from dimsync.llm.gru import PAD_ID, BiGru

UNDETERMINED = "und"
WINDOW_BYTES = 64

_LETTER_PATTERN = r"\p{L}"
_EXCERPT_CHARS = 1000
_TRAIN_BATCH_SIZE = 96
_INFERENCE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its languages in class order. Without languages, the network is None."""

    languages: tuple[str, ...]
    network: BiGru | None


def train_language_model(
    labelled_docs: DataFrame,
    docs_per_language: int = 500,
    max_docs: int = 20_000,
    units: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null ``lang`` and a letter in ``text``.

    The sample is bounded: each language's texts are hashed into ``docs_per_language`` buckets, and
    one text per bucket contributes up to 1,000 characters, for at most ``max_docs`` texts in total.
    Training samples languages uniformly. ``units`` is the hidden size per direction; increase it
    and ``steps`` for dozens of languages. The model is independent of row order and partitioning.
    """
    text_hash = xxhash64("text", lit(seed))
    start = pmod(text_hash, greatest(length("text") - _EXCERPT_CHARS, lit(0)) + 1) + 1
    excerpt = substring("text", start.cast("int"), _EXCERPT_CHARS).cast("binary")
    sample = (
        labelled_docs.select(sanitize_text().alias("text"), col("lang").cast("string"))
        .filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
        .select("lang", text_hash.alias("draw"), excerpt.alias("excerpt"))
        .groupBy("lang", pmod("draw", lit(docs_per_language)).alias("slot"))
        .agg(min_by("excerpt", "draw").alias("excerpt"))
        .orderBy("slot", "lang")
        .take(max_docs)
    )
    languages = tuple(sorted({row.lang for row in sample}))
    if not languages:
        return LanguageModel((), None)
    excerpts = [
        [bytes(row.excerpt) for row in sample if row.lang == lang] for lang in languages
    ]
    rng = np.random.default_rng(seed)
    network = BiGru.random(len(languages), units, rng)
    minimize_adam(
        network.weights(),
        lambda: network.gradients(*_sample_training_batch(excerpts, rng)),
        steps,
        rate=0.03,
    )
    return LanguageModel(languages, network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and ``lang_share``, all computed from the text alone.

    The network processes the full text in consecutive 64-byte windows and predicts language
    probabilities for every byte. ``score`` is the highest mean probability over all bytes, with
    ties broken alphabetically by language. ``lang_share`` is the fraction of bytes classified as
    that language, and is low for mixed-language documents.

    Text that is null or has no letters is labelled ``und`` with a score and share of 0, as is all
    text if the model has no languages. Runs without a shuffle and returns one row per input row,
    including duplicates. Existing columns are preserved unless an output column has the same name.
    """
    schema = "lang_pred STRING, score DOUBLE, lang_share DOUBLE"
    return add_fields(docs, map_texts(partial(_predict, model=model), schema))


def filter_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages. A model
    with no languages cannot classify text, so only rows without any letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(_LETTER_PATTERN))
    predictions = identify_language(
        docs.select("text", struct("*").alias("row")), model
    )
    is_allowed = col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return predictions.filter(is_allowed & (col("score") >= min_score)).select("row.*")


def split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded byte windows (one per column) and each window's text index."""
    sizes = np.array([len(text) for text in texts])
    window_counts = -(-sizes // WINDOW_BYTES)
    lengths = np.full(window_counts.sum(), WINDOW_BYTES)
    lengths[np.cumsum(window_counts)[sizes > 0] - 1] = (
        sizes[sizes > 0] - 1
    ) % WINDOW_BYTES + 1
    windows = np.full((len(lengths), WINDOW_BYTES), PAD_ID, np.int16)
    windows[np.arange(WINDOW_BYTES) < lengths[:, None]] = np.frombuffer(
        b"".join(texts), np.uint8
    )
    return windows.T, np.repeat(np.arange(len(texts)), window_counts)


def _sample_training_batch(
    excerpts: list[list[bytes]], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random windows and their labels. About 25% are truncated to mimic document endings."""
    labels = rng.integers(len(excerpts), size=_TRAIN_BATCH_SIZE)
    samples = []
    for label in labels:
        excerpt = excerpts[label][rng.integers(len(excerpts[label]))]
        size = WINDOW_BYTES if rng.random() < 0.75 else rng.integers(1, WINDOW_BYTES)
        start = rng.integers(max(len(excerpt) - size, 0) + 1)
        samples.append(excerpt[start : start + size])
    return split_into_windows(samples)[0], labels


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    letter_re = regex.compile(_LETTER_PATTERN)
    can_classify = [
        bool(model.languages and letter_re.search(text)) for text in texts.to_pylist()
    ]
    text_bytes = pc.if_else(can_classify, texts, "").cast(pa.binary())
    windows, text_idx = split_into_windows(text_bytes.to_pylist())
    class_names = [*model.languages, UNDETERMINED]
    prob_sums, label_counts = np.zeros((2, len(texts), len(class_names)))
    for start in range(0, len(text_idx), _INFERENCE_BATCH_SIZE):
        batch = slice(start, start + _INFERENCE_BATCH_SIZE)
        symbols = np.ascontiguousarray(windows[:, batch])
        probabilities = model.network.probabilities(symbols)
        is_byte = symbols != PAD_ID
        is_top_class = (probabilities == probabilities.max(axis=0)) & is_byte
        np.add.at(
            prob_sums[:, :-1], text_idx[batch], (probabilities * is_byte).sum(axis=1).T
        )
        np.add.at(
            label_counts[:, :-1],
            text_idx[batch],
            is_top_class.sum(axis=1, dtype=np.uint8).T,
        )

    pred_idx = np.where(can_classify, prob_sums.argmax(axis=1), len(class_names) - 1)
    rows = np.arange(len(texts))
    sizes = np.maximum(pc.binary_length(text_bytes).to_numpy(), 1)
    return struct_array(
        lang_pred=pa.array(class_names).take(pred_idx),
        score=np.minimum(prob_sums[rows, pred_idx] / sizes, 1).round(6),
        lang_share=(label_counts[rows, pred_idx] / sizes).round(6),
    )
