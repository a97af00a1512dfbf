"""Detect and redact PII, using rules for well-formed values and boosted trees for the rest."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, length, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dimsync.llm.batches import map_texts, sanitize_text
from dimsync.llm.logistic import fit_sigmoid, sigmoid
from dimsync.llm.pii_spans import (
    CANDIDATE_KINDS,
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
    find_candidate_lines,
    extract_span_features,
)
from dimsync.llm.trees import TreeEnsemble, fit_boosted_trees

_SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, probability: DOUBLE>>"
_INFERENCE_BATCH_SIZE = 8192


@dataclass(frozen=True)
class PiiModel:
    """A boosted tree classifier with sigmoid calibration and a decision threshold per PII kind."""

    trees: TreeEnsemble
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII."""
        return sigmoid(self.slope * self.trees.predict(features) + self.intercept)


def train_pii_model(
    labelled_df: DataFrame,
    max_texts: int = 20_000,
    max_chars: int = 5000,
    n_trees: int = 60,
    max_depth: int = 5,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Train a PII model on ``text`` and its labelled ``spans`` (``kind``, ``start``, ``end``).

    Training uses at most ``max_texts`` rows of up to ``max_chars`` characters, sampled by hash. A
    candidate is a positive example if it exactly matches a labelled span. A quarter of the texts
    are held out to calibrate the probabilities and choose the minimum-cost threshold for each kind,
    where one false negative costs as much as ``false_negative_cost`` false positives.
    """
    texts = labelled_df.select(sanitize_text().alias("text"), "spans")
    sample = texts.where(length("text") <= max_chars).orderBy(xxhash64("text"))
    examples = [
        (extract_span_features(text, span), is_pii, span.kind, index % 4 == 0)
        for index, (text, true_spans) in enumerate(sample.take(max_texts))
        for span, is_pii in _label_candidates(text, true_spans or [])
    ]
    if len({held_out for *_, held_out in examples}) < 2:
        raise ValueError("the labelled texts hold too few candidates to learn from")
    features, labels, kinds, held_out = map(np.array, zip(*examples))
    ensemble = fit_boosted_trees(
        features[~held_out], labels[~held_out], n_trees, max_depth
    )
    scores, labels, kinds = (
        ensemble.predict(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_sigmoid(scores, labels)
    probs = sigmoid(slope * scores + intercept)
    thresholds = {
        kind: _find_min_cost_threshold(
            probs[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in CANDIDATE_KINDS
    }
    return PiiModel(ensemble, slope, intercept, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``probability`` of each PII match.

    Well-formed emails, IPv4 addresses, cards and international phone numbers are always included,
    with probability 1. Candidates that meet their threshold are added in descending order of length
    and then probability, skipping any already fully covered. Spans are sorted by start and kind.

    Returns one row per input row, including duplicates, without a shuffle. Null and empty texts
    have no spans, and long texts are not truncated. An existing ``spans`` column is overwritten;
    all other columns are preserved.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _detect_spans(texts, model)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], arrow_type
        )

    return docs.withColumn("spans", map_texts(detect_batch, _SPANS_SCHEMA))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each :func:`find_pii` match in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, using the first span's kind. Null texts,
    texts without PII and all other columns are unchanged.
    """
    redacted = map_texts(partial(_redact, model=model), "STRING")
    return docs.withColumn("text", coalesce(redacted, "text"))


def _label_candidates(text: str, true_spans: list[Row]) -> Iterator[tuple[Span, bool]]:
    """Yield each candidate with its label, skipping fragments of a true span as ambiguous."""
    true_kinds = {
        (true_span.start, true_span.end): true_span.kind for true_span in true_spans
    }
    for line in find_candidate_lines(text):
        for span in find_candidate_spans(text, *line):
            if (span.start, span.end) in true_kinds:
                yield span, span.kind == true_kinds[span.start, span.end]
            elif not any(
                start <= span.start and span.end <= end for start, end in true_kinds
            ):
                yield span, False


def _detect_spans(texts: pa.Array, model: PiiModel) -> dict[int, list[Span]]:
    """Return PII spans keyed by row index in the batch, omitting rows that have none."""
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    text_by_row = dict(zip(row_indices.tolist(), texts.take(row_indices).to_pylist()))
    base_spans, candidates = {}, []
    for row, text in text_by_row.items():
        lines = list(find_candidate_lines(text))
        base_spans[row] = [
            span for line in lines for span in find_base_spans(text, *line)
        ]
        candidates += [
            (row, span) for line in lines for span in find_candidate_spans(text, *line)
        ]

    accepted = defaultdict(list)
    for offset in range(0, len(candidates), _INFERENCE_BATCH_SIZE):
        batch = candidates[offset : offset + _INFERENCE_BATCH_SIZE]
        features = np.array(
            [extract_span_features(text_by_row[row], span) for row, span in batch]
        )
        for (row, span), prob in zip(batch, model.probabilities(features).tolist()):
            if prob >= model.thresholds[span.kind]:
                accepted[row].append(span._replace(probability=round(prob, 6)))
    return {
        row: _select_spans(base_spans[row], accepted[row], len(text))
        for row, text in text_by_row.items()
        if base_spans[row] or accepted[row]
    }


def _select_spans(
    base_spans: list[Span], accepted: list[Span], text_length: int
) -> list[Span]:
    selected = list(base_spans)
    covered = np.zeros(text_length, bool)
    for span in base_spans:
        covered[span.start : span.end] = True
    for span in sorted(
        accepted, key=lambda span: (span.start - span.end, -span.probability, span)
    ):
        if not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            selected.append(span)
    return sorted(
        selected, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _redact(texts: pa.Array, model: PiiModel) -> pa.Array:
    """Return the redacted texts, with null for texts that contain no PII."""
    redacted: list[str | None] = [None] * len(texts)
    for row, spans in _detect_spans(texts, model).items():
        text, parts, cursor = texts[row].as_py(), [], 0
        for span in spans:
            if span.start >= cursor:
                parts += text[cursor : span.start], f"[{span.kind.upper()}]"
            cursor = max(cursor, span.end)
        redacted[row] = "".join([*parts, text[cursor:]])
    return pa.array(redacted, pa.string())


def _find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the Bayes-optimal one."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        predicted = probs >= threshold
        cost = false_negative_cost * np.sum(labels & ~predicted) + np.sum(
            ~labels & predicted
        )
        return cost, abs(threshold - 1 / (1 + false_negative_cost))

    return min((step / 20 for step in range(2, 19)), key=compute_cost)
