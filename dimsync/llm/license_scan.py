"""Detect license statements with a paragraph classifier and confirm them against templates.

The classifier is a logistic regression on word unigrams and bigrams. Inference is a join with
the weights table followed by a sum, so no Python runs on the executors.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    exp,
    explode,
    expr,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from dimsync.llm.batches import sanitize_text
from dimsync.llm.logistic import (
    SparseBinaryMatrix,
    fit_softmax,
    fit_temperature,
    softmax,
)
from dimsync.plans.staging import evaluate_once

# Extra class labels for non-license text and for licenses outside the known families.
NO_LICENSE, UNKNOWN = "none", "unknown"

# N-grams made up entirely of these words are too common to use as features.
_STOP_WORDS = frozenset(
    """a all an and any are as at be been by can for from has in into is it may no not of on or
    that the this to under was with without you""".split()
)
# A newline ends a paragraph unless it is a line wrap in the middle of a sentence.
_PARAGRAPH_BREAK_PATTERN = (
    r"\n(?:(?<![\p{L}\p{N},;][ \t\r]{0,2}\n)|(?![^\p{L}\p{N}\n]*+[\p{L}\p{N}]))"
)
# Weights are summed as fixed-point integers so results do not depend on summation order.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated license classifier, with each family's templates encoded as feature indices."""

    classes: tuple[str, ...]
    grams: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    min_probability: float
    templates: Mapping[str, list[list[int]]]


def train_license_model(
    labelled_df: DataFrame,
    templates: Mapping[str, Sequence[str]],
    max_paragraphs: int = 20_000,
    max_features: int = 20_000,
    error_rate: float = 0.01,
) -> LicenseModel:
    """Train on up to ``max_paragraphs`` rows of ``text`` and ``family``, sampled by hash.

    Features are the template n-grams plus up to ``max_features`` n-grams that distinguish licenses
    from prose. A 20% holdout set is used for temperature scaling and to choose the probability
    threshold below which a family is reported as unknown. That threshold is the lowest value, at
    least 0.5, at which at most ``error_rate`` of the held-out licenses get the wrong family.
    """
    sample_df = (
        labelled_df.filter(col("family").isNotNull())
        .orderBy(xxhash64("text", "family"))
        .limit(max_paragraphs)
    )
    template_rows = [
        {"family": label, "text": text}
        for label, texts in templates.items()
        for text in texts
    ]
    examples = _collect_labelled_ngrams(sample_df)
    template_rows = _collect_labelled_ngrams(
        _create_literal_df(
            labelled_df.sparkSession, template_rows, "family STRING, text STRING"
        )
    )
    if len(examples) < 5:
        raise ValueError("there are too few labelled paragraphs to learn from")

    vocabulary = {
        ngram for _, ngrams in template_rows for ngram in ngrams
    } | _select_discriminative_ngrams(examples, max_features)
    feature_index = {ngram: i for i, ngram in enumerate(sorted(vocabulary))}
    classes = (
        NO_LICENSE,
        UNKNOWN,
        *sorted({row[0] for row in examples} - {NO_LICENSE, UNKNOWN}),
    )

    def vectorize(
        rows: list[tuple[str, list[str]]],
    ) -> tuple[SparseBinaryMatrix, np.ndarray]:
        indices = [
            [feature_index[ngram] for ngram in ngrams if ngram in feature_index]
            for _, ngrams in rows
        ]
        return SparseBinaryMatrix(indices, len(feature_index)), np.array(
            [classes.index(row[0]) for row in rows]
        )

    holdout_features, holdout_labels = vectorize(examples[::5])
    del examples[::5]
    weights, bias = fit_softmax(*vectorize(examples), len(classes))
    logits = holdout_features.times(weights) + bias
    temperature = fit_temperature(logits, holdout_labels)
    predictions = logits.argmax(axis=1)
    is_wrong_family = (predictions > classes.index(UNKNOWN)) & (
        predictions != holdout_labels
    )
    error_confidence = np.where(
        is_wrong_family, softmax(logits / temperature).max(axis=1), 0
    )
    is_license = holdout_labels != classes.index(NO_LICENSE)
    return LicenseModel(
        classes,
        tuple(feature_index),
        weights / temperature,
        bias / temperature,
        max(
            0.5, float(np.quantile([0, *error_confidence[is_license]], 1 - error_rate))
        ),
        {
            family: [
                [feature_index[ngram] for ngram in ngrams]
                for label, ngrams in template_rows
                if label == family
            ]
            for family in templates
        },
    )


def scan_licenses(
    docs_df: DataFrame, model: LicenseModel, min_similarity: float = 0.75
) -> DataFrame:
    """Return one row per paragraph that contains a license statement.

    Output columns are ``doc_id``, ``paragraph_no`` (zero-based), ``family``, ``probability``,
    ``similarity`` and ``confirmed``. Similarity is the fraction of a template's n-grams found in
    the paragraph, for the family's best-matching template. A prediction is confirmed if similarity
    is at least ``min_similarity``. Unrecognized or low-confidence families are reported as
    ``unknown`` and never confirmed.

    Paragraphs are scanned in full. Those with no features can only be prose and are filtered out
    before the shuffle. Ties go to the first class. Null or empty texts and empty input produce no
    rows; null ids are preserved. Duplicate rows are reported once. Other columns are ignored.
    """
    features_df, templates_df = _build_model_tables(docs_df.sparkSession, model)
    keywords = {word for ngram in model.grams for word in ngram.split()} - _STOP_WORDS
    has_keyword = expr(f"exists(words, word -> word IN ({_to_sql_literals(keywords)}))")
    paragraphs = posexplode(split(sanitize_text(), _PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph_no", "text"
    )
    paragraph_keys = "doc_id", "paragraph_no", "version"
    matched_features = collect_set("feature")
    num_copies = F.count("*") / size(matched_features)
    weight_sums = (
        F.sum(col("weights")[i]) / num_copies for i in range(len(model.classes))
    )
    logits = (
        total / _WEIGHT_SCALE + bias
        for total, bias in zip(weight_sums, model.bias.tolist())
    )
    scored_df = (
        docs_df.select("doc_id", paragraphs)
        .select(
            "doc_id",
            "paragraph_no",
            evaluate_once(_tokenize(col("text"))).alias("words"),
        )
        .filter(has_keyword)
        .withColumn("version", xxhash64("words"))
        .select(*paragraph_keys, explode(_extract_ngrams(col("words"))).alias("gram"))
        .join(features_df, "gram")
        .groupBy(*paragraph_keys)
        .agg(matched_features.alias("present"), array(*logits).alias("logits"))
    )

    max_logit = array_max("logits")
    predicted_class = element_at(
        lit(list(model.classes)), array_position("logits", max_logit).cast("int")
    )
    probability = 1 / aggregate(
        "logits", lit(0.0), lambda acc, x: acc + exp(x - max_logit)
    )
    family = when(
        col("probability") > model.min_probability, predicted_class
    ).otherwise(UNKNOWN)

    def compute_containment(template: Column) -> Column:
        return try_divide(size(array_intersect(template, "present")), size(template))

    similarity = coalesce(
        array_max(transform("templates", compute_containment)), lit(0.0)
    )
    return (
        scored_df.filter(predicted_class != NO_LICENSE)
        .withColumn("probability", F.round(probability, 6))
        .withColumn("family", family)
        .join(templates_df, "family", "left")
        .select(
            "doc_id",
            "paragraph_no",
            "family",
            "probability",
            similarity.alias("similarity"),
        )
        .withColumn("confirmed", col("similarity") >= min_similarity)
    )


def _build_model_tables(
    spark: SparkSession, model: LicenseModel
) -> tuple[DataFrame, DataFrame]:
    """Build the weight and template lookup tables. ``max_features`` bounds the broadcast size."""
    weights = np.rint(model.weights * _WEIGHT_SCALE).astype(int).tolist()
    feature_rows = [
        {"gram": ngram, "feature": i, "weights": weights[i]}
        for i, ngram in enumerate(model.grams)
    ]
    template_rows = [
        {"family": family, "templates": templates}
        for family, templates in model.templates.items()
    ]
    return (
        broadcast(
            _create_literal_df(
                spark, feature_rows, "gram STRING, feature INT, weights ARRAY<LONG>"
            )
        ),
        broadcast(
            _create_literal_df(
                spark, template_rows, "family STRING, templates ARRAY<ARRAY<INT>>"
            )
        ),
    )


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    literal = from_json(lit(json.dumps(rows)), f"ARRAY<STRUCT<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(literal))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _extract_ngrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    bigrams = zip_with(
        words, next_words, lambda word, next_word: concat_ws(" ", word, next_word)
    )
    return array_union(words, bigrams)


def _collect_labelled_ngrams(df: DataFrame) -> list[tuple[str, list[str]]]:
    """Collect ``(family, ngrams)`` from a small DataFrame, using the same tokenizer as the scan."""
    rows = df.select("family", _extract_ngrams(_tokenize(sanitize_text()))).collect()
    return [
        (
            family,
            [ngram for ngram in ngrams if not _STOP_WORDS.issuperset(ngram.split())],
        )
        for family, ngrams in rows
    ]


def _select_discriminative_ngrams(
    examples: list[tuple[str, list[str]]], max_features: int
) -> set[str]:
    """Select n-grams that are several times more frequent in a license class than in prose."""
    class_sizes = Counter(family for family, _ in examples)
    counts = Counter((family, ngram) for family, ngrams in examples for ngram in ngrams)
    candidates = Counter()
    for (family, ngram), count in counts.items():
        prose_frequency = (counts[NO_LICENSE, ngram] + 1) / (
            class_sizes[NO_LICENSE] + 1
        )
        if count >= 5 and count / class_sizes[family] >= max(5 * prose_frequency, 0.03):
            candidates[ngram] += count
    return {ngram for ngram, _ in candidates.most_common(max_features)}


def _to_sql_literals(words: set[str]) -> str:
    """Format words as comma-separated SQL literals. Words must be alphanumeric (no escaping)."""
    return ", ".join(f"'{word}'" for word in sorted(words))
