import re
from collections import Counter

import pytest

from dimsync.llm import queries
from dimsync.llm.quality import (
    QualityRules,
    filter_quality,
    fit_quality_rules,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs,
    noise,
    generate_text,
    sample_folder,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_base_metrics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        "b a b",
        generate_text(1),
        generate_text(2, 900_000),
    ]
    expected = [(n, *reference_base_metrics(text)) for n, text in enumerate(texts)]
    assert_rows(
        evaluate_quality(make_docs(spark, texts)).select(
            "doc_id", *BASE_METRIC_COLUMNS
        ),
        expected,
    )


def test_reports_rejection_reason_for_each_quality_rule(spark):
    repetitive_text = " ".join(
        f"identifier_{n % 10}_{n // 10}_with_a_long_tail" for n in range(150)
    )
    cases = {
        generate_text(1, 49): "too_short",
        generate_text(1, 50): None,
        generate_text(2, 20_000): None,
        f"{generate_text(3, 40)} " * 3: "repeated_words",
        repetitive_text: "repetitive",
        noise(4): "incompressible",
        f"{repetitive_text} {noise(5, 150)}": "outlying_chunks",
    }
    results = collect_by_id(evaluate_quality(make_docs(spark, cases)))
    assert [results[n].reason for n in range(len(cases))] == list(cases.values())
    assert all(row.kept == (row.reason is None) for row in results.values())


def test_compression_ratio_bounds_depend_on_length_and_are_inclusive(spark):
    short_doc, long_doc = sorted(
        evaluate_quality(
            make_docs(spark, [generate_text(1), generate_text(1, 9000)])
        ).collect()
    )
    assert (
        short_doc.min_ratio > long_doc.min_ratio
        and short_doc.max_ratio > long_doc.max_ratio
    )
    boundary_rules = QualityRules(bands=((1, short_doc.ratio, short_doc.ratio),))
    assert (
        evaluate_quality(make_docs(spark, [generate_text(1)]), boundary_rules)
        .first()
        .kept
    )


def test_fitted_bands_reject_padded_text_and_are_robust_to_near_duplicates(spark):
    clean = [generate_text(n, 300 + n) for n in range(700)]
    padded = [generate_text(n, 300).replace(" ", " | | ") for n in range(10)]
    atypical_text = f"{noise(1, 20)} {generate_text(1, 400)}"
    docs = make_docs(
        spark, [*padded, *clean, *(f"{atypical_text} {n}" for n in range(2000)), None]
    )
    assert filter_quality(docs).count() == 2710
    assert set(collect_by_id(filter_quality(docs, fit_quality_rules(docs)))) == set(
        range(10, 2710)
    )
    assert filter_quality(docs, fit_quality_rules(docs.limit(0))).count() == 2710


@pytest.mark.parametrize(
    "texts", [[], [None], [generate_text(1), None, "", generate_text(1)]]
)
def test_filter_preserves_columns_and_duplicate_rows(spark, texts):
    docs = with_conflicting_columns(make_docs(spark, texts), "kept", "ratio", "n_words")
    docs = docs.union(docs)
    assert filter_quality(docs).columns == docs.columns
    assert_rows(filter_quality(docs), [row for row in collect_rows(docs) if row[1]])
    assert evaluate_quality(docs).filter("kept").count() == 2 * sum(map(bool, texts))


def test_compression_filter_retains_high_quality_sample_documents(spark):
    docs = collect_by_id(queries.load_documents(spark, sample_folder()))
    results = queries.compression_quality(spark, sample_folder())
    expected = [(n, *reference_base_metrics(row.text)) for n, row in docs.items()]
    assert_rows(results.select("doc_id", *BASE_METRIC_COLUMNS), expected)
    high_quality = spark.read.parquet(f"{sample_folder()}/labels.parquet").filter(
        "quality = 1"
    )
    assert (
        results.join(high_quality, "doc_id")
        .filter("NOT base_failed AND NOT kept")
        .count()
        == 0
    )
