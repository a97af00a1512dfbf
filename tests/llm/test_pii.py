"""All names, addresses and numbers in this file are synthetic test data."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimsync.llm import queries
from dimsync.llm.pii import find_pii, redact_pii, train_pii_model
from dimsync.llm.pii_examples import generate_synthetic_texts
from dimsync.llm.pii_spans import find_base_spans, find_candidate_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs,
    generate_text,
    sample_folder,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(text):
    weighted = [
        digit * (1 + n % 2) for n, digit in enumerate(reversed(extract_digits(text)))
    ]
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@.+- \n(é0a1",
    "a@b.c",
    ".25",
    ".256",
    ".0001",
    "1.2",
    "+1555",
    "4111 1111",
    "11111111",
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_texts(spark))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    actual = [
        span[:3]
        for line in find_candidate_lines(text)
        for span in find_base_spans(text, *line)
    ]
    assert sorted(actual) == sorted(reference_spans(text))


def test_held_out_precision_and_recall(spark, model):
    labelled = generate_synthetic_texts(spark, 2000, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    rows = find_pii(labelled, model).collect()

    def get_covered_offsets(spans):
        return {offset for span in spans for offset in range(span.start, span.end)}

    true_positives = sum(
        get_covered_offsets(row.truth) <= get_covered_offsets(row.spans)
        for row in rows
        if row.truth
    )
    assert true_positives / sum(bool(row.truth) for row in rows) > 0.97
    assert true_positives / sum(bool(row.spans) for row in rows) > 0.97


def test_context_resolves_ambiguous_formats(spark, model):
    cases = {
        "😀 write to kim.4@mail.example.com!": "😀 write to [EMAIL]!",
        "paid with 4111 1111 1111 1111 from 192.0.2.7.": "paid with [CARD] from [IP].",
        "or +1 (202) 555-0143 today": "or [PHONE] today",
        "please call 2025550143 soon": "please call [LOCAL_PHONE] soon",
        "your order 2025550143 left": None,
        "ask kim [at] example [dot] org": "ask [SPELLED_EMAIL]",
        "see more at example.org": None,
        "she was born 1984-03-12 in town": "she was born [BIRTH_DATE] in town",
        "it opened 1984-03-12 at 10:30:00": None,
        "the 078-05-1120 and": "the [NATIONAL_ID] and",
        "to DE89 3704 0044 0532 0130 00 please": "to [IBAN] please",
        "at 12 Maple Street, near 300 Spartan Warriors": "at [ADDRESS], near 300 Spartan Warriors",
        "so 192.0.2.254 4111111111111111 and": "so [IP] [CARD_LIKE] and",
        "so 4111111111111111 192.0.2.7 and": "so [CARD_LIKE] [IP] and",
        "it sits at 192.0.2.77 now": "it sits at [IP] now",
        "so +1 (202) 555-0143 4111111111111111 and": "so [LOCAL_PHONE] [CARD_LIKE] and",
    }
    redacted = collect_by_id(redact_pii(make_docs(spark, cases), model))
    assert [redacted[n].text for n in range(len(cases))] == [
        expected or text for text, expected in cases.items()
    ]


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark, model):
    adversarial_texts = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "1." + "0" * 500_000,
        "@a.b" * 3,
        "1 " * 50_000,
    ]
    long_text = generate_text(1, 300_000)
    docs = make_docs(
        spark, [f"{long_text} a@example.com", *adversarial_texts[:3], *EDGE_CASE_TEXTS]
    )
    docs = with_conflicting_columns(docs.union(docs), "spans", "kind")
    expected = [
        (n, text if n else f"{long_text} [EMAIL]", *rest)
        for n, text, *rest in collect_rows(docs)
    ]
    assert_rows(redact_pii(docs, model), expected)
    assert find_pii(docs, model).filter("size(spans) = 0").count() == len(expected) - 2
    assert (
        find_pii(make_docs(spark, adversarial_texts), model)
        .filter("size(spans) > 0")
        .count()
        == 1
    )
    assert find_pii(docs.limit(0), model).count() == 0


def test_sample_corpus_results_include_every_base_span(spark):
    results_by_id = collect_by_id(queries.personal_data(spark, sample_folder()))
    for doc in queries.load_documents(spark, sample_folder()).collect():
        row, spans = results_by_id.pop(doc.doc_id), reference_spans(doc.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search(r"@|\d{4}|\d\.\d+\.\d", doc.text)
    assert not results_by_id
