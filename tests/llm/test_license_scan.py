import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dimsync.llm import queries
from dimsync.llm.license_examples import (
    license_templates,
    generate_synthetic_paragraphs,
)
from dimsync.llm.license_scan import scan_licenses, train_license_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs,
    generate_text,
    sample_folder,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_rows

RESULT_COLUMNS = "doc_id", "family", "confirmed"


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        generate_synthetic_paragraphs(spark), license_templates()
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    texts, families = zip(
        *collect_rows(generate_synthetic_paragraphs(spark, 2000, seed=7))
    )
    findings = collect_by_id(scan_licenses(make_docs(spark, texts), model))
    predicted = [
        findings[n].family if n in findings else "none" for n in range(len(texts))
    ]
    assert np.mean(np.array(predicted) == families) > 0.98
    precision = np.mean([row.family == families[n] for n, row in findings.items()])
    assert np.mean([row.probability for row in findings.values()]) == pytest.approx(
        precision, abs=0.02
    )


def test_every_template_is_confirmed_as_its_own_family(spark, model):
    cases = [
        (text, family)
        for family, texts in license_templates().items()
        for text in texts
    ]
    findings = scan_licenses(make_docs(spark, [text for text, _ in cases]), model)
    assert_rows(
        findings.select(*RESULT_COLUMNS),
        [(n, case[1], True) for n, case in enumerate(cases)],
    )


def test_classifies_wrapped_reworded_unknown_and_non_license_paragraphs(spark, model):
    texts = [
        "# you can redistribute it and/or modify it under the terms of the GNU Lesser\r\n"
        "# General Public License as published by the Free Software Foundation.",
        "Anyone may have it under the MIT license, I suppose.",
        "Licensed under the Eclipse Public License, version 2.0.",
        "My driving license expired while I was studying at MIT.",
        "The general public was kept out, and all tables were reserved.",
    ]
    expected = [(0, "LGPL", True), (1, "MIT", False), (2, "unknown", False)]
    assert_rows(
        scan_licenses(make_docs(spark, texts), model).select(*RESULT_COLUMNS), expected
    )


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark, model):
    notice = "Released under the MIT License."
    long_paragraph = f"{generate_text(1, 300_000)} {notice}".replace("\n", " ")
    docs = make_docs(
        spark,
        [f"Hello.\n{notice}\nAll rights reserved.", long_paragraph, *EDGE_CASE_TEXTS],
    )
    baseline = scan_licenses(docs, model)
    expected = [(0, 1, "MIT"), (0, 2, "proprietary"), (1, 0, "MIT")]
    assert_rows(baseline.select("doc_id", "paragraph_no", "family"), expected)
    docs = with_conflicting_columns(docs, "family", "words", "gram")
    assert_rows(
        scan_licenses(docs.union(docs).union(docs), model), collect_rows(baseline)
    )
    assert scan_licenses(docs.withColumn("doc_id", lit(None)), model).count() == 3
    assert scan_licenses(docs.limit(0), model).count() == 0


def test_sample_corpus_is_scanned_without_python_udfs(spark):
    family_by_phrase = {
        "mit license": "MIT",
        "apache license": "Apache",
        "gnu general": "GPL",
        "cc by-nc": "CC-BY-NC",
        "all rights reserved": "proprietary",
    }
    docs = queries.load_documents(spark, sample_folder()).collect()
    expected = [
        (d.doc_id, family_by_phrase[p], True)
        for d in docs
        for p in family_by_phrase
        if p in d.text.lower()
    ]
    findings = queries.license_paragraphs(spark, sample_folder())
    assert_rows(findings.select(*RESULT_COLUMNS).distinct(), expected)
    assert not re.search(
        "Python|Arrow|Pandas", findings._jdf.queryExecution().simpleString()
    )
