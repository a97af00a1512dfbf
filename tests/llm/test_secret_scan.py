"""All credentials in this file are synthetic test data."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dimsync.llm import queries
from dimsync.llm.secret_examples import generate_synthetic_findings
from dimsync.llm.secret_scan import (
    build_feature_columns,
    scan_secrets,
    score_findings,
    train_secret_filter,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    generate_text,
    sample_folder,
    with_conflicting_columns,
)
from tests.support.compare import create_dataframe

FAKE_HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()
FINDING_SCHEMA = (
    "value STRING, before STRING, after STRING, path STRING, is_secret BOOLEAN"
)


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_filter(generate_synthetic_findings(spark))


def test_held_out_scores_are_accurate_and_match_in_sql_and_numpy(spark, forest):
    scored = score_findings(generate_synthetic_findings(spark, 1500, seed=7), forest)
    columns = (
        col("is_secret").cast("double"),
        "score",
        *build_feature_columns().values(),
    )
    matrix = np.array(scored.select(*columns).collect())
    assert np.mean((matrix[:, 1] >= 0.5) == matrix[:, 0]) > 0.98
    np.testing.assert_allclose(matrix[:, 1], forest.predict(matrix[:, 2:]), atol=1e-6)


def test_flags_secrets_and_rejects_false_positives(spark, forest):
    cases = [
        ('😀 é token = "', FAKE_HEX_DIGEST, True),
        ('" fixed in commit ', FAKE_HEX_DIGEST, False),
        (" and the ", "AKIA" + "QZ7RWK4MXB2VJH6T", True),
        (" so\npassword=", "h7Kq!92xZp", True),
        ("\napi_key: '", "your_api_key_here", False),
        ("' and password = ", "********", False),
        (" calls ", "getDefaultConnectionFactory", False),
        (" on ", "4000123412341234", False),
        ("\nSERVICE_ACCOUNT_SECRET=", "Zk3pQ8vLx0Tn5RbW9yHc2Jd7", True),
        ("\n", "-----BEGIN RSA PRIVATE KEY-----", True),
    ]
    text = "".join(prefix + value for prefix, value, _ in cases)
    rows = sorted(scan_secrets(make_docs(spark, [text]), forest).collect())
    findings = [(text[row.start : row.end], row.is_secret) for row in rows]
    findings.remove(("SERVICE_ACCOUNT_SECRET", False))
    assert findings == [case[1:] for case in cases]
    assert rows[0].value_sha256 == hashlib.sha256(FAKE_HEX_DIGEST.encode()).hexdigest()


def test_learns_benign_paths_from_custom_labels(spark):
    rows = [
        (FAKE_HEX_DIGEST, "token=", None, path, "test" not in path)
        for path in ("tests/a.py", "a.py")
    ]
    custom_forest = train_secret_filter(
        create_dataframe(spark, [*rows * 20, (None,) * 5], FINDING_SCHEMA), trees=100
    )
    scores = dict(
        score_findings(create_dataframe(spark, rows, FINDING_SCHEMA), custom_forest)[
            "path", "score"
        ].collect()
    )
    assert scores["tests/a.py"] < 0.5 < scores["a.py"]
    with pytest.raises(ValueError, match="no labelled findings"):
        train_secret_filter(create_dataframe(spark, [], FINDING_SCHEMA))


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark, forest):
    long_text = f"{generate_text(1, 300_000)} secret={FAKE_HEX_DIGEST}"
    docs = make_docs(spark, [long_text, "A1" * 200_000, *EDGE_CASE_TEXTS]).withColumn(
        "source", lit(None)
    )
    docs = with_conflicting_columns(docs, "value", "score", "path", "col", "pos")
    null_id_docs = docs.withColumn("doc_id", lit(None))
    findings = (
        scan_secrets(docs.union(docs).union(null_id_docs), forest)
        .where("is_secret")
        .collect()
    )
    assert len(findings) == 2 and {row.doc_id for row in findings} == {0, None}
    assert {(row.start, row.end) for row in findings} == {
        (len(long_text) - 40, len(long_text))
    }
    assert scan_secrets(docs.limit(0), forest).count() == 0


def test_sample_corpus_is_scanned_without_python_udfs(spark):
    secret_pattern = r'(?<=token = ")[0-9a-f]{40}|(?<=password=)\w+|AKIA[A-Z0-9]{16}'
    expected = {
        (row.doc_id, match.start())
        for row in queries.load_documents(spark, sample_folder()).collect()
        for match in re.finditer(secret_pattern, row.text, re.IGNORECASE)
    }
    findings = queries.secret_findings(spark, sample_folder())
    assert (
        expected
        and {row[:2] for row in findings.where("is_secret").collect()} == expected
    )
    assert not re.search(
        "Python|Arrow|Pandas", findings._jdf.queryExecution().simpleString()
    )
