"""Detect credentials in documents and filter out false positives with a random forest.

Candidate extraction, features and inference are all SQL expressions, so no Python runs on the
executors.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    concat,
    expr,
    greatest,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    split,
    struct,
    substr,
    xxhash64,
)

from dimsync.llm.batches import add_fields, sanitize_text
from dimsync.llm.trees import TreeEnsemble, fit_random_forest
from dimsync.plans.staging import evaluate_once

CONTEXT_CHARS = 40

# Words that are common in identifiers and placeholders, and rare in random strings.
DICTIONARY = """
access account address admin api app application auth base build cache change client code config
connection content context create current data database default demo dummy env environ error event
example factory fake false field file format get handler here host index input insert item key list
load local login manager message model name new none null number object option output page param
password path placeholder private process provider public read redacted replace request required
response result sample secret server service session set settings string system test text this
token true type undefined update user value variable your
""".split()

_ASSIGNMENT_PATTERN = r"""[=:][ \t]{0,8}["']?"""
_CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
        _ASSIGNMENT_PATTERN + r"""(?!//)[^\s"'`,;<>()\[\]]{6,}+""",
        r"(?<![\w+/-])(?=[\w+/-][a-z_+/-]*+[A-Z0-9])[\w+/-]{16,}+(?:\.[\w-]{10,}+){0,2}",
    ]
)
# Credential prefixes used by well-known providers.
_KNOWN_CREDENTIAL_PATTERN = r"^(?:A[KS]IA[A-Z0-9]{16}$|gh[oprsu]_|glpat-|AIza|[rs]k_live_|xox[abprs]-|eyJ|-----BEGIN)"
# Keywords that suggest a value is, or is not, a secret when they directly precede it.
_SECRET_KEYWORDS = (
    "pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth|bearer"
)
_NON_SECRET_KEYWORDS = (
    r"commit|sha\d*|md5|checksum|digest|hash|etag|revision|integrity|id|version"
)


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract assigned values, long tokens and private-key headers with their context.

    Returns ``doc_id``, ``start`` and ``end`` (zero-based code point offsets, end exclusive),
    ``value``, ``before``, ``after`` and ``path``. Label these rows to train a custom filter. Only
    candidates are shuffled, never the full texts.
    """
    matches = evaluate_once(
        regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    ).alias("matches")
    gaps = evaluate_once(split("text", _CANDIDATE_PATTERN)).alias("gaps")
    following = F.slice("gaps", 2, size("matches")).alias("following")
    context_cols = array_prepend("matches", "").alias("previous"), following
    doc_key_cols = ["doc_id", "path", "version"]
    matches_df = (
        docs.select(
            "doc_id",
            sanitize_text().alias("text"),
            sanitize_text(path_col).alias("path"),
        )
        .select("*", matches)
        .filter(size("matches") > 0)
        .select("doc_id", "path", xxhash64("text").alias("version"), "matches", gaps)
        .select(*doc_key_cols, posexplode(arrays_zip("gaps", "matches", *context_cols)))
    )
    gap = F.col("col.gaps")
    match = F.col("col.matches")
    assignment_prefix = regexp_extract(match, f"^{_ASSIGNMENT_PATTERN}", 0)
    candidates_df = matches_df.filter(match.isNotNull()).select(
        *doc_key_cols,
        "pos",
        (F.length(gap) + F.length(match)).alias("advance"),
        substr(match, F.length(assignment_prefix) + 1).alias("value"),
        right(concat("col.previous", gap, assignment_prefix), lit(CONTEXT_CHARS)).alias(
            "before"
        ),
        left("col.following", lit(CONTEXT_CHARS)).alias("after"),
    )
    end_offset = F.sum("advance").over(Window.partitionBy(*doc_key_cols).orderBy("pos"))
    return (
        candidates_df.repartition(*doc_key_cols)
        .distinct()
        .withColumn("end", end_offset)
        .withColumn("start", F.col("end") - F.length("value"))
        .select("doc_id", "start", "end", "value", "before", "after", "path")
    )


def build_feature_columns() -> dict[str, Column]:
    """Build the model features from a finding's ``value``, ``before``, ``after`` and ``path``."""
    value, before, after, path = F.col("value"), *map(
        lower, ("before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    n_runs = regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"))
    features = {
        "value_length": length,
        "transitions": (n_runs - 1) / length,
        "variety": size(array_distinct(split(value, ""))),
        "digit_share": match_ratio("[0-9]"),
        "capital_share": match_ratio("[A-Z]"),
        "dictionary_coverage": match_ratio(
            "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "issued_prefix": value.rlike(_KNOWN_CREDENTIAL_PATTERN),
        "sample_path": path.rlike(r"test|spec|fixture|example|sample|docs?/|\.md$"),
        "generated_path": path.rlike(r"lock|\.sum$|\.min\.|vendor/"),
        "settings_path": path.rlike(
            r"\.env|config|settings|deploy|\.(?:ya?ml|ini|properties)$"
        ),
        "is_assigned": before.rlike(rf"{_ASSIGNMENT_PATTERN}\z"),
        "after_secret_word": before.rlike(rf"(?:{_SECRET_KEYWORDS})[^\w\n]{{1,12}}\z"),
        "after_harmless_word": before.rlike(
            rf"(?:{_NON_SECRET_KEYWORDS})[^\w\n]{{1,12}}\z"
        ),
        "is_quoted": after.rlike("^[\"']"),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def train_secret_filter(
    labelled_df: DataFrame,
    max_findings: int = 20_000,
    trees: int = 24,
    max_depth: int = 8,
) -> TreeEnsemble:
    """Fit a random forest on up to ``max_findings`` hash-sampled rows with an ``is_secret`` label."""
    text_cols = [
        sanitize_text(name).alias(name) for name in ("value", "before", "after", "path")
    ]
    sample = (
        labelled_df.filter(F.col("is_secret").isNotNull())
        .select(F.col("is_secret").cast("double"), *text_cols)
        .orderBy(xxhash64("is_secret", "value", "before", "after", "path"))
        .limit(max_findings)
        .select(
            "is_secret",
            *(col.alias(name) for name, col in build_feature_columns().items()),
        )
        .collect()
    )
    if not sample:
        raise ValueError("there are no labelled findings to learn from")
    training_data = np.array(sample)
    return fit_random_forest(
        training_data[:, 1:], training_data[:, 0], trees, max_depth
    )


def score_findings(findings: DataFrame, forest: TreeEnsemble) -> DataFrame:
    """Add or replace ``score``, the predicted probability that a finding is a secret."""
    features = build_feature_columns()
    features_df = add_fields(
        findings, struct(*(col.alias(name) for name, col in features.items()))
    )
    # F.aggregate keeps codegen from compiling the whole forest into one oversized, slow method.
    tree_scores = array(*map(expr, forest.as_sql(list(features))))
    score = aggregate(tree_scores, lit(0.0), lambda acc, x: acc + x)
    return add_fields(features_df, struct(F.round(score, 6).alias("score"))).drop(
        *features
    )


def scan_secrets(
    docs: DataFrame,
    forest: TreeEnsemble,
    threshold: float = 0.5,
    path_col: str = "source",
) -> DataFrame:
    """Return one row per candidate: ``doc_id, start, end, score, is_secret, value_sha256``.

    Raw values are omitted; use their digests to find repeated values. ``path_col`` names the
    column with the document's path or origin. A score equal to the threshold counts as a secret.

    Null texts and paths are treated as empty, and null ids are preserved. Long texts and values
    are not truncated. Findings from duplicate rows are deduplicated, and empty input produces an
    empty result. Other columns are ignored.
    """
    scored_df = score_findings(find_candidates(docs, path_col), forest)
    is_secret = (F.col("score") >= threshold).alias("is_secret")
    digest = sha2("value", 256).alias("value_sha256")
    return scored_df.select("doc_id", "start", "end", "score", is_secret, digest)
