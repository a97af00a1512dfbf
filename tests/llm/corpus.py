"""Small synthetic corpora for tests."""

import os
import random
import string
from pathlib import Path

from pyspark.sql.functions import lit

from tests.support.compare import create_dataframe

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
SYLLABLES = {
    "aa": "ta ka ri no mu se lo pi an ve da mi ko su ne ra",
    "bb": "sch ung ber ein ach keit zu ver tz ö ü ge st pf en lich",
    "cc": "eau oi ré que ç ê ment elle aux è ier ou pa tre vi on",
}

# Edge cases: null and blank text, unusual Unicode, special tokens, repetition and long input.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 678 !!!",
    "a\u00a0b\u2003c\x1cd\x85e\u2028f\x00g",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ e\u0301 \u0301 ﬁ 한국어 \u1112\u1161\u11ab 中文字符 😀👩‍👩‍👧",
    "It's <|endoftext|>we'LL<|startoftext|> <|ENDOFTEXT|> </w> a</w>b ''s",
    "same line\nsame line\n\n\nsame line\r\n \n ",
    "a" * 30_000,
    "#*$%&|<> " * 70,
]


def sample_folder(scale="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def generate_text(seed, num_words=120, lang="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def noise(seed, num_words=120, alphabet=string.ascii_letters + string.digits + "+/"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=30)) for _ in range(num_words))


def make_docs(spark, texts, lang="aa"):
    """Create a multi-partition DataFrame of documents with IDs starting at 0."""
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns({name: lit("clash") for name in (*names, "row", "odd.name")})


def collect_by_id(df):
    return {row["doc_id"]: row for row in df.collect()}
