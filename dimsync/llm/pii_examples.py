"""Synthetic training data to bootstrap the PII model until real labelled texts are available.

All names and numbers are randomly generated at runtime. None comes from a real person.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimsync.llm.filler import random_string, random_filler_text, random_word
from dimsync.llm.pii_spans import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    STREET_SUFFIXES,
    UNITS,
    find_base_spans,
    iban_remainder,
)

# Value formats, with # as a digit placeholder. For each kind, the first list is recognizable
# without context; the second is ambiguous and only counts as PII after a matching keyword.
_FORMATS = {
    "local_phone": (
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+1 (###) ###-####",
            "0# ## ## ## ##",
        ],
        ["##########", "0## #######", "0#### ######", "###-####"],
    ),
    "card_like": (
        [
            "################",
            "#### #### #### ####",
            "####.####.####.####",
            "3### ###### #####",
        ],
        ["3##############", "4############"],
    ),
    "national_id": (["###-##-####"], ["#########", "### ## ####"]),
    "birth_date": ([], ["19##-0#-1#", "1#/0#/19##", "2#.0#.19##"]),
}
_NON_PII_FORMATS = [
    "20##-0#-1#",
    "1#:3#:0#",
    "#.##.#",
    "19##-20##",
    "### ### ###",
    "####.##",
    "##.######",
    "978##########",
    "17###########",
    "###################",
    "## ## ## ##",
]


def generate_synthetic_texts(
    spark: SparkSession, count: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate synthetic rows of ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``)."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        kind = rng.choice(list(PII_KEYWORDS))
        prefix, value, suffix, is_pii = _random_mention(rng, kind)
        before = f"{_random_context(rng)} {prefix}"
        text = f"{before}{value}{suffix or rng.choice(['', '', '.', ','])} {_random_context(rng)}"
        span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
        rows.append({"text": text, "spans": [span] * is_pii})
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _random_context(rng: random.Random) -> str:
    """Return filler words, or occasionally digits to mimic adjacent values in lists and tables."""
    return (
        _fill_digit_placeholders(rng, "##x##")
        if rng.random() < 0.2
        else random_filler_text(rng, 0, 6)
    )


def _random_mention(rng: random.Random, kind: str) -> tuple[str, str, str, bool]:
    """Return a random example as ``(prefix, value, suffix, is_pii)``."""
    unambiguous, ambiguous = _random_values(rng, kind)
    pii_prefix, non_pii_prefix = (
        rng.choice(keywords.split()) + rng.choice([" ", ": ", " is ", " no. "])
        for keywords in (PII_KEYWORDS[kind], NON_PII_KEYWORDS)
    )
    numbers = [
        _fill_digit_placeholders(rng, fmt)
        for formats in _FORMATS.get(kind, [])
        for fmt in formats
    ]
    options = [
        (pii_prefix, rng.choice(unambiguous + ambiguous), "", True),
        ("", _random_hard_negative(rng), "", False),
    ]
    if unambiguous:
        options.append(("", rng.choice(unambiguous), "", True))
    if ambiguous:
        unit = rng.choice(["", " " + rng.choice(UNITS.split())])
        options.append(("", rng.choice(ambiguous), unit, False))
    options.append(
        (non_pii_prefix, rng.choice(numbers or [_random_hard_negative(rng)]), "", False)
    )
    # Values that match the base rules are PII in any context, so they cannot be negative examples.
    return rng.choice(
        [option for option in options if option[3] or not _is_well_formed(option[1])]
    )


def _is_well_formed(value: str) -> bool:
    return any(find_base_spans(value, 0, len(value)))


def _random_values(rng: random.Random, kind: str) -> tuple[list[str], list[str]]:
    if kind in _FORMATS:
        unambiguous, ambiguous = (
            [_fill_digit_placeholders(rng, fmt) for fmt in formats]
            for formats in _FORMATS[kind]
        )
        return unambiguous, ambiguous
    if kind == "spelled_email":
        name = random_word(rng, 3)
        host = random_word(rng, 4)
        tld = rng.choice(["com", "org"])
        separators = [
            (" at ", " dot "),
            (" [at] ", " [dot] "),
            ("(at)", "."),
            (" @ ", "."),
        ]
        return [f"{name}{at}{host}{dot}{tld}" for at, dot in separators], []
    if kind == "iban":
        country, account = rng.choice(
            ["DE", "ES", "FR", "AT"]
        ), _fill_digit_placeholders(rng, "#" * 18)
        iban = f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
        return [iban, " ".join(re.findall(".{1,4}", iban))], []
    if kind == "ipv6":
        groups = ["2001", *(f"{rng.getrandbits(16):x}" for _ in range(7))]
        return [":".join(groups), f"{':'.join(groups[:3])}::{groups[-1]}"], []
    street = f"{_random_proper_nouns(rng, rng.randint(1, 2))} {rng.choice(STREET_SUFFIXES.split()).capitalize()}"
    return [f"{rng.randint(1, 2000)} {street}"], []


def _random_hard_negative(rng: random.Random) -> str:
    return rng.choice(
        [
            *(
                _fill_digit_placeholders(rng, fmt)
                for fmt in rng.sample(_NON_PII_FORMATS, 3)
            ),
            f"{random_word(rng)} at {random_word(rng, 4)}.com",
            f"{rng.randint(1, 9999)} {_random_proper_nouns(rng, rng.randint(2, 3))}",
            random_string(rng, string.ascii_uppercase, 2)
            + random_string(rng, string.digits, 10, 20),
        ]
    )


def _random_proper_nouns(rng: random.Random, count: int) -> str:
    return " ".join(random_word(rng, 3).capitalize() for _ in range(count))


def _fill_digit_placeholders(rng: random.Random, pattern: str) -> str:
    return "".join(
        rng.choice(string.digits) if char == "#" else char for char in pattern
    )
