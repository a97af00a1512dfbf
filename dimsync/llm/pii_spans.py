"""Find rule-based and candidate PII spans in a text, and extract features for the candidates."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
# Every span contains a match for this pattern, and no span crosses a line break.
PREFILTER_PATTERN = r"[0-9@]|[ (\[](?:dot|DOT)[ )\]]|[(\[](?:at|AT)[)\]]"

_CONTEXT_CHARS = 32
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_OCTET_PATTERN = re.compile(r"0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT_PATTERN = r"(?: ?[(\[](?i:at)[)\]] ?| (?i:at) | ?@ ?)"
_DOT_PATTERN = r"(?: ?[(\[](?i:dot)[)\]] ?| (?i:dot) |\.)"
# High-recall patterns for candidate generation. They overlap, and most matches are not PII.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(rf"(?<!\w)(?:{pattern})(?!\w)", re.ASCII))
    for kind, pattern in [
        (
            "spelled_email",
            rf"[\w.+-]{{1,64}}+{_AT_PATTERN}(?:[\w-]{{1,63}}+{_DOT_PATTERN}){{1,4}}[A-Za-z]{{2,}}",
        ),
        (
            "local_phone",
            r"(?:\+?\d{1,2}[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}",
        ),
        (
            "local_phone",
            r"(?:\(\d{2,5}\) ?|\+?\d{2,5}[ ./-])\d{2,8}(?:[ .-]\d{2,5}){0,3}",
        ),
        ("card_like", r"\d{13,19}"),
        ("card_like", r"\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5}"),
        ("national_id", r"\d{3}[ -]?\d{2}[ -]?\d{4}"),
        ("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"),
        ("ipv6", r"[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}"),
        ("birth_date", r"\d{1,4}[./-]\d{1,2}[./-]\d{1,4}"),
        ("address", r"\d{1,5}(?: [A-Z][a-z]{1,20}){2}"),
        ("address", r"\d{1,5}(?: [A-Z][a-z]{1,20}){3}"),
    ]
]
CANDIDATE_KINDS = tuple(dict.fromkeys(kind for kind, _ in _CANDIDATE_PATTERNS))
KINDS = BASE_KINDS + CANDIDATE_KINDS

# Context keywords that precede each PII kind, and those that precede or follow non-PII numbers.
PII_KEYWORDS = {
    "spelled_email": "email mail contact reach",
    "local_phone": "phone tel telephone call mobile cell fax",
    "card_like": "card visa mastercard amex credit debit",
    "national_id": "ssn social security taxpayer",
    "iban": "iban account transfer bank",
    "ipv6": "ip ipv6 client host",
    "birth_date": "born birth birthday dob",
    "address": "lives address ship resides",
}
NON_PII_KEYWORDS = (
    "order invoice tracking serial isbn sku version build ticket part ref timestamp"
)
UNITS = "usd eur dollars bytes km kg items views ms points"
STREET_SUFFIXES = "street st avenue ave road rd lane drive boulevard way court place"


class Span(NamedTuple):
    """A text range with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    probability: float = 1.0


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line that matches the PII prefilter."""
    prefilter, end = re.compile(PREFILTER_PATTERN), 0
    while match := prefilter.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def find_base_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield a line's well-formed PII spans: the leftmost non-overlapping matches of each kind."""
    # Scanning backwards from each domain takes linear time; matching left to right would not.
    lower_bound = start
    for domain in _DOMAIN_PATTERN.finditer(text, start, end):
        email_start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        lower_bound = domain.start()
        if email_start < domain.start():
            lower_bound = domain.end()
            yield Span("email", email_start, lower_bound)
    for match in _IP_PATTERN.finditer(text, start, end):
        if all(map(_OCTET_PATTERN.fullmatch, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text, start, end):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text, start, end):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str, start: int, end: int) -> list[Span]:
    """Return a line's deduplicated candidate spans for the classifier to score."""
    candidates = (
        Span(kind, *match.span())
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text, start, end)
    )
    return list(dict.fromkeys(candidates))


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    digit_groups = re.findall("[0-9]+", value) or [""]
    digits = "".join(digit_groups)
    left_words, span_words, right_words = (
        re.findall(r"\w+", part.lower()) for part in (before, value, after)
    )

    def score_keyword_proximity(keywords: str) -> int:
        terms = keywords.split()
        return max(
            (
                n
                for n, word in enumerate(left_words, 5 - len(left_words))
                if word in terms
            ),
            default=0,
        )

    return [
        *(span.kind == kind for kind in CANDIDATE_KINDS),
        len(value),
        len(digits),
        len(set(digits)),
        len(span_words),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        int(digits[:1] or -1),
        *map(value.count, " .-/:(+"),
        passes_luhn(digits),
        span.kind == "iban" and iban_remainder(value) == 1,
        bool(re.search(r"[@(\[]", value)),
        span_words.count("dot"),
        span_words[-1] in STREET_SUFFIXES.split(),
        bool(re.search(r"[0-9][.,:/-]\Z|[#$€]\Z", before)),
        bool(re.match(r"[.,:/-][0-9]|%", after)),
        score_keyword_proximity(PII_KEYWORDS[span.kind]),
        score_keyword_proximity(NON_PII_KEYWORDS),
        any(word in UNITS.split() for word in right_words[:1]),
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 when the check digits are valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)
