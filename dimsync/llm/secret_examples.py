"""Synthetic training data to bootstrap the secret filter until labelled findings are available.

All values are randomly generated at runtime. None is a real credential.
"""

import random
import string
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimsync.llm.filler import random_string, random_filler_text, random_word
from dimsync.llm.secret_scan import CONTEXT_CHARS, DICTIONARY

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

# Variable names, file paths and sources used as context for the generated values.
_SECRET_NAMES = (
    "password passwd pwd db_password DB_PASSWORD secret client_secret SECRET_KEY token "
    "auth_token access_token api_key API_KEY apiKey private_key credentials"
).split()
_DIGEST_NAMES = (
    "commit sha sha1 sha256 md5 checksum digest hash etag revision integrity".split()
)
_NON_SECRET_NAMES = (
    "id request_id trace_id uuid name class file color version host mode type".split()
)
_PRODUCTION_PATHS = (
    ".env config/prod.yaml deploy/settings.py app.properties src/client.js".split()
)
_SAMPLE_PATHS = (
    "tests/test_auth.py docs/setup.md README.md examples/demo.js .env.sample".split()
)
_GENERATED_PATHS = "package-lock.json poetry.lock go.sum dist/app.min.js".split()
_SOURCES = ["", "web", "forum", "crawl", "news"]


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate findings: ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_random_finding(rng) for _ in range(count)])
    )


def _random_finding(rng: random.Random) -> dict:
    is_secret = rng.random() < 0.45
    prefix, value, paths = (
        _random_secret(rng) if is_secret else _random_false_positive(rng)
    )
    quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
    sep_before, sep_after = (rng.choice("   \n") for _ in range(2))
    return {
        "value": value,
        "before": f"{random_filler_text(rng, 0, 8)}{sep_before}{prefix}"[
            -CONTEXT_CHARS:
        ],
        "after": f"{quote}{sep_after}{random_filler_text(rng, 0, 8)}"[:CONTEXT_CHARS],
        "path": rng.choice(
            rng.choices([_SOURCES, paths, _SAMPLE_PATHS], [10, 9, 1])[0]
        ),
        "is_secret": is_secret,
    }


def _random_secret(rng: random.Random) -> tuple[str, str, list[str]]:
    assignment = _random_assignment(rng, _SECRET_NAMES)
    known_format_secret = rng.choice(
        [
            "AKIA" + random_string(rng, string.ascii_uppercase + "234567", 16),
            "AKIA" + random_string(rng, string.ascii_uppercase, 16),
            "ghp_" + random_string(rng, _BASE62, 36),
            "AIza" + random_string(rng, _BASE62 + "-_", 35),
            "sk_live_" + random_string(rng, _BASE62, 24),
            f"xoxb-{random_string(rng, string.digits, 12)}-{random_string(rng, _BASE62, 24)}",
            "eyJ" + ".".join(random_string(rng, _BASE62, 20, 60) for _ in range(3)),
            f"-----BEGIN {rng.choice(['', 'RSA ', 'EC ', 'OPENSSH '])}PRIVATE KEY-----",
        ]
    )
    password = random_word(rng, 5, 9).capitalize() + random_string(
        rng, string.digits + "!#", 2, 5
    )
    prefix, value = rng.choice(
        [
            ("", known_format_secret),
            (rng.choice(["", assignment]), known_format_secret),
            (assignment, random_string(rng, _HEX, 12, 64)),
            (assignment, random_string(rng, _BASE62 + "!#%*", 8, 24)),
            (
                rng.choice([assignment, "Authorization: Bearer "]),
                random_string(rng, _BASE64, 24, 60),
            ),
            (assignment, password),
        ]
    )
    return prefix, value, _PRODUCTION_PATHS


def _random_false_positive(rng: random.Random) -> tuple[str, str, list[str]]:
    words = rng.sample(DICTIONARY, rng.randint(2, 4))
    name = rng.choice(
        [
            rng.choice("_-/.").join(words),
            "_".join(words).upper(),
            words[0] + "".join(map(str.capitalize, words[1:])),
        ]
    )
    placeholder = rng.choice(
        [rng.choice("xX*0") * rng.randint(6, 32), "changeme", f"${{{name}}}", name]
    )
    digest = random_string(
        rng, rng.choice([_HEX, _HEX, _BASE64]), rng.choice([16, 32, 40, 44, 64])
    )
    digest_prefix = rng.choice(
        [_random_assignment(rng, _DIGEST_NAMES), rng.choice(_DIGEST_NAMES) + " "]
    )
    config_value = rng.choice(
        [
            str(uuid.UUID(int=rng.getrandbits(128))),
            random_string(rng, string.digits, 6, 20),
            random_word(rng, 6, 14),
            name,
        ]
    )
    standalone_value = rng.choice(
        [
            random_word(rng, 16, 28).upper(),
            random_string(rng, string.digits, 16, 20),
            "AKIA"
            + random_string(rng, string.ascii_uppercase + "234567", 9)
            + "EXAMPLE",
            digest,
            name,
        ]
    )
    return rng.choice(
        [
            (
                _random_assignment(rng, _SECRET_NAMES),
                placeholder,
                _SAMPLE_PATHS + _PRODUCTION_PATHS,
            ),
            (digest_prefix, digest, _GENERATED_PATHS + _PRODUCTION_PATHS),
            (
                _random_assignment(rng, _NON_SECRET_NAMES),
                config_value,
                _PRODUCTION_PATHS,
            ),
            ("", standalone_value, _SAMPLE_PATHS + _PRODUCTION_PATHS),
        ]
    )


def _random_assignment(rng: random.Random, names: list[str]) -> str:
    return (
        rng.choice(names)
        + rng.choice(["=", " = ", ": ", '": '])
        + rng.choice(["", '"', "'"])
    )
