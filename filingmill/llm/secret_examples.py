"""Synthetic labelled findings to bootstrap the secret classifier when no reviewed findings are available.

All values are randomly generated in publicly documented formats. None is a real credential.
"""

import string
import uuid
from random import Random

from pyspark.sql import DataFrame, SparkSession

from filingmill.llm.secret_scan import DICTIONARY
from filingmill.sources.frames import local_frame

HEX = string.digits + "abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits
BASE64 = ALPHANUMERIC + "+/"

# Prefix, alphabet and length of keys that can be recognised without any context.
KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ASIA", string.ascii_uppercase + "234567", 16),
    ("AIza", ALPHANUMERIC + "_-", 35),
    ("ghp_", ALPHANUMERIC, 36),
    ("glpat-", ALPHANUMERIC, 20),
    ("xoxb-", ALPHANUMERIC + "-", 48),
    ("sk_live_", ALPHANUMERIC, 24),
    ("sk-", ALPHANUMERIC, 48),
    ("hf_", string.ascii_letters, 34),
    ("eyJ", ALPHANUMERIC + "_-", 140),
)
SECRET_NAMES = (
    "password",
    "db_password",
    "passwd",
    "token",
    "auth_token",
    "api_key",
    "apiKey",
    "client_secret",
)
NON_SECRET_NAMES = (
    "sha256",
    "sha1",
    "md5",
    "commit",
    "checksum",
    "digest",
    "etag",
    "request_id",
    "id",
    "public_key",
)
OTHER_NAMES = (
    "name",
    "class",
    "module",
    "title",
    "host",
    "Note",
    "format",
    "order",
    "date",
)
ASSIGNMENT_TEMPLATES = (
    ("{}=", ""),
    ('{} = "', '"'),
    ("{}: ", ""),
    ('"{}": "', '",'),
    ("{}='", "'"),
    ("{} = ", ""),
)
COMMON_PATHS = ("", "", "web", "forum", "src/app.py", "lib/client.js", "logs/build.txt")
SECRET_PATHS = (*COMMON_PATHS, ".env", "config/production.yml", "deploy/settings.py")
NON_SECRET_PATHS = (
    *COMMON_PATHS,
    "config/defaults.yml",
    "README.md",
    "docs/setup.md",
    "tests/fixtures.py",
    "yarn.lock",
)

Finding = tuple[str, str, str]


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 4_000
) -> DataFrame:
    """Generate training data for ``secret_scan.fit_forest``: half secrets, half hard negatives."""
    rng, rows = Random(0), []
    for index in range(n_findings):
        is_secret = index % 2 == 0
        before, value, after = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng)
        )
        path = rng.choice(SECRET_PATHS if is_secret else NON_SECRET_PATHS)
        rows.append(
            (
                value,
                f"{_random_word(rng)} {before}",
                f"{after} {_random_word(rng)}",
                path,
                is_secret,
            )
        )
    return local_frame(
        spark,
        rows,
        "value string, before string, after string, path string, is_secret boolean",
    )


def _generate_secret(rng: Random) -> Finding:
    prefix, alphabet, length = rng.choice(KEY_FORMATS)
    key = prefix + _random_string(rng, alphabet, length)
    password = _random_string(rng, ALPHANUMERIC + "!#$%*_", rng.randint(8, 20))
    weak_password = _random_word(rng).capitalize() + _random_string(
        rng, string.digits + "!#", rng.randint(2, 5)
    )
    pem_block = f"-----BEGIN PRIVATE KEY-----\n{_random_string(rng, BASE64, rng.randint(64, 900))}\n-----END PRIVATE KEY-----"
    assigned_values = (
        key,
        password,
        weak_password,
        _random_token(rng),
        _random_token(rng),
        _random_token(rng),
    )
    return rng.choice(
        [
            *(
                _generate_assignment(rng, SECRET_NAMES, value)
                for value in assigned_values
            ),
            *[("", key, "")] * 3,
            ("", pem_block, ""),
            ("Authorization: Bearer ", _random_token(rng), ""),
            (
                f"postgres://{_random_word(rng)}:",
                password,
                f"@{_random_word(rng)}.invalid",
            ),
        ]
    )


def _generate_hard_negative(rng: Random) -> Finding:
    words = rng.choices(DICTIONARY, k=rng.randint(2, 5))
    apply_case = rng.choice([str.lower, str.upper, str.title])
    single_word = apply_case(words[0])
    identifier = rng.choice(["", "_", "/"]).join(map(apply_case, words))
    placeholder = rng.choice(
        [
            identifier,
            f"<{'-'.join(words)}>",
            f"${{{'_'.join(words).upper()}}}",
            "".join(words),
            "0123456789abcdef",
        ]
    )
    masked_key = rng.choice(["", "AKIA", "ghp_", "sk-"]) + rng.choice(
        "xX*0"
    ) * rng.randint(8, 36)
    long_word = "".join(_random_word(rng) for _ in range(rng.randint(3, 5)))
    digits = _random_string(rng, string.digits, rng.randint(6, 24))
    random_id = str(uuid.UUID(int=rng.getrandbits(128)))
    standalone_values = (
        identifier,
        long_word.upper(),
        long_word[:2].upper() + long_word[2:],
        digits,
        random_id,
        _random_token(rng),
    )
    return rng.choice(
        [
            *(
                _generate_assignment(rng, SECRET_NAMES, value)
                for value in (placeholder, placeholder, masked_key, single_word)
            ),
            *(
                _generate_assignment(rng, NON_SECRET_NAMES, value)
                for value in (_random_token(rng), random_id)
            ),
            *(
                _generate_assignment(rng, OTHER_NAMES, value)
                for value in (identifier, _random_word(rng) + _random_word(rng), digits)
            ),
            *(("", value, "") for value in standalone_values),
            (rng.choice(NON_SECRET_NAMES) + " ", _random_token(rng), ""),
        ]
    )


def _generate_assignment(rng: Random, names: tuple[str, ...], value: str) -> Finding:
    before, after = rng.choice(ASSIGNMENT_TEMPLATES)
    return before.format(rng.choice(names)), value, after


def _random_token(rng: Random) -> str:
    alphabet = rng.choice([HEX, HEX, HEX.upper(), ALPHANUMERIC, BASE64])
    return _random_string(rng, alphabet, rng.choice([rng.randint(12, 31), 32, 40, 64]))


def _random_word(rng: Random) -> str:
    return "".join(
        rng.choice("bcdfghklmnprst") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
