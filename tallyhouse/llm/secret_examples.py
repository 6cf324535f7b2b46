"""Synthetic labelled findings for training an initial secret classifier, until a team has its own reviewed findings.

Every value is randomly generated to resemble a public credential format or a common false positive. None is real.
"""

import json
import string
import uuid
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Words commonly used in identifiers and placeholders.
CODE_WORDS = (
    "access account admin buffer cache client config connection create data default delete error event factory field "
    "file handler header index insert item list manager message module number object options password path provider "
    "query read request response result secret server service session settings stream string table token type update "
    "user value version window write"
).split()

_SECRET_NAMES = (
    "token api_key apiKey secret client_secret password passwd DB_PASSWORD AUTH_TOKEN access_key private_key credential"
).split()
_HARMLESS_NAMES = (
    "commit revision sha1 sha256 md5 hash checksum digest etag uuid id request_id version order name"
).split()
_ASSIGNMENTS = [
    ('{} = "', '"'),
    ("{} = '", "'"),
    ('"{}": "', '",'),
    ("{}=", ""),
    ("{}: ", ""),
    ("{} ", ""),
    ("the {} is ", "."),
]
_PASSWORD_NAMES = "password passwd passphrase DB_PASSWORD pwd".split()
_QUOTED = _ASSIGNMENTS[:3]
_BARE = _ASSIGNMENTS[3:5]
_PATHS = ["", "", "", "web", "forum", "src/app/client.py", "lib/main.js", "notes.txt"]
_CONFIG_PATHS = [".env", "config/production.yml", "deploy/settings.py"]
_EXAMPLE_PATHS = [
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "README.md",
]

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate findings for `train_forest`, half of them secrets, surrounded by random words from `dictionary`."""
    generator = _FindingGenerator(Random(seed), [*dictionary, *CODE_WORDS])
    findings = [
        generator.secret() if index % 2 else generator.false_alarm()
        for index in range(count)
    ]
    schema = "array<struct<value: string, before: string, after: string, path: string, is_secret: boolean>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(findings)), schema))
    )


class _FindingGenerator:
    def __init__(self, rng: Random, words: Sequence[str]):
        self._random, self._words = rng, words
        self._other_names = [word for word in words if word not in _SECRET_NAMES]

    def secret(self) -> dict:
        choose = self._random.choice
        path = choose(_PATHS + _CONFIG_PATHS * 2 + _EXAMPLE_PATHS[:1])
        match choose(
            [
                "issued",
                "issued",
                "named",
                "named",
                "named",
                "password",
                "password",
                "phrase",
                "phrase",
                "url",
            ]
        ):
            case "issued":
                value, (before, after) = self._issued_key(), choose(
                    [self._assigned(_SECRET_NAMES), ("", "")]
                )
            case "named":
                value = self._random_token()
                before, after = choose(
                    [self._assigned(_SECRET_NAMES)] * 5
                    + [("Authorization: Bearer ", "")]
                )
            case "password":
                value, (before, after) = self._password(), self._assigned(_SECRET_NAMES)
            case "phrase":
                words = self._random.choices(
                    self._words, k=choose([1, 1, 2, 3, 4, 5, 6])
                )
                names = _PASSWORD_NAMES + _SECRET_NAMES * (len(words) > 2)
                value, (before, after) = " ".join(words), self._assigned(names, _QUOTED)
            case _:
                value = self._password()
                before = f"postgres://{choose(self._words)}:"
                after = "@db.example.com/main"
        return self._finding(value, before, after, path, True)

    def false_alarm(self) -> dict:
        choose = self._random.choice
        path = choose(_PATHS + _CONFIG_PATHS + _EXAMPLE_PATHS)
        before, after = choose(
            [
                self._assigned(_HARMLESS_NAMES),
                self._assigned(self._other_names),
                ("", ""),
            ]
        )
        match choose(
            [
                "digest",
                "digest",
                "number",
                "identifier",
                "placeholder",
                "placeholder",
                "plain",
                "address",
            ]
        ):
            case "digest":
                value = self._random_token()
            case "number":
                value = self._text(string.digits, 12, 19)
            case "identifier":
                value = self._identifier()
            case "placeholder":
                value, (before, after) = self._placeholder(), self._assigned(
                    _SECRET_NAMES
                )
            case "plain":
                constant = choose(
                    [
                        "None",
                        "null",
                        "true",
                        "False",
                        "str",
                        "0",
                        "1",
                        self._text(string.digits, 1, 2),
                    ]
                )
                value = choose([constant, choose(self._words)]) + choose(
                    ["", "", ",", ".", ")"]
                )
                before, after = self._assigned(_SECRET_NAMES, _BARE)
            case _:
                value = choose(
                    [
                        self._identifier(),
                        f"com/{choose(self._words)}/{self._random_token()}",
                    ]
                )
                before, after = choose(
                    [("https://example.", ""), ("", ".png"), ("", "@example.com")]
                )
        return self._finding(value, before, after, path, False)

    def _finding(
        self, value: str, before: str, after: str, path: str, is_secret: bool
    ) -> dict:
        prefix, suffix = (
            " ".join(self._random.choices(self._words, k=self._random.randint(0, 6)))
            for _ in range(2)
        )
        finding = {
            "value": value,
            "before": f"{prefix} {before}",
            "after": f"{after} {suffix}",
        }
        if self._random.random() < 0.1 and set(value) <= set(_HEX):
            finding = {name: text.upper() for name, text in finding.items()}
        return {**finding, "path": path, "is_secret": is_secret}

    def _assigned(
        self, names: Sequence[str], templates: Sequence[tuple[str, str]] = _ASSIGNMENTS
    ) -> tuple[str, str]:
        before, after = self._random.choice(templates)
        return before.format(self._random.choice(names)), after

    def _text(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length or min_length)
            )
        )

    def _issued_key(self) -> str:
        url_safe_chars = _ALPHANUMERIC + "-_"
        key_generators = [
            lambda: "AKIA" + self._text(string.ascii_uppercase + "234567", 16),
            lambda: "AIza" + self._text(url_safe_chars, 35),
            lambda: "ghp_" + self._text(_ALPHANUMERIC, 36),
            lambda: "glpat-" + self._text(url_safe_chars, 20),
            lambda: "sk_live_" + self._text(_ALPHANUMERIC, 24, 60),
            lambda: f"xoxb-{self._text(string.digits, 12)}-{self._text(_ALPHANUMERIC, 24)}",
            lambda: f"eyJ{self._text(url_safe_chars, 33)}.eyJ{self._text(url_safe_chars, 40, 120)}.{self._text(url_safe_chars, 43)}",
            self._private_key,
        ]
        return self._random.choice(key_generators)()

    def _private_key(self) -> str:
        encryption_headers = [
            "Proc-Type: 4,ENCRYPTED",
            f"DEK-Info: AES-128-CBC,{self._text(_HEX, 32).upper()}",
            "",
        ]
        label, headers = self._random.choice(
            [("PRIVATE KEY", []), ("RSA PRIVATE KEY", encryption_headers)]
        )
        lines = [
            f"-----BEGIN {label}-----",
            *headers,
            self._text(_ALPHANUMERIC, 64, 300),
            f"-----END {label}-----",
        ]
        return self._random.choice(["\n", "\\n"]).join(lines)

    def _random_token(self) -> str:
        hex_token = self._text(_HEX, self._random.choice([16, 24, 32, 40, 64]))
        uuid_token = str(uuid.UUID(int=self._random.getrandbits(128)))
        mixed_token = self._text(
            self._random.choice([_ALPHANUMERIC, _ALPHANUMERIC + "+/"]), 16, 64
        )
        return self._random.choice(
            [hex_token, hex_token, uuid_token, mixed_token, mixed_token]
        )

    def _password(self) -> str:
        memorable = (
            self._random.choice(self._words).title()
            + self._text(string.digits, 2, 4)
            + self._text("!#%&", 1)
        )
        generated = [
            self._text(_ALPHANUMERIC + "!#%&", 8, 20),
            self._text(_ALPHANUMERIC, 8, 16),
        ]
        short = self._random.choice(self._words)[:6] + self._text(string.digits, 1, 2)
        weak = [
            short,
            self._text(_ALPHANUMERIC, 2, 5)
            + self._text(string.digits, 1)
            + self._text(_ALPHANUMERIC, 1),
        ]
        return self._random.choice([memorable, *generated, *weak])

    def _identifier(self) -> str:
        words = self._random.choices(
            self._random.choice([self._words, CODE_WORDS]), k=self._random.randint(2, 4)
        )
        case_variants = [
            "_".join(words),
            "-".join(words),
            "".join(map(str.title, words)),
            "_".join(words).upper(),
        ]
        return self._random.choice(case_variants) + self._random.choice(
            ["", "", "2", "_v1", "_2024"]
        )

    def _placeholder(self) -> str:
        name = self._random.choice(_SECRET_NAMES)
        filler = self._random.choice("xX0*") * self._random.randint(3, 40)
        placeholders = [
            f"your_{name}_here",
            f"<{name}-value>",
            f"{{{{{name}}}}}",
            "changeme",
            filler,
            f"ghp_{filler}",
        ]
        placeholders.append(
            "".join(self._random.choices(self._words, k=2))
            + self._random.choice(["", ",", "."])
        )
        return self._random.choice(
            [
                *placeholders,
                f"AKIA{self._text(string.ascii_uppercase, 9)}EXAMPLE",
                self._identifier(),
            ]
        )
