"""Synthetic labelled findings for bootstrapping a secret scanner before any real findings have been reviewed.

Every value is randomly generated from the public format of a credential or of a similar-looking non-secret.
None has ever been a valid credential. Each value is embedded in a text snippet and extracted with the
scanner's own patterns, so the random forest sees the same kind of spans in training and at inference.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from shardwright.llm.secret_features import (
    IDENTIFIER_WORDS,
    KEY_PREFIXES,
    SECRET_WORDS,
    PLACEHOLDER_WORDS,
    find_candidates,
    extract_context,
)
from shardwright.sources.literals import create_local_df

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)

Snippet = tuple[str, str, str, str]

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEXADECIMAL = "0123456789abcdef"
_CONTEXT_KEYWORDS = sorted(SECRET_WORDS | IDENTIFIER_WORDS)
_SECRET_NAMES = "token api_key apiKey secret password auth_token client_secret access_key DB_PASSWORD passwd".split()
_NON_SECRET_NAMES = "commit sha256 checksum request_id uuid etag version className file_name order_number integrity".split()
_ASSIGNMENT_DELIMITERS = (
    (' = "', '"'),
    ("=", ""),
    (": ", ""),
    ("='", "'"),
    ('": "', '",'),
    (" = ", ""),
    ("' => '", "',"),
)
# Non-assignment contexts for a password: a CLI option, a sentence, an XML element and a function call.
_KEYWORD_TEMPLATES = (
    ("--{} ", ""),
    ("the {} is ", ""),
    ("{} ", ""),
    ("<{}>", "</{}>"),
    ('set_{}("', '");'),
)
# Timestamps, IP and email addresses, versions, DOIs and attribute references in code.
_NON_SECRET_FORMATS = (
    "20##-0#-1#T1#:2#:3#Z",
    "1#.##.#.##:####",
    "{}.{}##@{}.org",
    "v#.##.#-rc#",
    "10.####/{}.####",
    "self.{}.{}",
)
_PRIVATE_BLOCKS = (
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
    "PGP PRIVATE KEY BLOCK",
)
_PUBLIC_BLOCKS = ("CERTIFICATE", "PUBLIC KEY", "PGP PUBLIC KEY BLOCK", "PGP SIGNATURE")
_CONFIG_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/secrets.yaml",
    "app/settings.py",
)
_BENIGN_PATHS = (
    "docs/setup.md",
    "tests/fixtures/data.json",
    "package-lock.json",
    "README.md",
)
_NEUTRAL_PATHS = ("", "", "forum", "crawl/page.html", "src/main.py")


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 6000, seed: int = 1
) -> DataFrame:
    """Generate `count` labelled findings, 40% of them secrets. `dictionary` supplies common words."""
    generator = _SnippetGenerator(dictionary, seed)
    secrets = _generate_candidates(generator.secret)
    non_secrets = _generate_candidates(generator.look_alike)
    rows = [
        (*next(secrets), True) if index % 5 < 2 else (*next(non_secrets), False)
        for index in range(count)
    ]
    return create_local_df(spark, rows, FINDINGS_SCHEMA)


def _generate_candidates(make_snippet: Callable[[], Snippet]) -> Iterator[Snippet]:
    """Generate snippets indefinitely and yield the candidates that overlap each snippet's value."""
    while True:
        path, before, value, after = make_snippet()
        text = before + value + after
        for candidate in find_candidates(text):
            if candidate.start < len(before + value) and candidate.end > len(before):
                yield path, *extract_context(text, candidate)


class _SnippetGenerator:
    def __init__(self, dictionary: Sequence[str], seed: int):
        self._dictionary = dictionary
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def secret(self) -> Snippet:
        make_parts = self._pick(
            [
                lambda: self._assigned(_SECRET_NAMES, self._digest()),
                lambda: self._assigned(
                    _SECRET_NAMES,
                    self._pick([self._service_key, self._random_key, self._uuid])(),
                ),
                lambda: self._assigned(_SECRET_NAMES, self._password()),
                lambda: self._assigned(
                    ["password", "pwd", "DB_PASS"], self._password()
                ),
                lambda: self._in_prose(self._service_key()),
                lambda: self._in_prose(
                    self._service_key(), self._pick(["", "", '"', "id ", "id: "])
                ),
                lambda: self._in_prose(self._random_key(), f"{self._number()}:"),
                lambda: self._in_prose(
                    self._random_key(),
                    self._pick(["Bearer ", "the token is ", "key ", ""]),
                ),
                lambda: self._in_url(self._password()),
                lambda: self._armored(_PRIVATE_BLOCKS),
                lambda: self._announced(
                    self._pick([self._password, self._password, self._digest])()
                ),
                lambda: self._in_prose(self._base64(12, 60), "Authorization: Basic "),
                lambda: self._in_prose(
                    self._password(), self._pick(["-u admin:", "root:"])
                ),
                lambda: self._in_link(
                    f"?{self._pick(_SECRET_NAMES)}=",
                    self._pick([self._digest, self._random_key])(),
                ),
                lambda: self._in_link("services/", self._random_key(), host="hooks"),
            ]
        )
        return (
            self._pick(_CONFIG_PATHS * 2 + _NEUTRAL_PATHS * 3 + _BENIGN_PATHS[:1]),
            *make_parts(),
        )

    def look_alike(self) -> Snippet:
        make_value = self._pick(
            [
                self._digest,
                self._uuid,
                self._identifier,
                self._long_word,
                self._number,
                self._rule,
            ]
        )
        make_parts = self._pick(
            [
                lambda: self._assigned(_NON_SECRET_NAMES, make_value()),
                lambda: self._assigned(
                    self._dictionary,
                    self._pick([self._word, self._identifier, self._number])(),
                ),
                lambda: self._assigned(_SECRET_NAMES, self._stand_in()),
                lambda: self._in_prose(
                    make_value(), self._pick(["commit ", "", "", ""])
                ),
                lambda: self._in_prose(
                    self._pick([self._long_word, self._identifier])()
                ),
                lambda: self._in_prose(
                    self._long_word(), self._pick(["", "", "", "key ", "secret "])
                ),
                lambda: self._in_url(self._pick([self._stand_in(), "password"])),
                lambda: (
                    '<img src="data:image/png;base64,',
                    self._base64(60, 1600),
                    '">',
                ),
                lambda: self._armored(_PUBLIC_BLOCKS),
                lambda: self._in_prose(
                    f"AAAA{self._base64(60, 700)}",
                    self._pick(["ssh-rsa ", "ssh-ed25519 "]),
                ),
                lambda: self._announced(
                    self._pick([self._word, self._foreign_word])()
                    + self._pick(["", *".!?)"])
                ),
                lambda: self._announced(
                    self._pick([self._foreign_word, self._identifier, self._stand_in])()
                ),
                lambda: self._assigned(_NON_SECRET_NAMES, self._public_id()),
                lambda: self._assigned(self._dictionary, self._formatted()),
                lambda: self._in_link(
                    self._pick([f"{self._word()}/", "watch?v=", "?ref="]),
                    self._public_id(),
                ),
                lambda: self._in_prose(
                    f"com/{self._identifier()}/{self._number()}",
                    f"https://{self._word()}.",
                ),
            ]
        )
        return (
            self._pick(_BENIGN_PATHS * 2 + _NEUTRAL_PATHS * 3 + _CONFIG_PATHS),
            *make_parts(),
        )

    def _assigned(self, names: Sequence[str], value: str) -> tuple[str, str, str]:
        opening, closing = self._pick(_ASSIGNMENT_DELIMITERS)
        return (
            f"{self._prose()} {self._any_case(self._pick(names))}{opening}",
            value,
            f"{closing} {self._prose()}",
        )

    def _in_prose(self, value: str, prefix: str = "") -> tuple[str, str, str]:
        return (
            f"{self._prose()} {prefix}",
            value,
            f"{self._pick(['', '', '.', ','])} {self._prose()}",
        )

    def _in_url(self, password: str) -> tuple[str, str, str]:
        return (
            f"{self._prose()} https://{self._word()}:",
            password,
            f"@{self._word()}.example/",
        )

    def _in_link(
        self, prefix: str, value: str, host: str = "www"
    ) -> tuple[str, str, str]:
        return (
            f"{self._prose()} https://{host}.{self._word()}.example/{prefix}",
            value,
            f" {self._prose()}",
        )

    def _announced(self, value: str) -> tuple[str, str, str]:
        keyword = self._any_case(self._pick(["password", "secret", "token"]))
        opening, closing = (
            part.format(keyword) for part in self._pick(_KEYWORD_TEMPLATES)
        )
        return f"{self._prose()} {opening}", value, f"{closing} {self._prose()}"

    def _armored(self, labels: Sequence[str]) -> tuple[str, str, str]:
        label = self._pick(labels)
        line_break = self._pick(["\n", "\n", "\n  ", "\\n", " "])
        lines = line_break.join(re.findall(".{1,64}", self._base64(60, 1600)))
        return (
            f"{self._prose()}\n-----BEGIN {label}-----{line_break}",
            lines,
            f"{line_break}-----END {label}-----",
        )

    def _characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _any_case(self, text: str) -> str:
        return self._pick([text, text, text, text.capitalize(), text.upper()])

    def _word(self) -> str:
        return self._pick(self._dictionary)

    def _words(self, min_count: int, max_count: int) -> list[str]:
        return self._random.choices(
            self._dictionary, k=self._random.randint(min_count, max_count)
        )

    def _prose(self) -> str:
        """Generate filler text, occasionally adding a context keyword so the model does not overfit to keywords."""
        words = self._words(0, 5)
        if words and self._random.random() < 0.2:
            words.insert(-1, self._pick(_CONTEXT_KEYWORDS))
        return " ".join(words)

    def _digest(self) -> str:
        length = self._pick([32, 40, 64])
        return self._any_case(self._characters(_HEXADECIMAL, length, length))

    def _uuid(self) -> str:
        return str(uuid.UUID(int=self._random.getrandbits(128), version=4))

    def _base64(self, min_length: int, max_length: int) -> str:
        return self._characters(
            _ALPHANUMERIC + "+/", min_length, max_length
        ) + self._pick(["", "=", "=="])

    def _service_key(self) -> str:
        """Generate an API key. Half are uppercase, since only the prefix distinguishes those from order numbers."""
        is_uppercase = self._pick([True, False])
        prefix = self._pick(
            [prefix for prefix in KEY_PREFIXES if prefix.isupper() == is_uppercase]
        )
        if is_uppercase:
            return prefix + self._characters(
                string.ascii_uppercase + self._pick(["234567", string.digits]), 16, 16
            )
        return prefix + self._characters(_ALPHANUMERIC, 24, 80)

    def _random_key(self) -> str:
        return self._pick(
            [self._characters(_ALPHANUMERIC, 24, 64), self._base64(30, 60)]
        )

    def _password(self) -> str:
        word_password = (
            self._word().capitalize()
            + self._characters(string.digits, 2, 4)
            + self._pick("!#%*")
        )
        alphabet = self._pick([_ALPHANUMERIC + "!#%*", _ALPHANUMERIC, _HEXADECIMAL])
        return self._pick(
            [
                word_password,
                *[self._characters(alphabet, 8, max_length) for max_length in (14, 24)],
            ]
        )

    def _identifier(self) -> str:
        words = self._words(3, 6)
        return self._pick(
            [
                "".join(map(str.capitalize, words)),
                self._any_case(self._pick("_-/").join(words)),
            ]
        )

    def _long_word(self) -> str:
        """Generate a compound word or a pseudo-word that mimics a language outside the dictionary."""
        syllables = [word[: self._random.randint(2, 3)] for word in self._words(8, 12)]
        return self._any_case("".join(self._pick([syllables, self._words(3, 5)])))

    def _foreign_word(self) -> str:
        return self._long_word()[: self._random.randint(8, 16)]

    def _public_id(self) -> str:
        return self._characters(
            self._pick([_ALPHANUMERIC, string.ascii_uppercase + string.digits]), 8, 48
        )

    def _formatted(self) -> str:
        """Fill a random `_NON_SECRET_FORMATS` template, replacing each `#` with a digit and each `{}` with a word."""
        return re.sub(
            "#", lambda _: self._pick(string.digits), self._pick(_NON_SECRET_FORMATS)
        ).format(*self._words(3, 3))

    def _number(self) -> str:
        return self._characters(self._pick([string.digits, string.digits + "-"]), 8, 30)

    def _rule(self) -> str:
        return self._characters(self._pick(["-", "_", "+-", "a", "/"]), 20, 80)

    def _stand_in(self) -> str:
        name = self._pick(_SECRET_NAMES)
        return self._pick(
            [
                self._any_case(
                    f"{self._pick(PLACEHOLDER_WORDS)}_{name}{self._pick(['', '_here'])}"
                ),
                self._pick(
                    ["${%s}", "<%s>", "{{%s}}", "os.environ[%s]", "settings.get(%s)"]
                )
                % name.upper(),
                self._pick(["", *KEY_PREFIXES])
                + self._characters(self._pick("xX0*"), 8, 40),
                self._pick([string.ascii_lowercase, "1234567890" * 4])[
                    : self._random.randint(10, 40)
                ],
                "[REDACTED]",
            ]
        )
