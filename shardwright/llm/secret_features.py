"""Candidate secret detection and feature extraction for the random forest classifier."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

CONTEXT_CHARACTERS = 48

# A Base64 character and a line separator, allowing for indentation and escaped newlines in string literals.
_BASE64 = "[A-Za-z0-9+/=]"
_BREAK = r"(?:\s|\\[rn])+"

# High-recall patterns, in order of precedence. The first matching capture group is the candidate.
RULES = {
    "armored_block": rf"-----BEGIN [A-Z ]{{1,40}}-----{_BREAK}(?:[\w-]{{1,20}}: [^\r\n]{{0,80}}\r?\n\s*){{0,3}}"
    rf"({_BASE64}{{16,}}(?:{_BREAK}{_BASE64}{{16,}})*(?:{_BREAK}{_BASE64}+)?)",
    "url_password": r"://[^\s/:@]{0,64}:([^\s/@]{4,256})@",
    "assignment": r"""(?:=>|[=:])[ \t]{0,8}(?:"([^\s"]{6,})"|'([^\s']{6,})'|([\w$<{!#%*@][^\s"',;&]{7,}))""",
    "announced": r"""(?i:pass(?:word|wd|phrase)|secret|token|basic|bearer)(?: is |\(["']|[ >])([^\s"'<>,;=]{8,}=*)""",
    "long_string": r"([A-Za-z0-9_+/-]{20,}(?:\.[A-Za-z0-9_-]{16,})*={0,2})",
}
DELIMITED_RULES = ("armored_block", "url_password")

# Keywords that indicate a credential, a non-secret identifier, or a placeholder.
SECRET_WORDS = frozenset(
    "access admin api apikey auth authorization bearer credential credentials hooks key pass passphrase passwd "
    "password private pwd root secret session sessionid token".split()
)
IDENTIFIER_WORDS = frozenset(
    "base build certificate checksum class color commit digest etag file hash id image integrity md name number "
    "path public request revision sha signature ssh trace url uuid version".split()
)
PLACEHOLDER_WORDS = (
    "changeme",
    "dummy",
    "example",
    "insert",
    "placeholder",
    "redacted",
    "sample",
    "xxxx",
    "your",
)
# Path keywords for files that tend to contain credentials, and for those that tend to produce false positives.
CONFIG_PATH_WORDS = frozenset(
    "conf config credentials deploy env ini properties secrets settings yaml yml".split()
)
BENIGN_PATH_WORDS = frozenset(
    "changelog doc docs example examples fixtures lock readme sum test tests".split()
)
# API key and token prefixes of widely used services.
KEY_PREFIXES = tuple(
    "AIza AKIA ASIA eyJ gho_ ghp_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp-".split()
)

FEATURES = (
    "length",
    "entropy",
    "digits",
    "capitals",
    "symbols",
    "vowels",
    "is_hexadecimal",
    "class_changes",
    "digit_changes",
    "neighbour_steps",
    "dictionary_coverage",
    "has_key_prefix",
    "is_stand_in",
    "in_settings_path",
    "in_harmless_path",
    "secret_word_before",
    "identifier_word_before",
    "secret_word_after",
    "is_assigned",
    "is_in_url",
    "is_in_link",
    "is_announced",
)

_PATTERNS = {name: re.compile(pattern, re.ASCII) for name, pattern in RULES.items()}
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ASSIGNMENT_PATTERN = re.compile(r"""[=:]\s*["']?$""")
_URL_PATTERN = re.compile(r"://\S*$")
_SECRET_KEYWORD_PATTERN = re.compile(
    r"""(?:pass(?:word|wd|phrase)?|pwd|secret|token|key)(?: is)?\W*$""", re.IGNORECASE
)
_VALUE_PREFIX_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]{1,20}://|data:|[A-Za-z_]{1,40}(?==\w[^\s\"',;&]{7})"
)
_REFERENCE_PATTERN = re.compile(r"^(?:\$[{A-Z_]+\}?$|[<{\[])|^[\w.]+[(\[]")
_CHAR_CLASS_TABLE = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
)


class Candidate(NamedTuple):
    start: int
    end: int
    rule: str


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidates in `text`, ordered by position. Only parts of a URL or `name=value` pair qualify.

    When two candidates overlap, one from `DELIMITED_RULES` is kept unchanged. Otherwise their spans are merged.
    """
    matches = [
        Candidate(*span, rule)
        for rule in RULES
        for span in _find_rule_spans(rule, text)
    ]
    candidates: list[Candidate] = []
    for candidate in sorted(matches, key=lambda candidate: candidate.start):
        if not candidates or candidate.start >= candidates[-1].end:
            candidates.append(candidate)
        elif candidates[-1].rule not in DELIMITED_RULES:
            merged = candidates[-1]._replace(end=max(candidate.end, candidates[-1].end))
            candidates[-1] = candidate if candidate.rule in DELIMITED_RULES else merged
    return candidates


def extract_context(text: str, candidate: Candidate) -> tuple[str, str, str]:
    """Return the candidate's preceding context, its value, and its following context."""
    start, end, _ = candidate
    return (
        text[max(start - CONTEXT_CHARACTERS, 0) : start],
        text[start:end],
        text[end : end + CONTEXT_CHARACTERS],
    )


class FeatureExtractor:
    """Computes the `FEATURES` vector for a finding. `dictionary` contains common words in lowercase."""

    def __init__(self, dictionary: Iterable[str]):
        self._words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in (*dictionary, *PLACEHOLDER_WORDS):
            self._words.add_word(word)
        self._words.make_automaton()

    def describe(self, path: str, before: str, value: str, after: str) -> list[float]:
        length = max(len(value), 1)
        value_lower = value.lower()
        char_classes = value.translate(_CHAR_CLASS_TABLE)
        n_digits, n_upper, n_lower = (
            char_classes.count(char_class) for char_class in "0Aa"
        )
        path_words = set(_words(path))
        before = before[-CONTEXT_CHARACTERS:]
        after = after[:CONTEXT_CHARACTERS]
        words_before = _words(before)[::-1]
        return [
            len(value),
            -sum(
                count / length * math.log2(count / length)
                for count in Counter(value).values()
            ),
            n_digits / length,
            n_upper / length,
            1 - (n_digits + n_upper + n_lower) / length,
            sum(map(value_lower.count, "aeiouy")) / length,
            not value_lower.strip("0123456789abcdef-"),
            sum(left != right for left, right in pairwise(char_classes)) / length,
            sum(
                (left == "0") != (right == "0")
                for left, right in pairwise(char_classes)
            )
            / length,
            sum(0 <= ord(right) - ord(left) <= 1 for left, right in pairwise(value))
            / length,
            self._covered(value_lower) / length,
            value.startswith(KEY_PREFIXES),
            any(word in value_lower for word in PLACEHOLDER_WORDS)
            or bool(_REFERENCE_PATTERN.search(value)),
            not path_words.isdisjoint(CONFIG_PATH_WORDS),
            not path_words.isdisjoint(BENIGN_PATH_WORDS),
            _score_proximity(words_before, SECRET_WORDS),
            _score_proximity(words_before, IDENTIFIER_WORDS),
            _score_proximity(_words(after), SECRET_WORDS),
            bool(_ASSIGNMENT_PATTERN.search(before)),
            "://" in before and after.startswith("@"),
            bool(_URL_PATTERN.search(before)),
            bool(_SECRET_KEYWORD_PATTERN.search(before)),
        ]

    def _covered(self, value: str) -> int:
        """Count the characters covered by dictionary words."""
        return sum(length for _, length in self._words.iter_long(value))


def _find_rule_spans(rule: str, text: str) -> Iterator[tuple[int, int]]:
    pattern = _PATTERNS[rule]
    for match in pattern.finditer(text):
        start, end = match.span(match.lastindex)
        prefix_match = rule not in DELIMITED_RULES and _VALUE_PREFIX_PATTERN.match(
            text, start
        )
        for value_match in (
            pattern.finditer(text, prefix_match.end(), end) if prefix_match else [match]
        ):
            yield value_match.span(value_match.lastindex)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORDS.findall(text)]


def _score_proximity(words: list[str], keywords: frozenset[str]) -> float:
    """Return the reciprocal rank of the first keyword among the first three words, or 0 if there is none."""
    return next(
        (1 / rank for rank, word in enumerate(words[:3], 1) if word in keywords), 0
    )
