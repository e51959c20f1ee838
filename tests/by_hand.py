"""Scalar, pure-Python reference implementations used to compute expected test results."""

from __future__ import annotations

import itertools
import struct
import unicodedata
from collections import defaultdict
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

CONTROL_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"
NO_BREAK_SPACES = "\u00a0\u2007\u202f"


def key_hash(key: str | None) -> int:
    hash_value = 0
    for (code_unit,) in struct.iter_unpack(">H", (key or "").encode("utf-16-be")):
        hash_value = 31 * hash_value + code_unit
    return (hash_value + 2**31) % 2**32 - 2**31


def shard(key: str | None, shard_count: int) -> int:
    return key_hash(key) % shard_count


def is_space(character: str) -> bool:
    is_separator = unicodedata.category(character) in ("Zs", "Zl", "Zp")
    return character in CONTROL_WHITESPACE or (
        is_separator and character not in NO_BREAK_SPACES
    )


def tokens(text: str | None) -> list[str]:
    lowercase_chars = [character.lower()[0] for character in text or ""]
    runs = (
        run
        for is_whitespace, run in itertools.groupby(lowercase_chars, is_space)
        if not is_whitespace
    )
    return ["".join(chunk) for run in runs for chunk in itertools.batched(run, 255)]


def term_positions(text: str | None) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for position, term in enumerate(tokens(text)):
        positions[term].append(position)
    return dict(positions)


def resolve_local_time(local_time: datetime, zone: str) -> tuple[datetime, str]:
    """Return the UTC instant and DST status ("ok", "gap" or "overlap") for a calendar-valid local time."""
    tz = ZoneInfo(zone)
    candidates = {
        local_time.replace(tzinfo=tz, fold=fold).astimezone(UTC) for fold in (0, 1)
    }
    valid_instants = sorted(
        instant
        for instant in candidates
        if instant.astimezone(tz).replace(tzinfo=None) == local_time
    )
    if not valid_instants:
        return local_time.replace(tzinfo=UTC), "gap"
    return valid_instants[0], "overlap" if len(valid_instants) > 1 else "ok"


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]
