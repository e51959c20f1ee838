"""Generate small edge-case test tables with the same schemas as the sample tables."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shardwright.jobs import tables

KEYS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "Aa",
    "BB",
    "é",
    "😀",
    "ｚ",
    "null",
    "x/y=%",
    "a\x00b",
    "polygenelubricants",
]
WORDS = [
    "a",
    "A",
    "ab",
    "abc",
    "copy",
    "Copy",
    "İ",
    "ΟΔΟΣ",
    "😀",
    "ｚ",
    "a\u00a0b",
    "x" * 256,
    "\\",
    '"',
    "\x00",
]
SPACES = [" ", " ", "  ", "\t", "\r\n", "\u2028", "\u3000", "\x1f"]
NUMBERS = [
    None,
    "7",
    " +8 ",
    "-17.6",
    ".5",
    "6.",
    "1e3",
    "-0",
    "2147483647.5",
    "-2147483648.5",
    "1e-60",
    "007",
] * 3 + [
    *(
        "",
        ".",
        "NaN",
        "-Infinity",
        "1,024",
        "0x1F",
        "15d",
        "7\n",
        "٧",
        "2147483648",
        "1e19",
        "3.5e38",
        "1e999",
    ),
]
DATETIME_STRINGS = [
    None,
    "2024-1-5 1:2:3",
    "2024-03-31 02:30:00",
    "2024-10-27 02:00:00",
    "2024-10-27 03:00:00",
] * 3 + [
    *(
        "1970-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "0000-00-00 00:00:00",
        "2023-02-29 1:1:1",
        "2024-01-01 24:00:00",
    ),
    *("", "2024-01-01 00:00:00\n"),
]
BOOLEAN_STRINGS = [
    None,
    "",
    " ",
    "true",
    "false",
    "FALSE",
    "off",
    "no",
    "0",
    "00",
    "false ",
]
RELEASE_DATE_STRINGS = [
    None,
    "0000",
    "2024",
    "20240",
    "-2024",
    "1582-10",
    "1582-10-10",
    "-" + "9" * 18,
] * 2 + [
    *(
        "1969-12-31T23:59:59.999999999",
        "0001-01-01T00:00:00.5-00:30",
        "9999-12-31T23:59Z",
        "2024-01-01T12:00",
    ),
    *(
        "",
        "9" * 19,
        "+7",
        "2024\n",
        "2024-13",
        "2024-00",
        "2023-02-29",
        "2024-1-1",
        "2024-01T00:00",
        "2024-01-01Z",
    ),
    *("2024-02-29T23:59+18:00", "2024-01-01T00:00+18:01", "2024-01-01T00:00+0100"),
    *("2024-01-01T24:00", "2024-01-01T00:00:60", "2024-01-01T00:00.5"),
]
TIMESTAMPS = [
    datetime(1500, 6, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2024, 3, 31, 23, 59, 59, tzinfo=UTC),
    datetime(2024, 4, 1, tzinfo=UTC),
    datetime(2024, 5, 1, 2, 30, tzinfo=UTC),
]
DATES = [
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(2024, 2, 29),
    date(9999, 12, 31),
]
LONGS = [None, -(2**63), -1, 0, 1, 2**31, 2**53 + 1, 2**63 - 1]
DOUBLES = [None, 0.0, -0.0, 1.5, 4.25, float("nan"), float("inf"), float("-inf")]
INDEX_NAMES = [
    "",
    "a",
    "A",
    "😀",
    "ｚ",
    *[f"{s}-2024.01.0{day}" for s in ("", "x-\n") for day in range(5)],
]
INDEX_IDS = [None, "i", "I", "0", "1", "a_b", "a%b", "j"]
UUIDS = [None, "", "u", "U", "v", "w", "x", "y", "z", *"0123456789"]
FOLDERS = ["f", "F", "", "f/g", "😀", "ｚ"]


def write(output_dir: Path, seed: int = 0) -> str:
    """Write every job input table except the requests as Parquet and return the output directory."""
    for name, rows in _EdgeCaseGenerator(seed).tables().items():
        schema = tables.schema(name)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        choice = self.choice
        text = self.text
        ids = [-(2**63), *range(-20, 60), 2**63 - 1]
        repos = range(-1, 30)
        late_records = [self.report(seq, [None]) for seq in ids[::2]]
        # This record falls in the only month with no malformed timestamps.
        valid_record = (10**6, datetime(2024, 6, 1, tzinfo=UTC), *[None] * 8)
        fields = [None, "", "uid", "UID", "retries", "_id", "a.b"]
        return {
            "file_records": [
                valid_record,
                *[self.report(seq, NUMBERS) for seq in [*ids, *range(100, 300)]],
            ],
            "late_records": late_records + late_records[::3],
            "cars": [
                (text(), 1, None, 2, 3, 0.5, 0.5, choice(DOUBLES), 0, 0, 4, None)
                for _ in ids
            ],
            "articles": [
                (n, *map(choice, (KEYS, KEYS, DATES, LONGS, DOUBLES)), text(), text(20))
                for n in ids
            ],
            "documents": [(n, text(), choice(KEYS)) for n in ids],
            "lineitem": [
                (
                    1,
                    *map(
                        choice,
                        (LONGS, DOUBLES, DOUBLES, KEYS, [None, datetime(1969, 1, 1)]),
                    ),
                )
                for _ in ids
            ],
            "prepared_docs": [
                (
                    n,
                    choice([0, 9]),
                    self.some(lambda: (choice(fields), choice(NUMBERS)), 6),
                )
                for n in ids
            ],
            "products": [self.product(seq) for seq in [*ids, *range(100, 250)]],
            "saved_searches": [
                (n, text(3), text(1), *map(choice, (KEYS, LONGS, LONGS))) for n in ids
            ],
            "relevance_labels": [
                (choice(ids) // 3, choice(range(70)), choice([None, True, False]))
                for _ in range(900)
            ],
            "repositories": [
                (repo, choice([None, 0, 2, 3, 3, 3, 9])) for repo in repos[:-1]
            ],
            "catalog_files": [
                (repo, generation, self.body(12))
                for repo in repos
                for generation in range(5)
            ],
            "staged_manifests": [
                (n, choice(repos), choice(FOLDERS), choice([-1, 0, 1, 2]), self.body(2))
                for n in ids
            ],
            "snapshot_files": [
                (repo, path, self.randrange(10**12), choice(TIMESTAMPS))
                for repo in repos
                for path in self.paths()
            ],
        }

    def some(self, factory, max_size: int) -> list | None:
        """Generate up to `max_size` values with `factory`. The list or any of its elements may be null."""
        entries = [
            factory() if self.random() > 0.05 else None
            for _ in range(self.randint(0, max_size))
        ]
        return entries if self.random() > 0.05 else None

    def text(self, max_words: int = 5) -> str | None:
        words = self.some(lambda: self.choice(WORDS) + self.choice(SPACES), max_words)
        return None if words is None else "".join(word or " " for word in words)

    def report(self, seq: int, scores: list) -> tuple:
        choice = self.choice
        kinds = [None, "", "deleted", "Deleted"]
        identity_fields = choice(KEYS + [None] * 5), choice(KEYS), choice(kinds)
        return (
            seq,
            choice(TIMESTAMPS),
            *identity_fields,
            self.text(),
            choice(DATETIME_STRINGS),
            choice(NUMBERS),
            choice(scores),
            self.text(),
        )

    def product(self, seq: int) -> tuple:
        choice = self.choice
        scalar_pools = (
            KEYS,
            KEYS,
            WORDS,
            DATES,
            TIMESTAMPS,
            DOUBLES,
            BOOLEAN_STRINGS,
            RELEASE_DATE_STRINGS,
        )
        maker = choice([None, (choice(KEYS), None), (choice(KEYS), (choice(KEYS),))])
        array_fields = self.some(lambda: choice(KEYS), 6), self.some(
            lambda: self.text(2), 4
        )
        return (
            seq,
            *map(choice, scalar_pools),
            *array_fields,
            maker,
            self.some(lambda: (choice(KEYS), choice(NUMBERS)), 2),
        )

    def body(self, max_entries: int) -> str | None:
        def generate_snapshots(max_count: int) -> list | None:
            return self.some(
                lambda: {"name": self.choice(KEYS), "uuid": self.choice(UUIDS)},
                max_count,
            )

        names = self.sample(INDEX_NAMES, self.randint(0, max_entries))
        entries = {
            name: {"id": self.choice(INDEX_IDS), "snapshots": generate_snapshots(2)}
            for name in names
        }
        entries |= {
            name: self.choice([None, {}]) for name in names if self.random() < 0.05
        }
        valid_json = json.dumps(
            {"snapshots": generate_snapshots(max_entries), "indices": entries},
            indent=self.choice([None, 1]),
        )
        return self.choice(
            [
                None,
                "",
                valid_json[:-1],
                valid_json + "}",
                f"[{valid_json}]",
                *[valid_json] * 50,
            ]
        )

    def paths(self) -> list[str]:
        def generate_path() -> str:
            staging_prefix = self.choice(
                ["", "", f"to_resolve/{self.choice(FOLDERS)}/"]
            )
            index_dir = f"indices/{self.choice(INDEX_IDS)}/"
            folder = self.choice(
                [
                    "",
                    index_dir,
                    index_dir + "0/",
                    index_dir + "0/",
                    index_dir + "1/",
                    index_dir + "01/",
                    index_dir + "0/0/",
                ]
            )
            return (
                staging_prefix
                + folder
                + self.choice(["__0", *[f"snap-{uuid}.dat" for uuid in UUIDS[:5]]])
            )

        return sorted({generate_path() for _ in range(self.choice([1, 100, 400]))})
