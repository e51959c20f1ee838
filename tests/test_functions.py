"""Tests for column expressions against known values and pure Python reference implementations."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shardwright.functions import coercion, hashing, numbers, times
from shardwright.functions.text import Analyzer, never_null, decode_null_safe_key
from tests import by_hand
from tests.comparison import rows

# Each Hypothesis example is a batch of values, so a few Spark jobs cover many inputs.
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def evaluate(table):
    def evaluate_expression(expression, values, spark_type="string"):
        indexed_df = table(enumerate(values), f"place int, value {spark_type}")
        return [
            result
            for _, result in rows(indexed_df.select("place", expression(col("value"))))
        ]

    return evaluate_expression


def test_key_hash_matches_java_string_hash_code(evaluate):
    cases = {
        "Valiant": 1895897951,
        "é": 233,
        "😀": 1772899,
        "polygenelubricants": -(2**31),
        "": 0,
        None: 0,
    }
    assert evaluate(hashing.key_hash, cases) == list(cases.values())
    assert evaluate(lambda key: hashing.shard_for_key(key, 5), cases) == [
        1,
        3,
        4,
        2,
        0,
        0,
    ]


@few_examples
@given(
    keys=st.lists(st.text(), min_size=30, max_size=60), shard_count=st.integers(1, 5000)
)
def test_shard_for_key_matches_reference(evaluate, keys, shard_count):
    shards = evaluate(lambda key: hashing.shard_for_key(key, shard_count), keys)
    assert shards == [by_hand.shard(key, shard_count) for key in keys]


def test_analyzer_tokenizes_edge_cases(evaluate):
    cases = {
        "Coupe X1-9,": ["coupe", "x1-9,"],
        "a\u00a0b\u2003c\x1fd\x85e": ["a\u00a0b", "c", "d\x85e"],
        "İ ΟΔΟΣ ς": ["i", "οδοσ", "ς"],
        "😀" * 300: ["😀" * 255, "😀" * 45],
        "İ" * 256: ["i" * 255, "i"],
        " \n ": [],
        "": [],
        None: [],
    }
    assert evaluate(Analyzer().tokens, cases) == list(cases.values())
    assert evaluate(Analyzer().token_count, cases) == [
        len(tokens) for tokens in cases.values()
    ]
    assert evaluate(Analyzer(lowercase=False).tokens, ["Keep İT"]) == [["Keep", "İT"]]


def test_analyzer_matches_reference_for_common_unicode_scripts(evaluate):
    texts = [
        "".join(map(chr, range(start, start + 64)))
        for start in range(0, 0x3100, 64)
        if start != 0x1C80
    ]
    assert evaluate(Analyzer().tokens, texts) == [
        by_hand.tokens(text) for text in texts
    ]


def test_integer_parsing_truncates_without_rounding(evaluate):
    cases = {
        " +8 ": 8,
        "007": 7,
        ".5": 0,
        "6.": 6,
        "-17.6": -17,
        "1.25E3": 1250,
        "0.99999999999999999999": 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0e999999999999": 0,
        "5e-999999999999": 0,
    }
    invalid = [
        "9223372036854775808",
        "1e999999999999",
        "",
        ".",
        "e3",
        "NaN",
        "1,024",
        "0x1F",
        "15d",
        "7\n",
        "\t7",
        "٧",
    ]
    assert evaluate(numbers.whole_number, [*cases, *invalid]) == [
        *cases.values(),
        *[None] * len(invalid),
    ]


@few_examples
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,22}(\.[0-9]{0,22})?(e-?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=20,
    )
)
def test_integer_parsing_matches_python_decimal(evaluate, texts):
    expected = [int(Decimal(text)) for text in texts]
    assert evaluate(numbers.whole_number, texts) == [
        n if -(2**63) <= n < 2**63 else None for n in expected
    ]


@pytest.mark.parametrize(
    ("spark_type", "mapped_type", "known"),
    [
        (
            "string",
            "integer",
            {"2147483647.9": 2**31 - 1, "2147483648": None, "abc": None, None: None},
        ),
        (
            "string",
            "float",
            {"0.5": 0.5, "1e-60": 0.0, "1e40": None, "Infinity": None, "1f": None},
        ),
        ("string", "double", {"1e40": 1e40, "1e400": None}),
        (
            "string",
            "boolean",
            {"true": True, "0": False, "": False, "FALSE": True, None: None},
        ),
        (
            "string",
            "date",
            {
                "1970-01-01T01:00:01.2349+01:00": 1234,
                "1970": 0,
                "19700": 19700,
                "2024-02-30": None,
            },
        ),
        ("double", "integer", {-2.9: -2, 3e9: None, float("nan"): None}),
        ("double", "float", {0.25: 0.25, 1e300: None, float("-inf"): None}),
        ("bigint", "integer", {5: 5, 2**31: None}),
        ("bigint", "date", {1970: 1970, 2**62: 2**62}),
        (
            "timestamp_ntz",
            "date",
            {datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2, 30, tzinfo=UTC)},
        ),
        (
            "timestamp",
            "string",
            {datetime(2024, 3, 10, 2, 30, tzinfo=UTC): "2024-03-10 02:30:00"},
        ),
    ],
)
def test_coercion(table, evaluate, spark_type, mapped_type, known):
    source_type = table([], f"value {spark_type}").schema["value"].dataType
    actual = evaluate(
        lambda value: coercion.coerce(value, source_type, mapped_type),
        known,
        spark_type,
    )
    assert actual == list(known.values())


def test_day_and_month_are_extracted_in_utc(evaluate):
    timestamps = [
        datetime(2024, 3, 1, 0, 0, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert evaluate(times.utc_day, timestamps, "timestamp") == [
        date(2024, 3, 1),
        date(1969, 12, 31),
    ]
    assert evaluate(times.utc_month, timestamps, "timestamp") == ["2024-03", "1969-12"]


def test_null_safe_keys_distinguish_null_from_empty_string(evaluate):
    texts = [None, "", "=", "a"]
    assert len(set(evaluate(never_null, texts)) - {None}) == len(texts)
    assert evaluate(lambda text: decode_null_safe_key(never_null(text)), texts) == texts
