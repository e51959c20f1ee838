"""Tests that the cached encoder exactly matches the tokenizers library on full texts."""

import json
from pathlib import Path

import pyarrow as pa
import pytest

from shardwright.llm import tokenizer
from shardwright.llm.jobs import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from shardwright.llm.texts import Texts
from shardwright.llm.tokenizer import Encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_fuzz_text, generate_prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[generate_fuzz_text(seed, seed % 90) for seed in range(1500)],
    generate_prose(0, 2000),
]


def definition(filename):
    return Path(get_tokenizer_path(filename)).read_text(encoding="utf-8")


def assert_matches_reference_tokenizer(encoder, texts):
    expected = [
        encoder.library.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    token_ids = encoder.encode(Texts.of(pa.array(texts, pa.string()))).to_arrow()
    assert token_ids.to_pylist() == expected
    assert encoder.decode(token_ids).to_pylist() == encoder.library.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE])
def test_ids_and_spans_match_reference_with_cold_and_warm_cache(name):
    encoder = Encoder(definition(name), with_spans=True)
    batch = Texts.of(pa.array(TEXTS, pa.string()))
    assert encoder.piece_starts(batch).sum() > 3 * len(TEXTS)
    for _ in range(2):
        assert_matches_reference_tokenizer(encoder, TEXTS)
    for text, spans in zip(TEXTS, encoder.character_spans(batch).lists(), strict=True):
        assert (
            list(map(tuple, spans))
            == encoder.library.encode(text or "", add_special_tokens=False).offsets
        )


def test_cache_overflow_and_collisions_do_not_affect_output(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_TOKENS", 50)
    encoder = Encoder(definition(WORD_TOKENIZER_FILE), slots=7)
    for start in range(0, 300, 5):
        assert_matches_reference_tokenizer(encoder, TEXTS[start : start + 5])


@pytest.mark.parametrize("change", ["prefix_space", "added_phrase", "no_splitting"])
def test_texts_are_not_split_when_tokenizer_needs_cross_word_context(change):
    config = json.loads(definition(BYTE_TOKENIZER_FILE))
    config["pre_tokenizer"]["add_prefix_space"] = change == "prefix_space"
    config["pre_tokenizer"]["use_regex"] = change != "no_splitting"
    if change == "added_phrase":
        config["added_tokens"].append(
            config["added_tokens"][0] | {"id": 50257, "content": "a the"}
        )
    encoder = Encoder(json.dumps(config))
    assert encoder.piece_starts(Texts.of(pa.array(["one two, three"]))).sum() == 1
    assert_matches_reference_tokenizer(encoder, TEXTS[:300])


def test_ignores_truncation_in_tokenizer_config():
    truncation = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    encoder = Encoder(
        json.dumps(
            json.loads(definition(WORD_TOKENIZER_FILE)) | {"truncation": truncation}
        )
    )
    assert encoder.encode(
        Texts.of(pa.array(["one two three four"]))
    ).sizes.tolist() == [4]
