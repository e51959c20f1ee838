"""Tests for perfect hashing, token store writes and lookups by key."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from shardwright import CommitConflict, IncompleteSnapshot
from shardwright.llm import perfect_hash
from shardwright.llm.token_store import TokenStore, write_token_store
from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, generate_prose

EOS_TOKEN_ID = 1
TEXTS = {None: "no id", -(2**63): "least", **dict(enumerate(EDGE_CASE_TEXTS))}
TEXTS |= {i * 37: generate_prose(i, i % 40) for i in range(1, 400)} | {
    2**63 - 1: "greatest " * 300_000
}


@pytest.fixture(scope="module")
def expected():
    return {
        doc_id: [*reference_token_ids(text), EOS_TOKEN_ID]
        for doc_id, text in TEXTS.items()
    }


@pytest.fixture(scope="module")
def folder(documents, word_tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("token store")
    write_token_store(
        documents(reversed(TEXTS.items())), word_tokenizer, str(path), EOS_TOKEN_ID
    )
    return path


@pytest.mark.parametrize("size", [*range(1, 12), 50_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    hashes = perfect_hash.hash_keys(f"{size}:{key}" for key in range(size))
    pilots = perfect_hash.find_pilots(hashes)
    slots = perfect_hash.compute_slots(
        hashes, pilots[perfect_hash.compute_pilot_indices(hashes, size)], size
    )
    assert sorted(slots) == list(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct keys"):
        perfect_hash.find_pilots(perfect_hash.hash_keys(["a", "a"]))


def test_shards_contain_only_token_ids_in_key_order(spark, folder, expected):
    shards = TokenStore(spark, str(folder)).manifest["shards"].values()
    token_ids = np.concatenate(
        [np.fromfile(folder / shard["file"], "<u2") for shard in shards]
    )
    assert token_ids.tolist() == [
        token for doc_tokens in expected.values() for token in doc_tokens
    ]


def test_lookups_return_only_stored_keys(spark, table, folder, expected):
    store = TokenStore(spark, str(folder))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in TEXTS} == expected
    missing_ids = range(100_000, 101_000)
    assert all(store.get(doc_id) is None for doc_id in missing_ids)

    offsets = accumulate(map(len, expected.values()), initial=0)
    result_df = store.read(store.keys().union(table(zip(missing_ids), "doc_id bigint")))
    assert rows(result_df) == [
        (doc_id, offset, len(token_ids), token_ids)
        for (doc_id, token_ids), offset in zip(expected.items(), offsets)
    ]


def test_offsets_continue_across_shards_and_duplicate_keys_resolve_to_first_row(
    documents, word_tokenizer, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = write_token_store(
        documents([(key // 2, "a") for key in range(100)]),
        word_tokenizer,
        str(tmp_path),
        70_000,
    )
    assert len(store.manifest["shards"]) > 1 and store.manifest["n_tokens"] == 200
    assert rows(store.read(store.keys())) == [
        (key, 4 * key, 2, [*reference_token_ids("a"), 70_000]) for key in range(50)
    ]


def test_ignores_orphan_files_and_detects_truncated_shards(
    documents, word_tokenizer, tmp_path
):
    (tmp_path / "shards").mkdir()
    # Simulate a partial file left by a task whose executor was lost.
    (tmp_path / "shards" / "000000-lost.bin").write_bytes(b"half")
    store = write_token_store(
        documents([(1, "one two")]), word_tokenizer, str(tmp_path), EOS_TOKEN_ID
    )
    assert store.get(1).tolist() == [*reference_token_ids("one two"), EOS_TOKEN_ID]
    with pytest.raises(CommitConflict):
        write_token_store(documents([]), word_tokenizer, str(tmp_path), EOS_TOKEN_ID)

    (shard,) = store.manifest["shards"].values()
    Path(tmp_path, shard["file"]).write_bytes(b"")
    with pytest.raises(IncompleteSnapshot, match="cut off"):
        store.get(1)


def test_empty_input_creates_empty_store(documents, word_tokenizer, tmp_path):
    store = write_token_store(
        documents([]), word_tokenizer, str(tmp_path), EOS_TOKEN_ID
    )
    assert (
        store.get(1) is None
        and rows(store.read(documents([(1, "")]))) == rows(store.keys()) == []
    )
