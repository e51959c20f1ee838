"""Token ids stored in raw binary shards, with an index for constant-time document lookup.

A store is a directory containing:

- `shards/*.bin`: raw little-endian ids, 16-bit if the vocabulary fits and 32-bit otherwise.
  Read in manifest order, the shards hold all documents sorted by ascending `doc_id`.
- `index/*.mph`: one minimal perfect hash per bucket of keys. Each file holds n pilots followed by n
  slots, each with a key's 64-bit fingerprint and the shard, offset and length of its ids.
- `contents/`: a Parquet table of document locations. Key lookups do not use it.
- `manifest.json`: the list of committed files, written last.

Each task attempt writes to a unique file name, and the manifest lists only files from successful
attempts, so writes are safe under executor loss and speculative execution.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, floor, lit, struct, xxhash64

from shardwright.errors import CommitConflict, IncompleteSnapshot
from shardwright.llm import perfect_hash
from shardwright.llm.arrays import RaggedArray, sizes_to_offsets, run_start_mask
from shardwright.llm.tasks import (
    Columns,
    resolve_file_system,
    select_id_and_text,
    split_batches_by_bytes,
    map_groups,
    map_partitions,
    split_batches_by_size,
)
from shardwright.llm.texts import Texts
from shardwright.llm.tokenizer import TokenizerFile
from shardwright.runtime import get_shuffle_partitions
from shardwright.sources.files import Folder

KEYS_PER_BUCKET = 500_000
IDS_PER_READ = 1 << 20
MANIFEST = "manifest.json"
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

_CONTENTS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, file string"
)


def write_token_store(
    documents: DataFrame, tokenizer: TokenizerFile, path: str, end_id: int
) -> TokenStore:
    """Encode each `text` in full, append `end_id`, and write the ids and their index to a new directory.

    Null or empty text is stored as just `end_id`. A null `doc_id` is a valid key and sorts first.
    Rows with duplicate ids are all written, and the index points to the first one.
    Extra columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.exists(MANIFEST):
        raise CommitConflict(f"{path} holds a token store already")
    root = folder.uri()
    id_type = "<u2" if max(end_id, *tokenizer.vocabulary().values()) < 2**16 else "<u4"

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_shard = partial(_write_shard, tokenizer, end_id, id_type, root)
    map_partitions(sorted_df, write_shard, _CONTENTS_SCHEMA).write.parquet(
        folder.path("contents")
    )
    contents_df = spark.read.schema(_CONTENTS_SCHEMA).parquet(folder.path("contents"))
    # Only one row per shard is collected to the driver here, and one per bucket below.
    shards = sorted(
        contents_df.groupBy("shard", "file")
        .agg(F.sum("n_tokens"), F.count("*"))
        .collect()
    )
    starts = sizes_to_offsets([n_tokens for _, _, n_tokens, _ in shards]).tolist()

    n_buckets = max(
        get_shuffle_partitions(spark),
        math.ceil(sum(n_rows for *_, n_rows in shards) / KEYS_PER_BUCKET),
    )
    first_locations_df = contents_df.groupBy("doc_id").agg(
        F.min(struct("shard", "offset", "n_tokens")).alias("place")
    )
    entries_df = first_locations_df.select(*_key_and_bucket(n_buckets), "place.*")
    buckets_df = map_groups(
        entries_df,
        ["bucket"],
        partial(_write_bucket, root),
        "bucket int, file string, size int",
    )

    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "n_tokens": starts[-1],
        "n_buckets": n_buckets,
        "shards": {
            shard: {"file": file, "start": start}
            for (shard, file, *_), start in zip(shards, starts)
        },
        "buckets": {
            bucket: {"file": file, "size": size}
            for bucket, file, size in buckets_df.collect()
        },
    }
    folder.create(MANIFEST, manifest)
    return TokenStore(spark, path)


class TokenStore:
    """Read access to a store committed by `write_token_store`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self.manifest = self._folder.read(MANIFEST)
        self._files = _StoreReader(self._folder.uri(), self.manifest)

    def keys(self) -> DataFrame:
        """Return the distinct `doc_id`s in the store."""
        return (
            self._spark.read.schema(_CONTENTS_SCHEMA)
            .parquet(self._folder.path("contents"))
            .select("doc_id")
            .distinct()
        )

    def get(self, doc_id: int | None) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes three small reads regardless of store size."""
        key = "" if doc_id is None else str(doc_id)
        bucket = self.manifest["buckets"].get(
            str(zlib.crc32(key.encode()) % self.manifest["n_buckets"])
        )
        if bucket is None:
            return None
        hashes = perfect_hash.hash_keys([key])
        size = bucket["size"]
        pilot_offset = (
            perfect_hash.compute_pilot_indices(hashes, size)[0]
            * perfect_hash.PILOT_DTYPE.itemsize
        )
        pilots = self._files.read(
            bucket["file"], pilot_offset, 1, perfect_hash.PILOT_DTYPE
        )
        slot_offset = (
            size * perfect_hash.PILOT_DTYPE.itemsize
            + perfect_hash.compute_slots(hashes, pilots, size)[0] * SLOT_DTYPE.itemsize
        )
        slot = self._files.read(bucket["file"], slot_offset, 1, SLOT_DTYPE)[0]
        if slot["fingerprint"] != hashes[0, 1]:
            return None
        return self._files.ids(slot["shard"], slot["offset"], slot["n_tokens"])

    def read(self, keys: DataFrame, as_bytes: bool = False) -> DataFrame:
        """Look up each `doc_id` in `keys` and read its token ids. Keys missing from the index are dropped.

        Returns `doc_id`, `start` (the global token offset), `n_tokens` and `token_ids`. With `as_bytes`,
        the ids are packed as little-endian uint32 bytes, as data loaders expect, instead of an array.
        """
        lookup_df = keys.select(
            col("doc_id").cast("bigint"), *_key_and_bucket(self.manifest["n_buckets"])
        )
        lookup_df = lookup_df.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        locations_df = map_partitions(
            lookup_df,
            self._files.look_up,
            "doc_id bigint, shard int, offset bigint, n_tokens bigint",
        )
        # Co-locate adjacent documents so they can be fetched in a single read.
        locations_df = locations_df.repartition(
            "shard", floor(col("offset") / IDS_PER_READ)
        )
        schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if as_bytes else 'array<int>'}"
        sorted_df = locations_df.sortWithinPartitions("shard", "offset")
        return map_partitions(sorted_df, partial(self._files.fetch, as_bytes), schema)


@dataclass(frozen=True)
class _StoreReader:
    """Reader for a store's index and shard files, usable inside Spark tasks."""

    root: str
    manifest: dict

    def read(
        self, name: str, byte_offset: int, count: int, dtype: np.dtype
    ) -> np.ndarray:
        fs, root = resolve_file_system(self.root)
        with fs.open_input_file(f"{root}/{name}") as file:
            data = file.read_at(int(count) * dtype.itemsize, int(byte_offset))
        if len(data) < int(count) * dtype.itemsize:
            raise IncompleteSnapshot(f"{self.root}/{name} is cut off")
        return np.frombuffer(data, dtype)

    def ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        dtype = np.dtype(self.manifest["id_type"])
        return self.read(
            self.manifest["shards"][str(shard)]["file"],
            offset * dtype.itemsize,
            count,
            dtype,
        )

    def look_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        @lru_cache(maxsize=1)
        def load_bucket(file: str, size: int) -> tuple[np.ndarray, np.ndarray]:
            pilots = self.read(file, 0, size, perfect_hash.PILOT_DTYPE)
            return pilots, self.read(file, pilots.nbytes, size, SLOT_DTYPE)

        for batch in batches:
            for rows in _split_into_runs(
                batch, run_start_mask(batch["bucket"].to_numpy())
            ):
                if bucket := self.manifest["buckets"].get(
                    str(rows["bucket"][0].as_py())
                ):
                    (pilots, table), hashes = load_bucket(
                        **bucket
                    ), perfect_hash.hash_keys(rows["key"].to_pylist())
                    candidates = table[_lookup_slots(hashes, pilots)]
                    is_match = candidates["fingerprint"] == hashes[:, 1]
                    locations = (
                        candidates[name][is_match]
                        for name in ("shard", "offset", "n_tokens")
                    )
                    yield rows["doc_id"].filter(is_match), *locations

    def fetch(
        self, as_bytes: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for block in split_batches_by_size(batches, "n_tokens", IDS_PER_READ):
            gaps = (
                block["offset"].to_numpy()
                - sizes_to_offsets(block["n_tokens"].to_numpy())[:-1]
            )
            for rows in _split_into_runs(
                block, run_start_mask(block["shard"].to_numpy()) | run_start_mask(gaps)
            ):
                shard = rows["shard"][0].as_py()
                offsets = rows["offset"].to_numpy()
                bounds = sizes_to_offsets(rows["n_tokens"].to_numpy())
                ids = RaggedArray(
                    self.ids(shard, offsets[0], bounds[-1]).astype("<u4"), bounds
                )
                payload = (
                    [document.tobytes() for document in ids.lists()]
                    if as_bytes
                    else ids.to_arrow()
                )
                yield rows["doc_id"], self.manifest["shards"][str(shard)][
                    "start"
                ] + offsets, rows["n_tokens"], payload


def _key_and_bucket(n_buckets: int) -> list[Column]:
    key = coalesce(col("doc_id").cast("bigint").cast("string"), lit(""))
    return [key.alias("key"), (crc32(key) % n_buckets).alias("bucket")]


def _lookup_slots(hashes: np.ndarray, pilots: np.ndarray) -> np.ndarray:
    return perfect_hash.compute_slots(
        hashes,
        pilots[perfect_hash.compute_pilot_indices(hashes, len(pilots))],
        len(pilots),
    )


def _split_into_runs(
    batch: pa.RecordBatch, is_run_start: np.ndarray
) -> Iterator[pa.RecordBatch]:
    bounds = [*np.flatnonzero(is_run_start).tolist(), len(batch)]
    return (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def _open_output_stream(root: str, name: str) -> pa.NativeFile:
    fs, root = resolve_file_system(root)
    fs.create_dir(f"{root}/{name}".rpartition("/")[0])
    return fs.open_output_stream(f"{root}/{name}")


def _write_shard(
    tokenizer: TokenizerFile,
    end_id: int,
    id_type: str,
    root: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    shard = TaskContext.get().partitionId()
    name = f"shards/{shard:06d}-{uuid.uuid4().hex}.bin"
    file = None
    tokens_written = 0
    with ExitStack() as stack:
        for block in split_batches_by_bytes(batches):
            file = file or stack.enter_context(_open_output_stream(root, name))
            ids = tokenizer.encoder().encode(Texts.of(block["text"]))
            file.write(np.insert(ids.values.astype(id_type), ids.offsets[1:], end_id))
            offsets = tokens_written + sizes_to_offsets(ids.sizes + 1)
            tokens_written = offsets[-1]
            yield block["doc_id"], [shard] * len(block), offsets[:-1], ids.sizes + 1, [
                name
            ] * len(block)


def _write_bucket(root: str, entries: pa.Table) -> Columns:
    hashes = perfect_hash.hash_keys(entries["key"].to_pylist())
    pilots = perfect_hash.find_pilots(hashes)
    table = np.empty(len(hashes), SLOT_DTYPE)
    slots = _lookup_slots(hashes, pilots)
    table["fingerprint"][slots] = hashes[:, 1]
    for field in ("shard", "offset", "n_tokens"):
        table[field][slots] = entries[field].to_numpy()
    bucket = entries["bucket"][0].as_py()
    name = f"index/{bucket:06d}-{uuid.uuid4().hex}.mph"
    with _open_output_stream(root, name) as file:
        file.write(pilots.tobytes() + table.tobytes())
    return [bucket], [name], [len(table)]
