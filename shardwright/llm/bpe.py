"""BPE encoding and decoding. Chunks shared by several documents are encoded once and reused.

1. A rolling hash splits every text into content-defined chunks, so a duplicated passage produces
   the same chunks regardless of its position.
2. Only the chunk fingerprints are shuffled to find the chunks that occur in more than one document.
3. Each shared chunk is encoded once per corpus and joined back to the documents that contain it.
4. The remaining chunks are encoded per document. A chunk boundary may fall inside a word, so each
   boundary is re-encoded in a window that grows until both ends exactly match the chunks' tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    size,
    xxhash64,
)

from shardwright.llm.arrays import RaggedArray, sizes_to_offsets, splitmix64
from shardwright.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    select_id_and_text,
    map_blocks,
    map_partitions,
    split_batches_by_size,
)
from shardwright.llm.texts import UTF8_CONTINUATION_BYTES, NOT_WHITESPACE, Texts
from shardwright.llm.tokenizer import Encoder, TokenizerFile
from shardwright.operators.skew import salted_join
from shardwright.runtime import materialize

CHUNK_BYTES = 1024
HASH_WINDOW = 32
# Gear hash lookup table: a fixed random number for each byte value.
_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def encode_documents(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    chunk_bytes: int = CHUNK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each `text` to the same ids as tokenizing it whole, without adding special tokens.

    Returns one row per input row: `doc_id`, `token_ids`, `n_chunks`, `n_shared_chunks` and, if
    `with_decoded` is set, `decoded` (the ids decoded back to text). `chunk_bytes` is the target chunk
    size and does not affect the ids. Null or empty text produces no ids. Rows with a null or duplicate
    id are encoded normally, extra columns are ignored, and empty input returns an empty DataFrame.
    """
    # row_key only routes chunks to a row. Chunks are matched by fingerprint, so a key collision is harmless.
    rows = select_id_and_text(documents).withColumn(
        "row_key", xxhash64("doc_id", "text")
    )
    fingerprints_df = _fingerprint_chunks(rows, chunk_bytes)
    to_encode_df = (
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("row_key").alias("row_key"), count("*").alias("holders"))
        .filter("holders > 1")
        .groupBy("row_key")
        .agg(collect_list("fingerprint").alias("fingerprints"))
    )
    # Both joins below keep the same columns so that they reuse a single shuffle of the texts.
    compressed_df = map_blocks(
        rows, _compress_block, "row_key bigint, doc_id bigint, size int, text binary"
    )
    compressed_df = compressed_df.filter("row_key IS NOT NULL")

    def map_compressed_blocks(df: DataFrame, func, schema: str) -> DataFrame:
        process = partial(func, tokenizer, chunk_bytes)
        return map_partitions(
            df,
            lambda batches: map(
                process, split_batches_by_size(batches, "size", BLOCK_BYTES)
            ),
            schema,
        )

    owners_df = compressed_df.join(to_encode_df, "row_key").dropDuplicates(["row_key"])
    encoded_df = map_compressed_blocks(
        owners_df, _encode_shared_chunks, "fingerprint binary, tokens binary"
    )
    shared_df = (
        salted_join(fingerprints_df, encoded_df, ["fingerprint"], "row_key")
        .groupBy("row_key")
        .agg(collect_set(concat("fingerprint", "tokens")).alias("shared"))
    )
    schema = "doc_id bigint, token_ids array<int>, n_chunks int, n_shared_chunks int"
    schema += ", decoded string" if with_decoded else ""
    return map_compressed_blocks(
        compressed_df.join(shared_df, "row_key", "left"),
        partial(_assemble_token_ids, decode=with_decoded),
        schema,
    )


def decode_documents(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode `token_ids` to text, including special tokens. Returns `doc_id` and `decoded` for each row.

    A null array decodes to an empty string. Null, negative and unknown ids are skipped.
    """
    ids = F.filter(
        coalesce(col("token_ids").cast("array<int>"), array()), lambda token: token >= 0
    )
    rows = encoded_df.select(col("doc_id").cast("bigint"), ids.alias("ids")).withColumn(
        "size", size("ids")
    )

    def decode_partition(batches):
        for block in split_batches_by_size(batches, "size", BLOCK_BYTES):
            yield block["doc_id"], tokenizer.encoder().decode(block["ids"])

    return map_partitions(rows, decode_partition, "doc_id bigint, decoded string")


@dataclass(frozen=True)
class Chunks:
    """Content-defined chunks. Chunk `i` spans bytes `bounds[i]` to `bounds[i + 1]`; `offsets` maps texts to chunks."""

    bounds: np.ndarray
    offsets: np.ndarray
    fingerprints: list[bytes]

    @classmethod
    def cut(cls, texts: Texts, chunk_bytes: int) -> Chunks:
        """Split where the 32-byte gear hash is below a threshold, skipping candidates too close to the previous one."""
        hashes, span = _GEAR_TABLE[texts.data], 1
        while span < HASH_WINDOW:
            hashes[span:] += hashes[:-span] << span
            span *= 2
        candidates = np.flatnonzero(hashes <= (2**32 - 1) // chunk_bytes)
        text_starts = texts.offsets[
            np.searchsorted(texts.offsets, candidates, "right") - 1
        ]
        candidates = candidates[candidates - text_starts >= HASH_WINDOW]
        # Whitespace is tokenized depending on what follows it, so never split right after it.
        candidates = candidates[
            ~texts.mask(UTF8_CONTINUATION_BYTES)[candidates]
            & texts.mask(NOT_WHITESPACE)[candidates - 1]
        ]
        candidates = np.union1d(candidates, texts.offsets)
        bounds = np.union1d(
            candidates[1:][np.diff(candidates) >= chunk_bytes // 16], texts.offsets
        )
        ends = bounds.tolist()
        fingerprints = [
            xxhash.xxh3_128_digest(texts.raw[start:end])
            for start, end in zip(ends, ends[1:])
        ]
        return cls(bounds, np.searchsorted(bounds, texts.offsets), fingerprints)


class _ChunkedTextBlock:
    """A block of texts, split into chunks and, independently, into pre-tokenizer pieces.

    A fragment is the part of a piece that falls within one chunk. A chunk's tokens are stored as
    two arrays: the token count of each fragment, and the token ids.
    """

    def __init__(self, compressed: pa.Array, encoder: Encoder, chunk_bytes: int):
        decompress = zstandard.ZstdDecompressor().decompress
        self.texts = Texts.of(
            pa.array(
                [decompress(text) for text in compressed.to_pylist()], pa.large_binary()
            )
        )
        self.encoder, self.chunks = encoder, Chunks.cut(self.texts, chunk_bytes)
        is_boundary = np.append(encoder.piece_starts(self.texts), True)
        self.pieces = np.flatnonzero(is_boundary)
        is_boundary[self.chunks.bounds] = True
        self.fragments = np.flatnonzero(is_boundary)

    def encode_chunks(
        self, chunk_indices: list[int]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Encode each of the given chunks independently. `chunk_indices` must be in ascending order."""
        sizes = np.diff(np.searchsorted(self.fragments, self.chunks.bounds))
        selected = np.flatnonzero(
            np.repeat(np.isin(np.arange(len(sizes)), chunk_indices), sizes)
        )
        ids = self.encoder.encode_pieces(
            self.texts, self.fragments[selected], self.fragments[selected + 1]
        )
        offsets = sizes_to_offsets(sizes[chunk_indices])
        return list(
            zip(
                RaggedArray(ids.sizes, offsets).lists(),
                RaggedArray(ids.values, ids.offsets[offsets]).lists(),
            )
        )

    def join(self, tokens: list[tuple[np.ndarray, np.ndarray]]) -> RaggedArray:
        """Merge the tokens of all chunks into the token ids of each full text."""
        counts, ids = (
            _concatenate([chunk[part] for chunk in tokens]) for part in (0, 1)
        )
        ids_by_piece = RaggedArray(
            ids, sizes_to_offsets(counts)[np.searchsorted(self.fragments, self.pieces)]
        )
        boundary_pieces = (
            np.searchsorted(self.pieces, self.chunks.bounds, "right") - 1
        ).tolist()
        piece_ranges = pairwise(
            np.searchsorted(self.pieces, self.texts.offsets).tolist()
        )
        ids_by_text = [
            self._repair(
                ids_by_piece, *piece_range, boundary_pieces[first_chunk + 1 : end_chunk]
            )
            for piece_range, (first_chunk, end_chunk) in zip(
                piece_ranges, pairwise(self.chunks.offsets.tolist())
            )
        ]
        return RaggedArray(
            _concatenate(ids_by_text),
            sizes_to_offsets([len(token_ids) for token_ids in ids_by_text]),
        )

    def _repair(
        self,
        ids_by_piece: RaggedArray,
        cursor: int,
        end: int,
        boundary_pieces: list[int],
    ) -> np.ndarray:
        """Return the token ids of the pieces from `cursor` to `end`, re-encoding around `boundary_pieces`."""

        def get_cached_ids(low: int, high: int) -> np.ndarray:
            return ids_by_piece.values[
                ids_by_piece.offsets[low] : ids_by_piece.offsets[high]
            ]

        parts = []
        for boundary in boundary_pieces:
            radius = 1
            while boundary >= cursor:
                low, high = max(boundary - radius, cursor), min(
                    boundary + radius + 1, end
                )
                window = self.texts.raw[self.pieces[low] : self.pieces[high]].decode()
                window_ids = self.encoder.library.encode(
                    window, add_special_tokens=False
                ).ids
                head = get_cached_ids(low, low + 1).tolist() if low > cursor else []
                tail = get_cached_ids(high - 1, high).tolist() if high < end else []
                if (
                    window_ids[: len(head)] == head
                    and window_ids[len(window_ids) - len(tail) :] == tail
                ):
                    parts += [
                        get_cached_ids(cursor, low),
                        np.array(window_ids, np.int32),
                    ]
                    cursor = high
                radius *= 2
        return _concatenate([*parts, get_cached_ids(cursor, end)])


def _fingerprint_chunks(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the fingerprint and row key of every chunk, materialized to avoid recomputation."""

    def fingerprint_block(block: pa.RecordBatch) -> Columns:
        chunks = Chunks.cut(Texts.of(block["text"]), chunk_bytes)
        return chunks.fingerprints, np.repeat(
            block["row_key"].to_numpy(), np.diff(chunks.offsets)
        )

    return materialize(
        map_blocks(rows, fingerprint_block, "fingerprint binary, row_key bigint")
    )


def _compress_block(block: pa.RecordBatch) -> Columns:
    texts = Texts.of(block["text"])
    compress = zstandard.ZstdCompressor(1).compress
    compressed = [
        compress(text) for text in RaggedArray(texts.data, texts.offsets).lists()
    ]
    return block["row_key"], block["doc_id"], texts.sizes, compressed


def _encode_shared_chunks(
    tokenizer: TokenizerFile, chunk_bytes: int, rows: pa.RecordBatch
) -> Columns:
    block = _ChunkedTextBlock(rows["text"], tokenizer.encoder(), chunk_bytes)
    requested = set(rows["fingerprints"].flatten().to_pylist())
    fingerprints = block.chunks.fingerprints
    indices = sorted(
        {
            key: index for index, key in enumerate(fingerprints) if key in requested
        }.values()
    )
    return [fingerprints[index] for index in indices], [
        _pack_tokens(*tokens) for tokens in block.encode_chunks(indices)
    ]


def _assemble_token_ids(
    tokenizer: TokenizerFile, chunk_bytes: int, rows: pa.RecordBatch, decode: bool
) -> Columns:
    block = _ChunkedTextBlock(rows["text"], tokenizer.encoder(), chunk_bytes)
    shared_tokens = {
        entry[:16]: _unpack_tokens(entry[16:])
        for entry in set(rows["shared"].flatten().to_pylist())
    }
    tokens = [shared_tokens.get(key) for key in block.chunks.fingerprints]
    unshared = [index for index, cached in enumerate(tokens) if cached is None]
    for index, encoded in zip(unshared, block.encode_chunks(unshared)):
        tokens[index] = encoded
    ids = block.join(tokens).to_arrow()
    n_chunks = np.diff(block.chunks.offsets)
    n_unshared = np.diff(np.searchsorted(unshared, block.chunks.offsets))
    return [
        rows["doc_id"],
        ids,
        n_chunks,
        n_chunks - n_unshared,
        *([block.encoder.decode(ids)] if decode else []),
    ]


def _pack_tokens(counts: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize and compress a chunk's tokens, grouped by byte plane so that unused high bytes compress away."""
    values = np.concatenate([[len(counts)], counts, ids]).astype("<i4")
    return zstandard.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack_tokens(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    values = np.frombuffer(planes.T.tobytes(), "<i4")
    return values[1 : 1 + values[0]], values[1 + values[0] :]


def _concatenate(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, np.int32)
