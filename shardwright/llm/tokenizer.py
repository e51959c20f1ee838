"""Cached encoding with a `tokenizers` file, producing the same ids as the library many times faster.

Most words in a corpus are repeats. Texts are split into pieces at boundaries where the tokenizer's own
pattern always splits. Each worker caches the pieces' tokens and calls the library only on cache misses.
"""

from __future__ import annotations

import json
import os
import string
from functools import cached_property, lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shardwright.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
)
from shardwright.llm.texts import (
    UTF8_CONTINUATION_BYTES,
    WHITESPACE,
    Texts,
    byte_set_excluding,
    byte_set,
)

CACHE_SLOTS = 1 << 21
CACHE_TOKENS = 1 << 23
# A cache key is the piece's bytes packed into three 64-bit words, with its length in the last byte.
KEY_WORDS = 3
PIECES_PER_CALL = 256

# Split pattern used by tokenizers that drop whitespace and add end-of-word markers.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_SPACES = byte_set(WHITESPACE)
_LETTERS = byte_set(string.ascii_letters.encode())
_PUNCTUATION = byte_set(b'.,;:!?")#$%&*')


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenizerFile:
    """A tokenizer definition, read once and broadcast. Its size is independent of the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def vocabulary(self) -> dict[str, int]:
        return Tokenizer.from_str(self._definition.value).get_vocab()

    def encoder(self, with_spans: bool = False) -> Encoder:
        """Return the per-process encoder. Its cache is reused across tasks and never affects results."""
        return _get_encoder(self._definition.value, with_spans)


class Encoder:
    """Encodes text without adding special tokens, truncating or padding."""

    def __init__(
        self, definition: str, with_spans: bool = False, slots: int = CACHE_SLOTS
    ):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        settings = json.loads(definition)
        added_tokens = [token["content"].encode() for token in settings["added_tokens"]]
        self._opens_word = byte_set_excluding(
            WHITESPACE
            + UNICODE_SPACE_LEAD_BYTES
            + bytes(token[0] for token in added_tokens)
        )
        self._may_cut = (
            _splits_into_words(settings)
            and not self._cuts(Texts.of(pa.array(added_tokens, pa.binary()))).any()
        )
        self._cache = _PieceCache(self.library, with_spans, slots)

    def piece_starts(self, texts: Texts) -> np.ndarray:
        """Return a mask of the bytes before which a text can be split without changing its tokens.

        If the tokenizer's splitting behavior is unknown, each text is treated as a single piece.
        """
        starts = self._cuts(texts) if self._may_cut else np.zeros(len(texts.raw), bool)
        starts[texts.first_bytes] = True
        return starts

    def encode_pieces(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> RaggedArray:
        """Encode each byte range independently and return its token ids."""
        tokens = self._cache.tokens(texts, starts, ends)
        return RaggedArray(np.ascontiguousarray(tokens.values[:, 0]), tokens.offsets)

    def encode(self, texts: Texts) -> RaggedArray:
        bounds = self._piece_bounds(texts)
        ids = self.encode_pieces(texts, bounds[:-1], bounds[1:])
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(bounds, texts.offsets)]
        )

    def character_spans(self, texts: Texts) -> RaggedArray:
        """Return each token's start and end character offsets within its text."""
        bounds = self._piece_bounds(texts)
        tokens = self._cache.tokens(texts, bounds[:-1], bounds[1:])
        char_bounds = bounds - np.searchsorted(
            np.flatnonzero(texts.mask(UTF8_CONTINUATION_BYTES)), bounds
        )
        first_pieces = np.searchsorted(bounds, texts.offsets)
        piece_offsets = char_bounds[:-1] - np.repeat(
            char_bounds[first_pieces[:-1]], np.diff(first_pieces)
        )
        return RaggedArray(
            tokens.values[:, 1:] + np.repeat(piece_offsets, tokens.sizes)[:, None],
            tokens.offsets[first_pieces],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, including special tokens."""
        values = ids.flatten().to_numpy()
        if self.library.decoder is None and (values < len(self._token_texts)).all():
            tokens = self._token_texts.take(values)
            if not tokens.null_count:
                # Without a decoder, the library joins tokens with spaces.
                return pc.binary_join(
                    RaggedArray(
                        tokens, sizes_to_offsets(ids.value_lengths().to_numpy())
                    ).to_arrow(),
                    " ",
                )
        return pa.array(
            [self.library.decode(row.values.to_numpy().tolist(), False) for row in ids],
            pa.string(),
        )

    @cached_property
    def _token_texts(self) -> pa.Array:
        return pa.array(
            map(self.library.id_to_token, range(self.library.get_vocab_size())),
            pa.string(),
        )

    def _piece_bounds(self, texts: Texts) -> np.ndarray:
        return np.append(np.flatnonzero(self.piece_starts(texts)), len(texts.raw))

    def _cuts(self, texts: Texts) -> np.ndarray:
        """Mark split points before the whitespace byte preceding a word, and between a letter and punctuation."""
        split_mask = np.zeros(len(texts.raw), bool)
        split_mask[:-1] = texts.mask(_SPACES)[:-1] & texts.mask(self._opens_word)[1:]
        split_mask[texts.last_bytes] = False
        split_mask[1:] |= texts.mask(_LETTERS)[:-1] & texts.mask(_PUNCTUATION)[1:]
        return split_mask


class _PieceCache:
    """A fixed-size, direct-mapped cache from pieces to their tokens. Keys are compared in full."""

    def __init__(self, tokenizer: Tokenizer, with_spans: bool, slots: int):
        self._library = tokenizer
        self._width = 3 if with_spans else 1
        self._keys = np.zeros((slots, KEY_WORDS), np.uint64)
        self._places = np.zeros((slots, 2), np.int32)
        self._tokens = np.empty((0, self._width), np.int32)
        self._used = 0

    def tokens(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        """Return one row per token of each piece: its id and, if spans are enabled, its span within the piece."""
        if self._used > CACHE_TOKENS:
            self._keys[:], self._used = 0, 0
        words = [texts.packed(starts + 8 * i, ends) for i in range(KEY_WORDS)]
        words[-1] |= (ends - starts).astype(np.uint64) << 56
        keys = np.column_stack(words)
        is_cacheable = ends - starts < 8 * KEY_WORDS
        slots = (
            splitmix64(words[0] + splitmix64(words[1] + splitmix64(words[2])))
            % len(self._keys)
        ).astype(np.intp)
        locations = self._places.take(slots, 0)
        cached_keys = self._keys.take(slots, 0)
        is_hit = np.logical_and.reduce(
            [is_cacheable, *[cached_keys[:, i] == word for i, word in enumerate(words)]]
        )

        misses = np.flatnonzero(~is_hit)
        new_pieces = texts.slices(starts[misses], ends[misses]).dictionary_encode()
        locations[misses] = self._add(new_pieces.dictionary)[
            new_pieces.indices.to_numpy()
        ]
        misses = misses[is_cacheable[misses]]
        to_insert = misses[np.unique(slots[misses], return_index=True)[1]]
        self._keys[slots[to_insert]], self._places[slots[to_insert]] = (
            keys[to_insert],
            locations[to_insert],
        )
        return RaggedArray(
            self._tokens.take(concat_ranges(locations[:, 0], locations[:, 1]), 0),
            sizes_to_offsets(locations[:, 1]),
        )

    def _add(self, pieces: pa.Array) -> np.ndarray:
        """Encode new pieces into the token buffer and return each piece's offset and token count."""
        counts = [np.zeros(0, np.int64)]
        base_offset = self._used
        for batch in batched(pieces.to_numpy(zero_copy_only=False), PIECES_PER_CALL):
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
            )
            rows = self._reserve(len(encoding))
            rows[:, 0] = encoding.ids
            if self._width > 1:
                rows[:, 1:] = np.fromiter(
                    chain.from_iterable(encoding.offsets), np.int32
                ).reshape(-1, 2)
        counts = np.concatenate(counts)
        return np.column_stack([base_offset + sizes_to_offsets(counts)[:-1], counts])

    def _reserve(self, count: int) -> np.ndarray:
        start, self._used = self._used, self._used + count
        if self._used > len(self._tokens):
            new_buffer = np.empty(
                (2 * max(self._used, CACHE_TOKENS), self._width), np.int32
            )
            new_buffer[:start] = self._tokens[:start]
            self._tokens = new_buffer
        return self._tokens[start : self._used]


_get_encoder = lru_cache(maxsize=1)(Encoder)


def _splits_into_words(settings: dict) -> bool:
    """Return whether the tokenizer is known to encode words and their trailing punctuation independently."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return [] if component is None else component.get(key, [component])

    pre_tokenizers = get_steps(settings["pre_tokenizer"], "pretokenizers")
    drops_spaces = pre_tokenizers[:1] == [_WORD_PRE_TOKENIZER]

    def preserves_word_boundaries(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return not step.get("add_prefix_space", True) and (
                drops_spaces or step.get("use_regex", True)
            )
        return step["type"] in ("NFC", "Lowercase") or (
            drops_spaces and step in (_WORD_PRE_TOKENIZER, _WHITESPACE_NORMALIZER)
        )

    flags = ("single_word", "lstrip", "rstrip", "normalized")
    has_context_sensitive_tokens = any(
        token[flag] for token in settings["added_tokens"] for flag in flags
    )
    all_steps = pre_tokenizers + get_steps(settings["normalizer"], "normalizers")
    return (
        bool(pre_tokenizers)
        and all(map(preserves_word_boundaries, all_steps))
        and not has_context_sensitive_tokens
    )
