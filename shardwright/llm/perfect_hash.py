"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Maps n known keys one-to-one onto slots 0 to n - 1. A key's hash selects one of n buckets, and that
bucket's pilot (displacement value) combines with the hash to give the slot. The keys are not stored.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

from shardwright.llm.arrays import splitmix64

PILOT_DTYPE = np.dtype("<i4")


def hash_keys(keys: Iterable[str]) -> np.ndarray:
    """Return two independent 64-bit hashes for each key."""
    digests = b"".join(xxhash.xxh3_128_digest(key.encode()) for key in keys)
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def compute_pilot_indices(hashes: np.ndarray, table_size: int) -> np.ndarray:
    return (hashes[:, 0] % table_size).astype(np.int64)


def compute_slots(
    hashes: np.ndarray, pilots: np.ndarray, table_size: int
) -> np.ndarray:
    """Return each key's slot given its pilot. A negative pilot encodes the slot directly."""
    displaced_slots = (
        splitmix64(hashes[:, 1] + splitmix64(hashes[:, 0] + pilots.astype(np.uint64)))
        % table_size
    )
    return np.where(pilots < 0, -1 - pilots, displaced_slots.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Pilots under which distinct keys get distinct slots.

    The keys of one pilot must find free slots all at once, so the largest sets go first, while
    most slots are free. Keys that are alone then take the slots that are left.
    """
    table_size = len(hashes)
    if len(np.unique(hashes, axis=0)) < table_size:
        raise ValueError("a perfect hash needs distinct keys")
    bucket_ids = compute_pilot_indices(hashes, table_size)
    order = np.argsort(bucket_ids)
    bucket_sizes = np.bincount(bucket_ids, minlength=table_size)
    pilots = np.zeros(table_size, PILOT_DTYPE)
    is_occupied = np.zeros(table_size, bool)
    for bucket_size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        pending = order[bucket_sizes[bucket_ids[order]] == bucket_size]
        pilot = 0
        while len(pending):
            candidate_slots = compute_slots(
                hashes[pending], np.full(len(pending), pilot), table_size
            )
            _, inverse, slot_counts = np.unique(
                candidate_slots, return_inverse=True, return_counts=True
            )
            is_free = (slot_counts[inverse] == 1) & ~is_occupied[candidate_slots]
            is_placed = np.repeat(
                is_free.reshape(-1, bucket_size).all(axis=1), bucket_size
            )
            (
                is_occupied[candidate_slots[is_placed]],
                pilots[bucket_ids[pending[is_placed]]],
            ) = (True, pilot)
            pending, pilot = pending[~is_placed], pilot + 1
    pilots[bucket_sizes == 1] = -1 - np.flatnonzero(~is_occupied)
    return pilots
