"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho, Dietzfelbinger).

Each key is a pair of independent 64-bit hashes. The first selects a bucket of about two keys, and
the second determines the slot. A bucket's *displacement* is either a seed that maps all its keys
to free slots or, if negative, the bitwise complement of its only key's slot. As a result, n keys
fill exactly n slots, using 16 bits per key.
"""

import numpy as np

_MAX_SEED = 1 << 20


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and thus displacements, for ``num_keys`` keys."""
    return num_keys // 2 + 1


def bucket_indices(bucket_hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index for each hash."""
    return (bucket_hashes % np.uint64(bucket_count(num_keys))).astype(np.int64)


def slot_indices(
    slot_hashes: np.ndarray, displacements: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each hash's slot, given its bucket's displacement. Unknown keys also map to a slot."""
    mixed = slot_hashes + displacements.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(multiplier)
    hashed_slots = ((mixed >> np.uint64(16)) % np.uint64(num_keys)).astype(np.int64)
    return np.where(displacements < 0, ~displacements, hashed_slots)


def find_displacements(
    bucket_hashes: np.ndarray, slot_hashes: np.ndarray
) -> np.ndarray:
    """Find displacements that map each key to a unique slot. The keys must be distinct.

    The largest buckets are placed first, while most slots are still free. Each seed is tried on
    all pending buckets of the same size at once.
    """
    num_keys = len(bucket_hashes)
    buckets = bucket_indices(bucket_hashes, num_keys)
    by_bucket = np.argsort(buckets)
    sizes = np.bincount(buckets)[buckets[by_bucket]]
    displacements = np.zeros(bucket_count(num_keys), "<i4")
    is_free = np.ones(num_keys, bool)
    for size in range(sizes.max(initial=0), 1, -1):
        pending = by_bucket[sizes == size].reshape(-1, size)
        seed = 0
        while len(pending):
            if seed > _MAX_SEED:
                raise ValueError("the keys are not distinct")
            slots = slot_indices(slot_hashes[pending], np.array([seed]), num_keys)
            _, inverse, counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (
                is_free[slots] & (counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            displacements[buckets[pending[collision_free, 0]]] = seed
            is_free[slots[collision_free]] = False
            pending, seed = pending[~collision_free], seed + 1
    displacements[buckets[by_bucket[sizes == 1]]] = ~np.flatnonzero(is_free)
    return displacements
