"""Sketches, bitmaps and alignment for per-document shingle sequences.

The *similarity* of two texts is the fraction of matching columns in the optimal alignment of
their shingle sequences, where a column holds either two equal shingles or one shingle and a gap.
It equals the Jaccard similarity when shared shingles are in the same order; reordering lowers it.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_SHINGLE = 4
_STRIP_COLUMNS = 512


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _ODD_MULTIPLIER
    return values ^ values >> np.uint64(29)


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Hash every shingle of ``shingle_size`` lowercased words; shorter text yields one shingle."""
    words = text.decode(errors="replace").lower().encode().split()
    words += [b""] * (shingle_size - len(words))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles = _mix_hashes(shingles + word_hashes[offset : offset + len(shingles)])
    return shingles


def with_occurrence_labels(shingles: np.ndarray) -> np.ndarray:
    """Rehash each shingle with its occurrence index so that repeats get distinct hashes."""
    sort_order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[sort_order]
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[sort_order] = np.arange(len(shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return _mix_hashes(_mix_hashes(shingles + occurrence))


def make_hash_multipliers(count: int) -> np.ndarray:
    """Generate odd multipliers, each defining a different permutation of well-mixed hashes."""
    return np.random.default_rng(0).integers(1 << 32, size=count, dtype=np.uint32) | 1


def order_sketch(
    labelled_shingles: np.ndarray, multipliers: np.ndarray, num_minima: int
) -> np.ndarray:
    """Compute one Order MinHash key per multiplier from its lowest-ranked shingles in text order.

    Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance",
    Bioinformatics 2019.
    """
    ranks = multipliers[:, None] * labelled_shingles.astype(np.uint32)
    hash_indices = np.arange(len(multipliers))
    min_positions = []
    for _ in range(min(num_minima, len(labelled_shingles))):
        min_positions.append(ranks.argmin(axis=1))
        ranks[hash_indices, min_positions[-1]] = np.iinfo(np.uint32).max
    keys = _mix_hashes(multipliers.astype(np.uint64))
    for selected_shingles in labelled_shingles[np.sort(min_positions, axis=0)]:
        keys = _mix_hashes(keys + selected_shingles)
    return keys.view(np.int64)


def parity_bitmap(labelled_shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each labelled shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on their texts' alignment gaps. The
    size is a power of two that scales with text length, so a larger bitmap can be XOR-folded to
    the size of a smaller one.
    """
    num_bits = max(
        256, 1 << (_BITS_PER_SHINGLE * len(labelled_shingles) - 1).bit_length()
    )
    flip_counts = np.bincount(
        (labelled_shingles % np.uint64(num_bits)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).tobytes()


def allowed_gaps(total_shingles, threshold: float):
    """Return the maximum gaps that meet ``threshold``, given two texts' combined shingle count."""
    return total_shingles * (1 - threshold) / (1 + threshold) + 1e-9


def is_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether the similarity of two shingle sequences is at least ``threshold``."""
    total_shingles = len(left) + len(right)
    max_gaps = int(allowed_gaps(total_shingles, threshold))
    return (
        total_shingles
        - 2 * count_banded_matches(left.tolist(), right.tolist(), max_gaps)
        <= max_gaps
    )


def count_banded_matches(rows: list[int], columns: list[int], band_width: int) -> int:
    """Compute the banded longest common subsequence (LCS) length.

    The result is exact if the optimal alignment stays near the main diagonal, as it does with at
    most ``band_width`` gaps. The DP table is filled in column strips, visiting only rows within
    ``band_width`` of the strip. Each row of a strip is a bit vector whose zero bits mark where the
    match count increases (Hyyrö, "Bit-parallel LCS-length computation revisited").
    """
    carries = bytearray(len(rows))
    matches = 0
    for start in range(0, len(columns), _STRIP_COLUMNS):
        strip = columns[start : start + _STRIP_COLUMNS]
        width = len(strip)
        match_masks: dict[int, int] = {}
        for offset, shingle in enumerate(strip):
            match_masks[shingle] = match_masks.get(shingle, 0) | 1 << offset
        row_bits = full_mask = (1 << width) - 1
        for row in range(
            max(0, start - band_width), min(len(rows), start + width + band_width)
        ):
            match_bits = row_bits & match_masks.get(rows[row], 0)
            total = row_bits + match_bits + carries[row]
            carries[row] = total >> width
            row_bits = (total | row_bits - match_bits) & full_mask
        matches += width - row_bits.bit_count()
    return matches
