"""Suffix sampling, sorting and comparison within a single task.

A *window* is a substring of exactly ``min_bytes`` bytes. Each window has an *anchor* in its
first half, chosen by content alone (a minimizer), so identical windows get the same offset. Only
suffixes that start at anchors need sorting: about one per quarter of a window's length. A *piece*
is the text covered by consecutive windows with the same anchor, and its *anchor prefix* is the
part starting at the anchor that all of those windows contain.
"""

from collections.abc import Iterator, Sequence

import numpy as np

TOKEN_BYTES = 8

_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BATCH_SIZE = 1 << 18


def anchor_prefix_bytes(min_bytes: int) -> int:
    """Return the number of bytes, starting at the anchor, that every window is sure to contain."""
    return min_bytes // 2 + 1


def sample_suffixes(text: bytes, min_bytes: int) -> Iterator[tuple[int, int, int]]:
    """Yield the start, anchor and end offsets of each piece. Each window is in exactly one piece."""
    n_candidates = min_bytes - anchor_prefix_bytes(min_bytes) + 1
    n_windows = len(text) - min_bytes + 1
    for offset in range(0, n_windows, _WINDOW_BATCH_SIZE):
        batch_size = min(_WINDOW_BATCH_SIZE, n_windows - offset)
        tokens = np.ndarray(
            batch_size + n_candidates - 1, "<u8", text, offset, strides=(1,)
        )
        minimizers = tokens * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
            len(tokens), dtype=np.uint64
        )
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered += step
        bounds = np.concatenate(
            [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [batch_size]]
        )
        anchors = (minimizers[bounds[:-1]] & _POSITION_MASK) + np.uint64(offset)
        starts = bounds[:-1] + offset
        ends = bounds[1:] + (offset + min_bytes - 1)
        yield from zip(starts.tolist(), anchors.tolist(), ends.tolist())


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix (Bentley and Sedgewick, SODA 1997).

    Each partition is split three ways around a pivot token, and only rows equal to the pivot
    advance to the next token. All partitions at one recursion level are split together.
    """
    order = np.arange(len(tokens))
    starts, sizes, depths = np.array([[0], [len(tokens)], [0]])
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (depths < tokens.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        partition_ids = np.repeat(np.arange(len(starts)), sizes)
        positions = (
            np.arange(len(partition_ids))
            + (starts - sizes.cumsum() + sizes)[partition_ids]
        )
        pivots = tokens[order[starts + rng.integers(sizes)], depths][partition_ids]
        values = tokens[order[positions], depths[partition_ids]]
        split_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(split_ids, kind="stable")]]
        split_sizes = np.bincount(split_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + split_sizes.cumsum(axis=1) - split_sizes).ravel()
        sizes = split_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


class _PaddedStrings:
    """Byte strings stored as the zero-padded rows of a matrix."""

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        width = (self.lengths.max() // TOKEN_BYTES + 1) * TOKEN_BYTES
        self.bytes = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)

    def tokens(self) -> np.ndarray:
        """Return lexicographic sort keys; a trailing length distinguishes padding from zero bytes."""
        return np.column_stack([self.bytes.view(">u8"), self.lengths.astype(np.uint64)])

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of rows."""
        mismatch = self.bytes[left] != self.bytes[right]
        mismatch[:, -1] = True
        return np.minimum.reduce(
            [mismatch.argmax(axis=1), self.lengths[left], self.lengths[right]]
        )


class SuffixArray:
    """Sparse suffix array over the anchors of one or more pieces, with sorted indices in ``order``."""

    def __init__(self, pieces: Sequence[bytes], anchors: Sequence[int]):
        self._after = _PaddedStrings(
            [piece[pos:] for piece, pos in zip(pieces, anchors)]
        )
        self._before = _PaddedStrings(
            [piece[:pos][::-1] for piece, pos in zip(pieces, anchors)]
        )
        self.order = multikey_quicksort(self._after.tokens())

    def repeat_extents(self, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return how far each piece's repeated windows extend before and after its anchor.

        The longest match after an anchor is adjacent in sort order, but a more distant suffix
        may have a longer match before it. Each group of suffixes is therefore stably
        partitioned on the first differing byte before the anchor, and the newly adjacent
        suffixes are compared, until no group has more than one suffix.
        """
        extent_before, extent_after = np.zeros((2, len(self.order)), np.int64)
        indices = self.order
        is_new_prefix = self._after.common_prefix(
            indices[:-1], indices[1:]
        ) < anchor_prefix_bytes(min_bytes)
        group_ids = np.concatenate([[0], is_new_prefix.cumsum()])
        while len(pairs := np.flatnonzero(group_ids[1:] == group_ids[:-1])):
            left, right = indices[pairs], indices[pairs + 1]
            lcp_before = self._before.common_prefix(left, right)
            lcp_after = self._after.common_prefix(left, right)
            is_repeat = lcp_before + lcp_after >= min_bytes
            for matched in (left[is_repeat], right[is_repeat]):
                extent_before[matched] = np.maximum(
                    extent_before[matched], lcp_before[is_repeat]
                )
                extent_after[matched] = np.maximum(
                    extent_after[matched], lcp_after[is_repeat]
                )

            group_lcp = np.full(group_ids[-1] + 1, min_bytes)
            np.minimum.at(group_lcp, group_ids[pairs], lcp_before)
            has_more_bytes = self._before.lengths[indices] > group_lcp[group_ids]
            indices = indices[has_more_bytes]
            group_ids = group_ids[has_more_bytes]
            subgroup_keys = (
                256 * group_ids + self._before.bytes[indices, group_lcp[group_ids]]
            )
            subgroup_order = np.argsort(subgroup_keys, kind="stable")
            indices = indices[subgroup_order]
            group_ids = np.unique(subgroup_keys[subgroup_order], return_inverse=True)[1]
        return extent_before, extent_after
