"""Binary quantization of unit vectors, with unbiased inner product estimates.

Based on Gao and Long, "RaBitQ", SIGMOD 2024. A vector is zero-padded and randomly rotated, and its
code is the sign bits of the result: the nearest hypercube vertex. Its *correction factor* is its
inner product with that vertex. Another vector's inner product with the vertex, divided by the
factor, is an unbiased estimate of the two vectors' inner product, with known variance.
"""

import math

import numpy as np

_MIN_CODE_BITS = 256


def code_bits(dimensions: int) -> int:
    """Return the code length in bits: at least one per dimension, in whole 64-bit words."""
    return max(_MIN_CODE_BITS, -(-dimensions // 64) * 64)


class Codebook:
    """A quantizer for vectors of one dimensionality, using the same rotation in every task."""

    def __init__(self, dimensions: int, seed: int = 0):
        self.bits = code_bits(dimensions)
        gaussian = np.random.default_rng([seed, dimensions]).normal(
            size=(self.bits, dimensions)
        )
        orthonormal, triangular = np.linalg.qr(gaussian)
        self._rotation = (orthonormal * np.sign(np.diag(triangular))).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed binary code and correction factor for each row."""
        rotated = unit_vectors @ self._rotation.T
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.bits)

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner product of every encoded vector with every row of ``unit_vectors``."""
        vertices = (
            2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
        ) / math.sqrt(self.bits)
        corrected = (vertices @ self._rotation / factors[:, None]).astype(np.float32)
        return corrected @ unit_vectors.T.astype(np.float32)

    def margin(self, factors: np.ndarray, num_stddevs: float) -> np.ndarray:
        """Return each encoded vector's estimation error bound at ``num_stddevs`` standard deviations."""
        return num_stddevs * np.sqrt(
            np.maximum(1 / factors**2 - 1, 0) / (self.bits - 1)
        )

    def bands(self, codes: np.ndarray, band_bits: int, num_tables: int) -> np.ndarray:
        """Compute each code's bucket id in every LSH table from that table's sampled bits."""
        rng = np.random.default_rng([band_bits, self.bits])
        bit_indices = np.array(
            [rng.permutation(self.bits)[:band_bits] for _ in range(num_tables)]
        )
        return np.unpackbits(codes, axis=1)[:, bit_indices] @ (
            1 << np.arange(band_bits)
        )


def required_table_count(band_bits: int, min_cosine: float, miss_chance: float) -> int:
    """Return how many LSH tables a pair at the threshold needs to collide in at least one.

    The Hamming distance between the pair's codes is binomial, and a band collides only if it
    samples no differing bit. Assumes the shortest code, where the relative distance varies most.
    """
    num_bits = _MIN_CODE_BITS
    flip_prob = math.acos(min_cosine) / math.pi
    distances = range(num_bits + 1)
    distance_probs = [
        math.comb(num_bits, k) * flip_prob**k * (1 - flip_prob) ** (num_bits - k)
        for k in distances
    ]
    collision_probs = [
        math.comb(num_bits - k, band_bits) / math.comb(num_bits, band_bits)
        for k in distances
    ]
    num_tables = 1
    while distance_probs @ (1 - np.array(collision_probs)) ** num_tables > miss_chance:
        num_tables += max(1, num_tables // 20)
    return num_tables


def cheapest_banding(
    scan_cost: float, min_cosine: float, miss_chance: float
) -> tuple[int, int]:
    """Return the band length and table count that minimize the cost per vector.

    Inserting a vector into a table costs 1. Estimating against its entire group costs
    ``scan_cost``, and each band bit halves that cost.
    """
    band_lengths = range(int(scan_cost).bit_length() + 3)
    candidates = [
        (bits, required_table_count(bits, min_cosine, miss_chance))
        for bits in band_lengths
    ]
    return min(
        candidates,
        key=lambda candidate: candidate[1] * (1 + scan_cost / 2 ** candidate[0]),
    )
