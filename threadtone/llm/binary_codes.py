"""Unit vector quantization with unbiased inner product estimates (RaBitQ; Gao and Long, 2024).

A vector's binary code is the signs of its coordinates after a random rotation, interpreted as a
unit vector. Its correction factor f is the inner product of those signs with the rotated vector.
For any other unit vector q, <signs, q> / f is an unbiased estimate of the cosine similarity c. Its
error is sqrt(1 - c^2) * sqrt(1 - f^2) / f times one coordinate of a random unit vector.

The query vector q is quantized to four bits per coordinate with stochastic rounding. This keeps the
estimate unbiased and adds an error with a standard deviation of at most step / 2f.
"""

import math

import numpy as np

# The probability of underestimating by this many standard deviations is < exp(-7^2 / 2) < 1e-10.
CONFIDENCE_DEVIATIONS = 7.0
_MAX_LEVEL = 7


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pad_dimension(dimension: int) -> int:
    return 64 * math.ceil(dimension / 64)


def get_code_dtype(dimension: int) -> np.dtype:
    """Return the dtype of an encoded vector: ``signs``, ``factor``, ``levels`` and ``step``."""
    n_bits = _pad_dimension(dimension)
    signs = ("signs", "u1", n_bits // 8)
    levels = ("levels", "u1", n_bits // 2)
    return np.dtype([signs, ("factor", "<f4"), levels, ("step", "<f4")])


class BinaryQuantizer:
    """Encodes unit vectors of a fixed dimension. Deterministic for a given seed."""

    def __init__(self, dimension: int, seed: int):
        rng = np.random.default_rng(seed)
        basis, upper_triangular = np.linalg.qr(
            rng.standard_normal((_pad_dimension(dimension), dimension))
        )
        self._rotation = (basis * np.sign(np.diag(upper_triangular))).T
        self._rounding_draws = rng.random(_pad_dimension(dimension))

    def __call__(self, unit_vectors: np.ndarray) -> np.ndarray:
        rotated = unit_vectors @ self._rotation
        codes = np.empty(len(unit_vectors), get_code_dtype(unit_vectors.shape[1]))
        codes["signs"] = np.packbits(rotated > 0, axis=1)
        codes["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        codes["step"] = steps = np.abs(rotated).max(axis=1) / _MAX_LEVEL
        levels = (rotated / steps[:, None] + self._rounding_draws + _MAX_LEVEL).astype(
            np.uint8
        )
        high_nibbles, low_nibbles = np.hsplit(levels, 2)
        codes["levels"] = high_nibbles << 4 | low_nibbles
        return codes


def estimate_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate pairwise cosine similarities of ``left`` (rows) and ``right`` (columns) codes."""
    signs = 2 * np.unpackbits(left["signs"], axis=1).astype(np.float32) - 1
    levels = (
        np.hstack([right["levels"] >> 4, right["levels"] & 15]).astype(np.float32)
        - _MAX_LEVEL
    )
    corrected = signs / (math.sqrt(signs.shape[1]) * left["factor"][:, None])
    return corrected @ (levels * right["step"][:, None]).T


def may_reach_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of code pairs whose cosine upper confidence bound reaches ``threshold``."""
    factors = left["factor"][:, None]
    n_bits = 8 * left["signs"].shape[1]
    variances = (1 - threshold**2) * (1 - factors**2) / (n_bits - 1) + right[
        "step"
    ] ** 2 / 4
    margins = np.sqrt(variances) * (CONFIDENCE_DEVIATIONS / factors)
    return estimate_cosines(left, right) + margins >= threshold
