"""One-bit quantization of randomly rotated vectors, for unbiased cosine similarity estimates with known error.

Based on Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound", 2024. Each unit
vector is randomly rotated and quantized to its sign bits. The cosine between the sign vector and the rotated vector is
stored as a correction factor. The dot product of one vector's signs with a query vector, divided by that factor, is an
unbiased estimate of their cosine similarity. The query vector is quantized to one byte per dimension.
"""

import numpy as np

MIN_DIMENSIONS = 64
_ROTATION_PASSES = 4
_QUERY_QUANTIZATION_LEVELS = 126


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which is exact and prevents overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _random_rotate(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Zero-pad rows to a power-of-two length, apply several randomized Hadamard transforms and L2-normalize."""
    num_vectors, dim = vectors.shape
    padded_dim = max(MIN_DIMENSIONS, 1 << (dim - 1).bit_length())
    columns = np.zeros((padded_dim, num_vectors))
    columns[:dim] = vectors.T
    for _ in range(_ROTATION_PASSES):
        columns *= rng.choice([-1.0, 1.0], (padded_dim, 1))
        for _ in range(padded_dim.bit_length() - 1):
            columns = np.concatenate(
                [columns[::2] + columns[1::2], columns[::2] - columns[1::2]]
            )
    return (columns / np.linalg.norm(columns, axis=0)).T


def _code_dtype(dim: int) -> np.dtype:
    return np.dtype(
        [
            ("factor", "<f4"),
            ("step", "<f4"),
            ("signs", "u1", dim // 8),
            ("query", "i1", dim),
        ]
    )


def encode(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Encode each row as a (factor, step, signs, query) record. Rows must be finite, non-zero vectors."""
    rng = np.random.default_rng(seed)
    rotated = _random_rotate(rescale_vectors(vectors), rng)
    padded_dim = rotated.shape[1]
    codes = np.empty(len(rotated), _code_dtype(padded_dim))
    codes["signs"] = np.packbits(rotated > 0, axis=1)
    codes["factor"] = np.abs(rotated).sum(axis=1) / np.sqrt(padded_dim)
    codes["step"] = np.abs(rotated).max(axis=1) / _QUERY_QUANTIZATION_LEVELS
    # Stochastic rounding keeps the estimates unbiased.
    codes["query"] = np.floor(rotated / codes["step"][:, None] + rng.random(padded_dim))
    return codes


def unpack_codes(packed: np.ndarray) -> np.ndarray:
    """Deserialize equal-length byte strings into code records."""
    return np.frombuffer(b"".join(packed), _code_dtype((len(packed[0]) - 8) * 8 // 9))


def estimate_cosines(codes: np.ndarray) -> np.ndarray:
    """Estimate pairwise cosine similarities. Entry (i, j) uses the signs of vector i and the query of vector j."""
    signs = np.unpackbits(codes["signs"], axis=1).astype(np.float32) * 2 - 1
    dot_products = signs @ codes["query"].astype(np.float32).T
    return (
        dot_products
        * codes["step"]
        / (codes["factor"] * np.float32(signs.shape[1] ** 0.5))[:, None]
    )


def standard_errors(codes: np.ndarray, cosine: float) -> np.ndarray:
    """Return the standard error of each ``estimate_cosines`` entry, assuming the true similarity is ``cosine``."""
    squared_factor = np.minimum(codes["factor"], 1)[:, None] ** 2
    sign_variance = (
        (1 - squared_factor) * (1 - cosine**2) / (codes["query"].shape[1] - 1)
    )
    return np.sqrt((sign_variance + codes["step"] ** 2 / 4) / squared_factor)
