"""Word shingling, MinHash signatures, and pairwise similarity within small groups of texts."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from fairweather.llm.tasks import ArrayFunction, merge_component_roots, map_values

SIGNATURE_LENGTH = 128

_SHINGLE_BATCH_SIZE = 1024
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text without words yields none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes
    num_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:num_shingles].copy()
    for offset in range(1, min(width, len(words))):
        shingles ^= shingles >> np.uint64(29)
        shingles *= _ODD_MULTIPLIER
        shingles += word_hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def minhash_sketch(text: Column, width: int) -> Column:
    """Return a struct of the shingle count, a fingerprint of the shingle set, and a signature of 16-bit MinHashes."""

    def create_sketcher() -> ArrayFunction:
        multipliers = (
            np.random.default_rng(0).integers(
                2**32, size=SIGNATURE_LENGTH, dtype=np.uint32
            )
            | 1
        )

        def sketch_batch(texts: pa.Array) -> pa.Array:
            sizes, fingerprints = [], []
            min_hashes = np.full((len(texts), SIGNATURE_LENGTH), 2**32 - 1, np.uint32)
            for row, content in zip(min_hashes, texts.to_pylist()):
                shingles = shingle_set(content, width)
                sizes.append(len(shingles))
                fingerprints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                hashes32 = shingles.astype(np.uint32)[:, None]
                for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
                    np.minimum(
                        row,
                        (
                            hashes32[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                        ).min(axis=0),
                        out=row,
                    )
            offsets = np.arange(len(texts) + 1) * SIGNATURE_LENGTH
            signatures = pa.ListArray.from_arrays(
                offsets, min_hashes.astype(np.int16).ravel()
            )
            columns = [
                pa.array(sizes, pa.int64()),
                pa.array(fingerprints, pa.binary()),
                signatures,
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_shingles", "fingerprint", "signature"]
            )

        return sketch_batch

    return map_values(
        text,
        create_sketcher,
        "struct<n_shingles: long, fingerprint: binary, signature: array<short>>",
    )


def count_signature_matches(signatures: np.ndarray) -> np.ndarray:
    """Return the number of matching MinHash values for every pair of signatures."""
    is_match = signatures[:, None] == signatures[None]
    return np.bitwise_count(is_match.view(np.uint64)).sum(axis=2, dtype=np.uint8)


def cluster_by_jaccard(
    shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return the lowest index in each non-empty set's connected component.

    Two sets are connected if their exact Jaccard similarity is at least ``threshold``.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = np.cumsum(sizes) - sizes
    unique_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    last_seen_in = np.full(len(unique_shingles), -1, np.int32)
    roots = np.arange(len(shingle_sets))
    for i in range(len(shingle_sets) - 1):
        if (roots[i:] == roots[i]).all():
            break
        end = offsets[i + 1]
        last_seen_in[codes[offsets[i] : end]] = i
        intersection = np.add.reduceat(
            last_seen_in[codes[end:]] == i, offsets[i + 1 :] - end, dtype=np.int64
        )
        union = sizes[i] + sizes[i + 1 :] - intersection
        neighbors = (
            i
            + 1
            + np.flatnonzero(
                intersection * threshold.denominator >= union * threshold.numerator
            )
        )
        roots = merge_component_roots(roots, np.full(len(neighbors), i), neighbors)
    return roots
