"""Task-local word shingling and circulant MinHash signatures (C-MinHash; Li and Li, 2022)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from tagtide.llm.hashing import GOLDEN_RATIO, generate_random_uint64, mix64

_SHINGLE_BATCH_SIZE = 2048


def hash_shingles(text: str | None, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the ``shingle_words``-word shingles in ``text``.

    Tokens are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle; a null or blank text yields none.
    """
    tokens = (text or "").encode().lower().split()
    token_hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(shingle_words, len(tokens))
    num_shingles = len(tokens) - width + 1
    shingles = token_hashes[:num_shingles]
    for offset in range(1, width):
        shingles = (
            shingles * GOLDEN_RATIO + token_hashes[offset : offset + num_shingles]
        )
    shingles = np.sort(shingles)
    return np.concatenate((shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]))


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes MinHash signatures of length ``bands * rows`` using only two permutations.

    The first permutation mixes the shingle hashes, whose top ``bits`` bits are used as indices.
    The second is a circular lookup table. Signature value ``k`` is the minimum entry at those
    indices after shifting the table by ``k``, so one slice per shingle covers the whole signature.
    """

    bands: int
    rows: int
    seed: int = 0
    bits: int = 20

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_chance: float, rows: int = 5, seed: int = 0
    ) -> "CirculantMinHash":
        """Use enough bands to cap the false negative rate at ``threshold`` to ``miss_chance``."""
        p_band_miss = 1 - threshold**rows
        return cls(
            math.ceil(math.log(miss_chance, p_band_miss)) if p_band_miss else 1,
            rows,
            seed,
        )

    @cached_property
    def circle(self) -> np.ndarray:
        """The circular lookup table (the second permutation)."""
        return np.argsort(generate_random_uint64(self.seed, 2**self.bits)).astype(
            np.uint32
        )

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Map ``shingles`` to lookup table indices using the first permutation."""
        return (mix64(shingles ^ self._keys[0, 0]) >> (64 - self.bits)).astype(np.intp)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        indices = self.places(shingles)
        min_hashes = self._turns[indices[:_SHINGLE_BATCH_SIZE]].min(axis=0)
        for start in range(_SHINGLE_BATCH_SIZE, len(indices), _SHINGLE_BATCH_SIZE):
            batch = self._turns[indices[start : start + _SHINGLE_BATCH_SIZE]]
            min_hashes = np.minimum(min_hashes, batch.min(axis=0))
        return min_hashes

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per band of the signature."""
        banded = self.signature(shingles).reshape(self.bands, self.rows)
        return ((banded + np.uint64(1)) * self._keys).sum(axis=1).view(np.int64)

    @cached_property
    def _turns(self) -> np.ndarray:
        num_hashes = self.bands * self.rows
        unrolled = np.resize(self.circle, len(self.circle) + num_hashes - 1)
        return sliding_window_view(unrolled, num_hashes)

    @cached_property
    def _keys(self) -> np.ndarray:
        return generate_random_uint64(self.seed + 1, self.bands * self.rows).reshape(
            self.bands, self.rows
        )
