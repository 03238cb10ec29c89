"""Word and window hashes of texts, as NumPy arrays inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def words_of(texts: pa.Array) -> Iterator[list[bytes]]:
    """Per text its words between ASCII white space, as UTF-8; none for a null text."""
    return ((text or b"").split() for text in texts.cast(pa.binary()).to_pylist())


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), dtype="uint64", count=len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash for each run of `length` consecutive words; none for shorter texts."""
    count = max(0, len(hashes) - length + 1)
    windows = hashes[:count].copy()
    for at in range(1, length):
        windows = windows * _STEP + hashes[at : at + count]
    windows ^= windows >> np.uint64(32)
    windows *= _MIX
    return windows ^ (windows >> np.uint64(29))
