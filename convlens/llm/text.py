"""Words, word windows and their fingerprints, as numpy arrays inside a task.

Words are runs of anything but ASCII white space, which is what `bytes.split` yields.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit fingerprint per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int, variant: int = 0) -> np.ndarray:
    """One fingerprint per run of `size` consecutive words; `variant` 0 and 1 are independent."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    factor, shift = np.uint64(_MIX[variant]), np.uint64(29)
    out = np.full(n, variant + 1, np.uint64)
    for i in range(size):
        out ^= hashes[i : i + n]
        out *= factor
        out ^= out >> shift
    return out


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct fingerprints of the lower-cased text's word windows.

    A text with fewer words than `size` has one shingle, its whole word sequence; a text
    without words, or a missing one, has none.
    """
    hashes = word_hashes((text or b"").lower().split())
    return np.unique(window_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes
