"""Sets of hashed word shingles, computed for many documents at once."""

from __future__ import annotations

import numpy as np
import xxhash

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTERS = np.random.default_rng(7).integers(1, 1 << 64, 256, np.uint64, endpoint=False) | np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]  # A to Z hash as a to z
_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * _ODD[0]
    return (h ^ (h >> np.uint64(32))) * _ODD[1]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in order, and the number of words per text.
    Words are runs without ASCII white space; A to Z count as a to z."""
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([b"", *raw, b""]), np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # A word's hash is the mixed running product of its letters, taken as a difference of
    # sums weighted by the letter's place.
    place = np.arange(len(data), dtype=np.uint64)
    place -= np.repeat(np.concatenate([[0], starts]).astype(np.uint64), np.diff(np.concatenate([[0], starts, [len(data)]])))
    letters = _mixed(_LETTERS[data] + place * _ODD[2])
    letters[space] = 0
    hashes = _mixed(np.add.reduceat(letters, starts) + (ends - starts).astype(np.uint64))
    of_text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), starts - 1, side="right")
    return hashes, np.bincount(of_text, minlength=len(texts))


def shingle_sets(texts: list[str | None], words: int = 5) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of `words` words. A text with fewer
    words has its whole sequence as one; a text without words has none."""
    hashes, counts = word_hashes(texts)
    runs = hashes.copy()
    for distance in range(1, words):
        runs[:-distance] = _mixed(runs[:-distance] * _ODD[3] + hashes[distance:])
    out, start = [], 0
    for n in counts.tolist():
        if n >= words:
            out.append(np.unique(runs[start:start + n - words + 1]))
        else:
            whole = hashes[start:start + n]
            out.append(np.array([xxhash.xxh3_64_intdigest(whole.tobytes())] if n else [], np.uint64))
        start += n
    return out


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit id of a set: equal sets have the same."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))
