"""Word shingles of whole texts as sorted sets of 64-bit hashes, a batch of texts at a time.

Words are runs of characters other than ASCII white space, A-Z lower-cased.
All arithmetic is on numpy arrays over the batch's bytes, so the cost per word
does not depend on how texts are cut into rows."""

from __future__ import annotations

import numpy as np

# Fixed odd multipliers and a fixed table of random 64-bit values per byte: the
# same text hashes alike in every process.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.Generator(np.random.PCG64(20260101)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values in which every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(step: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word in an array of bytes."""
    wordly = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], wordly, [False]]).view(np.int8)))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.uint64), start
    # Words of up to 24 bytes are folded column by column; longer ones through
    # a running sum over their own bytes.
    h, length = np.zeros(len(start), np.uint64), end - start
    for i in range(int(min(length.max(), 24))):
        live = np.flatnonzero(length > i)
        h[live] = h[live] * _STEP + _BYTES[data[start[live] + i]]
    for k in np.flatnonzero(length > 24):
        word = _BYTES[data[start[k] + 24:end[k]]]
        h[k] = mix(h[k]) + (word * _powers(_STEP, len(word))).sum(dtype=np.uint64)
    return mix(h ^ length.astype(np.uint64)), start


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer than
    ``words`` words has one shingle, its whole word sequence; one without words has none."""
    raw = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    ends = np.cumsum([len(r) + 1 for r in raw])
    h, at = _word_hashes(np.frombuffer(b"\n".join([*raw, b""]), np.uint8))
    cuts = np.searchsorted(at, ends)
    mult = [mix(np.uint64(2 * i + 1) * _STEP) | np.uint64(1) for i in range(words)]
    rolled = np.zeros(max(0, len(h) - words + 1), np.uint64)
    for i, m in enumerate(mult):
        rolled += h[i:len(h) - words + 1 + i] * m
    rolled = mix(rolled)
    out, first = [], 0
    for last in cuts:
        if last - first >= words:
            s = np.sort(rolled[first:last - words + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif last > first:
            short = sum(int(a) * int(b) for a, b in zip(h[first:last], mult)) + int(last - first)
            out.append(mix(np.array([short % 2**64], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
        first = last
    return out
