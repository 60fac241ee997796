"""Batches of texts as numpy arrays of code points, words and word shingles.

Python loops over characters are too slow for a corpus. These helpers lay
the texts of a batch end to end in one array and work on all of them at
once; ``text_chunks`` keeps such an array to a bounded number of characters
(a single longer text is a chunk of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_CHARS = 1_500_000
CHUNK_TEXTS = 1024

# Odd constants for 64-bit mixing and for polynomial hashes modulo 2**64.
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
BASE = 0x5851F42D4C957F2D
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def text_chunks(texts: list[str], max_chars: int = CHUNK_CHARS,
                max_texts: int = CHUNK_TEXTS) -> Iterator[tuple[int, int]]:
    """(start, stop) ranges of ``texts`` with bounded characters and count."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        if i > start and (chars + len(text) > max_chars or i - start >= max_texts):
            yield start, i
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of ``texts`` in one array, and the bounds of each text in it."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return codes, bounds


def letter_table() -> np.ndarray:
    """Lower-case code point of every letter of the basic plane, 0 for other characters."""
    table = np.zeros(1 << 16, dtype=np.uint32)
    for c in range(1 << 16):
        if (char := chr(c)).isalpha():
            low = char.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def word_table() -> np.ndarray:
    """Like ``letter_table``, with digits kept too."""
    table = letter_table()
    for c in range(1 << 16):
        if not table[c] and chr(c).isalnum():
            table[c] = c
    return table


def folded(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``codes`` through a table of the basic plane; later planes keep letters, and digits if the table does."""
    out = table[np.minimum(codes, 0xFFFF)]
    high = np.flatnonzero(codes > 0xFFFF)
    if len(high):
        values, where = np.unique(codes[high], return_inverse=True)
        is_kept = str.isalnum if table[ord("0")] else str.isalpha
        out[high] = np.array([v if is_kept(chr(v)) else 0 for v in values.tolist()], dtype=np.uint32)[where]
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one for each input value."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * MIX_B
    x = (x ^ (x >> np.uint64(27))) * MIX_A
    return x ^ (x >> np.uint64(31))


def span_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``codes``; equal spans have equal hashes anywhere."""
    n = len(codes)
    powers = np.full(n + 1, BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    prefix = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * MIX_A * powers[:n], out=prefix[1:])
    inverse = np.full(n + 1, BASE_INVERSE, dtype=np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mixed((prefix[stops] - prefix[starts]) * inverse[starts])


def word_spans(kept: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and text number of every run of non-zero codes, split where a text ends."""
    inside = np.zeros(len(kept) + 2, dtype=bool)
    inside[1:-1] = kept != 0
    cuts = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = cuts[::2], cuts[1::2]
    over = np.unique(bounds[inside[bounds] & inside[bounds + 1]])
    if len(over):
        starts, stops = np.sort(np.append(starts, over)), np.sort(np.append(stops, over))
    return starts, stops, np.searchsorted(bounds, starts, side="right") - 1


def words(codes: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word (run of letters and digits, any case)."""
    kept = folded(codes, table)
    starts, stops, text = word_spans(kept, bounds)
    return span_hashes(kept, starts, stops), text


def shingles(word_hashes: np.ndarray, text: np.ndarray, n_texts: int,
             size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words.

    A text with fewer words has one shingle of all its words, and one
    without words has none.
    """
    counts = np.bincount(text, minlength=n_texts)
    firsts = np.cumsum(counts) - counts
    total = len(word_hashes)
    out = np.zeros(max(total - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        out = (out + word_hashes[k:k + len(out)]) * MIX_A
        out ^= out >> np.uint64(29)
    whole = text[:len(out)] == text[size - 1:] if len(out) else np.zeros(0, dtype=bool)
    hashes, owner = out[whole], text[:len(out)][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            extra[has] = (extra[has] + word_hashes[firsts[short[has]] + k]) * MIX_A
            extra[has] ^= extra[has] >> np.uint64(29)
        hashes, owner = np.append(hashes, mixed(extra)), np.append(owner, short)
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    return hashes, owner
