"""Words of whole Arrow batches as 64-bit hashes, without a Python object per word.

A word is a run of bytes of one class.  Every separator is ASCII, so runs of
UTF-8 bytes are runs of characters.  Equal words have equal hashes everywhere
(no seed differs between processes); unequal words collide with a chance of
about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text whose words are hashed at once; bounds the working arrays.
BLOCK_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class WordClass:
    """Which bytes belong to words, and the value each adds to a word's hash."""

    member: np.ndarray
    value: np.ndarray

    @staticmethod
    def without(separators: bytes, fold_case: bool) -> WordClass:
        """Words of all bytes but ``separators``; ``fold_case`` reads A-Z as a-z."""
        member = np.ones(256, bool)
        member[list(separators)] = False
        value = mix(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            value[65:91] = value[97:123]
        return WordClass(member, value)


_WHITE = bytes([0x20, *range(0x09, 0x0E)])
#: Runs of anything but ASCII white space.
SPACED = WordClass.without(_WHITE, fold_case=False)
SPACED_FOLDED = WordClass.without(_WHITE, fold_case=True)
#: Runs of ASCII letters, digits and all characters from U+0080 on, in lower case.
ALPHANUMERIC_FOLDED = WordClass.without(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), fold_case=True)


@dataclass
class Words:
    """The words of some rows: row ``i`` has those from ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    text: np.ndarray

    def windows(self, n: int) -> np.ndarray:
        """Positions of the words at which ``n`` words of one row begin."""
        row_end = np.repeat(self.rows[1:], np.diff(self.rows))
        at = np.arange(len(self.hashes))
        return at[at + n <= row_end]


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string array; a null reads as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type)
    width = np.int64 if large else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1] if len(texts) \
        else np.zeros(1, width)
    data = texts.buffers()[2]
    return offsets.astype(np.int64), np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def row_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``block_bytes`` of text each; a longer text is a range of its own."""
    offsets, _ = string_buffers(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, to
        at = to


def cut_long_texts(texts: pa.Array, separates: np.ndarray, most: int) -> tuple[pa.Array, np.ndarray]:
    """Texts in pieces of about ``most`` bytes, and the text each is of.

    Cuts are made before bytes that ``separates`` marks, which must be ASCII; a longer run without one stays whole.
    """
    offsets, data = string_buffers(texts)
    ends, rows = [offsets[:1]], []
    for row in range(len(texts)):
        at, to, cuts = int(offsets[row]), int(offsets[row + 1]), []
        while at + most < to:
            at += most
            while at < to and not len(found := np.flatnonzero(separates[data[at:min(at + 4096, to)]])):
                at += 4096
            if at >= to:
                break
            at += int(found[0])
            cuts.append(at)
        ends.append(np.array([*cuts, to], np.int64))
        rows.append(len(cuts) + 1)
    pieces = np.concatenate(ends)
    return (pa.LargeStringArray.from_buffers(len(pieces) - 1, pa.py_buffer(pieces), pa.py_buffer(data)),
            np.repeat(np.arange(len(texts)), np.array(rows, np.int64)))


def _runs(data: np.ndarray, cuts: np.ndarray, kind: WordClass) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of word bytes; no run crosses a position in ``cuts``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind.member[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


_powers = np.ones(1, np.uint64)


def _power(n: int) -> np.ndarray:
    """The first ``n`` powers of the base, kept for later calls."""
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, 256) - 1, _BASE)]), dtype=np.uint64)
    return _powers[:n]


def words(texts: pa.Array, kind: WordClass) -> Words:
    """Find and hash all words of ``texts``."""
    offsets, data = string_buffers(texts)
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    starts, ends = _runs(data, offsets, kind)
    hashes = np.empty(len(starts), np.uint64)
    # Words are hashed in groups, so that the eight bytes each character needs stay bounded.
    at = 0
    while at < len(starts):
        to = max(int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, side="right")), at + 1)
        s, e = starts[at:to], ends[at:to]
        lengths = e - s
        first = np.cumsum(lengths) - lengths
        within = np.arange(lengths.sum()) - np.repeat(first, lengths)
        chars = data[s[0]:e[-1]]
        chars = chars[kind.member[chars]]
        hashes[at:to] = np.add.reduceat(kind.value[chars] * _power(int(lengths.max()))[within], first)
        at = to
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets), data)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all ``n`` consecutive entries, built from runs of doubling length."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size, run, out, done = 1, hashes, None, 0
    base = _BASE
    while True:
        if n & size:
            if out is None:
                out = run
            else:
                keep = len(hashes) - done - size + 1
                out = out[:keep] * base + run[done:done + keep]
            done += size
        if done == n:
            return mix(out + np.uint64(n))
        keep = len(run) - size
        run = run[:keep] * base + run[size:size + keep]
        base, size = np.uint64(int(base) ** 2 % 2**64), size * 2
