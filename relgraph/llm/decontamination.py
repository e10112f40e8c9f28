"""Find benchmark passages in training documents by winnowing.

Both sides keep, of all ``gram`` consecutive words inside each window of ``window``
words, those with the smallest hash.  Equal windows keep equal grams, so two texts
that share ``window`` words in a row always share a kept gram.  Each shared gram is
then extended word by word, and it counts where the common run reaches a whole window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.llm.encoding import id_and_text
from relgraph.llm.words import ALPHANUMERIC_FOLDED, ngrams, row_blocks, words

#: Bytes of benchmark text whose index is sent to the tasks at once; a larger benchmark takes several passes.
INDEX_BYTES = 32 << 20
#: Pairs of a document's and an item's position compared at once.
_PAIRS = 2 << 20

_SPAN = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())])
_STATE = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(_SPAN)), T.StructField("items", T.ArrayType(T.StringType())),
])


def winnow(hashes: np.ndarray, starts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all grams, and the positions of those kept; a window begins at each of ``starts``."""
    grams = ngrams(hashes, gram)
    kept = np.zeros(len(grams), bool)
    if len(starts):
        least = grams[starts]
        for k in range(1, window - gram + 1):
            np.minimum(least, grams[starts + k], out=least)
        for k in range(window - gram + 1):  # equal grams are all kept, on both sides
            kept[starts[grams[starts + k] == least] + k] = True
    return grams, np.flatnonzero(kept)


@dataclass
class BenchmarkIndex:
    """Kept grams of some benchmark items, and the items' words to extend a hit along."""

    window: int
    gram: int
    ids: list[str]
    hashes: np.ndarray
    item: np.ndarray  # of each word
    bounds: np.ndarray
    keys: np.ndarray  # kept grams in order, with the word position of each
    at: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # items of fewer words than a window, by length

    @staticmethod
    def build(items: list[tuple[str, str | None]], window: int, gram: int) -> BenchmarkIndex:
        w = words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC_FOLDED)
        n = np.diff(w.rows)
        grams, kept = winnow(w.hashes, w.windows(window), window, gram)
        order = np.argsort(grams[kept], kind="stable")
        short = {}
        for length in np.unique(n[(n > 0) & (n < window)]).tolist():
            of = np.flatnonzero(n == length)
            keys = ngrams(w.hashes, length)[w.rows[of]]
            by_key = np.argsort(keys, kind="stable")
            short[length] = keys[by_key], of[by_key]
        return BenchmarkIndex(window, gram, [i for i, _ in items], w.hashes, np.repeat(np.arange(len(items)), n), w.rows,
                              grams[kept][order], kept[order], short)

    def find(self, hashes: np.ndarray, rows: np.ndarray, window_starts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word ranges that an item covers: begin, end and item, one entry for each range found."""
        found = [(np.zeros(0, np.int64),) * 3]
        row_end = np.repeat(rows[1:], np.diff(rows))
        row_start = np.repeat(rows[:-1], np.diff(rows))
        grams, kept = winnow(hashes, window_starts(self.window), self.window, self.gram)
        for p, q in _matches(grams[kept], kept, self.keys, self.at):
            left, right = np.zeros(len(p), np.int64), np.zeros(len(p), np.int64)
            for reach, step, first, last, item_first, item_last in (
                    (left, -1, row_start[p], row_end[p], self.bounds[self.item[q]], self.bounds[self.item[q] + 1]),
                    (right, 1, row_start[p], row_end[p], self.bounds[self.item[q]], self.bounds[self.item[q] + 1])):
                going = np.ones(len(p), bool)
                for k in range(self.window - self.gram):
                    move = -1 - k if step < 0 else self.gram + k
                    a, b = p + move, q + move
                    going &= (a >= first) & (a < last) & (b >= item_first) & (b < item_last)
                    going[going] = hashes[a[going]] == self.hashes[b[going]]
                    reach += going
            whole = left + self.gram + right >= self.window
            found.append(((p - left)[whole], (p + self.gram + right)[whole], self.item[q][whole]))
        for length, (keys, of) in self.short.items():
            at = window_starts(length)
            for p, item in _matches(ngrams(hashes, length)[at], at, keys, of):
                found.append((p, p + length, item))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matches(hashes: np.ndarray, positions: np.ndarray, keys: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions with equal hashes, in bounded portions; ``keys`` is in order."""
    first = np.searchsorted(keys, hashes)
    hit = np.flatnonzero((first < len(keys)) & (keys[np.minimum(first, len(keys) - 1)] == hashes)) if len(keys) else []
    if len(hit):
        first, count = first[hit], np.searchsorted(keys, hashes[hit], side="right") - first[hit]
        cuts = np.flatnonzero(np.diff(np.cumsum(count) // _PAIRS, prepend=0))
        for some in np.split(np.arange(len(hit)), cuts):
            n = count[some]
            yield (np.repeat(positions[hit[some]], n),
                   at[np.repeat(first[some] - np.cumsum(n) + n, n) + np.arange(n.sum())])


def _scan(index: BenchmarkIndex):
    """Adds what this part of the benchmark covers to each document's spans and items."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in row_blocks(batch.column(1)):
                part = batch.slice(at, to - at)
                w = words(part.column(1), ALPHANUMERIC_FOLDED)
                begin, end, item = index.find(w.hashes, w.rows, w.windows)
                spans, items = part.column(3).to_pylist(), part.column(4).to_pylist()
                row = np.searchsorted(w.rows, begin, side="right") - 1
                for r in np.unique(row).tolist():
                    of = row == r if len(row) < 10_000 else np.flatnonzero(row == r)
                    ranges = {*zip((begin[of] - w.rows[r]).tolist(), (end[of] - w.rows[r]).tolist(), strict=True)}
                    spans[r] = _united(ranges | {(s["first"], s["end"]) for s in spans[r]})
                    items[r] = sorted({*items[r], *(index.ids[i] for i in np.unique(item[of]).tolist())})
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(np.diff(w.rows).astype(np.int64)),
                    pa.array(spans, batch.schema.field(3).type), pa.array(items, batch.schema.field(4).type),
                ], names=_STATE.names)

    return scan


def _united(ranges: set[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"first": first, "end": end})
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which words of each document stand in a benchmark item.

    Returns doc_id, text, n_words, spans (ranges of hit words, ``end`` not included) and
    items (the ids found, as strings in order).  Words are runs of letters, digits and
    non-ASCII characters, compared in ASCII lower case.  An item with fewer words than a
    window counts where all of it occurs; one without words, never.  Null texts have no
    words.  Every row is a document of its own, whatever its id.  Other columns are ignored.
    """
    items = benchmark.select(F.coalesce(F.col(f"`{item_id_col}`").cast("string"), F.lit("")).alias("id"),
                             F.col(f"`{item_text_col}`").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    passes = size // INDEX_BYTES + 1
    found = id_and_text(docs, id_col, text_col).select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast(T.ArrayType(_SPAN)).alias("spans"), F.array().cast("array<string>").alias("items"))
    for number in range(passes):
        some = items if passes == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number)
        index = BenchmarkIndex.build(sorted(tuple(r) for r in some.collect()), window, gram)
        found = found.mapInArrow(_scan(index), _STATE)
    return found
