"""Remove passages that a corpus has already had, by windows of consecutive words.

1. Each task counts its windows in a count-min sketch.  The sketches are merged slice by
   slice.  A merged count is never too low, so a window that occurs twice always shows it.
2. Only windows with a count of two or more are grouped exactly.  Each group tells later
   blocks of documents which of their windows an earlier block has.
3. Each block finds repeats of its own and removes every word a repeated window covers.

A block is a range of document ids with about the same number of documents.  Tasks send a
window at most once for each block, so a passage in a third of all documents is no larger
a group than one in every block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.llm.encoding import id_and_text
from relgraph.llm.words import SPACED, mix, ngrams, row_blocks, words

#: Text in a block of documents, and windows a task gathers before it sends them on.
BLOCK_BYTES = 16 << 20
_GATHERED = 4 << 20
#: Rows of the sketch, cells in a slice of it, and the most cells in a row.  The merged sketch takes a bit a
#: cell: 128 MB at most.  A corpus too large for it has more windows to group, and the same result.
_DEPTH, _SLICE, _MOST_CELLS = 2, 1 << 21, 1 << 29
#: Windows grouped in one task's memory, on average.
_GROUPED = 1 << 20


@dataclass(frozen=True)
class _Plan:
    """What all passes share: window length, cells in a row of the sketch, groups, and where blocks end."""

    window: int
    cells: int
    groups: int
    bounds: np.ndarray

    def blocks(self, ids: pa.Array) -> np.ndarray:
        """The block of each document; those without an id are in the first."""
        known = ids.fill_null(-(1 << 63)).to_numpy()
        return np.searchsorted(self.bounds, known).astype(np.int64)

    def cell(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return (mix(hashes + np.uint64(row + 1)) & np.uint64(self.cells - 1)).astype(np.int64)


def _windows(batches: Iterable[pa.RecordBatch], plan: _Plan, keep=None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct windows of each block, some millions at a time: hash, group and block."""
    gathered, size = [], 0
    for batch in batches:
        for at, to in row_blocks(batch.column(1)):
            w = words(batch.column(1)[at:to], SPACED)
            starts = w.windows(plan.window)
            hashes = ngrams(w.hashes, plan.window)[starts]
            block = np.repeat(plan.blocks(batch.column(0)[at:to]), np.diff(w.rows))[starts]
            if keep is not None:
                chosen = keep(hashes)
                starts, hashes, block = starts[chosen], hashes[chosen], block[chosen]
            # The group comes from other hashes, so that windows only meet if both agree.
            group = ngrams(mix(w.hashes ^ np.uint64(0x5851F42D4C957F2D)), plan.window)[starts] % np.uint64(plan.groups)
            gathered.append((hashes, group.astype(np.int64), block))
            size += len(hashes)
            if size >= _GATHERED:
                yield _distinct(gathered)
                gathered, size = [], 0
    if size:
        yield _distinct(gathered)


def _distinct(gathered: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, group, block = (np.concatenate(x) for x in zip(*gathered, strict=True))
    order = np.argsort(hashes ^ mix(block.astype(np.uint64)))
    hashes, group, block = hashes[order], group[order], block[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (block[1:] != block[:-1])
    return hashes[new], group[new], block[new]


def _split(keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of equal keys: key, begin and end."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    for at, to in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
        if to > at:
            yield int(keys[at]), at, to


def _count(plan: _Plan):
    """A task's sketch: for each slice the cells it counts once or more, and those twice or more."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for hashes, _, _ in _windows(batches, plan):
            for row in range(_DEPTH):
                cells = np.sort(plan.cell(hashes, row))
                first = np.ones(len(cells), bool)
                first[1:] = cells[1:] != cells[:-1]
                again = np.flatnonzero(~first)
                once, twice = cells[first], np.unique(cells[again])
                for times, some in ((1, once), (2, twice)):
                    for part, at, to in _split(some // _SLICE):
                        gaps = np.diff(some[at:to] % _SLICE, prepend=0).astype("<u4")
                        # Byte by byte, for the high bytes are nearly all zero.
                        data = compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes())
                        yield pa.RecordBatch.from_pydict({"slice": [row * (plan.cells // _SLICE + 1) + part], "cells": [data]})

    return count


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the sketches of all tasks, slice by slice, and keeps where the sum is two or more."""
    expand = zstandard.ZstdDecompressor().decompress
    now, counts = None, np.zeros(0, np.uint8)

    def merged() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"slice": [now], "repeated": [np.packbits(counts >= 2, bitorder="little").tobytes()]})

    for batch in batches:
        for number, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if number != now:
                if now is not None:
                    yield merged()
                now, counts = number, np.zeros(_SLICE, np.uint8)
            gaps = np.ascontiguousarray(np.frombuffer(expand(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()
            cells = np.cumsum(gaps, dtype=np.int64)
            counts[cells] = np.minimum(counts[cells] + 1, 2)
    if now is not None:
        yield merged()


def _send_repeated(plan: _Plan, sketch):
    """The windows whose count is two or more, to their groups."""

    def repeated(hashes: np.ndarray) -> np.ndarray:
        often = np.arange(len(hashes))
        for row in range(_DEPTH):
            cell = plan.cell(hashes[often], row)
            often = often[sketch.value[row][cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1]
        return often

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, group, block in _windows(batches, plan, repeated):
            order = np.lexsort((block, group))
            hashes, group, block = hashes[order], group[order], block[order]
            runs = [(g, int(block[i]), hashes[i:j].tobytes()) for g, at, to in _split(group)
                    for _, a, b in _split(block[at:to]) for i, j in ((at + a, at + b),)]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*runs, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)], names=["group", "block", "hashes"])

    return send


def _seen_before(group: pa.Table) -> pa.Table:
    """For each block its windows that an earlier block has too."""
    parts = [np.frombuffer(x, np.uint64) for x in group["hashes"].to_pylist()]
    hashes, block = np.concatenate(parts), np.repeat(group["block"].to_numpy(), [len(x) for x in parts])
    order = np.lexsort((block, hashes))
    hashes, block = hashes[order], block[order]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    later = block > block[np.maximum.accumulate(np.where(first, np.arange(len(hashes)), 0))]
    hashes, block = hashes[later], block[later]
    order = np.argsort(block, kind="stable")
    hashes, block = hashes[order], block[order]
    found = [(b, hashes[at:to].tobytes()) for b, at, to in _split(block)]
    return pa.table({"block": pa.array([b for b, _ in found], pa.int64()), "hashes": pa.array([h for _, h in found], pa.binary())})


def _remove(plan: _Plan):
    """Cuts a block's texts, given its windows that earlier blocks have."""

    def remove(docs: pa.Table, seen: pa.Table) -> pa.Table:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if docs["doc_id"].null_count == 0 else \
            docs.take(pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"))
        texts = pa.concat_arrays(docs["text"].chunks) if docs["text"].num_chunks else pa.array([], pa.string())
        w = words(texts, SPACED)
        starts = w.windows(plan.window)
        hashes = ngrams(w.hashes, plan.window)[starts]
        order = np.argsort(hashes, kind="stable")
        again = np.zeros(len(hashes), bool)
        again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        if len(seen):
            again |= np.isin(hashes, np.concatenate([np.frombuffer(x, np.uint64) for x in seen["hashes"].to_pylist()]))
        edges = np.zeros(len(w.hashes) + 1, np.int32)
        edges[starts[again]] += 1
        edges[starts[again] + plan.window] -= 1
        removed = np.cumsum(edges[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(removed)])
        return pa.table({
            "doc_id": docs["doc_id"], "text": _joined(w, ~removed), "n_words": np.diff(w.rows).astype(np.int64),
            "n_removed": (total[w.rows[1:]] - total[w.rows[:-1]]).astype(np.int64)})

    return remove


def _joined(w, kept: np.ndarray) -> pa.Array:
    """The kept words of each row with a space between them."""
    starts, lengths = w.starts[kept], (w.ends - w.starts)[kept] + 1
    ends = np.cumsum(lengths)
    at = np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())
    out = np.append(w.text, np.uint8(0x20))[at]
    out[ends - 1] = 0x20
    until = np.concatenate([[0], np.cumsum(kept)])[w.rows]  # kept words before each row
    bounds = np.concatenate([[0], ends])[until]
    filled = np.diff(bounds) > 0
    out = np.delete(out, bounds[1:][filled] - 1)
    bounds = bounds - np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(len(filled), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that a window of ``window`` words covers which also starts earlier.

    Returns doc_id, text (the words left, one space between them), n_words and n_removed.
    Earlier is a smaller id, or the same document and an earlier start.  Windows are judged on
    the input, not on what is left.  A document without an id comes before all others; rows
    that share an id follow each other by their text.  Null and empty texts have no words.
    Other columns are ignored.
    """
    spark, source = docs.sparkSession, id_and_text(docs, id_col, text_col)
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    shares = [i / n_blocks for i in range(1, n_blocks)]
    bounds = source.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * n_blocks))).first()[0] if shares else []
    cells = min(max(_SLICE, 1 << (size // 4).bit_length()), _MOST_CELLS)
    plan = _Plan(window, cells, size // (6 * _GROUPED) + 1, np.unique(np.array(bounds or [], np.int64)))

    parts = source.mapInArrow(_count(plan), "slice long, cells binary")
    merged = parts.repartition("slice").sortWithinPartitions("slice").mapInArrow(_merge, "slice long, repeated binary")
    sketch = np.zeros((_DEPTH, cells // 8), np.uint8)
    for row in merged.collect():
        line, part = divmod(row["slice"], cells // _SLICE + 1)
        sketch[line, part * _SLICE // 8:(part + 1) * _SLICE // 8] = np.frombuffer(row["repeated"], np.uint8)
    sent = source.mapInArrow(_send_repeated(plan, spark.sparkContext.broadcast(sketch)), "group long, block long, hashes binary")
    seen = sent.groupBy("group").applyInArrow(_seen_before, "block long, hashes binary")

    def with_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(plan.blocks(batch.column(0))), *batch.columns], names=["block", "doc_id", "text"])

    blocks = source.mapInArrow(with_block, "block long, doc_id long, text string")
    return blocks.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(
        _remove(plan), "doc_id long, text string, n_words long, n_removed long")
