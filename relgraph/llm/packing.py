"""Cost-balanced packing of documents into training sequences.

A piece of ``n`` tokens costs ``linear * n + quadratic * n * n``: attention works
within a document.  Pieces go, from the longest to the shortest, to the sequence
of the lowest cost that still has room.  Steps then take about the same time.
What fits nowhere whole is cut to fill the room that is left, so full sequences
have no padding.  The tokens beyond the last full sequence make up shorter
sequences whose lengths are powers of two, a shape that needs no padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.llm.encoding import encoded_rows, id_and_text, load_tokenizer_json

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("ids", T.BinaryType()),
])
#: Sequences packed together in one task's memory.
SEQUENCES_AT_ONCE = 128


@dataclass(frozen=True)
class AttentionCost:
    """Relative cost of a piece; the defaults suit a model whose attention matches its other layers at 6,000 tokens."""

    linear: float = 1.0
    quadratic: float = 1 / 6000

    def __call__(self, n: int) -> float:
        return self.linear * n + self.quadratic * n * n


def pack(lengths: list[int], capacity: int, cost: AttentionCost) -> list[tuple[int, int, int, int]]:
    """Pieces ``(document, start, length, sequence)`` that fill ``sum(lengths) // capacity`` sequences and a rest.

    Sequences from that number on hold the rest, each with a power of two of tokens.
    """
    full, rest = divmod(sum(lengths), capacity)
    room = [capacity] * full
    pieces, spent = [], [0.0] * full
    waiting = []  # (document, start, length), each under one capacity
    number = 0
    for document, n in enumerate(lengths):
        for start in range(0, n - n % capacity, capacity):  # a full sequence of one document
            pieces.append((document, start, capacity, number))
            room[number] = 0
            number += 1
        if n % capacity:
            waiting.append((document, n - n % capacity, n % capacity))
    waiting.sort(key=lambda x: -x[2])
    open_sequences = [(0.0, i) for i in range(number, full)]  # by cost; already a heap
    left = []
    for document, start, n in waiting:
        passed = []
        while open_sequences and room[open_sequences[0][1]] < n:
            passed.append(heapq.heappop(open_sequences))
        if open_sequences:
            spent_here, i = heapq.heappop(open_sequences)
            pieces.append((document, start, n, i))
            room[i] -= n
            spent[i] = spent_here + cost(n)
            if room[i]:
                heapq.heappush(open_sequences, (spent[i], i))
        else:
            left.append((document, start, n))
        for x in passed:
            heapq.heappush(open_sequences, x)
    # Cut what is left over the remaining room, the cheapest sequences first, then over the powers of two in the rest.
    slots = [(i, room[i]) for _, i in sorted(open_sequences)]
    slots += [(full + k, 1 << bit) for k, bit in enumerate(b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1)]
    slots.reverse()
    for document, start, n in left:
        while n:
            i, space = slots.pop()
            taken = min(n, space)
            pieces.append((document, start, taken, i))
            start, n = start + taken, n - taken
            if space > taken:
                slots.append((i, space - taken))
    return pieces


def pack_documents(docs: DataFrame, end_id: int, capacity: int = 4096, tokenizer: str | None = None,
                   cost: AttentionCost = AttentionCost(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts and pack them; one row a piece, with its token ids.

    ``end_id`` ends every document.  A null or empty text has only that id.  Null and
    repeated ids are kept: every row is packed as a document of its own.  Other columns
    are ignored.  Packing works within each input partition and needs no shuffle;
    ``sequence_id`` is the partition's number times 2**33 plus a count from 0.
    """
    tokenizer_json = load_tokenizer_json(tokenizer)

    def rows(waiting: list, first_sequence: int, last: bool) -> tuple[pa.RecordBatch, list, int]:
        """Pack what waits; unless it is the last, the part beyond the full sequences waits on."""
        lengths = [len(x[2]) for x in waiting]
        pieces = pack(lengths, capacity, cost)
        full = sum(lengths) // capacity
        carried = []
        if not last:
            carried = [(waiting[d][0], waiting[d][1] + s, waiting[d][2][s:s + n], waiting[d][3]) for d, s, n, i in pieces if i >= full]
            pieces = [p for p in pieces if p[3] < full]
        pieces.sort(key=lambda p: p[3])
        length, sequence = (np.array([p[k] for p in pieces], np.int64) for k in (2, 3))
        before = np.cumsum(length) - length
        offset = before - before[np.searchsorted(sequence, sequence)] if len(pieces) else before
        of = [waiting[p[0]] for p in pieces]
        return pa.RecordBatch.from_arrays([
            pa.array([x[0] for x in of], pa.int64()), pa.array([x[1] + p[1] for x, p in zip(of, pieces)], pa.int64()),
            pa.array(length), pa.array([x[3] for x in of], pa.int64()), pa.array(sequence + first_sequence), pa.array(offset),
            pa.array([x[2][p[1]:p[1] + p[2]].tobytes() for x, p in zip(of, pieces)], pa.binary()),
        ], names=PIECES.names), carried, first_sequence + full

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        waiting, size, sequence = [], 0, TaskContext.get().partitionId() << 33
        for keys, ids, ends in encoded_rows(iter(batches), tokenizer_json, end_id):
            ids, at = ids.astype("<u4"), 0
            for key, end in zip(keys.to_pylist(), ends.tolist()):
                waiting.append((key, 0, ids[at:end], end - at))
                size, at = size + end - at, end
                if size >= SEQUENCES_AT_ONCE * capacity:
                    out, waiting, sequence = rows(waiting, sequence, last=False)
                    size = sum(len(x[2]) for x in waiting)
                    yield out
        if waiting:
            yield rows(waiting, sequence, last=True)[0]

    return id_and_text(docs, id_col, text_col).mapInArrow(packed, PIECES)


def with_checksum(rows: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the unsigned CRC-32 of a row's ids."""
    return rows.withColumn("ids_crc32", F.crc32("ids"))
