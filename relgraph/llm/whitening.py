"""Whiten embeddings: project them on their leading components, each with unit variance.

Entries are rounded down to a grid of whole numbers.  So equal vectors are told exactly, sums
are exact, and a repeated vector counts once.  The covariance is summed up where the vectors
lie; only matrices with a row for each dimension come to the driver, which finds the leading
eigenvectors by slicing the spectrum.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.llm.spectrum import leading_eigenpairs
from relgraph.session import scratch_folder

#: Entries of vectors whose working arrays are held at once.
_ENTRIES = 1 << 20
_OUTPUT = T.StructType([
    T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()),
    T.StructField("whitened", T.DoubleType()), T.StructField("explained", T.DoubleType()), T.StructField("identity_error", T.DoubleType())])


def _on_grid(vectors: pa.Array, grid: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows with finite entries only, those of one length together: their numbers and whole-number entries."""
    offsets, entries = vectors.offsets.to_numpy().astype(np.int64), vectors.values
    sizes = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
    for length in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == length)
        for some in np.array_split(rows, len(rows) * length // _ENTRIES + 1):
            at = pa.array((offsets[some][:, None] + np.arange(length)).ravel())
            scaled = np.floor(entries.take(at).cast(pa.float64()).fill_null(np.nan).to_numpy() * grid).reshape(-1, length)
            good = np.isfinite(scaled).all(1)
            scaled = scaled[good]
            whole = np.clip(scaled, -2.0**63, 2.0**63 - 1024).astype(np.int64)
            whole[scaled >= 2.0**63] = 2**63 - 1
            yield some[good], whole


def _pack(grid: float):
    """Vectors as bytes, in the narrowest integers that hold them."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, whole in _on_grid(batch.column(0), grid):
                most = np.maximum(whole.max(1), ~whole.min(1))
                width = np.select([most < 1 << 7, most < 1 << 15, most < 1 << 31], [1, 2, 4], 8)
                for of_width in np.unique(width).tolist():
                    some = whole[width == of_width].astype(f"<i{of_width}")
                    ends = np.arange(len(some) + 1, dtype=np.int32) * some.shape[1] * of_width
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(some), some.shape[1], np.int32)),
                        pa.BinaryArray.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(some.tobytes())]),
                    ], names=["length", "vector"])

    return pack


def _unpack(vectors: pa.Array, length: int) -> Iterator[np.ndarray]:
    width = pc.binary_length(vectors).to_numpy() // length
    for of_width in np.unique(width).tolist():
        some = vectors.filter(pa.array(width == of_width))
        for at in range(0, len(some), max(_ENTRIES // length, 1)):
            part = some.slice(at, max(_ENTRIES // length, 1))
            yield np.frombuffer(b"".join(part.to_pylist()), f"<i{of_width}").reshape(-1, length).astype(np.int64)


@dataclass(frozen=True)
class _Fit:
    """Number and exact sums of the distinct vectors."""

    n: int
    sums: list[int]

    def centred(self, whole: np.ndarray) -> np.ndarray:
        """Vectors less their mean; the mean's whole part is taken off exactly."""
        parts = [divmod(s, self.n) for s in self.sums]
        return (whole - np.array([p for p, _ in parts], np.int64)) - np.array([r / self.n for _, r in parts])

    def deviations(self, whole: np.ndarray) -> pa.Array:
        """The exact sum of ``(n * x - sum) ** 2`` over all dimensions; null where no long holds it."""
        about = self.n ** 2 * (self.centred(whole) ** 2).sum(1)
        modulus = 1 << 64
        # Unsigned numbers wrap around, so the result is exact whenever it fits.
        off = whole.view(np.uint64) * np.uint64(self.n) - np.array([s % modulus for s in self.sums], np.uint64)
        return pa.array((off * off).sum(1).view(np.int64), mask=about >= 2.0**63)


def _sum_up(length: int):
    """A task's number of vectors and their sums, in two halves that can't overflow."""

    def sum_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, halves = 0, np.zeros((2, length), np.int64)
        for batch in batches:
            for whole in _unpack(batch.column(0), length):
                n += len(whole)
                halves += (whole >> 32).sum(0), (whole & 0xFFFFFFFF).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(np.full(length, n)), *map(pa.array, halves)],
                                         names=["dimension", "n", "high", "low"])

    return sum_up


def _products(fit: _Fit, onto: np.ndarray):
    """A task's sums of products of all pairs of coordinates, of which a constant 1 is the last."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((onto.shape[1] + 1,) * 2)
        for batch in batches:
            for whole in _unpack(batch.column(0), len(onto)):
                z = np.column_stack([fit.centred(whole) @ onto, np.ones(len(whole))])
                total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], names=["line", "products"])

    return products


def _add(lines: pa.Table) -> pa.Table:
    total = np.sum([x.values.to_numpy() for x in lines["products"]], axis=0)
    return pa.table({"line": lines["line"][:1], "products": pa.array([total])})


def _covariance(vectors: DataFrame, fit: _Fit, onto: np.ndarray) -> np.ndarray:
    """The covariance of the distinct vectors after the projection ``onto``."""
    parts = vectors.mapInArrow(_products(fit, onto), "line long, products array<double>")
    lines = parts.groupBy("line").applyInArrow(_add, "line long, products array<double>").collect()
    total = np.array([r["products"] for r in sorted(lines, key=lambda r: r["line"])]) / fit.n
    return total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])


def whiten(vectors: DataFrame, components: int = 4, grid: float = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's place on the leading components: one row for each vector and component.

    An entry ``c`` counts as the whole number ``x = floor(grid * c)``.  Rows whose vector is null or
    empty, or holds null or non-finite entries, are dropped.  So are vectors of another length than
    most distinct ones (of two equally frequent lengths, the smaller ones).  The fit takes each
    distinct vector once.  Columns, besides the id:

    - component, from 1, by falling variance; components without variance are left out
    - n, the number of distinct vectors
    - deviation, the exact squared distance from the mean, times ``n ** 2``; null where no long holds it
    - whitened, the coordinate on the component, over its standard deviation
    - explained, the component's share of all variance
    - identity_error, the largest entry of the whitened vectors' covariance less the identity, measured on them

    Repeated rows get rows of their own.  Other columns are ignored.  The driver and each task hold a
    few matrices with a row and column for each dimension, and no vectors.
    """
    spark = vectors.sparkSession
    source = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    folder = scratch_folder(spark, "whitening")
    source.select("vector").mapInArrow(_pack(grid), "length int, vector binary").distinct().write.parquet(folder)
    distinct = spark.read.schema("length int, vector binary").parquet(folder)
    usual = distinct.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    length = usual["length"] if usual else 0
    fit, onto, explained, error = _Fit(1, []), np.zeros((0, 0)), np.zeros(0), 0.0
    if length:
        fitted = distinct.where(F.col("length") == length).select("vector")
        sums = (fitted.mapInArrow(_sum_up(length), "dimension long, n long, high long, low long").groupBy("dimension")
                .agg(F.sum("n").alias("n"), *(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low"))).orderBy("dimension").collect())
        fit = _Fit(sums[0]["n"], [(int(r["high"]) << 32) + int(r["low"]) for r in sums])
        covariance = _covariance(fitted, fit, np.eye(length))
        variances, axes = leading_eigenpairs(covariance, components)
        onto, explained = axes / np.sqrt(variances), variances / np.trace(covariance)
        if len(variances):
            error = float(np.abs(_covariance(fitted, fit, onto) - np.eye(len(variances))).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = onto.shape[1]
        for batch in batches:
            for rows, whole in _on_grid(batch.column(1), grid):
                if whole.shape[1] == length and count:
                    each = pa.array(np.repeat(np.arange(len(rows)), count))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(rows)).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                        pa.array(np.full(len(each), fit.n)), fit.deviations(whole).take(each), pa.array((fit.centred(whole) @ onto).ravel()),
                        pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(each), error))], names=["id", *_OUTPUT.names])

    schema = T.StructType([T.StructField("id", source.schema["id"].dataType), *_OUTPUT])
    return source.mapInArrow(project, schema).withColumnRenamed("id", id_col)
