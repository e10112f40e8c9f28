"""Near-duplicate documents: sketches, bands, and a check on the full shingle sets.

A document is the set of its word shingles.  Its sketch is filled in rounds: a round
throws every shingle into one of the sketch's bins by a hash, and a bin keeps the least
value of the first round that reached it.  One to three rounds fill the sketch of a usual
text.  After as many rounds as there are bins, each further round fills one bin, so none
stays empty.  Two documents agree in a bin with a chance of their similarity, closely
concentrated, at a cost of a few hashes a shingle instead of one for each bin.

Documents that agree in all bins of a band share a bucket and are candidates.  Four bits of each
bin tell most dissimilar pairs without their texts: similar ones differ in few bins.
The full sets of all other pairs are compared, and only they decide about a link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.functions.joins import may_match
from relgraph.llm.encoding import id_and_text
from relgraph.llm.words import SPACED_FOLDED, mix, ngrams, row_blocks, words
from relgraph.operators.components import connected_components
from relgraph.session import scratch_folder, shuffle_partitions


@dataclass(frozen=True)
class Similarity:
    """When two documents are near-duplicates, and how candidates are found.

    Bands of ``band_rows`` bins miss a pair at the threshold with a chance of
    ``(1 - s ** band_rows) ** bands``: 7 in a million at 0.8, 2 in 100 million at 0.85.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 30
    band_rows: int = 5

    def most_different_bins(self) -> int:
        """Bins in which a pair at the threshold may show other bits: four standard deviations above the mean."""
        chance = (1 - self.percent / 100) * 15 / 16
        return int(_BINS * chance + 4 * (_BINS * chance * (1 - chance)) ** 0.5) + 1


#: Bins of a sketch.
_BINS = 384
#: Documents of a bucket, and their shingles, that one task compares with each other or with as many others.
_TOGETHER, _SHINGLES_TOGETHER = 4096, 1 << 21
#: Tells apart what is compared together: a bucket, or two blocks of a large one.
_BUCKET = ["bucket", "low", "high"]
_SKETCH = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("n_shingles", T.LongType()),
    T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType())),
    T.StructField("bits", T.BinaryType()),
])
#: Marks the lowest of each four bits.
_LOWEST = np.uint64(0x1111111111111111)


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text numbers in order, and hashes.

    A text of fewer words than ``n`` has one shingle, all its words; one without words has none.
    """
    w = words(texts, SPACED_FOLDED)
    size = np.diff(w.rows)
    hashes, rows = [], []
    for length in range(1, n + 1):
        at = w.windows(length)
        row = np.searchsorted(w.rows, at, side="right") - 1
        if length < n:
            at, row = (x[size[row] == length] for x in (at, row))
        hashes.append(ngrams(w.hashes, length)[at])
        rows.append(row)
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    salted = hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(salted)
    first = np.ones(len(order), bool)
    first[1:] = salted[order[1:]] != salted[order[:-1]]
    kept = order[first]
    kept = kept[np.argsort(rows[kept], kind="stable")]
    return rows[kept], hashes[kept]


def sketches(rows: np.ndarray, hashes: np.ndarray, n_rows: int, bins: int) -> np.ndarray:
    """One sketch a row, by rounds of hashed bin placement; rows without shingles keep the largest value."""
    empty = np.uint64(2**64 - 1)
    out = np.full((n_rows, bins), empty)
    flat = out.reshape(-1)
    for turn in range(2 * bins):
        value = mix(hashes + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if turn < bins:
            at = rows * bins + ((value >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:  # everything goes into one bin, so each is filled in the end
            at = rows * bins + (turn - bins)
        # A later round never replaces what an earlier one placed.
        np.minimum.at(flat, at, np.uint64(turn << 48) | value & np.uint64(2**48 - 1))
        left = np.unique(rows)
        unfilled = np.zeros(n_rows, bool)
        unfilled[left] = (out[left] == empty).any(1)
        unfilled = unfilled[rows]
        rows, hashes = rows[unfilled], hashes[unfilled]
        if not len(rows):
            break
    return out


def _sketch(how: Similarity):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in row_blocks(batch.column(1)):
                rows, hashes = shingle_sets(batch.column(1)[at:to], how.shingle)
                size = np.bincount(rows, minlength=to - at)
                whole = sketches(rows, hashes, to - at, _BINS)
                low = (whole & np.uint64(15)).astype(np.uint8)
                bits = low[:, ::2] | low[:, 1::2] << 4
                bins = whole[:, :how.bands * how.band_rows].reshape(to - at, how.bands, how.band_rows)
                bands = np.broadcast_to(np.arange(1, how.bands + 1, dtype=np.uint64), bins.shape[:2])
                for k in range(how.band_rows):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + bins[:, :, k])
                keys, full = np.zeros((2, to - at), np.uint64), np.flatnonzero(size)
                if len(full):
                    first = (np.cumsum(size) - size)[full]
                    keys[0, full], keys[1, full] = np.add.reduceat(mix(hashes), first), np.bitwise_xor.reduceat(hashes, first)
                offsets = pa.array(np.arange(to - at + 1, dtype=np.int32) * how.bands)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[at:to], pa.array(size.astype(np.int64)), *(pa.array(k.view(np.int64)) for k in keys),
                    pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(bands).reshape(-1).view(np.int64))),
                    pa.array([b.tobytes() for b in bits], pa.binary()),
                ], names=_SKETCH.names)

    return sketch


def _confirm(how: Similarity):
    """Keeps the pairs whose full shingle sets are similar enough."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in row_blocks(batch.column(2)):
                part = batch.slice(at, to - at)
                keys, size = [], np.zeros(len(part), np.int64)
                for column in (2, 3):
                    rows, hashes = shingle_sets(part.column(column), how.shingle)
                    size += np.bincount(rows, minlength=len(part))
                    keys.append((rows, hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))))
                shared = np.bincount(keys[0][0][np.isin(keys[0][1], keys[1][1])], minlength=len(part))
                yield part.select([0, 1]).filter(pa.array(100 * shared >= how.percent * (size - shared)))

    return confirm


def _candidates(how: Similarity, b: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a bucket that may be similar and aren't joined yet, each in the first bucket that it shares."""
    n = len(b["vertex"])
    for some in np.array_split(np.arange(n), n * n // (1 << 18) + 1):
        v = {c: b[c][some, None] for c in ("vertex", "component", "size", "block")}
        possible = ((v["component"] != b["component"]) & (v["vertex"] < b["vertex"])
                    & (100 * np.minimum(v["size"], b["size"]) >= how.percent * np.maximum(v["size"], b["size"])))
        if b["low"][0] != b["high"][0]:  # two blocks of a large bucket; each with itself is another group
            possible &= v["block"] != b["block"]
        i, j = np.nonzero(possible)
        i = some[i]
        differ = b["bits"][i] ^ b["bits"][j]
        differ |= differ >> np.uint64(2)
        differ |= differ >> np.uint64(1)
        kept = np.bitwise_count(differ & _LOWEST).sum(1, dtype=np.int64) <= how.most_different_bins()
        kept[kept] = (b["bands"][i[kept]] != b["bands"][j[kept]])[:, :b["band"][0]].all(1)
        yield i[kept], j[kept]


def _buckets(rows: pa.Table) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The buckets, or pairs of blocks, in sorted rows: number of the first row, and columns."""
    columns = {c: rows[c].to_numpy() for c in ("bucket", "band", "vertex", "component", "size", "block", "low", "high")}
    columns["bits"] = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint64).reshape(len(rows), -1)
    columns["bands"] = rows["bands"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    ends = np.flatnonzero(np.append(np.any([np.diff(columns[c]) != 0 for c in _BUCKET], axis=0), True)) + 1
    for at, to in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
        yield at, {c: x[at:to] for c, x in columns.items()}


def _undecided(how: Similarity):
    """Keeps the vertices of a bucket whose sketches leave open whether they are similar to another."""

    def undecided(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in _BUCKET])
        kept = np.zeros(len(rows), bool)
        for at, bucket in _buckets(rows):
            for pair in _candidates(how, bucket):
                for end in pair:
                    kept[at + end] = True
        return rows.filter(pa.array(kept))

    return undecided


def _joining(how: Similarity):
    """Compares the full sets of all candidates in a bucket; returns the links that join its vertices, not all there are."""

    def joining(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in _BUCKET])
        text = rows["text"].combine_chunks()
        sets = [(at, *shingle_sets(text[at:to], how.shingle)) for at, to in row_blocks(text)]
        size = np.bincount(np.concatenate([at + r for at, r, _ in sets]), minlength=len(rows))
        first = np.cumsum(size) - size
        shingles, number = np.unique(np.concatenate([h for _, _, h in sets]), return_inverse=True)
        marked, links = np.zeros(len(shingles), bool), []
        for at, bucket in _buckets(rows):
            component = bucket["component"] = bucket["component"].copy()
            for left, right in _candidates(how, bucket):
                for i, others in zip(*_runs(left, right), strict=True):
                    j = others[component[others] != component[i]]
                    if not len(j):
                        continue
                    own, n = number[first[at + i]:first[at + i] + size[at + i]], size[at + j]
                    start = np.cumsum(n) - n
                    marked[own] = True
                    shared = np.add.reduceat(marked[number[np.repeat(first[at + j] - start, n) + np.arange(n.sum())]], start, dtype=np.int64)
                    marked[own] = False
                    j = j[100 * shared >= how.percent * (len(own) + n - shared)]
                    joined, one_of_each = np.unique(component[j], return_index=True)
                    links += [(bucket["vertex"][i], v) for v in bucket["vertex"][j[one_of_each]]]
                    component[np.isin(component, joined)] = component[i]
        return pa.table(dict(zip(("vertex", "pivot"), np.array(links, np.int64).reshape(-1, 2).T, strict=True)))

    return joining


def _runs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct values of the sorted ``left``, and the part of ``right`` beside each."""
    values, at = np.unique(left, return_index=True)
    return values, np.split(right, at[1:]) if len(values) else []


def near_duplicates(docs: DataFrame, how: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near-duplicates: doc_id, n_shingles, component_id and kept, one row for each row of ``docs``.

    Words are runs of anything but ASCII white space, in ASCII lower case.  ``component_id``
    is the smallest id that links lead to.  ``kept`` holds for the document with that id.  A
    document without words is linked with nothing.  So is one without an id: it is kept,
    and its component is null.  Rows that share an id are compared each by itself.

    Documents with equal sets are one vertex from the start.  A vertex is first compared with the
    one that shares most buckets with others, which joins nearly all there is to join.  Then the
    texts of those that may be similar to a vertex they aren't joined to are brought together by
    bucket, and compared there.  So pairs are never rows, however many a large group has.
    Texts that are compared with none stay where they are, but for a few.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "near-duplicates")
    source = id_and_text(docs, id_col, text_col)

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    def texts_of(ids: DataFrame, name: str) -> DataFrame:
        ids = ids.select(F.col("vertex").alias("doc_id")).distinct()
        found = may_match(source, ids, "doc_id").join(ids, "doc_id")
        return stored(found.select(F.col("doc_id").alias("vertex"), "text").distinct(), name)

    sketched = stored(source.mapInArrow(_sketch(how), _SKETCH), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    vertices = (sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                .agg(F.min("doc_id").alias("vertex"), F.any_value(F.struct("bands", "bits")).alias("s")))
    members = vertices.select("vertex", "n_shingles", F.posexplode("s.bands").alias("band", "bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(members.join(crowded, "bucket"), "buckets")
    weights = buckets.groupBy("vertex").agg(F.sum("n").alias("weight"))

    heaviest = buckets.join(weights, "vertex").groupBy("bucket").agg(F.max(F.struct("weight", "vertex")).alias("p"))
    pairs = stored(buckets.join(heaviest, "bucket").where(F.col("vertex") != F.col("p.vertex"))
                   .groupBy("vertex").agg(F.max("p").alias("p")).select("vertex", F.col("p.vertex").alias("pivot")), "pairs")
    texts = texts_of(pairs.select("vertex").union(pairs.select("pivot")), "texts")
    other = texts.select(F.col("vertex").alias("pivot"), F.col("text").alias("pivot_text"))
    # Few texts may be in many pairs, which go to all tasks.
    groups = shuffle_partitions(spark)
    both = pairs.join(texts, "vertex").join(other, "pivot").select("vertex", "pivot", "text", "pivot_text").repartition(groups, "vertex", "pivot")
    links = stored(both.mapInArrow(_confirm(how), "vertex long, pivot long"), "links")

    def by_group(seats: DataFrame):
        return seats.repartition(groups, "group").groupBy("group")

    component = connected_components(links, "vertex", "pivot").withColumnRenamed("vertex", "member")
    joined = (buckets.join(component, F.col("vertex") == F.col("member"), "left")
              .select("bucket", "band", "vertex", F.col("n_shingles").alias("size"), F.coalesce("component", "vertex").alias("component")))
    # A bucket whose vertices are all joined has nothing left to compare.
    blocks = F.floor(F.greatest(F.count("*") / _TOGETHER, F.sum("size") / _SHINGLES_TOGETHER)) + 1
    unjoined = (joined.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"), blocks.alias("blocks"))
                .where("a != b").select("bucket", "blocks"))
    looks = stored(vertices.join(weights, "vertex", "left_semi").select("vertex", "s.bands", "s.bits"), "looks")
    seats = (joined.join(unjoined, "bucket").join(looks, "vertex")
             .withColumn("block", F.pmod(F.xxhash64("vertex"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
             .withColumn("group", F.pmod(F.xxhash64(*_BUCKET), F.lit(16 * groups))))
    undecided = stored(by_group(seats).applyInArrow(_undecided(how), seats.schema), "undecided")
    compared = by_group(undecided.join(texts_of(undecided, "undecided-texts"), "vertex"))
    links = links.union(stored(compared.applyInArrow(_joining(how), "vertex long, pivot long"), "more-links"))
    component = connected_components(links, "vertex", "pivot").withColumnRenamed("vertex", "member")
    of_set = vertices.drop("s").join(component, F.col("vertex") == F.col("member"), "left").select(
        *same_set, F.coalesce("component", "vertex").alias("component"))
    return (sketched.select("doc_id", *same_set).join(of_set, same_set, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
