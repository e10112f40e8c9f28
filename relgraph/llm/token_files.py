"""Token-id files: one zstandard frame a document, found through a seek table.

A file holds, in this order:

- one zstandard frame for each document with its ids as little-endian unsigned
  32-bit integers;
- a skippable frame with the documents' ids, a zstandard frame of little-endian
  signed 64-bit integers;
- a seek table in zstandard's seekable format: for each document the compressed
  size, the size and a checksum (the low 32 bits of its XXH64), then the number of
  frames, a descriptor byte and the magic number.

A reader takes the seek table from the end of the file, and then reads and checks
only the frames of the documents it wants.  Any zstandard program unpacks the
whole file to all ids in a row.

Documents lie in ascending ``doc_id`` order, in files of one range each.  A task
writes its file under a name of its own, and the manifest, a Parquet table that
Spark commits at the end, lists the files that count.  A repeated task therefore
changes nothing: a file that no manifest names is never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.llm.encoding import encoded_rows, id_and_text, load_tokenizer_json

_SKIPPABLE_IDS, _SKIPPABLE_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
#: Stands for a missing doc_id in a file.
_NO_ID = -(1 << 63)

MANIFEST = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("part", T.IntegerType()),
    T.StructField("n_docs", T.LongType()), T.StructField("n_tokens", T.LongType()),
])
DOCUMENT_IDS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("part", T.IntegerType()),
    T.StructField("before", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
])


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder, which all executors must share, and the path in it."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


class FrameWriter:
    """Appends documents to one file."""

    def __init__(self, out) -> None:
        self._out, self._keys, self._table = out, [], bytearray()
        self._compress = zstandard.ZstdCompressor(level=1).compress

    def add(self, key: int | None, ids: bytes) -> None:
        frame = self._compress(ids)
        self._out.write(frame)
        self._keys.append(_NO_ID if key is None else key)
        self._table += struct.pack("<III", len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF)

    def finish(self) -> None:
        keys = self._compress(np.array(self._keys, "<i8").tobytes())
        self._out.write(struct.pack("<II", _SKIPPABLE_IDS, len(keys)) + keys)
        footer = struct.pack("<IBI", len(self._keys), _HAS_CHECKSUMS, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE_TABLE, len(self._table) + len(footer)) + self._table + footer)


class FrameReader:
    """Reads chosen documents of one file; raises ValueError where a checksum doesn't hold."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source, size = source, source.size()
        n, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _SEEKABLE:
            raise ValueError("not a token file: no seek table at its end")
        self.table = np.frombuffer(self._at(size - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        at = int(self.starts[-1])
        length = struct.unpack("<II", self._at(at, 8))[1]
        self._expand = zstandard.ZstdDecompressor().decompress
        self.keys = np.frombuffer(self._expand(self._at(at + 8, length)), "<i8")

    def _at(self, start: int, length: int) -> bytes:
        self._source.seek(start)
        return self._source.read(length)

    def read(self, number: int) -> bytes:
        """The ids of the document with this number in the file."""
        frame = self._at(int(self.starts[number]), int(self.table[number, 0]))
        ids = self._expand(frame, max_output_size=int(self.table[number, 1])) if self.table[number, 1] else b""
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.table[number, 2]:
            raise ValueError(f"document {self.keys[number]} is damaged: its checksum doesn't hold")
        return ids


def write_token_files(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to ``folder``, by ascending id.

    ``end_id`` ends every document.  A null or empty text has only that id.  Null
    ids come first and read back as null.  Rows that share an id each keep a frame
    of their own, by ascending text.  Other columns are ignored.
    """
    tokenizer_json = load_tokenizer_json(tokenizer)
    spark = docs.sparkSession

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        name, out, part, n_docs, n_tokens = f"{uuid.uuid4().hex}.ids.zst", None, None, 0, 0
        for batch in batches:
            if out is None and batch.num_rows:
                store.create_dir(path, recursive=True)
                out, part = store.open_output_stream(f"{path}/{name}", compression=None), batch.column(2)[0].as_py()
                writer = FrameWriter(out)
            for keys, ids, ends in encoded_rows(iter([batch]), tokenizer_json, end_id):
                data, at = memoryview(ids.astype("<u4").tobytes()), 0
                for key, end in zip(keys.to_pylist(), ends.tolist()):
                    writer.add(key, bytes(data[4 * at:4 * end]))
                    at = end
                n_docs, n_tokens = n_docs + len(keys), n_tokens + at
        if out is not None:
            writer.finish()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "part": pa.array([part], pa.int32()), "n_docs": [n_docs], "n_tokens": [n_tokens]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (id_and_text(docs, id_col, text_col).repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id()))
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """Read documents back: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` is binary, as in the files.  With ``wanted`` only the frames of those
    documents are read and unpacked.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    chosen = None if wanted is None else np.array(sorted(wanted), np.int64)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = _open_folder(folder)
            with store.open_input_file(f"{path}/{row['file']}") as source:
                reader = FrameReader(source)
                lengths = reader.table[:, 1].astype(np.int64) // 4
                before = np.cumsum(lengths) - lengths
                numbers = np.arange(len(lengths)) if chosen is None else np.flatnonzero(np.isin(reader.keys, chosen))
                cuts = np.flatnonzero(np.diff(np.cumsum(lengths[numbers]) // (4 << 20), prepend=0))
                for some in np.split(numbers, cuts):
                    if len(some):
                        keys = reader.keys[some]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(keys, mask=keys == _NO_ID), pa.array(np.full(len(some), row["part"], np.int32)),
                            pa.array(before[some]), pa.array(lengths[some]), pa.array([reader.read(i) for i in some], pa.binary()),
                        ], names=DOCUMENT_IDS.names)

    # One row a file, so this sum needs no more than one task.
    starts = manifest.select("part", (F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")).alias("part_start"))
    files = manifest.repartition(max(1, min(manifest.count(), 10_000)))
    return (files.mapInArrow(read, DOCUMENT_IDS).join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids"))
