"""The trie of all beginnings that conversations share, and what storing each once would save.

Conversations are cut at half their depth.  Above the cut lies an upper trie, below it one
lower forest for each cut beginning.  Both are built in the same way, at the same time, until
single turns are left, so a conversation of ``n`` turns takes ``log n`` steps (the recursion of
van Emde Boas).  Going down, a cut beginning gives its name to all that lies below it.  Going
up, the totals of the lower forests are grafted on the beginnings they hang from.

A name is 128 bits of hash over all turns of a beginning.  The steps within a block of turns run
in one task for many conversations at once.  Further steps join the few rows at the cuts, so a
conversation may have any share of all turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions.numbering import number_rows
from relgraph.session import scratch_folder, shuffle_partitions

#: Rows whose blocks a task folds at once, on average.
_FOLDED = 1 << 16
#: Conversation ids in a piece of a list, on average.
_LISTED = 1 << 18
_NAME = ["name_1", "name_2"]


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has a row for each shared beginning, ``ends`` one for each conversation and the node it ends at.

    Nodes are told apart by ``name_1`` and ``name_2``, or by ``conv_id`` (the smallest conversation
    that begins so) and ``depth``.
    """

    nodes: DataFrame
    ends: DataFrame


def _fold(values: np.ndarray, place: np.ndarray, last: np.ndarray, upward: bool) -> None:
    """Joins halves of 1, 2, 4, ... turns; ``place`` counts within a block, up to ``last``."""
    at, half = np.arange(len(place)), 1
    while half <= last.max(initial=0):
        within, lower = place & (half - 1), (place & half) != 0
        if upward:  # the first turn of a lower half has the total of all below it
            upper = ~lower & (place - within + half <= last)
            values[:, upper] += values[:, (at - within + half)[upper]]
        else:  # the last turn of an upper half is the cut beginning
            values[:, lower] ^= values[:, (at - within - 1)[lower]]
        half *= 2


def _fold_rows(columns: list[str], block: int, upward: bool):
    def fold(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("conv_id", "ascending"), ("depth", "ascending")])
        conv, depth = rows["conv_id"].to_numpy(), rows["depth"].to_numpy()
        starts = np.flatnonzero(np.append(True, (conv[1:] != conv[:-1]) | (depth[1:] // block != depth[:-1] // block)))
        sizes = np.diff(starts, append=len(conv))
        values = np.stack([rows[c].to_numpy() for c in columns])
        _fold(values, np.arange(len(conv)) - np.repeat(starts, sizes), np.repeat(sizes - 1, sizes), upward)
        for column, folded in zip(columns, values, strict=True):
            rows = rows.set_column(rows.schema.get_field_index(column), column, pa.array(folded))
        return rows

    return fold


def _fold_all(rows: DataFrame, columns: list[str], n_rows: int, deepest: int, block: int, folder: str, upward: bool) -> DataFrame:
    """Gives each turn what ``columns`` hold above it (or below it, ``upward``) and itself.

    Names are joined by exclusive or, totals are added up.
    """
    spark, part = rows.sparkSession, F.floor(F.col("depth") / block)
    zero = F.lit(0).cast("long")

    def joined(a, b):
        return a + F.coalesce(b, zero) if upward else a.bitwiseXOR(F.coalesce(b, zero))

    bucket = F.pmod(F.xxhash64("conv_id", part), F.lit(n_rows // _FOLDED + 1))
    folded = rows.groupBy(bucket).applyInArrow(_fold_rows(columns, block, upward), rows.schema)
    if deepest < block:
        return folded
    # Longer conversations: whole blocks are joined in the same way, then each gives its turns what lies beyond it.
    total = F.sum if upward else F.bit_xor
    blocks = rows.withColumn("part", part).groupBy("conv_id", "part").agg(*(total(c).alias(c) for c in columns))
    half = 1
    while half <= deepest // block:
        segment, place = F.floor(F.col("part") / (2 * half)), F.col("part") % (2 * half)
        cuts = blocks.where(place == (half if upward else half - 1)).select("conv_id", segment.alias("segment"), *(F.col(c).alias(f"cut_{c}") for c in columns))
        takes = place < half if upward else place >= half
        step = blocks.withColumn("segment", segment).join(cuts, ["conv_id", "segment"], "left").select(
            "conv_id", "part", *(F.when(takes, joined(F.col(c), F.col(f"cut_{c}"))).otherwise(F.col(c)).alias(c) for c in columns))
        step.write.parquet(f"{folder}/{half}")
        blocks = spark.read.schema(blocks.schema).parquet(f"{folder}/{half}")
        half *= 2
    beyond = blocks.select("conv_id", (F.col("part") + (-1 if upward else 1)).alias("part"), *(F.col(c).alias(f"beyond_{c}") for c in columns))
    return folded.withColumn("part", part).join(beyond, ["conv_id", "part"], "left").select(
        *(joined(F.col(c), F.col(f"beyond_{c}")).alias(c) if c in columns else F.col(c) for c in rows.columns))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text", block: int = 4096) -> PrefixTrie:
    """Build the trie of all conversations' beginnings, from the root, which has no turn.

    Turns are ordered by ``turn_col``, null first; equal ones by a hash of role and text.  Two turns
    are equal when role and text are; null ones read as empty.  ``conversations`` may name further
    ids, of conversations without turns: they end at the root.  Rows without an id are left
    out.  Ids are read as longs.  Other columns are ignored.  No conversations give no nodes.

    Columns of ``nodes``: name_1, name_2, conv_id, depth, parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (nodes without children from this one down) and saved_bytes
    (from this one down, text bytes that need no second copy when each node is stored once).
    Columns of ``ends``: name_1, name_2, conv_id.
    """
    spark, folder = turns.sparkSession, scratch_folder(turns.sparkSession, "prefix-trie")
    conv_id = F.col(f"`{id_col}`").cast("long").alias("conv_id")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_col, text_col))
    hashed = turns.where(conv_id.isNotNull()).select(
        conv_id, F.col(f"`{turn_col}`").alias("turn"), F.xxhash64(role, text).alias("hash_1"),
        F.xxhash64(F.lit(1), text, role).alias("hash_2"), F.octet_length(text).cast("long").alias("bytes"))
    placed = number_rows(hashed, ["conv_id", F.asc_nulls_first("turn"), "hash_1", "hash_2"], name="place", partitions=shuffle_partitions(spark))
    sizes = placed.groupBy("conv_id").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    if conversations is not None:
        more = conversations.where(conv_id.isNotNull()).select(conv_id, F.lit(None).cast("long").alias("first"), F.lit(0).cast("long").alias("size"))
        sizes = sizes.union(more).groupBy("conv_id").agg(F.min("first").alias("first"), F.max("size").alias("size"))
    depth, zero = (F.col("place") - F.col("first") + 1).alias("depth"), F.lit(0).cast("long")
    rows = placed.join(sizes, "conv_id").select("conv_id", depth, "bytes", (depth == F.col("size")).alias("ends"), "hash_1", "hash_2").select(
        "conv_id", "depth", "bytes", "ends", *(F.xxhash64(h, "depth").alias(f"own_{h[-1]}") for h in ("hash_1", "hash_2")))
    roots = sizes.select("conv_id", zero, zero, F.col("size") == 0, zero, zero)
    rows = stored(rows.union(roots).select("*", F.col("own_1").alias("name_1"), F.col("own_2").alias("name_2")), "turns")
    n_rows, deepest = rows.agg(F.count("*"), F.coalesce(F.max("depth"), zero)).first()
    named = stored(_fold_all(rows, _NAME, n_rows, deepest, block, f"{folder}/names", upward=False), "named")

    # A beginning's name less its last turn is its parent's.
    nodes = stored(named.groupBy(*_NAME).agg(
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), F.count("*").alias("n_convs"), F.any_value("bytes").alias("bytes"),
        *(F.any_value(F.col(f"name_{i}").bitwiseXOR(F.col(f"own_{i}"))).alias(f"parent_{i}") for i in (1, 2))), "nodes")
    children = (nodes.where("depth > 0").groupBy("parent_1", "parent_2").agg(F.count("*").alias("n_children"))
                .withColumnsRenamed({"parent_1": "name_1", "parent_2": "name_2"}))
    parents = nodes.select(F.col("name_1").alias("parent_1"), F.col("name_2").alias("parent_2"), F.col("conv_id").alias("parent_conv_id"), F.col("depth") + 1)
    parents = parents.toDF("parent_1", "parent_2", "parent_conv_id", "depth")
    linked = stored(nodes.join(children, _NAME, "left").fillna(0, "n_children").join(parents, ["parent_1", "parent_2", "depth"], "left"), "linked")

    # Each node's own share stands in one row, that of its smallest conversation.
    shares = linked.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                           ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"))
    totals = ["n_leaves", "saved_bytes"]
    spread = stored(named.select("conv_id", "depth", *_NAME).join(shares, ["conv_id", "depth"], "left").fillna(0, totals), "shares")
    grafted = _fold_all(spread, totals, n_rows, deepest, block, f"{folder}/totals", upward=True)
    summed = grafted.groupBy(*_NAME).agg(*(F.sum(c).alias(c) for c in totals))
    whole = linked.join(summed, _NAME).select(*_NAME, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *totals)
    return PrefixTrie(whole, named.where("ends").select(*_NAME, "conv_id"))


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes each node's pieces, which follow each other."""
    now, digest = None, None
    for batch in batches:
        done = []
        for *name, piece in zip(*(batch.column(c).to_pylist() for c in (0, 1, 2)), strict=True):
            if name != now:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
        yield _digests(done)
    if now:
        yield _digests([(*now, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                      names=[*_NAME, "ends_sha256"])


def end_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes with ends_sha256: the SHA-256 of the ids that end there, ascending, with commas between.

    Lists are sorted and written out in pieces by all tasks, since any share of the conversations may
    end at one node; a task hashes the pieces of a node one after the other.
    """
    spark = trie.ends.sparkSession
    pieces = max(trie.ends.count() // _LISTED + 1, shuffle_partitions(spark))
    listed = (trie.ends.repartitionByRange(pieces, *_NAME, "conv_id").withColumn("piece", F.spark_partition_id())
              .groupBy(*_NAME, "piece").agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
              .select(*_NAME, F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("text"), "piece"))
    hashed = listed.repartition(*_NAME).sortWithinPartitions(*_NAME, "piece").drop("piece").mapInArrow(_digest, "name_1 long, name_2 long, ends_sha256 string")
    return trie.nodes.join(hashed, _NAME, "left").fillna(hashlib.sha256().hexdigest(), "ends_sha256")
