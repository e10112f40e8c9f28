"""Weighted label propagation, synchronous and ordered.

In both variants a vertex ``v`` takes the label ``L`` that maximises the sum of
its own out-weights ``w(v -> u)`` over neighbours ``u`` labelled ``L``; ties go
to the smallest label; ``v``'s current label has no vote unless it has a self
edge; a vertex without usable edges keeps its label.

*Synchronous*: every vertex reads last round's labels.

*Ordered*: vertices are visited in ascending id order and read the labels of
this round for neighbours that sort before them, last round's for the rest.
The id order is cut into ranges of about equally many edges.  One task sweeps a
range in order; all ranges are swept at once, and then again those that saw a label
change in an earlier range.  After pass ``k`` the first ``k`` ranges are final, so
there are never more passes than ranges, and the result equals one sequential sweep.
Only edges to earlier vertices of the same range depend on the sweep.  The votes of all
others are summed up before it, so a vertex with very many edges makes no large task.

Counts are summed as longs, weights as doubles rounded to 12 decimals, so that
ties are ties whatever the order of summation.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.functions.numbering import number_rows
from relgraph.operators.pagerank import rank_order
from relgraph.session import cut_lineage, shuffle_partitions
from relgraph.sources.rounds import RoundStore

LABEL_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("label", T.LongType())])

# Largest vertex count for which the label table is broadcast to every task.  A broadcast
# passes through the driver, once in every pass of every round.
BROADCAST_VERTICES = 20_000

# Edges of a range that one task sweeps.  A vertex with more has a range of its own.
EDGES_PER_RANGE = 500_000


class VoteGraph:
    """Edges ``(src, dst, w)`` prepared for voting, partitioned on ``dst``.

    ``w`` is the vote: a long count or a double weight.
    """

    def __init__(self, edges: DataFrame, vote_col: str, edges_per_range: int = EDGES_PER_RANGE):
        n = shuffle_partitions(edges.sparkSession)
        self.integral = edges.schema[vote_col].dataType in (T.LongType(), T.IntegerType())
        w = F.col(vote_col).cast("long" if self.integral else "double")
        self.edges = cut_lineage(edges.select("src", "dst", w.alias("w")).repartition(n, "dst"), keep_layout=True)
        self.edges_per_range = edges_per_range
        ends = self.edges.select(F.col("src").alias("id")).union(self.edges.select(F.col("dst").alias("id")))
        self.vertex_count = ends.distinct().count()

    @cached_property
    def ranges(self) -> tuple[DataFrame, DataFrame, int]:
        """Edges whose vote depends on the sweep of a range, all others, and the number of ranges.

        Both have the ``range`` of their ``src``; the others tell by ``sweeps`` whether ``src`` has dependent ones too.
        """
        n, tasks = self.edges.count() // self.edges_per_range + 1, shuffle_partitions(self.edges.sparkSession)
        ranged = cut_lineage(self.edges.repartitionByRange(n, "src").withColumn("range", F.spark_partition_id()))
        home = ranged.groupBy(F.col("src").alias("dst")).agg(F.min("range").alias("home"))
        depends = F.coalesce((F.col("home") == F.col("range")) & (F.col("dst") < F.col("src")), F.lit(False))
        marked = cut_lineage(ranged.join(home, "dst", "left").select("range", "src", "dst", "w", depends.alias("depends")))
        sweeping = marked.where("depends").select("src").distinct().withColumn("sweeps", F.lit(True))
        free = marked.where("not depends").join(sweeping, "src", "left").fillna(False, "sweeps").drop("depends")
        # Both stay where the labels of their ``dst`` are sent.
        dependent, free = (cut_lineage(edges.repartition(tasks, "dst"), keep_layout=True)
                           for edges in (marked.where("depends").drop("depends"), free))
        return dependent, free, n

    def vertex_side(self, table: DataFrame) -> DataFrame:
        """``table``, of at most one row per vertex, as the side of a join that is sent to the other."""
        return F.broadcast(table) if self.vertex_count <= BROADCAST_VERTICES else table.hint("shuffle_hash")

    def labels_side(self, labels: DataFrame) -> DataFrame:
        return self.vertex_side(labels.select(F.col("id").alias("dst"), "label"))

    def vote(self, entries: DataFrame) -> DataFrame:
        """(src, label, w) rows to the winning label per src."""
        total = F.sum("w")
        if not self.integral:
            total = F.round(total, 12)
        return (entries.groupBy("src", "label").agg(total.alias("vote"))
                .groupBy("src")
                .agg(F.min_by("label", F.struct(F.negative("vote"), F.col("label"))).alias("won")))


def seeds_by_name(vertices: DataFrame, start: int = 0) -> DataFrame:
    """Each vertex's position in id (binary) order, from ``start``."""
    return number_rows(vertices.select("id"), ["id"], name="label", start=start).select("id", "label")


def seeds_by_rank(ranks: DataFrame) -> DataFrame:
    """Each vertex's 1-based position by rank (9 decimals) descending, then id."""
    return number_rows(ranks.select("id", "rank"), rank_order(), name="label", start=1) \
        .select("id", "rank", "label")


def _adopt(graph: VoteGraph, labels: DataFrame, won: DataFrame) -> DataFrame:
    return (labels.join(graph.vertex_side(won), labels["id"] == won["src"], "left")
            .select("id", F.coalesce(F.col("won"), F.col("label")).alias("label")))


def sync_round(graph: VoteGraph, labels: DataFrame) -> DataFrame:
    entries = graph.edges.join(graph.labels_side(labels), "dst").select("src", "label", "w")
    return _adopt(graph, labels, graph.vote(entries))


def _sweep(votes: pd.DataFrame) -> pd.DataFrame:
    """Let the vertices of one range vote in id order, each with the labels decided before it.

    Rows without ``dst`` are votes that are known already, the others stand for the label of ``dst``.
    """
    decided: dict[str, int] = {}
    rows = sorted(zip(votes["src"], votes["dst"].fillna(""), votes["w"], votes["label"], strict=True))
    for src, entries in groupby(rows, key=lambda row: row[0]):
        votes_of: dict[int, float] = defaultdict(int)
        for _, dst, w, label in entries:
            votes_of[decided.get(dst, label) if dst else label] += w
        decided[src] = min(votes_of, key=lambda label: (-round(votes_of[label], 12), label))
    return pd.DataFrame({"src": list(decided), "won": list(decided.values())})


def _changing(graph: VoteGraph, current: DataFrame, won: DataFrame) -> DataFrame:
    """``current`` with the labels that were won, and whether they are new."""
    label = F.coalesce("won", "label")
    return (current.join(graph.vertex_side(won), F.col("id") == F.col("src"), "left")
            .select("id", label.alias("label"), "was", (label != F.col("label")).alias("changed")))


def ordered_round(graph: VoteGraph, previous: DataFrame, scratch: str) -> tuple[DataFrame, int]:
    """One ordered round; returns the new labels and the number of passes.

    All passes but the last possible one are written under ``scratch``, a folder
    in shared storage, to see which ranges have to be swept again.
    """
    dependent, free, ranges = graph.ranges
    current = previous.select("id", "label", F.col("label").alias("was"))
    number = 1
    while True:
        side = graph.vertex_side(current.select(F.col("id").alias("dst"), "label", "was"))
        seen = F.when(F.col("dst") < F.col("src"), F.col("label")).otherwise(F.col("was"))
        votes = (free.join(side, "dst").select("range", "src", "sweeps", seen.alias("label"), "w")
                 .groupBy("range", "src", "sweeps", "label").agg(F.sum("w").alias("w")))
        first = F.min_by("label", F.struct(F.negative(F.round("w", 12)), F.col("label")))
        alone = votes.where("not sweeps").groupBy("range", "src").agg(first.alias("label"), F.max("w").alias("w"))
        none = F.lit(None).cast("string").alias("dst")
        rows = (votes.where("sweeps").select("range", "src", none, "label", "w").union(alone.select("range", "src", none, "label", "w"))
                .union(dependent.join(side, "dst").select("range", "src", "dst", "label", "w")))
        new = _changing(graph, current, rows.groupBy("range").applyInPandas(_sweep, "src string, won long"))
        if number == ranges:
            return new.select("id", "label"), number
        new.write.mode("errorifexists").parquet(f"{scratch}/pass={number}")
        new = previous.sparkSession.read.schema(new.schema).parquet(f"{scratch}/pass={number}")
        changed = graph.vertex_side(new.where("changed").select(F.col("id").alias("dst")))
        # One number per range, of which each holds many edges.
        again = [r["range"] for r in graph.ranges[1].where("dst < src").join(changed, "dst", "left_semi").select("range").distinct().collect()]
        if not again:
            return new.select("id", "label"), number
        dependent, free = (edges.where(F.col("range").isin(again)) for edges in graph.ranges[:2])
        current, number = new.drop("changed"), number + 1


def settling_passes(graph: VoteGraph, seeds: DataFrame, iterations: int, scratch: str) -> list[tuple[int, int, int, int]]:
    """How each ordered round settles when all vertices vote at once, again and again.

    Vertices see the last pass's labels of those before them and the last round's of all others.
    Returns for each round its number, the passes up to the first without a change, the vertices
    with a new label, and the label changes of all passes.  After its first pass a round only asks
    vertices that saw a change, so late passes touch few edges.
    """
    spark, labels, trace = seeds.sparkSession, seeds.select("id", "label"), []
    for r in range(1, iterations + 1):
        current, edges, passes, changes = labels.withColumn("was", F.col("label")), graph.edges, 0, 0
        while True:
            passes += 1
            side = graph.vertex_side(current.select(F.col("id").alias("dst"), "label", "was"))
            seen = F.when(F.col("dst") < F.col("src"), F.col("label")).otherwise(F.col("was"))
            won = graph.vote(edges.join(side, "dst").select("src", seen.alias("label"), "w"))
            path = f"{scratch}/round={r}/pass={passes}"
            _changing(graph, current, won).write.mode("errorifexists").parquet(path)
            new = spark.read.schema("id string, label long, was long, changed boolean").parquet(path)
            changed = graph.vertex_side(new.where("changed").select(F.col("id").alias("dst")))
            n = changed.count()
            changes += n
            current = new.drop("changed")
            if not n:
                break
            touched = graph.edges.where("dst < src").join(changed, "dst", "left_semi").select("src").distinct()
            edges = graph.edges.join(touched, "src", "left_semi")
        trace.append((r, passes, current.where("label != was").count(), changes))
        labels = current.select("id", "label")
    return trace


def propagate(graph: VoteGraph, seeds: DataFrame, iterations: int, store: RoundStore,
              ordered: bool, trace: list | None = None) -> DataFrame:
    """Run label propagation to round ``iterations``, storing every round.

    A run stopped part way and called again with the same store continues at
    the round after the last complete one.  A round is stored only once it is
    finished, so a partly computed round is never returned or stored.
    """
    last = store.last_complete_round()
    if last is None:
        labels = store.write(seeds.select("id", "label"), 0)
        last = 0
    else:
        labels = store.read(last)
    for r in range(last + 1, iterations + 1):
        if ordered:
            new, passes = ordered_round(graph, labels, store.scratch_path(r))
        else:
            new, passes = sync_round(graph, labels), 1
        labels = store.write(new, r)
        if trace is not None:
            trace.append((r, passes))
    return labels if iterations > last else store.read(iterations)


def convergence_trace(history: DataFrame) -> DataFrame:
    """Per (variant, round >= 1): labels changed since the previous round and labels left."""
    prev = history.select("variant", (F.col("round") + 1).alias("round"), "id", F.col("label").alias("was"))
    cur = history.where(F.col("round") >= 1)
    return (cur.join(prev, ["variant", "round", "id"], "left")
            .groupBy("variant", "round")
            .agg(F.count(F.when(F.col("was").isNull() | (F.col("was") != F.col("label")), 1)).alias("changed"),
                 F.countDistinct("label").alias("labels")))
