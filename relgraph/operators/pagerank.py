"""Weighted, damped PageRank without a 1/N factor.

``rank'(v) = (1 - d) + d * sum(rank(u) * weight(u, v))`` over edges ``u -> v``,
from the previous round's ranks.  Ranks start at 1.0 for every source; every
vertex that is a source or a target gets a rank from round 1 on.  Weights are
used as given.

Each round is one join of the edges with the ranks, one aggregation by target
and one stored round.  The edges are hash partitioned on ``src`` and
checkpointed once, so rounds never reshuffle them.  When the vertex count is
within a checked bound the ranks are broadcast instead, and a round shuffles
only partial sums.  The vertex rows are unioned into the aggregation so that
vertices without incoming weight still get ``1 - d``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.session import cut_lineage, shuffle_partitions
from relgraph.sources.rounds import RoundStore

RANK_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("rank", T.DoubleType())])

# Largest vertex count for which the rank table is broadcast to every task.  A broadcast
# passes through the driver, once in every round.
BROADCAST_VERTICES = 20_000


@dataclass
class PreparedGraph:
    """Edges laid out for repeated joins, with the vertex and source tables."""
    edges: DataFrame
    vertices: DataFrame
    sources: DataFrame
    vertex_count: int

    @property
    def broadcast_ranks(self) -> bool:
        return self.vertex_count <= BROADCAST_VERTICES


def prepare_graph(edges: DataFrame) -> PreparedGraph:
    """Partition the edges on ``src``, checkpoint them, and derive the vertices."""
    n = shuffle_partitions(edges.sparkSession)
    laid_out = cut_lineage(edges.select("src", "dst", F.col("weight").cast("double"))
                           .repartition(n, "src"), keep_layout=True)
    vertices = cut_lineage(
        laid_out.select(F.col("src").alias("id"))
        .union(laid_out.select(F.col("dst").alias("id"))).distinct())
    sources = laid_out.select(F.col("src").alias("id")).distinct()
    return PreparedGraph(laid_out, vertices, sources, vertices.count())


def pagerank_step(graph: PreparedGraph, ranks: DataFrame, damping: float = 0.85) -> DataFrame:
    """One damped update of ``ranks`` over the graph; every vertex gets a row."""
    # Beyond the bound each task hashes its share of the ranks, so that the edges need no sorting.
    side = F.broadcast(ranks) if graph.broadcast_ranks else ranks.hint("shuffle_hash")
    shares = (graph.edges.join(side, graph.edges["src"] == side["id"])
              .select(F.col("dst").alias("id"), (F.col("rank") * F.col("weight")).alias("share")))
    zeros = graph.vertices.select("id", F.lit(0.0).alias("share"))
    return (shares.unionByName(zeros).groupBy("id")
            .agg(F.sum("share").alias("total"))
            .select("id", (F.lit(1.0 - damping) + F.lit(damping) * F.col("total")).alias("rank")))


def initial_ranks(graph: PreparedGraph) -> DataFrame:
    return graph.sources.select("id", F.lit(1.0).alias("rank"))


def pagerank(graph: PreparedGraph, iterations: int, store: RoundStore,
             damping: float = 0.85, on_round=None) -> DataFrame:
    """Run until round ``iterations``, continuing after the last stored round.

    Every round is stored as soon as it is computed; a stopped run called
    again with the same store resumes at the next round.
    """
    last = store.last_complete_round()
    if last is None:
        ranks = store.write(initial_ranks(graph), 0)
        last = 0
    else:
        ranks = store.read(last)
    for r in range(last + 1, iterations + 1):
        ranks = store.write(pagerank_step(graph, ranks, damping), r)
        if on_round:
            on_round(r, ranks)
    return store.read(iterations) if iterations <= last else ranks


def pagerank_until_converged(graph: PreparedGraph, store: RoundStore, damping: float = 0.85,
                             tolerance: float = 1e-7, max_rounds: int = 10_000,
                             check_every: int = 5) -> DataFrame:
    """Iterate until the fixed point is reached within ``tolerance`` (relative).

    The update is a contraction with factor ``d`` in the L1 norm, so the error
    after a round is at most ``d / (1 - d)`` times the L1 change of that round;
    every rank is at least ``1 - d``, so bounding that by ``tolerance * (1 - d)``
    bounds every relative error by ``tolerance``.
    """
    bound = tolerance * (1.0 - damping) * (1.0 - damping) / damping
    last = store.last_complete_round()
    if last is None:
        ranks = store.write(initial_ranks(graph), 0)
        last = 0
    else:
        ranks = store.read(last)
    for r in range(last + 1, max_rounds + 1):
        new = store.write(pagerank_step(graph, ranks, damping), r)
        # The bound needs only the last round's change, so it is tested every
        # few rounds: one job per test, not per round.
        if r > 1 and r % check_every == 0:
            change = (new.join(ranks, "id", "full")
                      .select(F.abs(F.coalesce(new["rank"], F.lit(0.0)) - F.coalesce(ranks["rank"], F.lit(0.0)))
                              .alias("c"))
                      .agg(F.sum("c")).first()[0])
            if change is not None and change <= bound:
                return new
        ranks = new
    raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")


def convergence_trace(history: DataFrame) -> DataFrame:
    """Per round r >= 1: largest and total absolute rank change, and rank total."""
    prev = history.select((F.col("round") + 1).alias("round"), "id", F.col("rank").alias("prev"))
    joined = history.where(F.col("round") >= 1).join(prev, ["round", "id"], "left")
    delta = F.abs(F.col("rank") - F.coalesce(F.col("prev"), F.lit(0.0)))
    return (joined.groupBy("round")
            .agg(F.max(delta).alias("max_change"), F.sum(delta).alias("total_change"),
                 F.sum("rank").alias("rank_sum")))


def rank_order(rank_col: str = "rank", id_col: str = "id"):
    """Descending rank rounded to 9 decimals, then id: a total order robust to
    summation noise between equal ranks."""
    return [F.round(F.col(rank_col), 9).desc(), F.col(id_col)]
