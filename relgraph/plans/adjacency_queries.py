"""Jobs over stored adjacency-list files: each function takes ``(spark, folder)``
— a folder holding the ``link_lines`` table — and returns its result.

The graph jobs use the clean edge table: lines that fail validation are
written to a quarantine table first, every source keeps exactly one line, and
weights are used as written.

Jobs with a ``state`` argument store their clean edges and every round there.  A run
with the same folder continues after the last stored round, without reading the lines
again; ``rounds`` may have grown in the meantime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.functions.numbering import number_rows
from relgraph.functions.text import is_plain_count
from relgraph.operators import adjacency, communities, lpa
from relgraph.operators.pagerank import RANK_SCHEMA, pagerank, prepare_graph, rank_order
from relgraph.session import scratch_folder
from relgraph.sources import layouts, tables
from relgraph.sources.gexf import write_gexf
from relgraph.sources.rounds import RoundStore, is_stored, store_once

DAMPING = 0.85
RANK_ROUNDS = 10
LPA_ROUNDS = 5


def _links(spark, folder):
    return tables.read_link_lines(spark, folder)


def adjacency_parse(spark: SparkSession, folder: str) -> DataFrame:
    return adjacency.parse(_links(spark, folder))


def adjacency_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write excluded lines with their reason to a quarantine table and return it."""
    out = out or scratch_folder(spark, "adjacency-quarantine")
    adjacency.quarantine(_links(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def adjacency_clean_edges(spark: SparkSession, folder: str) -> DataFrame:
    return adjacency.clean_edges(_links(spark, folder)).select("src", "dst", "weight", "degree")


def edge_violations(spark: SparkSession, folder: str) -> DataFrame:
    return adjacency.violations(_links(spark, folder))


def adjacency_weight_check(spark: SparkSession, folder: str) -> DataFrame:
    return adjacency.weight_check(adjacency.clean_edges(_links(spark, folder)))


class StoredGraphJob:
    """State shared by the jobs that start from stored adjacency files."""

    def __init__(self, spark: SparkSession, folder: str, state: str | None = None):
        self.spark = spark
        self.state = state or scratch_folder(spark, "stored-graph")
        links = _links(spark, folder)
        self.quarantine = store_once(spark, f"{self.state}/quarantine", lambda: adjacency.quarantine(links))
        self.edges = store_once(spark, f"{self.state}/edges", lambda: adjacency.clean_edges(links))

    def ranks(self, iterations: int = RANK_ROUNDS) -> DataFrame:
        store = RoundStore(self.spark, f"{self.state}/pagerank", RANK_SCHEMA)
        return pagerank(prepare_graph(self.edges), iterations, store, DAMPING)

    def ranked(self, iterations: int = RANK_ROUNDS) -> DataFrame:
        return number_rows(self.ranks(iterations), rank_order()).select("id", "rank", "position")

    def full_ranking(self, iterations: int = RANK_ROUNDS) -> DataFrame:
        """Ranks with each vertex's entries in their order in its line; sinks have none."""
        ordered = F.array_sort(F.collect_list(F.struct("pos", "dst", "weight")))
        neighbors = (self.edges.groupBy(F.col("src").alias("id")).agg(ordered.alias("_e"))
                     .select("id", F.transform("_e", lambda e: F.struct(e["dst"].alias("dst"), e["weight"].alias("weight"))).alias("neighbors")))
        return (self.ranked(iterations).join(neighbors, "id", "left")
                .select("id", "rank", "position", F.coalesce(F.col("neighbors"), F.array().cast(layouts.NEIGHBORS)).alias("neighbors")))

    def stored_ranking(self, iterations: int = RANK_ROUNDS) -> DataFrame:
        """The full ranking as text files of this job, written once and read back."""
        path = f"{self.state}/full-ranking-{iterations}"
        if not is_stored(self.spark, path):
            layouts.write_results(self.full_ranking(iterations), path, "ranks_adjacency", ["position"])
        return layouts.read_results(self.spark, path, "ranks_adjacency")

    def labels(self, variant: str, edges: DataFrame, seeds: DataFrame, iterations: int) -> DataFrame:
        store = RoundStore(self.spark, f"{self.state}/labels/{variant}", lpa.LABEL_SCHEMA)
        return lpa.propagate(lpa.VoteGraph(edges, "weight"), seeds, iterations, store, ordered=variant != "sync")


def _written(spark: SparkSession, result: DataFrame, out: str | None, layout: str) -> DataFrame:
    layouts.write_results(result, out or scratch_folder(spark, "results"), layout, ["position"])
    return result


def pagerank_single_step(spark: SparkSession, folder: str) -> DataFrame:
    """One damped update from rank 1.0 per source: every source and target."""
    return StoredGraphJob(spark, folder).ranks(1)


def pagerank_short_ranking_job(spark: SparkSession, folder: str, out: str | None = None, state: str | None = None,
                               rounds: int = RANK_ROUNDS) -> DataFrame:
    """Ranks after ``rounds`` rounds with positions; written as 'id TAB rank' lines."""
    return _written(spark, StoredGraphJob(spark, folder, state).ranked(rounds), out, "ranks")


def pagerank_full_ranking_job(spark: SparkSession, folder: str, out: str | None = None, state: str | None = None,
                              rounds: int = RANK_ROUNDS) -> DataFrame:
    """Ranks with each vertex's adjacency list (empty for sinks); written as
    'id TAB rank TAB dst:weight ...' lines."""
    return _written(spark, StoredGraphJob(spark, folder, state).full_ranking(rounds), out, "ranks_adjacency")


def lpa_sync_job(spark: SparkSession, folder: str, out: str | None = None, state: str | None = None,
                 rounds: int = LPA_ROUNDS) -> DataFrame:
    """Synchronous propagation over the stored graph: communities from 0, members
    by degree; edge violations are reported first."""
    job = StoredGraphJob(spark, folder, state)
    store_once(spark, f"{job.state}/violations", lambda: adjacency.violations(_links(spark, folder)))
    seeds = lpa.seeds_by_name(job.edges.select(F.col("src").alias("id")).distinct())
    labels = job.labels("sync", job.edges, seeds, rounds)
    degrees = job.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    return _written(spark, communities.by_degree(labels, degrees), out, "communities")


def _seeded_by_rank(job: StoredGraphJob, rank_rounds: int) -> tuple[DataFrame, DataFrame]:
    """The ranking that ordered propagation starts from, and its entries as edges."""
    stored = job.stored_ranking(rank_rounds)
    edges = stored.select(F.col("id").alias("src"), F.explode("neighbors").alias("e")).select("src", "e.dst", "e.weight")
    return stored.select("id", "rank"), edges


def lpa_ordered_job(spark: SparkSession, folder: str, out: str | None = None, state: str | None = None,
                    rank_rounds: int = RANK_ROUNDS, label_rounds: int = LPA_ROUNDS) -> DataFrame:
    """Ordered propagation seeded by the stored full ranking: communities from 1,
    members by rank."""
    job = StoredGraphJob(spark, folder, state)
    ranks, edges = _seeded_by_rank(job, rank_rounds)
    labels = job.labels(f"ordered-{rank_rounds}", edges, lpa.seeds_by_rank(ranks), label_rounds)
    return _written(spark, communities.by_rank(labels, ranks), out, "communities_ranks")


def lpa_ordered_pass_trace(spark: SparkSession, folder: str, rounds: int = LPA_ROUNDS) -> DataFrame:
    """How many passes each round of ordered propagation would need if all vertices voted at once."""
    job = StoredGraphJob(spark, folder)
    ranks, edges = _seeded_by_rank(job, RANK_ROUNDS)
    trace = lpa.settling_passes(lpa.VoteGraph(edges, "weight"), lpa.seeds_by_rank(ranks), rounds, f"{job.state}/passes")
    return spark.createDataFrame(trace, "round int, passes bigint, changed bigint, changes bigint")


def lpa_from_stored_ranking(spark: SparkSession, folder: str, out: str | None = None, state: str | None = None,
                            rounds: int = 12) -> DataFrame:
    """Ordered propagation from the ranking that an earlier run stored, without ranking again.

    A name's first label is the place of its line among the good ones.  The others go to a
    quarantine table in ``state`` with the reason.
    """
    state = state or scratch_folder(spark, "stored-ranking")
    lines = adjacency.clean_ranking(tables.read_table(spark, folder, "ranking_lines", tables.LINK_LINES_SCHEMA))
    bad = store_once(spark, f"{state}/quarantine", lambda: adjacency.set_aside(lines, may_be_empty=True))
    kept = store_once(spark, f"{state}/ranking", lambda: number_rows(
        lines.join(bad.select(*adjacency.LINE_KEY), adjacency.LINE_KEY, "left_anti"), adjacency.LINE_KEY, name="label"))
    store = RoundStore(spark, f"{state}/labels", lpa.LABEL_SCHEMA)
    graph = lpa.VoteGraph(adjacency.entries(kept).select("src", "dst", "weight"), "weight")
    labels = lpa.propagate(graph, kept.select(F.col("src").alias("id"), "label"), rounds, store, ordered=True)
    return _written(spark, communities.by_rank(labels, kept.select(F.col("src").alias("id"), "rank")), out, "communities_ranks")


def gexf_from_stored_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the communities and the adjacency that earlier runs stored as one GEXF document.

    Returns its elements.  A name is a node by its first good community line.  Bad lines, and
    entries left out because a name has no node, are stored beside the document.
    """
    out = out or scratch_folder(spark, "gexf-from-stored")
    lines = adjacency.clean(tables.read_table(spark, folder, "community_lines", tables.LINK_LINES_SCHEMA))
    parts = F.split("text", "\t", -1)
    read = lines.select(*adjacency.LINE_KEY, "text", F.when((F.size(parts) == 3) & (parts[0] != "") & is_plain_count(parts[1]), F.struct(
        parts[0].alias("label"), parts[1].try_cast("long").alias("class"), adjacency.finite_number(parts[2]).alias("pagerank"))).alias("node"))
    good = F.col("node.class").isNotNull() & F.col("node.pagerank").isNotNull()
    read.where(~good | F.col("node").isNull()).drop("node").write.parquet(f"{out}/bad-lines")
    first = read.where(good).groupBy("node.label").agg(F.min(F.struct(*adjacency.LINE_KEY, "node")).alias("f"))
    nodes = store_once(spark, f"{out}/nodes", lambda: number_rows(
        first.select("f.node.*", "f.file_name", "f.line_no"), adjacency.LINE_KEY, name="node_id").select("node_id", "label", "class", "pagerank"))
    entries = adjacency.clean_edges(_links(spark, folder))
    for end, number in (("src", "source"), ("dst", "target")):
        entries = entries.join(nodes.select(F.col("label").alias(end), F.col("node_id").alias(number)), end, "left")
    entries = store_once(spark, f"{out}/entries", lambda: entries)
    whole = F.col("source").isNotNull() & F.col("target").isNotNull()
    entries.where(~whole).select("src", "dst", "weight").write.parquet(f"{out}/entries-without-node")
    edges = store_once(spark, f"{out}/edges", lambda: number_rows(entries.where(whole), [*adjacency.LINE_KEY, "pos"], name="edge_id")
                       .select("edge_id", "source", "target", F.col("weight").cast("float").alias("weight")))
    write_gexf(nodes, edges, f"{out}/gexf", description="stored communities and adjacency")

    def elements(kind: str, table: DataFrame, number: str) -> DataFrame:
        return table.withColumnRenamed(number, "element_id").withColumn("element", F.lit(kind))

    return elements("node", nodes, "node_id").unionByName(elements("edge", edges, "edge_id"), allowMissingColumns=True).select(
        "element", "element_id", "label", "class", "pagerank", "source", "target", "weight")
