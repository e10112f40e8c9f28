"""Corpus jobs: each function takes ``(spark, folder)`` — a folder holding the
``corpus_lines`` and ``name_list`` tables — and returns its result.

Jobs that write files (result layouts, quarantine tables, round state) write
into a new folder under the session's checkpoint folder unless given one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.functions.numbering import number_rows
from relgraph.operators import chapters, communities, cooccurrence, corpus, dictionary, export, lpa, mentions, stats
from relgraph.operators.components import connected_components
from relgraph.operators.pagerank import (RANK_SCHEMA, convergence_trace, pagerank, pagerank_until_converged,
                                         prepare_graph, rank_order)
from relgraph.plans.corpus import LPA_ROUNDS, RANK_ROUNDS, CorpusGraph, TextFolderGraph
from relgraph.session import scratch_folder
from relgraph.sources import layouts, tables
from relgraph.sources.gexf import write_gexf
from relgraph.sources.rounds import RoundStore, store_once

LINE = ["file_name", "line_no"]
TARGET_AUTHOR = "yunhai"


# -- corpus and dictionary hygiene --

def corpus_current_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One current copy of every physical line, with its delivery count."""
    return CorpusGraph(spark, folder).current_lines


def corpus_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the cleaned corpus and the set-aside rows; return the set-aside groups."""
    out = out or scratch_folder(spark, "corpus-quarantine")
    raw = tables.read_corpus_lines(spark, folder)
    corpus.kept_rows(raw).write.mode("errorifexists").parquet(f"{out}/clean")
    corpus.quarantine(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def source_prefix_filter(spark: SparkSession, folder: str, prefix: str = TARGET_AUTHOR) -> DataFrame:
    """Current lines of the target author's files."""
    return corpus.prefix_filter(CorpusGraph(spark, folder).current_lines, prefix) \
        .select("file_name", "line_no", "line")


def dictionary_load(spark: SparkSession, folder: str) -> DataFrame:
    return CorpusGraph(spark, folder).names


def dictionary_issues(spark: SparkSession, folder: str) -> DataFrame:
    return dictionary.dictionary_issues(tables.read_name_list(spark, folder))


def dictionary_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return dictionary.dictionary_overlaps(CorpusGraph(spark, folder).names)


# -- mentions --

def token_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return CorpusGraph(spark, folder).token_mentions


def raw_text_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return CorpusGraph(spark, folder).raw_mentions


def line_name_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.line_name_arrays(CorpusGraph(spark, folder).token_mentions)


def mention_lines(spark: SparkSession, folder: str, prefix: str = TARGET_AUTHOR) -> DataFrame:
    """Mention lines of the target author's files (file_name, line_no, names)."""
    g = CorpusGraph(spark, folder)
    rows = corpus.prefix_filter(g.corpus_lines, prefix)
    return mentions.mention_lines(mentions.current_token_mentions(rows, g.names))


def mention_lines_job(spark: SparkSession, folder: str, out: str | None = None,
                      prefix: str = TARGET_AUTHOR) -> DataFrame:
    """The preprocessing job: write one text line of names per mention line,
    ordered by the names text (duplicates kept); return the rows."""
    out = out or scratch_folder(spark, "mention-lines")
    rows = mention_lines(spark, folder, prefix)
    layouts.write_results(rows, out, "mentions", ["names", "file_name", "line_no"])
    return rows


def segmentation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Lines where only substring matching finds names."""
    g = CorpusGraph(spark, folder)
    raw = g.raw_mentions.groupBy(*LINE).agg(F.count(F.lit(1)).alias("raw_matches"),
                                            F.array_sort(F.collect_set("name")).alias("names"))
    return raw.join(g.token_mentions.select(*LINE), LINE, "left_anti") \
        .select(*LINE, F.col("raw_matches").cast("long"), "names")


def raw_and_token_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Names that substring and token matching find in the same lines, before and after segmentation.

    Shows whether a corpus must be segmented before it is mined.
    """
    g = CorpusGraph(spark, folder)
    segmented = tables.read_segmented_lines(spark, folder)
    raw = g.raw_mentions.join(segmented.select(*LINE), LINE, "left_semi")
    tokens = mentions.token_mentions(segmented, g.names, LINE).join(g.corpus_lines.select(*LINE), LINE, "left_semi")
    found = (raw.select(*LINE, "name", F.lit(1).alias("raw"), F.lit(0).alias("token"))
             .unionByName(tokens.select(*LINE, "name", F.lit(0).alias("raw"), F.lit(1).alias("token"))))
    return found.groupBy(*LINE, "name").agg(F.sum("raw").alias("raw_matches"), F.sum("token").alias("token_matches"))


# -- the graph --

def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return CorpusGraph(spark, folder).pair_counts


def normalized_weights(spark: SparkSession, folder: str) -> DataFrame:
    return CorpusGraph(spark, folder).weights


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.adjacency_lists(CorpusGraph(spark, folder).weights)


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return CorpusGraph(spark, folder).degrees


def top_pairs(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return cooccurrence.top_pairs(CorpusGraph(spark, folder).pair_counts, k)


def top_neighbors_per_name(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return cooccurrence.top_neighbors(CorpusGraph(spark, folder).weights, k)


def file_cooccurrence(spark: SparkSession, folder: str, salt: int = 8) -> DataFrame:
    """Files shared by each ordered pair of names; a hot file is split into ``salt`` slices."""
    pairs = cooccurrence.context_pairs(CorpusGraph(spark, folder).token_mentions, ["file_name"], "files", salt)
    return cooccurrence.normalize(pairs, "files")


def block_cooccurrence(spark: SparkSession, folder: str, block_lines: int = 5) -> DataFrame:
    """Blocks of consecutive lines shared by each ordered pair of names."""
    m = CorpusGraph(spark, folder).token_mentions.withColumn("block", F.floor(F.col("line_no") / block_lines))
    return cooccurrence.normalize(cooccurrence.context_pairs(m, ["file_name", "block"], "blocks"), "blocks")


def relationship_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """In which chapters two characters share lines, how many, and how many since they first met."""
    g = CorpusGraph(spark, folder)
    return chapters.pairs_by_chapter(g.token_mentions, chapters.heading_lines(g.corpus_lines))


def raw_text_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    pairs = cooccurrence.context_pairs(CorpusGraph(spark, folder).raw_mentions, LINE)
    return cooccurrence.normalize(pairs)


def pair_evidence_lines(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """For each of the k strongest pairs, the lines that mention both names."""
    g = CorpusGraph(spark, folder)
    best = F.broadcast(cooccurrence.top_pairs(g.pair_counts, k))  # at most k rows
    m = g.token_mentions.select(*LINE, "name").distinct()
    with_a = m.join(best, m["name"] == best["name_a"]).select(*LINE, "position", "name_a", "name_b")
    both = with_a.join(m.withColumnRenamed("name", "name_b"), [*LINE, "name_b"], "left_semi")
    return (both.join(g.current_lines.select(*LINE, "line"), LINE)
            .select("position", "name_a", "name_b", *LINE, "line"))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row describing the text and the graph built from it."""
    g = CorpusGraph(spark, folder)
    per_line = g.token_mentions.groupBy(*LINE).agg(F.countDistinct("name").alias("d"))
    mentioned = g.token_mentions.select("name").distinct()
    paired = g.weights.select(F.col("src").alias("name")).distinct()
    return stats.one_row({
        "lines": g.current_lines.agg(F.count(F.lit(1))),
        "mention_lines": per_line.agg(F.count(F.lit(1))),
        "pair_lines": per_line.agg(F.count(F.when(F.col("d") >= 2, 1))),
        "dictionary_names": g.names.agg(F.count(F.lit(1))),
        "mentioned_names": mentioned.agg(F.count(F.lit(1))),
        "vertices": paired.agg(F.count(F.lit(1))),
        "edges": g.weights.agg(F.count(F.lit(1))),
        "max_degree": g.degrees.agg(F.max("degree")),
        "solitary_names": mentioned.join(paired, "name", "left_anti").agg(F.count(F.lit(1))),
    })


# -- name and file profiles --

def name_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    g = CorpusGraph(spark, folder)
    return stats.name_mention_counts(g.names, g.token_mentions)


def file_mention_stats(spark: SparkSession, folder: str) -> DataFrame:
    g = CorpusGraph(spark, folder)
    return stats.file_mention_stats(g.current_lines, g.token_mentions)


def name_span_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return stats.name_span_per_file(CorpusGraph(spark, folder).token_mentions)


def mentions_by_author(spark: SparkSession, folder: str) -> DataFrame:
    return stats.mentions_by_author(CorpusGraph(spark, folder).token_mentions)


def name_reach_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return stats.name_reach_estimate(CorpusGraph(spark, folder).token_mentions)


# -- ranking --

def pagerank_ranks(spark: SparkSession, folder: str, state: str | None = None, rounds: int = RANK_ROUNDS) -> DataFrame:
    """Ranks after ``rounds`` rounds; a run with the same ``state`` folder continues after its last stored round."""
    return CorpusGraph(spark, folder, state, rank_rounds=rounds).ranks


def central_names_from_corpus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Complete ranking (id, rank, position); also written as 'id TAB rank' lines."""
    ranked = CorpusGraph(spark, folder).ranked
    out = out or scratch_folder(spark, "central-names")
    layouts.write_results(ranked, out, "ranks", ["position"])
    return ranked


def pagerank_round_history(spark: SparkSession, folder: str) -> DataFrame:
    return CorpusGraph(spark, folder).rank_history()


def pagerank_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    return convergence_trace(CorpusGraph(spark, folder).rank_history())


def pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    g = CorpusGraph(spark, folder)
    store = RoundStore(spark, f"{g.state}/pagerank-converged", RANK_SCHEMA)
    return pagerank_until_converged(prepare_graph(g.weights), store)


def pagerank_resume_from_round(spark: SparkSession, folder: str, stopped_after: int = 5) -> DataFrame:
    """Run PageRank to round ``stopped_after``, then continue the stored run to round 10."""
    g = CorpusGraph(spark, folder)
    g.run_pagerank(stopped_after)
    return CorpusGraph(spark, folder, state=g.state).run_pagerank(RANK_ROUNDS)


def pagerank_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank within each author's own co-occurrence graph, all authors in one run.

    The author graphs are disjoint, and PageRank has no 1/N factor, so one run
    over their union (vertex ids ``author_name``; an author never holds '_')
    gives every author's ranks at once.
    """
    g = CorpusGraph(spark, folder)
    m = g.token_mentions.withColumn("author", F.substring_index("file_name", "_", 1))
    keyed = m.select(*LINE, F.concat("author", F.lit("_"), "name").alias("name"))
    weights = cooccurrence.normalize(cooccurrence.context_pairs(keyed, LINE))
    store = RoundStore(spark, f"{g.state}/pagerank-by-author", RANK_SCHEMA)
    ranks = pagerank(prepare_graph(weights), RANK_ROUNDS, store)
    split = ranks.select(F.substring_index("id", "_", 1).alias("author"),
                         F.expr("substring(id, instr(id, '_') + 1)").alias("id"), "rank")
    w = Window.partitionBy("author").orderBy(*rank_order())
    return split.withColumn("position", F.row_number().over(w).cast("long"))


def top_central_names(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    g = CorpusGraph(spark, folder)
    counts = stats.name_mention_counts(g.names, g.token_mentions).withColumnRenamed("name", "id")
    return (g.ranked.where(F.col("position") <= k).join(counts, "id", "left")
            .select("position", "id", "rank", "mentions", "lines"))


def rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rank_quantiles(CorpusGraph(spark, folder).ranks)


# -- label propagation and communities --

def label_seeds_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return CorpusGraph(spark, folder).seeds_by_name


def label_seeds_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    return CorpusGraph(spark, folder).seeds_by_rank


def lpa_sync_labels(spark: SparkSession, folder: str, state: str | None = None, rounds: int = LPA_ROUNDS) -> DataFrame:
    return CorpusGraph(spark, folder, state, label_rounds=rounds).sync_labels


def lpa_ordered_labels(spark: SparkSession, folder: str, state: str | None = None, rounds: int = LPA_ROUNDS) -> DataFrame:
    return CorpusGraph(spark, folder, state, label_rounds=rounds).ordered_labels


def lpa_round_history(spark: SparkSession, folder: str) -> DataFrame:
    return CorpusGraph(spark, folder).label_history()


def lpa_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    return lpa.convergence_trace(CorpusGraph(spark, folder).label_history())


def lpa_ordered_resume_from_round(spark: SparkSession, folder: str, stopped_after: int = 2) -> DataFrame:
    """Run ordered propagation to round ``stopped_after``, then continue the stored run."""
    g = CorpusGraph(spark, folder)
    g.run_ordered(stopped_after)
    resumed = CorpusGraph(spark, folder, state=g.state)
    resumed.ranks = g.ranks
    return resumed.run_ordered(LPA_ROUNDS)


def communities_by_degree(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    result = CorpusGraph(spark, folder).communities_by_degree
    layouts.write_results(result, out or scratch_folder(spark, "communities-by-degree"), "communities",
                          ["position"])
    return result


def communities_by_rank(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _ranked_communities(CorpusGraph(spark, folder), out)


def community_members(spark: SparkSession, folder: str) -> DataFrame:
    return communities.members(CorpusGraph(spark, folder).communities_by_rank)


def community_sizes(spark: SparkSession, folder: str) -> DataFrame:
    g = CorpusGraph(spark, folder)
    counts = stats.name_mention_counts(g.names, g.token_mentions)
    return communities.sizes(g.communities_by_degree, counts, "sync") \
        .unionByName(communities.sizes(g.communities_by_rank, counts, "ordered"))


def community_bridges(spark: SparkSession, folder: str) -> DataFrame:
    g = CorpusGraph(spark, folder)
    return communities.bridges(g.pair_counts, g.communities_by_rank)


def community_agreement(spark: SparkSession, folder: str) -> DataFrame:
    g = CorpusGraph(spark, folder)
    return communities.agreement(g.communities_by_degree, g.communities_by_rank)


def name_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dictionary entry: mentions, lines, files, rank, position, degree and both communities."""
    g = CorpusGraph(spark, folder)
    counts = stats.name_mention_counts(g.names, g.token_mentions)
    by_id = lambda df, *cols: df.select(F.col("id").alias("name"), *cols)
    return (counts
            .join(by_id(g.ranked, "rank", "position"), "name", "left")
            .join(by_id(g.degrees, "degree"), "name", "left")
            .join(by_id(g.communities_by_degree, F.col("community").alias("sync_community")), "name", "left")
            .join(by_id(g.communities_by_rank, F.col("community").alias("ordered_community")), "name", "left")
            .select("name", "mentions", "lines", "files", "rank", "position", "degree",
                    "sync_community", "ordered_community"))


# -- the whole pipeline and its outputs --

def mine_relationships(spark: SparkSession, folder: str, out: str | None = None, state: str | None = None,
                       rank_rounds: int = RANK_ROUNDS, label_rounds: int = LPA_ROUNDS) -> DataFrame:
    """Text to ranked communities in one call, written as 'id TAB community TAB rank'.

    A run with the same ``state`` folder continues after the last round that an earlier one stored.
    """
    return _ranked_communities(CorpusGraph(spark, folder, state, rank_rounds, label_rounds), out)


def mine_text_folder(spark: SparkSession, text_folder: str, names: DataFrame, out: str | None = None, state: str | None = None,
                     rank_rounds: int = 20, label_rounds: int = 8) -> DataFrame:
    """The same for a folder of plain-text files and a dictionary (one entry a row, in ``name``)."""
    return _ranked_communities(TextFolderGraph(spark, text_folder, names, state, rank_rounds, label_rounds), out)


def _ranked_communities(graph: CorpusGraph, out: str | None) -> DataFrame:
    result = graph.communities_by_rank
    layouts.write_results(result, out or scratch_folder(graph.spark, "communities-by-rank"), "communities_ranks", ["position"])
    return result


def results_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write ranked communities as tab-separated files and read them back."""
    out = out or scratch_folder(spark, "results")
    layouts.write_results(CorpusGraph(spark, folder).communities_by_rank, out, "communities_ranks", ["position"])
    return layouts.read_results(spark, out, "communities_ranks")


def gexf_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return export.nodes(CorpusGraph(spark, folder).communities_by_rank)


def gexf_edges(spark: SparkSession, folder: str) -> DataFrame:
    g = CorpusGraph(spark, folder)
    return export.edges(g.weights, export.nodes(g.communities_by_rank))


def gexf_export_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the ranked, grouped graph as one GEXF document; return its lines
    (section, seq, value) read from the written files."""
    g = CorpusGraph(spark, folder)
    node_table = export.nodes(g.communities_by_rank)
    edge_table = export.edges(g.weights, node_table)
    out = out or scratch_folder(spark, "gexf")
    write_gexf(node_table, edge_table, out, description="name co-occurrence graph: PageRank and communities")
    return spark.read.text(out).select(F.col("value"))


def cooccurrence_graph_job(spark: SparkSession, folder: str, out: str | None = None,
                           prefix: str = TARGET_AUTHOR) -> DataFrame:
    """Adjacency of the target author's names built from the mention lines:
    counts over mention rows, normalised, written as adjacency text lines."""
    rows = mention_lines(spark, folder, prefix)
    m = rows.select(*LINE, F.explode(F.split("names", " ")).alias("name"))
    weights = cooccurrence.normalize(cooccurrence.context_pairs(m, LINE))
    adjacency = cooccurrence.adjacency_lists(weights).select("id", "neighbors")
    out = out or scratch_folder(spark, "cooccurrence-graph")
    layouts.write_results(adjacency, out, "adjacency", ["id"])
    return adjacency


# -- other questions to the graph --

def raw_text_pagerank(spark: SparkSession, folder: str, out: str | None = None, state: str | None = None,
                      rounds: int = RANK_ROUNDS) -> DataFrame:
    """PageRank of the names in text that was never segmented; written as 'id TAB rank' lines."""
    state = state or scratch_folder(spark, "raw-text-pagerank")
    weights = store_once(spark, f"{state}/weights", lambda: cooccurrence.normalize(raw_text_pair_counts(spark, folder)))
    ranks = pagerank(prepare_graph(weights), rounds, RoundStore(spark, f"{state}/pagerank", RANK_SCHEMA))
    ranked = number_rows(ranks, rank_order()).select("id", "rank", "position")
    layouts.write_results(ranked, out or scratch_folder(spark, "raw-text-ranking"), "ranks", ["position"])
    return ranked


def separate_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Names that a chain of shared lines links, as groups named by their smallest member."""
    groups = connected_components(CorpusGraph(spark, folder).weights)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    return groups.join(sizes, "component").select(F.col("vertex").alias("id"), F.col("component").alias("group_id"), "size")


def community_quality_by_round(spark: SparkSession, folder: str, state: str | None = None, rounds: int = 10) -> DataFrame:
    """Number, largest size and modularity of the communities after each round of both propagations."""
    g = CorpusGraph(spark, folder, state, label_rounds=rounds)
    return communities.quality(g.label_history(), g.weights)
