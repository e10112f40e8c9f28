"""The corpus graph: from delivered novel lines and the name list to a
normalised co-occurrence graph, its PageRank and its communities.

Stages, each planned lazily and computed at most once per :class:`CorpusGraph`:

1. current lines: the newest copy of every physical line (one hash aggregation);
2. dictionary: distinct non-blank entries, kept exactly as written;
3. token mentions: pieces of a line equal to an entry (broadcast hash join),
   found in every delivered row where it was read; only the matches and one
   time stamp per line are shuffled to keep the newest copy, never the text;
4. pair counts: lines shared by each ordered pair of different names;
5. normalised weights: each source's counts scaled to sum to 1 (checkpointed,
   because every later stage reads it);
6. PageRank (10 rounds) and the two label propagations (5 rounds), each round
   stored under the session's checkpoint folder so a stopped run can resume.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.functions.numbering import number_rows
from relgraph.operators import communities, cooccurrence, corpus, dictionary, lpa, mentions
from relgraph.operators.pagerank import RANK_SCHEMA, pagerank, prepare_graph, rank_order
from relgraph.session import scratch_folder
from relgraph.sources import tables
from relgraph.sources.rounds import RoundStore, store_once

DAMPING = 0.85
RANK_ROUNDS = 10
LPA_ROUNDS = 5
LINE = ["file_name", "line_no"]


class CorpusGraph:
    """All stages of the corpus graph over one folder of input tables.

    ``state`` is the folder where the graph and each round of the iterative stages
    are stored; by default a new folder under the session's checkpoint folder.  A
    run with the same folder continues after the last stored round, without
    reading the text again.
    """

    def __init__(self, spark: SparkSession, folder: str, state: str | None = None,
                 rank_rounds: int = RANK_ROUNDS, label_rounds: int = LPA_ROUNDS):
        self.spark = spark
        self.folder = folder
        self.rank_rounds, self.label_rounds = rank_rounds, label_rounds
        self.state = state or scratch_folder(spark, "corpus-graph")

    # -- text to graph --
    @cached_property
    def corpus_lines(self) -> DataFrame:
        return tables.read_corpus_lines(self.spark, self.folder)

    @cached_property
    def current_lines(self) -> DataFrame:
        return corpus.current_lines(self.corpus_lines)

    @cached_property
    def name_list(self) -> DataFrame:
        return tables.read_name_list(self.spark, self.folder)

    @cached_property
    def names(self) -> DataFrame:
        return dictionary.load_dictionary(self.name_list)

    @cached_property
    def token_mentions(self) -> DataFrame:
        return mentions.current_token_mentions(self.corpus_lines, self.names)

    @cached_property
    def raw_mentions(self) -> DataFrame:
        rows = self.corpus_lines.select(*LINE, "loaded_at", F.coalesce(F.col("line"), F.lit("")).alias("line"))
        found = mentions.raw_text_mentions(rows, self.names, key=[*LINE, "loaded_at"])
        return mentions.newest_copy_only(found, self.corpus_lines, LINE, at="start")

    @cached_property
    def pair_counts(self) -> DataFrame:
        return cooccurrence.context_pairs(self.token_mentions, LINE)

    @cached_property
    def weights(self) -> DataFrame:
        return store_once(self.spark, f"{self.state}/weights",
                          lambda: cooccurrence.normalize(self.pair_counts).select("src", "dst", "cnt", "weight"))

    @cached_property
    def vertices(self) -> DataFrame:
        return self.weights.select(F.col("src").alias("id")).distinct()

    @cached_property
    def degrees(self) -> DataFrame:
        return cooccurrence.vertex_degrees(self.weights)

    # -- ranking --
    def rank_store(self) -> RoundStore:
        return RoundStore(self.spark, f"{self.state}/pagerank", RANK_SCHEMA)

    def run_pagerank(self, iterations: int | None = None) -> DataFrame:
        return pagerank(prepare_graph(self.weights), iterations or self.rank_rounds, self.rank_store(), DAMPING)

    @cached_property
    def ranks(self) -> DataFrame:
        return self.run_pagerank()

    @cached_property
    def ranked(self) -> DataFrame:
        """Ranks with 1-based positions: rank (9 decimals) descending, then id."""
        return number_rows(self.ranks, rank_order()).select("id", "rank", "position")

    # -- communities --
    def label_store(self, variant: str) -> RoundStore:
        seeds = f"ranks-{self.rank_rounds}" if variant == "ordered" else "names"
        return RoundStore(self.spark, f"{self.state}/labels/variant={variant}/seeds={seeds}", lpa.LABEL_SCHEMA)

    @cached_property
    def vote_graph(self) -> lpa.VoteGraph:
        return lpa.VoteGraph(self.weights, "cnt")

    @cached_property
    def seeds_by_name(self) -> DataFrame:
        return lpa.seeds_by_name(self.vertices)

    @cached_property
    def seeds_by_rank(self) -> DataFrame:
        return lpa.seeds_by_rank(self.ranks)

    def run_sync(self, iterations: int | None = None, trace=None) -> DataFrame:
        return lpa.propagate(self.vote_graph, self.seeds_by_name, iterations or self.label_rounds,
                             self.label_store("sync"), ordered=False, trace=trace)

    def run_ordered(self, iterations: int | None = None, trace=None) -> DataFrame:
        return lpa.propagate(self.vote_graph, self.seeds_by_rank, iterations or self.label_rounds,
                             self.label_store("ordered"), ordered=True, trace=trace)

    @cached_property
    def sync_labels(self) -> DataFrame:
        return self.run_sync()

    @cached_property
    def ordered_labels(self) -> DataFrame:
        return self.run_ordered()

    @cached_property
    def communities_by_degree(self) -> DataFrame:
        return communities.by_degree(self.sync_labels, self.degrees)

    @cached_property
    def communities_by_rank(self) -> DataFrame:
        return communities.by_rank(self.ordered_labels, self.ranks)

    def label_history(self) -> DataFrame:
        """All rounds of both variants as (variant, round, id, label)."""
        self.sync_labels, self.ordered_labels
        parts = [self.label_store(v).history(self.label_rounds).select(F.lit(v).alias("variant"), "round", "id", "label")
                 for v in ("sync", "ordered")]
        return parts[0].unionByName(parts[1])

    def rank_history(self) -> DataFrame:
        self.ranks
        return self.rank_store().history(self.rank_rounds)


class TextFolderGraph(CorpusGraph):
    """The same stages over a folder of plain-text files, in which every line is current.

    ``names`` is a dictionary as :func:`relgraph.operators.dictionary.load_dictionary` returns it.
    """

    def __init__(self, spark: SparkSession, folder: str, names: DataFrame, state: str | None = None,
                 rank_rounds: int = RANK_ROUNDS, label_rounds: int = LPA_ROUNDS):
        super().__init__(spark, folder, state, rank_rounds, label_rounds)
        self.names = names

    @cached_property
    def current_lines(self) -> DataFrame:
        return tables.read_corpus_text(self.spark, self.folder, stored=f"{self.state}/lines")

    @cached_property
    def token_mentions(self) -> DataFrame:
        # Files in different subfolders may share a name.
        lines = self.current_lines.select(F.col("file_path").alias("file_name"), "line_no", "line")
        return mentions.token_mentions(lines, self.names, LINE)
