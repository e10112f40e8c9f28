"""Finding dictionary names in lines of text.

``token_mentions`` is exact token matching on U+0020-separated pieces, for
segmented text.  ``raw_text_mentions`` is leftmost-longest substring matching,
for text that was never segmented.  Both keep the lines' partitioning: the
dictionary is broadcast (after a size check), so the mentions of a line stay in
the task that read the line and per-line grouping needs no further shuffle.
"""

from __future__ import annotations

from itertools import chain, islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.functions.joins import broadcast_if_small

LINE_KEY = ["file_name", "line_no"]

# The most entries compiled into one matching pattern; the pattern is shipped
# with every task, so its size is bounded.  Larger dictionaries use the join.
MAX_PATTERN_NAMES = 100_000


def token_mentions(lines: DataFrame, names: DataFrame, key=LINE_KEY) -> DataFrame:
    """One row per U+0020-separated piece that equals a dictionary entry.

    Pieces are numbered from 0; empty pieces from double or trailing spaces
    keep their index.  Returns ``key + [pos, name]``.
    """
    pieces = lines.select(*key, F.posexplode(F.split(F.col("line"), " ", -1)).alias("pos", "name"))
    return (pieces.join(broadcast_if_small(names.select("name")), "name")
            .select(*key, F.col("pos").cast("int"), "name"))


def newest_copy_only(found: DataFrame, corpus: DataFrame, key=LINE_KEY, at: str = "pos") -> DataFrame:
    """Keep the rows of ``found`` that come from the newest copy of their line.

    ``found`` holds ``key + [loaded_at, at, name]`` rows computed from every
    delivered row of ``corpus``.  Only narrow rows cross the network: the
    newest ``loaded_at`` of every line (reduced map-side, so exact copies and
    re-deliveries collapse where they were read) and the matches themselves,
    never the line text.  The join and the removal of exact copies share one
    partitioning on the line key.
    """
    newest = corpus.groupBy(*key).agg(F.max("loaded_at").alias("_newest"))
    joined = found.join(newest, [*key], "inner").where(F.col("loaded_at") == F.col("_newest"))
    return joined.dropDuplicates([*key, at]).select(*key, at, "name")


def current_token_mentions(corpus: DataFrame, names: DataFrame, key=LINE_KEY) -> DataFrame:
    """Token mentions of the newest copy of every line, from the delivered rows.

    Equal to :func:`token_mentions` over the current lines, without first
    shuffling every line's text to find its newest copy.
    """
    rows = corpus.select(*key, "loaded_at", F.coalesce(F.col("line"), F.lit("")).alias("line"))
    found = token_mentions(rows, names, key=[*key, "loaded_at"])
    return newest_copy_only(found, corpus, key)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy per-row work.

    A scan of few, small files yields fewer input partitions than cores; the
    rows are then dealt round-robin over the cluster's default parallelism.
    A scan with at least that many splits (any large input) is left as read.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def raw_text_mentions(lines: DataFrame, names: DataFrame, key=LINE_KEY,
                      max_pattern_names: int = MAX_PATTERN_NAMES) -> DataFrame:
    """Leftmost-longest, non-overlapping substring matches of dictionary entries.

    Returns ``key + [start, name]`` with a 0-based code-point ``start``.  ``key`` holds
    the line key, and may hold columns that tell copies of a line apart.

    The dictionary is compiled into one regular expression shaped as a trie
    (see :func:`trie_pattern`), so a line is scanned once, inside the JVM, in
    the task that read it: no row per character, and only matches are shuffled.  The entries are
    brought to the driver only to build that pattern, and only after their
    number has been checked; a larger dictionary is matched by
    :func:`raw_text_mentions_by_join` instead.
    """
    lines = spread_for_cpu(lines)
    probe = names.select("name").limit(max_pattern_names + 1).collect()
    if len(probe) > max_pattern_names:
        return raw_text_mentions_by_join(lines, names, key)
    entries = [r[0] for r in probe if r[0]]
    if not entries:
        return _no_matches(lines, key)
    # Each match is put between two marks, in one scan of the line, which is then cut after each
    # match.  No entry holds a mark; where the text does, another character takes its place, as
    # only the length of the text between matches counts.
    used = set().union(*entries)
    before, after, other = islice((c for c in map(chr, chain(range(1, 32), range(0xE000, 0xF900))) if c not in used), 3)
    line = F.col("line")
    unmarked = F.when(line.contains(before) | line.contains(after), F.translate(line, before + after, other + other)).otherwise(line)
    marked = F.regexp_replace(unmarked, F.lit(trie_pattern(entries)), F.lit(f"{before}$0{after}"))
    matches = (lines.where(F.length("line") > 0).withColumn("_row", F.monotonically_increasing_id())
               .select(*key, "_row", F.posexplode(F.split(marked, after, -1)).alias("_turn", "m"))
               .where(F.col("m").contains(before))
               .select(*key, "_row", "_turn", F.length(F.substring_index("m", before, 1)).alias("_gap"),
                       F.substring_index("m", before, -1).alias("name")))
    # A match starts after all gaps and matches before it and its own gap.  The shuffle on the
    # line key serves what callers do next with the matches of a line.
    so_far = Window.partitionBy(*key, "_row").orderBy("_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum(F.col("_gap") + F.length("name")).over(so_far) - F.length("name")
    return matches.repartition(*LINE_KEY).select(*key, start.cast("int").alias("start"), "name")


def trie_pattern(entries) -> str:
    """A Java regular expression matching exactly the given strings, built as a trie.

    Every character is written as a literal code point, so characters special
    in patterns match only themselves.  At each trie node the branches start
    with different characters, so at most one is followed; a node that ends an
    entry and continues into longer ones makes the continuation a greedy
    optional group, so the longest entry at a position wins and a shorter one
    is taken only when no longer one matches.  ``find`` scans positions from
    left to right and resumes after each match: leftmost-longest,
    non-overlapping matching.  Branches are found by halving the range of their
    first characters, so a position takes about as many tests as the logarithm of
    their number.  (A class of scattered characters would be tested one by one.)
    """
    trie: dict = {}
    for entry in set(entries):
        node = trie
        for ch in entry:
            node = node.setdefault(ch, {})
        node[""] = {}

    nodes, todo = [], [trie]
    while todo:
        nodes.append(node := todo.pop())
        todo.extend(node.values())
    written: dict[int, str] = {}
    for node in reversed(nodes):  # children first; no recursion, as entries may be long
        branches = [(ch, _literal(ch) + written.pop(id(child))) for ch, child in sorted(node.items()) if ch != ""]
        body = _one_of(branches) if branches else ""
        if "" in node and branches:
            body = (body if len(branches) > 1 else "(?:" + body + ")") + "?"
        written[id(node)] = body
    return "(?:" + written[id(trie)] + ")"


def _one_of(branches: list[tuple[str, str]]) -> str:
    """A pattern for any of the branches, given with their different first characters in ascending order."""
    if len(branches) == 1:
        return branches[0][1]
    if len(branches) <= 3:
        return "(?:" + "|".join(b for _, b in branches) + ")"
    half = len(branches) // 2
    return "(?:" + "|".join(f"(?=[{_literal(part[0][0])}-{_literal(part[-1][0])}]){_one_of(part)}"
                            for part in (branches[:half], branches[half:])) + ")"


def _literal(ch: str) -> str:
    if ch.isascii() and ch.isalnum():
        return ch
    return "\\x{%X}" % ord(ch)


def _no_matches(lines: DataFrame, key) -> DataFrame:
    return lines.select(*key, F.lit(0).alias("start"), F.lit("").alias("name")).limit(0)


def raw_text_mentions_by_join(lines: DataFrame, names: DataFrame, key=LINE_KEY) -> DataFrame:
    """Leftmost-longest matching for dictionaries too large for one pattern.

    Every substring whose length is the length of some entry is a candidate;
    candidates are matched against the dictionary with a hash join.  Per line,
    candidates sorted by start (longest first at equal start) are then scanned
    once: a candidate is kept when it starts at or after the end of the last kept
    one.  This emits a row per character and entry length, so it is the slow
    path, used only when the pattern would be too large.
    """
    lengths = [r[0] for r in names.select(F.length("name").alias("n")).distinct().collect()
               if r[0] and r[0] > 0]
    if not lengths:
        return _no_matches(lines, key)
    size = F.length("line")
    candidates = (lines.where(size > 0)
                  .select(*key, "line", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
                  .select(*key, "line", "start",
                          F.explode(F.array(*[F.lit(n) for n in sorted(lengths)])).alias("len"))
                  .where(F.col("start") + F.col("len") <= F.length("line"))
                  .select(*key, "start", "len", F.expr("substring(line, start + 1, len)").alias("name")))
    hits = candidates.join(broadcast_if_small(names.select("name")), "name")
    greedy = F.expr("""
        aggregate(array_sort(hits), named_struct('end', 0, 'kept', filter(hits, h -> false)),
                  (s, h) -> IF(h.start >= s.end,
                               named_struct('end', h.start - h.neg_len, 'kept', array_append(s.kept, h)),
                               s),
                  s -> s.kept)""")
    return (hits.groupBy(*key)
            .agg(F.collect_list(F.struct(F.col("start").cast("int").alias("start"),
                                         (-F.col("len")).alias("neg_len"), "name")).alias("hits"))
            .select(*key, F.explode(greedy).alias("m"))
            .select(*key, F.col("m.start").alias("start"), F.col("m.name").alias("name")))


def line_name_arrays(mentions: DataFrame, key=LINE_KEY) -> DataFrame:
    """Each line's mentioned names in piece order, repeats kept."""
    ordered = F.array_sort(F.collect_list(F.struct("pos", "name")))
    return (mentions.groupBy(*key).agg(ordered.alias("_m"))
            .select(*key, F.col("_m.name").alias("names"))
            .select(*key, "names", F.size("names").alias("mentions"),
                    F.size(F.array_distinct("names")).alias("distinct_names")))


def mention_lines(mentions: DataFrame, key=LINE_KEY) -> DataFrame:
    """The preprocessing record: each line's names joined by single spaces."""
    return (line_name_arrays(mentions, key)
            .select(*key, F.array_join("names", " ").alias("names")))
