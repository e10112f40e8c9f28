"""Building the weighted graph from mentions.

A context is a line, a block of lines or a file.  Mentions are first reduced
to distinct (context, name); pairs are then formed inside each context and
counted with a map-side partial aggregate, so the shuffle carries at most one
row per pair and task.  For wide contexts (files) a hot context is split into
``salt`` slices by a hash of the left name, so its pairs are formed by many
tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.session import shuffle_partitions


def context_pairs(mentions: DataFrame, context, count_name: str = "cnt", salt: int = 1,
                  pairs_per_task: int | None = None) -> DataFrame:
    """Ordered pairs (src, dst) of different names sharing a context, with the
    number of contexts they share.

    ``pairs_per_task`` is for graphs with so many names that few contexts share a pair.
    Reducing their pairs before the shuffle would only fill memory; they are dealt by ``src`` to
    as many tasks as their number asks for.
    """
    context = list(context)
    ctx = [F.col(c) for c in context]
    rows = mentions.select(*ctx, "name")
    if pairs_per_task:
        size = F.col("n").cast("double")
        formed = rows.groupBy(*ctx).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(size * (size - 1))).first()[0] or 0
        tasks = max(shuffle_partitions(mentions.sparkSession), int(formed // pairs_per_task) + 1)
        rows = rows.repartition(tasks, *ctx)
    elif salt <= 1:
        # One shuffle on the context key serves the de-duplication and both
        # sides of the self-join, which then need no exchange of their own.
        rows = rows.repartition(*ctx)
    distinct = rows.dropDuplicates([*context, "name"])
    left = distinct.select(*ctx, F.col("name").alias("src"))
    right = distinct.select(*ctx, F.col("name").alias("dst"))
    on = context
    if salt > 1:
        left = left.withColumn("_salt", F.pmod(F.xxhash64("src"), F.lit(salt)))
        right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        on = [*context, "_salt"]
    pairs = left.join(right, on).where(F.col("src") != F.col("dst"))
    if pairs_per_task:
        pairs = pairs.select("src", "dst").repartition(tasks, "src")
    return (pairs.groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias(count_name)))


def normalize(pairs: DataFrame, count_name: str = "cnt") -> DataFrame:
    """Add ``weight``: the count divided by the source's total count."""
    total = F.sum(count_name).over(Window.partitionBy("src"))
    return pairs.withColumn("weight", F.col(count_name) / total)


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """One row per source: neighbours sorted by dst (binary order) and the adjacency text."""
    from relgraph.functions.text import adjacency_text
    neighbors = F.array_sort(F.collect_list(F.struct("dst", "weight")))
    return (edges.groupBy(F.col("src").alias("id")).agg(neighbors.alias("neighbors"))
            .withColumn("line", adjacency_text("id", "neighbors")))


def vertex_degrees(edges: DataFrame, count_name: str = "cnt") -> DataFrame:
    """Degree, total count and strongest neighbour (ties to the smallest dst)."""
    return (edges.groupBy(F.col("src").alias("id"))
            .agg(F.count(F.lit(1)).alias("degree"), F.sum(count_name).cast("long").alias("strength"),
                 F.min_by("dst", F.struct(-F.col(count_name), F.col("dst"))).alias("top_neighbor")))


def top_pairs(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The k strongest unordered pairs, ties by names; numbered from 1."""
    unordered = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("name_a"), F.col("dst").alias("name_b"), "cnt")
    order = [F.col("cnt").desc(), F.col("name_a"), F.col("name_b")]
    # A top-k: each task keeps its k best before one task merges them, so the
    # single-partition numbering below sees at most k rows.
    best = unordered.orderBy(*order).limit(k)
    return (best.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
            .select("position", "name_a", "name_b", "cnt"))


def top_neighbors(edges: DataFrame, k: int = 5) -> DataFrame:
    """Each source's k strongest neighbours, by count then dst."""
    w = Window.partitionBy("src").orderBy(F.col("cnt").desc(), F.col("dst"))
    return (edges.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select(F.col("src").alias("id"), F.col("position").cast("int"),
                    F.col("dst").alias("neighbor"), "cnt", "weight"))
