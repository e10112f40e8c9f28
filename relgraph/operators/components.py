"""Connected components of a graph given as undirected edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.session import scratch_folder


def _stored(spark: SparkSession, edges: DataFrame, folder: str, step: int) -> tuple[DataFrame, tuple]:
    """Write the edges, read them back, and sum them up to see whether a step changed any."""
    path = f"{folder}/step={step}"
    edges.write.parquet(path)
    stored = spark.read.schema(edges.schema).parquet(path)
    total = stored.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return stored, tuple(total)


def connected_components(edges: DataFrame, source: str = "src", target: str = "dst") -> DataFrame:
    """Each vertex of ``edges`` with the smallest vertex it can reach, as ``(vertex, component)``.

    Edges are taken as undirected; loops, copies and edges with a null end are harmless and
    change nothing.  Every step hangs the neighbours of each vertex on the smallest of them,
    first the larger ones, then the smaller ones, until only stars are left.  That takes about
    as many steps as the logarithm of the longest chain.  Minima are reduced where rows are
    read, and the joins can be split, so a vertex may have any share of the edges.
    """
    spark, folder = edges.sparkSession, scratch_folder(edges.sparkSession, "components")
    u, v = F.col(f"`{source}`"), F.col(f"`{target}`")
    # Each edge once, from the larger vertex to the smaller.
    pairs = edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    pairs, before = _stored(spark, pairs, folder, 0)
    step = 0
    while before[0]:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        step += 1
        pairs, now = _stored(spark, smaller.union(least).distinct(), folder, step)
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(roots)
