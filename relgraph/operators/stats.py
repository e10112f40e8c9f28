"""Profiles of names, files and ranks.

Distinct counts are computed as chains of group-bys (line, then file, then
name) rather than several ``countDistinct`` in one aggregate, so each step
is a partial-then-final aggregation and no step replicates its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.functions.text import author_of, is_blank


def name_mention_counts(names: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per dictionary entry: mentions, distinct lines and distinct files (zeros when absent)."""
    per_line = mentions.groupBy("name", "file_name", "line_no").agg(F.count(F.lit(1)).alias("m"))
    per_file = per_line.groupBy("name", "file_name").agg(F.sum("m").alias("m"), F.count(F.lit(1)).alias("l"))
    per_name = per_file.groupBy("name").agg(F.sum("m").alias("mentions"), F.sum("l").alias("lines"),
                                            F.count(F.lit(1)).alias("files"))
    return (names.select("name").join(per_name, "name", "left")
            .select("name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                              for c in ("mentions", "lines", "files")]))


def file_mention_stats(current: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, mention lines, mentions, distinct names,
    longest line in code points, deliveries and last load time."""
    lines = current.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_blank("line"), 1)).alias("empty_lines"),
        F.max(F.length("line")).cast("long").alias("max_line_chars"),
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.max("loaded_at").alias("last_loaded_at"))
    per_line = mentions.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("m"))
    by_file = per_line.groupBy("file_name").agg(F.count(F.lit(1)).alias("mention_lines"),
                                                F.sum("m").alias("mentions"))
    distinct_names = (mentions.select("file_name", "name").distinct()
                      .groupBy("file_name").agg(F.count(F.lit(1)).alias("distinct_names")))
    out = lines.join(by_file, "file_name", "left").join(distinct_names, "file_name", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select("file_name", F.col("lines").cast("long"), F.col("empty_lines").cast("long"),
                      zero("mention_lines"), zero("mentions"), zero("distinct_names"),
                      "max_line_chars", "deliveries", "last_loaded_at")


def name_span_per_file(mentions: DataFrame) -> DataFrame:
    """First and last mentioning line, distinct lines and mentions per (name, file)."""
    per_line = mentions.groupBy("name", "file_name", "line_no").agg(F.count(F.lit(1)).alias("m"))
    return per_line.groupBy("name", "file_name").agg(
        F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).alias("lines"), F.sum("m").cast("long").alias("mentions"))


def mentions_by_author(mentions: DataFrame) -> DataFrame:
    """Mentions and files per (author, name), with the share of the author's mentions."""
    per_file = (mentions.withColumn("author", author_of("file_name"))
                .groupBy("author", "name", "file_name").agg(F.count(F.lit(1)).alias("m")))
    per_name = per_file.groupBy("author", "name").agg(F.sum("m").cast("long").alias("mentions"),
                                                      F.count(F.lit(1)).alias("files"))
    share = F.col("mentions") / F.sum("mentions").over(Window.partitionBy("author"))
    return per_name.withColumn("share", share)


def rank_quantiles(ranks: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 100_000) -> DataFrame:
    """Approximate percentiles of the rank distribution; each value is one of the ranks.

    The relative rank error is at most ``1 / accuracy`` of the row count.
    """
    values = F.percentile_approx("rank", list(probabilities), accuracy)
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return (ranks.agg(values.alias("v"))
            .select(F.explode(F.arrays_zip(ps.alias("p"), F.col("v").alias("value"))).alias("z"))
            .select(F.col("z.p").alias("p"), F.col("z.value").alias("value")))


def name_reach_estimate(mentions: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Sketch estimates of distinct lines and files per mentioned name."""
    def distinct(*columns):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*columns), log2_buckets)).cast("double")

    return mentions.groupBy("name").agg(distinct("file_name", "line_no").alias("approx_lines"), distinct("file_name").alias("approx_files"))


def one_row(metrics: dict) -> DataFrame:
    """Combine single-value aggregates into one row without a cross join:
    each metric becomes a tagged row of a union, then one grouped pivot."""
    parts = [df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast("long").alias("value"))
             for name, df in metrics.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.coalesce(F.max(F.when(F.col("metric") == name, F.col("value"))), F.lit(0))
                       .cast("long").alias(name) for name in metrics])
