"""Communities from final labels: dense numbering, ordering and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions.numbering import dense_number, number_rows


def by_degree(labels: DataFrame, degrees: DataFrame) -> DataFrame:
    """Communities numbered from 0; members by descending degree, then id."""
    numbered = dense_number(labels.select("id", "label"), "label", "community", start=0)
    joined = numbered.join(degrees.select("id", "degree"), "id", "left") \
        .withColumn("degree", F.coalesce(F.col("degree"), F.lit(0)).cast("long"))
    order = [F.col("community"), F.col("degree").desc(), F.col("id")]
    return number_rows(joined, order).select("id", "community", "degree", "position")


def by_rank(labels: DataFrame, ranks: DataFrame) -> DataFrame:
    """Communities numbered from 1; members by descending rank (9 decimals), then id."""
    numbered = dense_number(labels.select("id", "label"), "label", "community", start=1)
    joined = numbered.join(ranks.select("id", "rank"), "id", "left")
    order = [F.col("community"), F.round(F.col("rank"), 9).desc(), F.col("id")]
    return number_rows(joined, order).select("id", "community", "rank", "position")


def members(communities: DataFrame) -> DataFrame:
    """One row per community: size, members in position order joined by ', ', leader."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "id")))
    return (communities.groupBy("community").agg(ordered.alias("_m"))
            .select("community", F.size("_m").cast("long").alias("size"),
                    F.array_join(F.col("_m.id"), ", ").alias("members"),
                    F.col("_m")[0]["id"].alias("leader")))


def sizes(communities: DataFrame, mention_counts: DataFrame, variant: str) -> DataFrame:
    """Size, summed member mentions and leader (smallest position) per community."""
    joined = communities.join(mention_counts.select(F.col("name").alias("id"), "mentions"), "id", "left")
    return (joined.groupBy("community")
            .agg(F.count(F.lit(1)).alias("size"),
                 F.coalesce(F.sum("mentions"), F.lit(0)).cast("long").alias("mentions"),
                 F.min_by("id", "position").alias("leader"))
            .select(F.lit(variant).alias("variant"), "community", "size", "mentions", "leader"))


def bridges(pairs: DataFrame, communities: DataFrame) -> DataFrame:
    """Ties between different communities: name pairs and summed counts per community pair."""
    c = communities.select("id", "community")
    a = c.select(F.col("id").alias("src"), F.col("community").alias("ca"))
    b = c.select(F.col("id").alias("dst"), F.col("community").alias("cb"))
    once = pairs.where(F.col("src") < F.col("dst"))
    linked = once.join(a, "src").join(b, "dst").where(F.col("ca") != F.col("cb"))
    return (linked.groupBy(F.least("ca", "cb").alias("community_a"), F.greatest("ca", "cb").alias("community_b"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("cnt").cast("long").alias("cnt")))


def agreement(sync: DataFrame, ordered: DataFrame) -> DataFrame:
    """Vertices shared by each (sync community, ordered community), with both sizes."""
    s = sync.select("id", F.col("community").alias("sync_community"))
    o = ordered.select("id", F.col("community").alias("ordered_community"))
    shared = s.join(o, "id").groupBy("sync_community", "ordered_community").agg(F.count(F.lit(1)).alias("shared"))
    s_size = s.groupBy("sync_community").agg(F.count(F.lit(1)).alias("sync_size"))
    o_size = o.groupBy("ordered_community").agg(F.count(F.lit(1)).alias("ordered_size"))
    return shared.join(s_size, "sync_community").join(o_size, "ordered_community") \
        .select("sync_community", "ordered_community", "shared", "sync_size", "ordered_size")


def quality(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per variant and round: communities, vertices of the largest, and modularity.

    ``history`` has (variant, round, id, label), ``pairs`` (src, dst, cnt) in both directions.
    Modularity compares the share of shared lines within communities with the share expected
    by chance: ``inside / total - (all / total) ** 2``, summed over labels.  Only sums per label
    leave the tasks.
    """
    run = ["variant", "round"]
    label_of = history.select(*run, F.col("id").alias("src"), F.col("label").alias("src_label"))
    other = history.select(*run, F.col("id").alias("dst"), F.col("label").alias("dst_label"))
    ties = (pairs.select("src", "dst", "cnt").join(label_of, "src").join(other, [*run, "dst"])
            .groupBy(*run, F.col("src_label").alias("label"))
            .agg(F.sum("cnt").alias("all"), F.sum(F.when(F.col("src_label") == F.col("dst_label"), F.col("cnt")).otherwise(0)).alias("inside")))
    total = F.sum("all")
    modularity = F.sum("inside") / total - F.sum(F.col("all").cast("double") ** 2) / total.cast("double") ** 2
    sizes = history.groupBy(*run, "label").agg(F.count("*").alias("size")).groupBy(*run).agg(
        F.count("*").alias("communities"), F.max("size").alias("largest"))
    return sizes.join(ties.groupBy(*run).agg(modularity.alias("modularity")), run).select(*run, "communities", "largest", "modularity")
