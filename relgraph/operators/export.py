"""Graph export tables: numbered nodes and edges resolved to node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions.joins import broadcast_if_small
from relgraph.functions.numbering import number_rows


def nodes(communities: DataFrame) -> DataFrame:
    """One node per distinct id, numbered from 1 in position order; a repeated id
    keeps its first occurrence's number and class."""
    first = (communities.groupBy("id")
             .agg(F.min_by(F.struct("community", "rank", "position"), "position").alias("f"))
             .select("id", "f.*"))
    return (number_rows(first, ["position", "id"], name="node_id")
            .select("node_id", F.col("id").alias("label"), F.col("community").alias("class"),
                    F.col("rank").alias("pagerank")))


def edges(weights: DataFrame, node_table: DataFrame) -> DataFrame:
    """Every (src, dst) entry with both ends resolved to node ids, numbered from 1
    by (src, dst); an endpoint without a node is an error."""
    ids = broadcast_if_small(node_table.select(F.col("label").alias("name"), "node_id"))
    resolved = (weights.select("src", "dst", "weight")
                .join(ids.withColumnRenamed("name", "src").withColumnRenamed("node_id", "source"), "src", "left")
                .join(ids.withColumnRenamed("name", "dst").withColumnRenamed("node_id", "target"), "dst", "left"))
    missing = resolved.where(F.col("source").isNull() | F.col("target").isNull()).limit(1).count()
    if missing:
        raise ValueError("an edge endpoint has no node")
    return (number_rows(resolved, ["src", "dst"], name="edge_id")
            .select("edge_id", "source", "target", F.col("weight").cast("float").alias("weight")))
