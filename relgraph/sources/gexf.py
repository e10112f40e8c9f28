"""GEXF export: an undirected graph document for graph viewers.

Elements are rendered by executors with built-in string functions; the header,
node, edge and footer lines are written by one global sort on (section, id),
so the part files of the output folder, concatenated in name order, form one
well-formed document.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Characters that no XML document may hold.
_NOT_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def xml_escape(c) -> F.Column:
    """Text for an attribute; a replacement character stands for what XML can't hold."""
    c = F.regexp_replace(c, _NOT_IN_XML, "\N{REPLACEMENT CHARACTER}")
    for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        c = F.replace(c, F.lit(raw), F.lit(ent))
    return c


def _text(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")


def gexf_lines(nodes: DataFrame, edges: DataFrame, creator: str, description: str,
               last_modified: str) -> DataFrame:
    """Every line of the document as ``(section, seq, value)``.

    ``nodes``: node_id, label, class, pagerank.  ``edges``: edge_id, source,
    target, weight.  Metadata are arguments so that output is reproducible.
    """
    spark = nodes.sparkSession
    head = [
        '<?xml version="1.0" encoding="UTF-8"?>',
        '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
        f'  <meta lastmodifieddate="{_text(last_modified)}">',
        f"    <creator>{_text(creator)}</creator>",
        f"    <description>{_text(description)}</description>",
        "  </meta>",
        '  <graph defaultedgetype="undirected" mode="static">',
        '    <attributes class="node" mode="static">',
        '      <attribute id="0" title="Class" type="integer"/>',
        '      <attribute id="1" title="PageRank" type="double"/>',
        "    </attributes>",
        "    <nodes>",
    ]
    middle = ["    </nodes>", "    <edges>"]
    tail = ["    </edges>", "  </graph>", "</gexf>"]

    def fixed(section, lines):
        return spark.createDataFrame([(section, i, v) for i, v in enumerate(lines)],
                                     "section int, seq long, value string")

    node_lines = nodes.select(
        F.lit(1).alias("section"), F.col("node_id").cast("long").alias("seq"),
        F.concat(F.lit('      <node id="'), F.col("node_id").cast("string"), F.lit('" label="'),
                 xml_escape("label"), F.lit('"><attvalues><attvalue for="0" value="'),
                 F.col("class").cast("string"), F.lit('"/><attvalue for="1" value="'),
                 F.col("pagerank").cast("string"), F.lit('"/></attvalues></node>')).alias("value"))
    edge_lines = edges.select(
        F.lit(3).alias("section"), F.col("edge_id").cast("long").alias("seq"),
        F.concat(F.lit('      <edge id="'), F.col("edge_id").cast("string"), F.lit('" source="'),
                 F.col("source").cast("string"), F.lit('" target="'), F.col("target").cast("string"),
                 F.lit('" weight="'), F.col("weight").cast("string"), F.lit('"/>')).alias("value"))
    return (fixed(0, head).unionByName(node_lines).unionByName(fixed(2, middle))
            .unionByName(edge_lines).unionByName(fixed(4, tail)))


def write_gexf(nodes: DataFrame, edges: DataFrame, path: str, creator: str = "relgraph",
               description: str = "name co-occurrence graph", last_modified: str = "1970-01-01") -> DataFrame:
    """Write the document to a new folder; returns its lines as written."""
    lines = gexf_lines(nodes, edges, creator, description, last_modified)
    lines.orderBy("section", "seq").select("value").write.mode("errorifexists").text(path)
    return lines
