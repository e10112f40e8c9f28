"""Tab-separated result layouts: ordered part files that a later stage reads back.

Layouts (columns in file order):

==================  =============================================
``mentions``        names
``adjacency``       id, neighbors
``ranks``           id, rank
``ranks_adjacency`` id, rank, neighbors
``communities``     id, community
``communities_ranks`` id, community, rank
==================  =============================================

``neighbors`` is written as ``dst:weight`` entries separated by single spaces.
In names a line feed is written as ``\\n`` and, where a row has more than one column, a tab
as ``\\t``.  A backslash stays as it is, unless an n, s or t follows: then it is written as
``\\s``.  Reading undoes this.
Doubles are written with enough digits to read back bit for bit.  Rows are
written in the given order by a global sort, so the part files, taken in name
order, hold the rows in that order.  Writing never overwrites: an existing
folder is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEIGHBORS = T.ArrayType(T.StructType([T.StructField("dst", T.StringType()),
                                      T.StructField("weight", T.DoubleType())]))

LAYOUTS = {
    "mentions": [("names", T.StringType())],
    "adjacency": [("id", T.StringType()), ("neighbors", NEIGHBORS)],
    "ranks": [("id", T.StringType()), ("rank", T.DoubleType())],
    "ranks_adjacency": [("id", T.StringType()), ("rank", T.DoubleType()), ("neighbors", NEIGHBORS)],
    "communities": [("id", T.StringType()), ("community", T.LongType())],
    "communities_ranks": [("id", T.StringType()), ("community", T.LongType()), ("rank", T.DoubleType())],
}

# What stands for a character in a name.  The backslash is escaped first, where it could be misread, and read last.
_ESCAPES = {"\\": "\\s", "\n": "\\n", "\t": "\\t"}


def _escaped(name: F.Column, columns: int) -> F.Column:
    name = F.regexp_replace(name, r"\\(?=[nst])", r"\\s")
    for character in "\n\t" if columns > 1 else "\n":
        name = F.replace(name, F.lit(character), F.lit(_ESCAPES[character]))
    return name


def _unescaped(text: F.Column) -> F.Column:
    for character, written in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(written), F.lit(character))
    return text


def layout_schema(layout: str) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in LAYOUTS[layout]])


def _field_text(name: str, dtype, columns: int) -> F.Column:
    if dtype == NEIGHBORS:
        entries = F.transform(F.col(name), lambda e: F.concat(_escaped(e["dst"], columns), F.lit(":"), e["weight"].cast("string")))
        return F.array_join(entries, " ")
    return _escaped(F.col(name), columns) if dtype == T.StringType() else F.col(name).cast("string")


def write_results(df: DataFrame, path: str, layout: str, order) -> None:
    """Write ``df`` in ``layout`` as text lines sorted by ``order`` to a new folder."""
    fields = LAYOUTS[layout]
    text = F.concat_ws("\t", *[_field_text(n, t, len(fields)) for n, t in fields])
    sort = [F.col(c) if isinstance(c, str) else c for c in order]
    df.orderBy(*sort).select(text.alias("value")).write.mode("errorifexists").text(path)


def parse_neighbors(c) -> F.Column:
    pieces = F.filter(F.split(c, " ", -1), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(_unescaped(F.regexp_extract(p, "(?s)^(.*):", 1)).alias("dst"),
                                                  F.substring_index(p, ":", -1).cast("double").alias("weight")))


def read_results(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read a folder written by :func:`write_results` with the layout's schema."""
    fields = LAYOUTS[layout]
    parts = F.split(F.col("value"), "\t", len(fields))  # a single column is the whole line
    cols = []
    for i, (name, dtype) in enumerate(fields):
        piece = parts.getItem(i)
        if dtype == NEIGHBORS:
            piece = parse_neighbors(piece)
        cols.append((_unescaped(piece) if dtype == T.StringType() else piece.cast(dtype)).alias(name))
    return spark.read.text(path, lineSep="\n").select(*cols)
