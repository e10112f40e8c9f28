"""Input tables, always read with an explicit schema (no inference at scale).

``corpus_lines``  one row per delivered physical line of a novel file.
``name_list``     the character dictionary, one raw line per row.
``link_lines``    lines of stored adjacency-list files.
``segmented_lines``  lines of unsegmented files after a word segmenter.
``documents``     free text documents, one text per row.
``lineitem``      order lines, used as a basket graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.session import scratch_folder
from relgraph.sources.rounds import store_once

CORPUS_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

NAME_LIST_SCHEMA = T.StructType([T.StructField("name", T.StringType())])

LINK_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
])

LINEITEM_SCHEMA = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table of ``folder`` with only the columns of ``schema``."""
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines", CORPUS_LINES_SCHEMA)


def read_name_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_list", NAME_LIST_SCHEMA)


def read_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_lines", LINK_LINES_SCHEMA)


def read_segmented_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "segmented_lines", LINK_LINES_SCHEMA)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", DOCUMENTS_SCHEMA)


def read_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lineitem", LINEITEM_SCHEMA)


def read_corpus_text(spark: SparkSession, path: str, glob: str | None = None, stored: str | None = None) -> DataFrame:
    """Read a folder of plain-text files into ``(file_path, file_name, line_no, line)``.

    A line ends at LF, CR or CRLF; a byte-order mark that opens a file is dropped, all other text
    stays as it is.  ``glob`` filters file names before anything is read (for instance an
    author's pen-name prefix); subfolders are read too.

    Large files are read in splits by many tasks.  The lines are stored once as a table, at
    ``stored`` or in a new folder, since how files are split may differ the next time they are read.
    There each split's lines are counted, which gives every line its 0-based place in its file.
    A table that an earlier run stored is used again.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)

    def as_read() -> DataFrame:
        return reader.text(path).select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
                                        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
                                        F.col("value").alias("line"))

    lines = store_once(spark, stored or scratch_folder(spark, "corpus-text"), as_read)
    splits = lines.groupBy("file_path", "block").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    places = splits.select("file_path", "block", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    name = F.url_decode(F.replace(F.col("file_name"), F.lit("+"), F.lit("%2B")))
    return lines.join(places, ["file_path", "block"]).select("file_path", name.alias("file_name"), (F.col("row") + F.col("shift")).alias("line_no"), "line")


def read_dictionary_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text dictionary file, one raw entry per line, as ``name``."""
    return spark.read.text(path).select(F.col("value").alias("name"))
