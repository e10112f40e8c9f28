"""Relationships by chapter.

A line's chapter is the number of headings up to it, a running count along its file.
Files differ in size without limit, so no task counts along a whole file: lines are
counted within ranges of line numbers, and each range starts from the sum of the ranges
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.session import cut_lineage

LINE_KEY = ["file_name", "line_no"]
#: 第, a number in Chinese or Arabic digits, 回.
HEADING = "^第[〇零一二三四五六七八九十百千0123456789]+回"
#: Line numbers that one task counts along.
RANGE_LINES = 1 << 16


def heading_lines(corpus: DataFrame) -> DataFrame:
    """The lines whose newest copy is a chapter heading; only a flag for each copy is shuffled, no text."""
    is_heading = F.coalesce(F.col("line").rlike(HEADING), F.lit(False))
    newest = F.max(F.struct("loaded_at", is_heading.alias("heading")))
    return corpus.groupBy(*LINE_KEY).agg(newest.alias("newest")).where("newest.heading").select(*LINE_KEY)


def running_count(rows: DataFrame, flag: str, name: str, range_lines: int = RANGE_LINES) -> DataFrame:
    """Add ``name``: how many lines of the same file, up to and including this one, have ``flag`` 1, not 0.

    ``rows`` has one row a line; it is stored once, as it is read twice.
    """
    stored = cut_lineage(rows.withColumn("_range", F.floor(F.col("line_no") / range_lines)))
    earlier = Window.partitionBy("file_name").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy("file_name", "_range").agg(F.sum(flag).alias("_sum"))
              .select("file_name", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy("file_name", "_range").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (stored.withColumn("_within", F.sum(flag).over(within)).join(starts, ["file_name", "_range"])
            .withColumn(name, (F.col("_start") + F.col("_within")).cast("long")).drop("_range", "_start", "_within"))


def pairs_by_chapter(mentions: DataFrame, headings: DataFrame, range_lines: int = RANGE_LINES) -> DataFrame:
    """Lines that each pair of names shares in each chapter, and in its file up to that chapter.

    Returns file_name, chapter, name_a, name_b (the smaller name first), cnt and total.
    """
    named = mentions.select(*LINE_KEY, "name", F.lit(0).alias("heading"))
    lines = (named.unionByName(headings.select(*LINE_KEY, F.lit(None).cast("string").alias("name"), F.lit(1).alias("heading")))
             .groupBy(*LINE_KEY).agg(F.max("heading").alias("heading"), F.collect_set("name").alias("names"))
             .where((F.col("heading") == 1) | (F.size("names") > 1)))
    placed = running_count(lines, "heading", "chapter", range_lines)
    pairs = (placed.select("file_name", "chapter", "names", F.explode("names").alias("name_a"))
             .select("file_name", "chapter", "name_a", F.explode("names").alias("name_b")).where("name_a < name_b"))
    counted = pairs.groupBy("file_name", "chapter", "name_a", "name_b").agg(F.count("*").alias("cnt"))
    so_far = Window.partitionBy("file_name", "name_a", "name_b").orderBy("chapter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("total", F.sum("cnt").over(so_far))
