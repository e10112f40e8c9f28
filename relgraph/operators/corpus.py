"""Corpus hygiene: one current copy per physical line, and what is set aside.

Lines are re-delivered: exact copies, and later copies of the same
``(file_name, line_no)`` with a newer ``loaded_at``.  The newest copy wins.
Everything here is one hash aggregation on the physical-line key with a
map-side partial aggregate, so a hot file is spread over all tasks by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["file_name", "line_no"]


def current_lines(corpus: DataFrame) -> DataFrame:
    """One row per physical line: its newest text, that time and the delivery count.

    Null text becomes the empty string; text is otherwise kept byte for byte.
    """
    latest = F.max(F.struct(F.col("loaded_at"), F.coalesce(F.col("line"), F.lit(""))))
    return (corpus.groupBy(*LINE_KEY)
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("deliveries"))
            .select(*LINE_KEY,
                    F.col("_latest.col2").alias("line"),
                    F.col("_latest.loaded_at").alias("loaded_at"),
                    "deliveries"))


def quarantine(corpus: DataFrame) -> DataFrame:
    """Rows a mining job must not use as they are, one row per set-aside group.

    Groups are rows equal in ``(file_name, line_no, loaded_at)``.  The first
    reason that applies: ``null_text`` (all rows), ``superseded`` by a newer
    copy of the line (all rows), ``exact_copy`` (all rows but one).
    """
    # One shuffle on the line key serves both the group count and the window.
    groups = (corpus.repartition(*LINE_KEY).groupBy(*LINE_KEY, "loaded_at")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.max(F.col("line").isNull().cast("int")).alias("null_text")))
    newest = F.max("loaded_at").over(_line_window())
    flagged = groups.withColumn("_newest", newest)
    reason = (F.when(F.col("null_text") == 1, F.lit("null_text"))
              .when(F.col("loaded_at") < F.col("_newest"), F.lit("superseded"))
              .when(F.col("n") > 1, F.lit("exact_copy")))
    rows = F.when(F.col("null_text") == 1, F.col("n")) \
        .when(F.col("loaded_at") < F.col("_newest"), F.col("n")) \
        .otherwise(F.col("n") - 1)
    return (flagged.select(*LINE_KEY, "loaded_at", reason.alias("reason"), rows.cast("long").alias("rows"))
            .where(F.col("reason").isNotNull()))


def kept_rows(corpus: DataFrame) -> DataFrame:
    """The rows left after :func:`quarantine`: at most one per physical line, never null.

    A line whose newest copy is null has none: its older copies are superseded.
    """
    newest = F.max("loaded_at").over(_line_window())
    return (corpus.repartition(*LINE_KEY)
            .dropDuplicates([*LINE_KEY, "loaded_at"])
            .withColumn("_newest", newest)
            .where((F.col("loaded_at") == F.col("_newest")) & F.col("line").isNotNull())
            .drop("_newest"))


def _line_window():
    from pyspark.sql import Window
    return Window.partitionBy(*LINE_KEY)


def prefix_filter(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose name starts with ``prefix``, byte for byte."""
    if prefix == "":
        return lines
    return lines.where(F.col("file_name").startswith(prefix))
