"""Stored adjacency-list files: parsing, validation and the clean edge table.

A line reads ``src<TAB>dst:weight dst:weight ...``.  Lines are cleaned (one
trailing CR, then trailing spaces), parsed with built-in string functions and
checked; lines a graph job must not use are set aside with a reason.  Every
check is a per-line expression or a group-by on the source name or on the
cleaned text, so lines of hub names are never joined pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.functions.text import DECIMAL_PATTERN

LINE_KEY = ["file_name", "line_no"]


def clean(link_lines: DataFrame) -> DataFrame:
    """Add ``text`` (line without one trailing CR and trailing spaces) and ``src``;
    drop lines that are empty once cleaned."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), r"\r\z", ""), r" +\z", "")
    has_tab = F.instr("text", "\t") > 0
    return (link_lines.select(*LINE_KEY, text.alias("text"))
            .where(F.col("text") != "")
            .withColumn("src", F.when(has_tab, F.substring_index("text", "\t", 1)))
            .withColumn("rest", F.expr("substring(text, instr(text, '\t') + 1)")))


def clean_ranking(ranking_lines: DataFrame) -> DataFrame:
    """Cleaned lines ``src<TAB>rank<TAB>entries`` with ``rank`` as a number; ``src`` is null where the rank is no finite one."""
    c = clean(ranking_lines)
    number = F.when(F.instr("rest", "\t") > 0, F.substring_index("rest", "\t", 1))
    ranked = (c.withColumn("rank", finite_number(number)).withColumn("rest", F.expr("substring(rest, instr(rest, '\t') + 1)")))
    return ranked.withColumn("src", F.when(F.col("rank").isNotNull(), F.col("src")))


def finite_number(text) -> F.Column:
    """A decimal number as a double; null for anything else and for what no finite double holds."""
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def entries(cleaned: DataFrame) -> DataFrame:
    """Explode each cleaned line into its entries with their 0-based position."""
    pieces = F.filter(F.split("rest", " ", -1), lambda p: p != "")
    return (cleaned.where(F.col("src").isNotNull())
            .select(*LINE_KEY, "text", "src", F.posexplode(pieces).alias("pos", "entry"))
            .withColumn("colons", F.size(F.split("entry", ":", -1)) - 1)
            .withColumn("dst", F.substring_index("entry", ":", 1))
            .withColumn("num", F.substring_index("entry", ":", -1))
            .withColumn("weight", F.when(F.col("num").rlike(DECIMAL_PATTERN), F.expr("try_cast(num AS double)")))
            .withColumn("ok", (F.col("colons") == 1) & (F.col("dst") != "") & F.col("weight").isNotNull()
                        & ~F.isnan("weight") & (F.abs("weight") != F.lit(float("inf")))))


def line_checks(cleaned: DataFrame, may_be_empty: bool = False) -> DataFrame:
    """Per cleaned line: whether it is well formed, has a non-positive weight or
    repeats a target.  A line without entries is well formed only if it ``may_be_empty``."""
    e = entries(cleaned)
    per_line = e.groupBy(*LINE_KEY).agg(
        F.min(F.col("ok").cast("int")).alias("all_ok"),
        F.count(F.lit(1)).alias("n"),
        F.min("weight").alias("min_weight"),
        F.countDistinct("dst").alias("distinct_dst"))
    return (cleaned.join(per_line, LINE_KEY, "left")
            .withColumn("well_formed", F.col("src").isNotNull() & (F.col("src") != "")
                        & F.coalesce(F.col("all_ok") == 1, F.lit(may_be_empty) & (F.col("rest") == "")))
            .withColumn("non_positive", F.col("well_formed") & F.coalesce(F.col("min_weight") <= 0, F.lit(False)))
            .withColumn("repeated_target", F.col("well_formed") & F.coalesce(F.col("distinct_dst") < F.col("n"), F.lit(False))))


def parse(link_lines: DataFrame) -> DataFrame:
    """Entries of well-formed lines: file_name, line_no, pos, src, dst, weight."""
    e = entries(clean(link_lines))
    bad = e.where(~F.col("ok")).select(*LINE_KEY).distinct()
    return (e.where(F.col("src") != "").join(bad, LINE_KEY, "left_anti")
            .select(*LINE_KEY, F.col("pos").cast("int"), "src", "dst", "weight"))


def quarantine(link_lines: DataFrame) -> DataFrame:
    """Lines graph jobs must exclude, with the first reason that applies:
    malformed, non_positive_weight, repeated_target, conflicting_source, repeated_line."""
    return set_aside(clean(link_lines))


def set_aside(cleaned: DataFrame, may_be_empty: bool = False) -> DataFrame:
    """:func:`quarantine` for lines that are cleaned and split already."""
    checked = line_checks(cleaned, may_be_empty)
    first = (F.when(~F.col("well_formed"), "malformed")
             .when(F.col("non_positive"), "non_positive_weight")
             .when(F.col("repeated_target"), "repeated_target"))
    checked = checked.withColumn("reason", first)
    # Among lines that passed so far, a source with more than one distinct text
    # conflicts.  Copies collapse in a partial aggregate before the count, so a
    # source or text repeated by a third of all lines is never one task's group.
    passing = checked.where(F.col("reason").isNull())
    texts = (passing.groupBy("src", "text").agg(F.lit(1).alias("_one"))
             .groupBy("src").agg(F.count(F.lit(1)).alias("_texts")))
    checked = (checked.join(texts, "src", "left")
               .withColumn("reason", F.when(F.col("reason").isNull() & (F.col("_texts") > 1), "conflicting_source")
                           .otherwise(F.col("reason"))))
    # Identical passing lines: the first by (file_name, line_no) is kept.
    firsts = first_copies(checked.where(F.col("reason").isNull()))
    checked = (checked.join(firsts.withColumn("_first", F.lit(True)), [*LINE_KEY, "text"], "left")
               .withColumn("reason", F.when(F.col("reason").isNull() & F.col("_first").isNull(), "repeated_line")
                           .otherwise(F.col("reason"))))
    return checked.where(F.col("reason").isNotNull()).select(*LINE_KEY, "src", "reason")


def first_copies(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, text)`` of the first line, by position, of every distinct text.

    A min aggregate with a map-side partial step, so a text copied many times
    is reduced where it was read instead of in one task.
    """
    first = F.min(F.struct(*[F.col(c) for c in LINE_KEY]))
    return (lines.groupBy("text").agg(first.alias("_f"))
            .select(*[F.col(f"_f.{c}").alias(c) for c in LINE_KEY], "text"))


def kept_lines(link_lines: DataFrame) -> DataFrame:
    """Cleaned lines that pass every check: exactly one per kept source."""
    cleaned = clean(link_lines)
    return cleaned.join(quarantine(link_lines).select(*LINE_KEY), LINE_KEY, "left_anti")


def clean_edges(link_lines: DataFrame) -> DataFrame:
    """The graph jobs' edge table: entries of kept lines with the line's degree,
    plus ``pos`` (the entry's place in its line)."""
    degree = F.count(F.lit(1)).over(Window.partitionBy("src"))
    return entries(kept_lines(link_lines)).select("src", "dst", "weight", F.col("pos").cast("int"), degree.alias("degree"), *LINE_KEY)


def violations(link_lines: DataFrame) -> DataFrame:
    """Entries that break the once-in-each-direction rule: 'repeated' and 'no_reverse'.

    Identical lines count once (the first copy by position).  Only names are
    compared; a self entry is its own reverse.
    """
    parsed = parse(link_lines)
    firsts = first_copies(clean(link_lines).select(*LINE_KEY, "text")).select(*LINE_KEY)
    e = parsed.join(firsts, LINE_KEY, "left_semi")
    counts = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("occurrences"))
    reverse = counts.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    repeated = counts.where(F.col("occurrences") > 1).withColumn("reason", F.lit("repeated"))
    no_reverse = counts.join(reverse, ["src", "dst"], "left_anti").withColumn("reason", F.lit("no_reverse"))
    return repeated.unionByName(no_reverse).select("src", "dst", "reason", F.col("occurrences").cast("long"))


def weight_check(edges: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per source: entries, weight sum and whether the sum is 1 within ``tolerance``."""
    return (edges.groupBy("src").agg(F.count(F.lit(1)).alias("entries"), F.sum("weight").alias("weight_sum"))
            .withColumn("normalised", F.abs(F.col("weight_sum") - 1.0) <= tolerance))
