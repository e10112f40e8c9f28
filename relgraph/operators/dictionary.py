"""The character dictionary: loading it as a set, and reporting entries that
cannot match as intended.

Entries are exact strings: never trimmed or normalised, because matching in
the text is exact.  Blank lines are dropped, repeats collapse.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.functions.joins import broadcast_if_small
from relgraph.functions.text import has_edge_space, is_blank, strip_space_and_bom


def load_dictionary(name_list: DataFrame) -> DataFrame:
    """Distinct non-blank entries, exactly as written."""
    return name_list.where(F.col("name").isNotNull() & ~is_blank("name")).select("name").distinct()


@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (nulls stay null)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def dictionary_issues(name_list: DataFrame) -> DataFrame:
    """One row per distinct value and issue: blank, edge_space, byte_order_mark,
    not_nfc, repeated; with the value's occurrences and its trimmed form."""
    values = (name_list.where(F.col("name").isNotNull())
              .groupBy("name").agg(F.count(F.lit(1)).alias("occurrences")))
    blank = is_blank("name")
    checks = [
        ("blank", blank),
        ("edge_space", ~blank & has_edge_space("name")),
        ("byte_order_mark", F.col("name").contains("\ufeff")),
        ("not_nfc", F.col("name") != nfc(F.col("name"))),
        ("repeated", F.col("occurrences") > 1),
    ]
    issues = F.array(*[F.when(cond, F.lit(label)) for label, cond in checks])
    return (values
            .select("name", "occurrences", F.explode(issues).alias("issue"))
            .where(F.col("issue").isNotNull())
            .select("name", "issue", F.col("occurrences").cast("long"),
                    F.when(F.col("issue") == "blank", F.lit(None).cast("string"))
                    .otherwise(strip_space_and_bom("name")).alias("trimmed")))


def dictionary_overlaps(names: DataFrame) -> DataFrame:
    """Pairs (inner, outer) of different entries where inner occurs inside outer.

    Every substring of every entry is generated (entries are short) and joined
    with the entries on equality, so no pair of entries is ever enumerated.
    """
    subs = (names.select(F.col("name").alias("outer"),
                         F.explode(F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1)))).alias("i"))
            .select("outer", "i", F.explode(F.sequence(F.lit(1), F.length("outer") - F.col("i") + 1)).alias("n"))
            .select("outer", F.expr("substring(outer, i, n)").alias("inner"), (F.col("i") == 1).alias("at_start")))
    inner = broadcast_if_small(names.select(F.col("name").alias("inner")))
    return (subs.join(inner, "inner")
            .where(F.col("inner") != F.col("outer"))
            .groupBy("inner", "outer").agg(F.max("at_start").alias("at_start")))
