"""Rows left out before a join are only such that find no partner."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relgraph.functions import joins


@pytest.mark.parametrize("kind", ["long", "string"])
def test_may_match_keeps_all_partners_and_few_others(spark, kind):
    rows = spark.range(-20_000, 20_000).select(F.col("id").cast(kind).alias("key"), F.lit(1).alias("marks"), F.lit(2).alias("bitmap"))
    rows = rows.union(rows.limit(1).select(F.lit(None).cast(kind), "marks", "bitmap"))
    keys = rows.where("cast(key as long) % 10 = 0").select("key")
    found = joins.may_match(rows, keys.union(keys), "key")
    assert found.columns == rows.columns
    assert found.join(keys, "key").count() == keys.count() == 4000
    assert found.count() < 4000 + 36_000 // 10
    assert joins.may_match(rows, keys.limit(0), "key").count() == 0


def test_may_match_with_more_keys_than_bits(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MOST_BITS", 1 << 15)
    rows = spark.range(100_000)
    assert joins.may_match(rows, rows.where("id < 60000"), "id").where("id < 60000").count() == 60_000
