"""The versioned line store behind the streaming and incremental jobs, on
made-up deliveries: replacements, late older copies and replayed batches."""

from __future__ import annotations

from datetime import datetime

from relgraph.sources import tables
from relgraph.streaming.line_store import LineStore


def rows(spark, data):
    return spark.createDataFrame(data, tables.CORPUS_LINES_SCHEMA)


def pairs_of(store):
    return {(r.src, r.dst): r.cnt for r in store.current_pairs().collect()}


def test_newer_copies_replace_older_ones(spark, tmp_path):
    names = spark.createDataFrame([("Ann",), ("Bob",), ("Cy",)], "name string")
    store = LineStore(spark, str(tmp_path / "store"), names)
    day1, day2, day3 = datetime(2026, 1, 5), datetime(2026, 1, 6), datetime(2026, 1, 7)
    store.apply(rows(spark, [("a.txt", 0, "Ann Bob", day2), ("a.txt", 1, "Bob Cy", day1),
                             ("a.txt", 1, "Bob Cy", day1)]), 0)
    assert pairs_of(store) == {("Ann", "Bob"): 1, ("Bob", "Ann"): 1, ("Bob", "Cy"): 1, ("Cy", "Bob"): 1}
    # A newer copy of line 0 withdraws its pairs; an older copy of line 1 changes nothing.
    store.apply(rows(spark, [("a.txt", 0, "Ann Cy", day3), ("a.txt", 1, "Ann Bob Cy", datetime(2026, 1, 4))]), 1)
    expected = {("Ann", "Cy"): 1, ("Cy", "Ann"): 1, ("Bob", "Cy"): 1, ("Cy", "Bob"): 1}
    assert pairs_of(store) == expected
    store.apply(rows(spark, [("a.txt", 0, "Ann Cy", day3)]), 1)
    assert pairs_of(store) == expected
    assert store.last_batch() == 1
    mentions = sorted((r.line_no, r.pos, r.name) for r in store.current_mentions().collect())
    assert mentions == [(0, 0, "Ann"), (0, 1, "Cy"), (1, 0, "Bob"), (1, 1, "Cy")]


def test_a_batch_looks_up_only_the_stretches_it_delivers_again(spark, tmp_path):
    names = spark.createDataFrame([("Ann",), ("Bob",)], "name string")
    store = LineStore(spark, str(tmp_path / "store"), names)
    day1, day2 = datetime(2026, 1, 5), datetime(2026, 1, 6)
    store.apply(rows(spark, [(f, n, "Ann Bob", day1) for f in ("a.txt", "b.txt") for n in range(10)]), 0)
    again = rows(spark, [("a.txt", 3, "Ann", day2), ("a.txt", 5, "Ann Bob", day2), ("c.txt", 0, "Bob Ann", day2)])
    looked_up = store.prior_stamps(1, again).collect()
    assert sorted((r.file_name, r.line_no) for r in looked_up) == [("a.txt", 3), ("a.txt", 4), ("a.txt", 5)]
    store.apply(again, 1)
    assert pairs_of(store) == {("Ann", "Bob"): 20, ("Bob", "Ann"): 20}
