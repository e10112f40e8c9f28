"""Relationships by chapter, and substring against token matching, compared with plain Python; the lines are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from relgraph.operators.chapters import heading_lines, pairs_by_chapter, running_count
from relgraph.plans import corpus_queries as cq


def test_counts_carry_over_from_range_to_range(spark):
    random.seed(3)
    flags = {(f, n): int(random.random() < 0.3) for f in "ab" for n in random.sample(range(200), 90)}
    rows = spark.createDataFrame([(*k, v) for k, v in flags.items()], "file_name string, line_no long, flag int")
    for width in (1, 7, 1000):
        found = {(r.file_name, r.line_no): r.so_far for r in running_count(rows, "flag", "so_far", width).collect()}
        assert found == {(f, n): sum(v for (g, m), v in flags.items() if g == f and m <= n) for f, n in flags}


def test_chapters_start_at_headings(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2)]
    lines = [(0, "a b", 0), (1, "第一回 a b", 0), (2, "b a b", 0), (3, "第回 a b", 0), (4, " 第二回", 0), (5, "第12回", 0),
             (6, "第三回", 0), (6, "a c", 1), (7, None, 0), (8, "a b c", 0)]
    corpus = spark.createDataFrame([("f", n, text, day[d]) for n, text, d in lines], "file_name string, line_no long, line string, loaded_at timestamp")
    assert sorted(r.line_no for r in heading_lines(corpus).collect()) == [1, 5]
    named = {0: "ab", 1: "ab", 2: "bab", 3: "ab", 6: "ac", 8: "abc"}
    mentions = spark.createDataFrame([("f", n, x) for n, some in named.items() for x in some], "file_name string, line_no long, name string")
    found = sorted(tuple(r) for r in pairs_by_chapter(mentions, heading_lines(corpus), range_lines=3).collect())
    assert found == [("f", 0, "a", "b", 1, 1), ("f", 1, "a", "b", 3, 4), ("f", 2, "a", "b", 1, 5), ("f", 2, "a", "c", 2, 2), ("f", 2, "b", "c", 1, 1)]
    assert pairs_by_chapter(mentions.limit(0), heading_lines(corpus)).count() == 0


def test_timeline_adds_up_to_the_pair_counts(spark, data_dir):
    folder, sums = f"{data_dir}/sf0.001", Counter()
    for r in cq.relationship_timeline(spark, folder).collect():
        sums[r.name_a, r.name_b] += r.cnt
    assert sums == {(r.src, r.dst): r.cnt for r in cq.pair_counts(spark, folder).collect() if r.src < r.dst}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_both_ways_of_matching_are_compared_on_common_lines(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    names = {r.name for r in cq.dictionary_load(spark, folder).collect()}
    segmented = {(r.file_name, r.line_no): r.line for r in spark.read.parquet(f"{folder}/segmented_lines.parquet").collect()}
    current = {(r.file_name, r.line_no) for r in cq.corpus_current_lines(spark, folder).collect()}
    raw = Counter((r.file_name, r.line_no, r.name) for r in cq.raw_text_mentions(spark, folder).collect() if (r.file_name, r.line_no) in segmented)
    tokens = Counter((*k, x) for k, line in segmented.items() if k in current for x in line.split(" ") if x in names)
    expected = {(*k, raw[k], tokens[k]) for k in itertools.chain(raw, tokens)}
    found = [tuple(r) for r in cq.raw_and_token_matches(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected and expected
