"""Physical plans of the main jobs: no Python on the default path, filters
and column pruning reach the scan, and line text is never shuffled."""

from __future__ import annotations

import re

import pytest

from relgraph.operators import cooccurrence, lpa, mentions, pagerank
from relgraph.plans import corpus_queries as cq


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("job", ["token_mentions", "pair_counts", "normalized_weights", "raw_text_mentions",
                                 "file_cooccurrence", "name_mention_counts"])
def test_no_python_on_the_default_path(spark, folder, job):
    text = plan(getattr(cq, job)(spark, folder))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_prefix_filter_reaches_the_scan(spark, folder):
    text = plan(cq.mention_lines(spark, folder))
    assert "StringStartsWith(file_name,yunhai)" in text


def exchange_inputs(df) -> list[str]:
    """The input column lists of every Exchange in the formatted plan."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    sections = re.split(r"\n\(\d+\) ", text)
    return [sec.split("Input", 1)[1].splitlines()[0] for sec in sections
            if sec.startswith("Exchange") and "Input" in sec]


def test_mentions_shuffle_no_line_text(spark, folder):
    inputs = exchange_inputs(cq.token_mentions(spark, folder))
    assert inputs
    assert all(not re.search(r"\bline#", cols) for cols in inputs)
    # The hygiene job, by contrast, must move the text to pick the newest copy.
    assert any(re.search(r"\bline#", cols) or "max#" in cols
               for cols in exchange_inputs(cq.corpus_current_lines(spark, folder)))


def test_profile_scan_reads_only_needed_columns(spark, folder):
    text = plan(cq.name_mention_counts(spark, folder))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert any(s == "struct<name:string>" for s in schemas)


def test_rounds_on_large_graphs_leave_the_edges_in_place(spark, monkeypatch):
    monkeypatch.setattr(lpa, "BROADCAST_VERTICES", 0)
    monkeypatch.setattr(pagerank, "BROADCAST_VERTICES", 0)
    edges = spark.createDataFrame([("A", "B", 1.0), ("B", "A", 1.0)], "src string, dst string, weight double")
    labels = spark.createDataFrame([("A", 1), ("B", 2)], "id string, label long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        graph = pagerank.prepare_graph(edges)
        assert "hashpartitioning(src" not in plan(pagerank.pagerank_step(graph, pagerank.initial_ranks(graph)))
        # Only the labels move to the edges, under the name they are joined by.
        assert plan(lpa.sync_round(lpa.VoteGraph(edges, "weight"), labels)).count("hashpartitioning(dst") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_labels_of_large_graphs_do_not_pass_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(lpa, "BROADCAST_VERTICES", 0)
    edges = spark.createDataFrame([("A", "B", 1.0), ("B", "A", 1.0)], "src string, dst string, weight double")
    labels = spark.createDataFrame([("A", 1), ("B", 2)], "id string, label long")
    voted = lpa.sync_round(lpa.VoteGraph(edges, "weight"), labels)
    assert {tuple(r) for r in voted.collect()} == {("A", 2), ("B", 1)}
    assert "Broadcast" not in voted._jdf.queryExecution().executedPlan().toString()


def test_ranks_of_large_graphs_do_not_pass_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "BROADCAST_VERTICES", 0)
    graph = pagerank.prepare_graph(spark.createDataFrame([("A", "B", 1.0), ("B", "A", 1.0)], "src string, dst string, weight double"))
    ranks = pagerank.pagerank_step(graph, pagerank.initial_ranks(graph))
    assert sorted(r.id for r in ranks.collect()) == ["A", "B"]
    joins = ranks._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in joins and "Broadcast" not in joins and "SortMergeJoin" not in joins


def test_many_pairs_are_dealt_to_more_tasks(spark):
    bought = spark.createDataFrame([(n % 9, str(n % 31)) for n in range(300)], "basket long, name string")
    few = cooccurrence.context_pairs(bought, ["basket"])
    many = cooccurrence.context_pairs(bought, ["basket"], pairs_per_task=100)
    assert sorted(few.collect()) == sorted(many.collect())
    assert int(re.search(r"hashpartitioning\(src#\d+L?, (\d+)\)", plan(many))[1]) > 8


def test_raw_text_is_scanned_once(spark):
    names = spark.createDataFrame([("Ann",), ("Anna",), ("\x01b",)], "name string")
    # Made-up lines with control characters between and inside names.
    lines = spark.createDataFrame([("f", 0, "\x02\x03Ann\x02Anna \x01bAn"), ("f", 1, "none\x02")], "file_name string, line_no long, line string")
    found = mentions.raw_text_mentions(lines, names)
    assert sorted((r.start, r.name) for r in found.collect()) == [(2, "Ann"), (6, "Anna"), (11, "\x01b")]
    optimized = found._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("regexp_") == 1
