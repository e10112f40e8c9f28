"""Edge cases of stored adjacency files, matching and propagation, on inputs
built by each test.  Names and lines are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from relgraph.functions.numbering import dense_number, number_rows
from relgraph.operators import lpa, mentions
from relgraph.plans import adjacency_queries as aq
from relgraph.plans import corpus_queries as cq
from relgraph.sources import layouts
from relgraph.sources.rounds import IncompleteRoundError, RoundStore

LOADED = datetime(2026, 1, 5, 8, 0, 0)


def links(*lines):
    return [("adjacency/part-r-00000", i, line) for i, line in enumerate(lines)]


def test_source_and_sink_ranks(spark, make_folder, tmp_path):
    folder = make_folder(link_lines=links("A\tB:0.5 C:0.5", "B\tC:1.0"))
    one = {r.id: r.rank for r in aq.pagerank_single_step(spark, folder).collect()}
    assert one == pytest.approx({"A": 0.15, "B": 0.575, "C": 1.425})
    two = {r.id: r.rank for r in aq.StoredGraphJob(spark, folder, state=str(tmp_path / "s")).ranks(2).collect()}
    assert two == pytest.approx({"A": 0.15, "B": 0.21375, "C": 0.7025})
    full = {r.id: r.neighbors for r in aq.pagerank_full_ranking_job(spark, folder, out=str(tmp_path / "f")).collect()}
    assert full["C"] == []
    assert [(n.dst, n.weight) for n in full["A"]] == [("B", 0.5), ("C", 0.5)]


def test_one_way_and_repeated_edges(spark, make_folder):
    folder = make_folder(link_lines=links("A\tB:0.5 C:0.5", "B\tC:1.0"))
    found = {(r.src, r.dst, r.reason) for r in aq.edge_violations(spark, folder).collect()}
    assert found == {("A", "B", "no_reverse"), ("A", "C", "no_reverse"), ("B", "C", "no_reverse")}
    folder = make_folder(link_lines=links("A\tB:0.5 B:0.5", "B\tA:1.0"))
    found = {(r.src, r.dst, r.reason, r.occurrences) for r in aq.edge_violations(spark, folder).collect()}
    assert found == {("A", "B", "repeated", 2)}


def test_parse_cleans_and_rejects(spark, make_folder):
    folder = make_folder(link_lines=links("A\tB:1.0E-4 \r", "C\tD", "E\tF:x", "", "G\tH:2 I:-1", "J\tK:1e2 L:.5"))
    parsed = {(r.src, r.dst, r.weight) for r in aq.adjacency_parse(spark, folder).collect()}
    assert parsed == {("A", "B", 0.0001), ("G", "H", 2.0), ("G", "I", -1.0), ("J", "K", 100.0), ("J", "L", 0.5)}
    reasons = {r.src: r.reason for r in aq.adjacency_quarantine(spark, folder).collect()}
    assert reasons == {"C": "malformed", "E": "malformed", "G": "non_positive_weight"}


def test_quarantine_conflicts_and_copies(spark, make_folder):
    folder = make_folder(link_lines=links("A\tB:1.0", "B\tA:1.0", "A\tB:1.0", "C\tA:0.5 A:0.5",
                                          "D\tA:1.0", "D\tB:1.0"))
    reasons = {(r.line_no, r.reason) for r in aq.adjacency_quarantine(spark, folder).collect()}
    assert reasons == {(2, "repeated_line"), (3, "repeated_target"), (4, "conflicting_source"),
                       (5, "conflicting_source")}
    edges = {(r.src, r.dst, r.degree) for r in aq.adjacency_clean_edges(spark, folder).collect()}
    assert edges == {("A", "B", 1), ("B", "A", 1)}


def test_isolated_pair(spark, tmp_path):
    edges = spark.createDataFrame([("A", "B", 1.0), ("B", "A", 1.0)], "src string, dst string, weight double")
    seeds = spark.createDataFrame([("A", 1), ("B", 2)], "id string, label long")
    graph = lpa.VoteGraph(edges, "weight")
    for rounds, expected in [(1, {"A": 2, "B": 1}), (2, {"A": 1, "B": 2})]:
        store = RoundStore(spark, str(tmp_path / f"sync{rounds}"), lpa.LABEL_SCHEMA)
        got = lpa.propagate(graph, seeds, rounds, store, ordered=False)
        assert {r.id: r.label for r in got.collect()} == expected
    store = RoundStore(spark, str(tmp_path / "ordered"), lpa.LABEL_SCHEMA)
    got = lpa.propagate(graph, seeds, 1, store, ordered=True)
    assert {r.id: r.label for r in got.collect()} == {"A": 2, "B": 2}


def test_overlapping_and_pattern_characters(spark, make_folder):
    folder = make_folder(corpus_lines=[("a_raw.txt", 0, "张三丰见李四和张三", LOADED),
                                       ("b.txt", 0, "AxB A.B", LOADED)],
                         name_list=[("张三",), ("张三丰",), ("李四",), ("A.B",)])
    raw = sorted((r.file_name, r.start, r.name) for r in cq.raw_text_mentions(spark, folder).collect())
    assert raw == [("a_raw.txt", 0, "张三丰"), ("a_raw.txt", 4, "李四"), ("a_raw.txt", 7, "张三"), ("b.txt", 4, "A.B")]
    tokens = [(r.file_name, r.pos, r.name) for r in cq.token_mentions(spark, folder).collect()]
    assert tokens == [("b.txt", 1, "A.B")]
    gaps = {r.file_name: list(r.names) for r in cq.segmentation_gaps(spark, folder).collect()}
    assert gaps == {"a_raw.txt": ["张三", "张三丰", "李四"]}


def test_tokens_are_exact(spark, make_folder):
    # 'Ann' glued to punctuation, in other case, joined by a tab or an ideographic space never matches.
    folder = make_folder(corpus_lines=[("a.txt", 0, "Ann, ann ANN Ann\tBob Ann　Bob  Ann ", LOADED)],
                         name_list=[("Ann",), ("Bob",), ("Ann ",)])
    tokens = [(r.pos, r.name) for r in cq.token_mentions(spark, folder).orderBy("pos").collect()]
    assert tokens == [(6, "Ann")]


def test_current_lines_take_the_newest_copy(spark, make_folder):
    later = datetime(2026, 2, 1)
    rows = [("a.txt", 0, "old", LOADED), ("a.txt", 0, "new", later), ("a.txt", 0, "new", later),
            ("a.txt", 1, None, LOADED)]
    folder = make_folder(corpus_lines=rows)
    current = {r.line_no: (r.line, r.deliveries) for r in cq.corpus_current_lines(spark, folder).collect()}
    assert current == {0: ("new", 3), 1: ("", 1)}
    quarantine = {(r.line_no, r.reason, r.rows) for r in cq.corpus_quarantine(spark, folder).collect()}
    assert quarantine == {(0, "superseded", 1), (0, "exact_copy", 1), (1, "null_text", 1)}


@pytest.mark.parametrize("partitions", [None, 1, 3, 7])
def test_numbering_is_contiguous_and_partition_free(spark, partitions):
    df = spark.createDataFrame([(f"n{i:03d}", i % 5) for i in range(200)], "id string, label long")
    numbered = number_rows(df, [F.col("label").desc(), "id"], partitions=partitions).collect()
    expected = sorted(((-r.label, r.id) for r in df.collect()))
    assert [(-r.label, r.id) for r in sorted(numbered, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in numbered) == list(range(1, 201))
    dense = {r.label: r.community for r in dense_number(df, "label", "community", start=1).collect()}
    assert dense == {0: 1, 1: 2, 2: 3, 3: 4, 4: 5}


def sequential_sweep(vertices, edges, seeds, rounds):
    """Ordered propagation as written: visit ids in order, update in place."""
    out = {}
    for (s, d, w) in edges:
        out.setdefault(s, []).append((d, w))
    labels = dict(seeds)
    for _ in range(rounds):
        for v in sorted(vertices):
            votes = {}
            for d, w in out.get(v, []):
                if d in labels:
                    votes[labels[d]] = votes.get(labels[d], 0) + w
            if votes:
                labels[v] = min(votes, key=lambda label: (-votes[label], label))
    return labels


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ordered_propagation_equals_sequential_sweep(spark, tmp_path, seed):
    rng = random.Random(seed)
    names = [f"v{i:02d}" for i in range(40)]
    pairs = set()
    while len(pairs) < 70:
        a, b = rng.sample(names, 2)
        pairs.add((min(a, b), max(a, b)))
    edges = []
    for a, b in pairs:
        edges += [(a, b, rng.randint(1, 4)), (b, a, rng.randint(1, 4))]
    vertices = sorted({s for s, _, _ in edges})
    order = vertices[:]
    rng.shuffle(order)
    seeds = {v: i + 1 for i, v in enumerate(order)}
    expected = sequential_sweep(vertices, edges, seeds, 3)
    graph = lpa.VoteGraph(spark.createDataFrame(edges, "src string, dst string, cnt long"), "cnt")
    store = RoundStore(spark, str(tmp_path / "ordered"), lpa.LABEL_SCHEMA)
    seed_df = spark.createDataFrame(sorted(seeds.items()), "id string, label long")
    got = lpa.propagate(graph, seed_df, 3, store, ordered=True)
    assert {r.id: r.label for r in got.collect()} == expected


def test_resume_refuses_a_partial_round(spark, tmp_path):
    store = RoundStore(spark, str(tmp_path / "rounds"), lpa.LABEL_SCHEMA)
    store.write(spark.createDataFrame([("A", 1)], "id string, label long"), 0)
    spark.createDataFrame([("A", 1)], "id string, label long").write.parquet(str(tmp_path / "rounds" / "round=1"))
    (tmp_path / "rounds" / "round=1" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteRoundError):
        store.last_complete_round()


def test_a_long_chain_needs_no_more_passes_than_ranges(spark, tmp_path):
    names = [f"v{i:03d}" for i in range(200)]
    edges = [e for a, b in zip(names, names[1:]) for e in ((a, b, 1), (b, a, 2))]
    seeds = {v: 200 - i for i, v in enumerate(names)}
    graph = lpa.VoteGraph(spark.createDataFrame(edges, "src string, dst string, cnt long"), "cnt", edges_per_range=100)
    store, trace = RoundStore(spark, str(tmp_path / "ordered"), lpa.LABEL_SCHEMA), []
    got = lpa.propagate(graph, spark.createDataFrame(list(seeds.items()), "id string, label long"), 2, store, ordered=True, trace=trace)
    assert {r.id: r.label for r in got.collect()} == sequential_sweep(names, edges, seeds, 2)
    assert graph.ranges[2] == 4 and all(passes <= 4 for _, passes in trace)


@pytest.mark.parametrize("ordered", [False, True])
def test_huge_weights_vote(spark, tmp_path, ordered):
    edges = spark.createDataFrame([("A", "B", 1e25), ("A", "C", 1.0), ("B", "A", 1.0), ("C", "A", 1.0)], "src string, dst string, weight double")
    seeds = spark.createDataFrame([("A", 1), ("B", 3), ("C", 2)], "id string, label long")
    store = RoundStore(spark, str(tmp_path / "labels"), lpa.LABEL_SCHEMA)
    got = lpa.propagate(lpa.VoteGraph(edges, "weight"), seeds, 1, store, ordered=ordered)
    assert {r.id: r.label for r in got.collect()} == ({"A": 3, "B": 3, "C": 3} if ordered else {"A": 3, "B": 1, "C": 1})


def test_names_with_tabs_are_written_and_read_back(spark, tmp_path):
    rows = [("a\tb", 1.5, [("c\\td", 0.1), ("e:f\t", 2.0)]), ("x\r", 1.0, []), ("\\s\n", 0.5, [("\r", 1.0)])]
    table = spark.createDataFrame(rows, layouts.layout_schema("ranks_adjacency"))
    layouts.write_results(table, str(tmp_path / "out"), "ranks_adjacency", ["id"])
    back = layouts.read_results(spark, str(tmp_path / "out"), "ranks_adjacency")
    assert sorted(back.collect()) == sorted(table.collect())
    lines = spark.createDataFrame([("Anna\t Bob",)], layouts.layout_schema("mentions"))
    layouts.write_results(lines, str(tmp_path / "lines"), "mentions", ["names"])
    assert [r.value for r in spark.read.text(str(tmp_path / "lines")).collect()] == ["Anna\t Bob"]


@pytest.mark.parametrize("in_pattern", [100, 0])
def test_long_entries_match_by_pattern_and_by_join(spark, in_pattern):
    entry = "ab" * 750
    lines = spark.createDataFrame([("a.txt", 0, f"x{entry}ab"), ("a.txt", 1, "ab")], "file_name string, line_no long, line string")
    names = spark.createDataFrame([(entry,), ("ab",)], "name string")
    got = mentions.raw_text_mentions(lines, names, max_pattern_names=in_pattern)
    assert sorted((r.line_no, r.start, r.name) for r in got.collect()) == [(0, 1, entry), (0, 1501, "ab"), (1, 0, "ab")]


def test_a_line_with_many_matches(spark):
    lines = spark.createDataFrame([("a.txt", 0, "Ann " * 100_000)], "file_name string, line_no long, line string")
    got = mentions.raw_text_mentions(lines, spark.createDataFrame([("Ann",)], "name string"))
    assert got.where("start % 4 = 0").distinct().count() == 100_000
