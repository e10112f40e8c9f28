"""A small corpus whose every intermediate result is known: two triangles of
names joined by one bridge.  The names and lines are made up for the test."""

from __future__ import annotations

import glob
import xml.etree.ElementTree as ET
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from relgraph.operators import communities, cooccurrence, export
from relgraph.plans import corpus_queries as cq
from relgraph.plans.corpus import CorpusGraph
from relgraph.sources.gexf import write_gexf

LOADED = datetime(2026, 1, 5, 8, 0, 0)
SAGA = [
    "Ann met Bob and Ann left",
    "Ann Bob Cy",
    "Ann Bob Cy",
    "Ann  Cy",
    "Cy saw Dee",
    "Dee Eve Flo",
    "Dee Eve",
    "Dee Flo",
    "Eve Dee",
    "Gus alone",
    "ann Bob, nobody",
]
NAMES = ["Ann", "Bob", "Cy", "Dee", "Eve", "Flo", "Gus", "Hal"]
IDS = ["Ann", "Bob", "Cy", "Dee", "Eve", "Flo"]

COUNTS = {
    ("Ann", "Bob"): 3, ("Ann", "Cy"): 3, ("Bob", "Ann"): 3, ("Bob", "Cy"): 2,
    ("Cy", "Ann"): 3, ("Cy", "Bob"): 2, ("Cy", "Dee"): 1, ("Dee", "Cy"): 1,
    ("Dee", "Eve"): 3, ("Dee", "Flo"): 2, ("Eve", "Dee"): 3, ("Eve", "Flo"): 1,
    ("Flo", "Dee"): 2, ("Flo", "Eve"): 1,
}
RANKS = {
    1: [1.085000, 0.858333, 1.056667, 1.495833, 0.858333, 0.645833],
    2: [1.036833, 0.910514, 1.114868, 1.212854, 0.968715, 0.756215],
    10: [1.095006, 0.929734, 1.111998, 1.271446, 0.891030, 0.700786],
}


def corpus_rows(extra=()):
    rows = [("saga01.txt", i, line, LOADED) for i, line in enumerate(SAGA)]
    return rows + list(extra)


@pytest.fixture
def saga(make_folder):
    return make_folder(corpus_lines=corpus_rows(), name_list=[(n,) for n in NAMES])


def fresh(spark, folder, tmp_path, label):
    return CorpusGraph(spark, folder, state=str(tmp_path / label))


def test_mention_lines_keep_prefix_files_sorted_with_repeats(spark, make_folder, tmp_path):
    folder = make_folder(corpus_lines=corpus_rows([("notes.txt", 0, "Ann Hal", LOADED)]),
                         name_list=[(n,) for n in NAMES])
    out = str(tmp_path / "mentions")
    rows = cq.mention_lines_job(spark, folder, out=out, prefix="saga")
    assert sorted(r.names for r in rows.collect()) == [
        "Ann Bob Ann", "Ann Bob Cy", "Ann Bob Cy", "Ann Cy", "Cy Dee", "Dee Eve", "Dee Eve Flo",
        "Dee Flo", "Eve Dee", "Gus"]
    written = [line.rstrip("\n") for p in sorted(glob.glob(f"{out}/part-*")) for line in open(p, encoding="utf-8")]
    assert written == sorted(written) and len(written) == 10


def test_pair_counts_and_weights(spark, saga):
    weights = {(r.src, r.dst): (r.cnt, r.weight) for r in cq.normalized_weights(spark, saga).collect()}
    assert {k: v[0] for k, v in weights.items()} == COUNTS
    totals = {}
    for (src, _), (cnt, _) in weights.items():
        totals[src] = totals.get(src, 0) + cnt
    for (src, dst), (cnt, weight) in weights.items():
        assert weight == pytest.approx(cnt / totals[src], rel=1e-15)
    assert weights[("Cy", "Dee")][1] == pytest.approx(1 / 6)


def test_degrees_and_top_neighbor(spark, saga):
    degrees = {r.id: (r.degree, r.strength, r.top_neighbor) for r in cq.vertex_degrees(spark, saga).collect()}
    assert degrees == {"Ann": (2, 6, "Bob"), "Bob": (2, 5, "Ann"), "Cy": (3, 6, "Ann"),
                       "Dee": (3, 6, "Eve"), "Eve": (2, 4, "Dee"), "Flo": (2, 3, "Dee")}


@pytest.mark.parametrize("rounds", [1, 2, 10])
def test_pagerank_rounds(spark, saga, tmp_path, rounds):
    ranks = {r.id: r.rank for r in fresh(spark, saga, tmp_path, f"pr{rounds}").run_pagerank(rounds).collect()}
    assert sorted(ranks) == IDS
    for name, expected in zip(IDS, RANKS[rounds]):
        assert ranks[name] == pytest.approx(expected, abs=1e-6)
    assert sum(ranks.values()) == pytest.approx(6.0, rel=1e-12)


def test_sync_labels_oscillate(spark, saga, tmp_path):
    g = fresh(spark, saga, tmp_path, "sync")
    assert {r.id: r.label for r in g.seeds_by_name.collect()} == dict(zip(IDS, range(6)))
    odd = dict(zip(IDS, [1, 0, 0, 4, 3, 3]))
    even = dict(zip(IDS, [0, 1, 1, 3, 4, 4]))
    for rounds, expected in [(1, odd), (2, even), (3, odd)]:
        labels = fresh(spark, saga, tmp_path, f"sync{rounds}").run_sync(rounds)
        assert {r.id: r.label for r in labels.collect()} == expected


def test_ordered_labels_settle(spark, saga, tmp_path):
    g = fresh(spark, saga, tmp_path, "ordered")
    assert {r.id: r.label for r in g.seeds_by_rank.collect()} == dict(zip(IDS, [3, 4, 2, 1, 5, 6]))
    trace = []
    for rounds in (1, 2, 3):
        labels = fresh(spark, saga, tmp_path, f"ordered{rounds}").run_ordered(rounds, trace)
        assert {r.id: r.label for r in labels.collect()} == dict(zip(IDS, [2, 2, 2, 5, 5, 5]))


def test_communities_by_degree_after_three_rounds(spark, saga, tmp_path):
    g = fresh(spark, saga, tmp_path, "deg")
    result = communities.by_degree(g.run_sync(3), g.degrees).orderBy("position").collect()
    assert [(r.id, r.community) for r in result] == [
        ("Cy", 0), ("Bob", 0), ("Ann", 1), ("Eve", 2), ("Flo", 2), ("Dee", 3)]
    assert [r.position for r in result] == list(range(1, 7))


def test_communities_by_rank_members_and_export(spark, saga, tmp_path):
    out = str(tmp_path / "communities")
    result = cq.communities_by_rank(spark, saga, out=out).orderBy("position").collect()
    assert [(r.id, r.community) for r in result] == [
        ("Cy", 1), ("Ann", 1), ("Bob", 1), ("Dee", 2), ("Eve", 2), ("Flo", 2)]
    ten = dict(zip(IDS, RANKS[10]))
    for r in result:
        assert r.rank == pytest.approx(ten[r.id], abs=1e-6)
    written = [line.rstrip("\n").split("\t") for p in sorted(glob.glob(f"{out}/part-*"))
               for line in open(p, encoding="utf-8")]
    assert [(w[0], int(w[1])) for w in written] == [(r.id, r.community) for r in result]
    assert [float(w[2]) for w in written] == [r.rank for r in result]

    members = {r.community: (r.size, r.members, r.leader) for r in cq.community_members(spark, saga).collect()}
    assert members == {1: (3, "Cy, Ann, Bob", "Cy"), 2: (3, "Dee, Eve, Flo", "Dee")}

    nodes = cq.gexf_nodes(spark, saga).orderBy("node_id").collect()
    assert [(n.node_id, n.label, n["class"]) for n in nodes] == [
        (1, "Cy", 1), (2, "Ann", 1), (3, "Bob", 1), (4, "Dee", 2), (5, "Eve", 2), (6, "Flo", 2)]
    edges = cq.gexf_edges(spark, saga).orderBy("edge_id").collect()
    assert len(edges) == 14
    assert (edges[0].edge_id, edges[0].source, edges[0].target) == (1, 2, 3)
    assert edges[0].weight == pytest.approx(0.5)
    assert (edges[-1].edge_id, edges[-1].source, edges[-1].target) == (14, 6, 5)
    assert edges[-1].weight == pytest.approx(1 / 3, rel=1e-6)


def test_gexf_document_parses(spark, make_folder, tmp_path):
    names = ["A&<\"B", "Cy'>"]  # made-up names holding XML special characters
    folder = make_folder(corpus_lines=[("saga.txt", 0, f"{names[0]} {names[1]}", LOADED)],
                         name_list=[(n,) for n in names])
    g = CorpusGraph(spark, folder, state=str(tmp_path / "state"))
    node_table = export.nodes(g.communities_by_rank)
    edge_table = export.edges(g.weights, node_table)
    out = str(tmp_path / "gexf")
    write_gexf(node_table, edge_table, out, creator="tests", description="two names", last_modified="2026-01-05")
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/part-*")))
    root = ET.fromstring(text)
    ns = {"g": "http://www.gexf.net/1.2draft"}
    graph = root.find("g:graph", ns)
    assert graph.get("defaultedgetype") == "undirected"
    labels = sorted(n.get("label") for n in graph.findall("g:nodes/g:node", ns))
    assert labels == sorted(names)
    assert len(graph.findall("g:edges/g:edge", ns)) == 2


def test_top_pairs_and_evidence(spark, saga):
    top = cq.top_pairs(spark, saga).orderBy("position").collect()
    assert [(t.name_a, t.name_b, t.cnt) for t in top] == [
        ("Ann", "Bob", 3), ("Ann", "Cy", 3), ("Dee", "Eve", 3), ("Bob", "Cy", 2), ("Dee", "Flo", 2),
        ("Cy", "Dee", 1), ("Eve", "Flo", 1)]
    evidence = cq.pair_evidence_lines(spark, saga).collect()
    per_pair = {}
    for e in evidence:
        per_pair[e.position] = per_pair.get(e.position, 0) + 1
    assert per_pair == {t.position: t.cnt for t in top}


def test_nothing_matches(spark, make_folder):
    folder = make_folder(corpus_lines=[("a.txt", 0, None, LOADED), ("a.txt", 1, "   ", LOADED)],
                         name_list=[("",), (" \t",)])
    assert cq.dictionary_load(spark, folder).count() == 0
    m = cq.token_mentions(spark, folder)
    assert m.count() == 0 and m.columns == ["file_name", "line_no", "pos", "name"]
    p = cq.pair_counts(spark, folder)
    assert p.count() == 0 and p.columns == ["src", "dst", "cnt"]
    r = cq.raw_text_mentions(spark, folder)
    assert r.count() == 0 and r.columns == ["file_name", "line_no", "start", "name"]
