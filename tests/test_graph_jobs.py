"""Jobs on the graph of the corpus, compared with plain Python over the mentions."""

from __future__ import annotations

import itertools
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from relgraph.plans import corpus_queries as cq
from relgraph.sources import layouts
from relgraph.sources.gexf import write_gexf


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def mentioned(spark, folder):
    """The names of each line, in order."""
    lines = defaultdict(list)
    for r in cq.token_mentions(spark, folder).orderBy("pos").collect():
        lines[r.file_name, r.line_no].append(r.name)
    return lines


def weights(lines):
    counts = defaultdict(Counter)
    for names in lines:
        for a, b in itertools.permutations(set(names), 2):
            counts[a][b] += 1
    return {a: [(b, n / sum(to.values())) for b, n in sorted(to.items())] for a, to in counts.items()}


def ranks(graph, rounds=10):
    found = dict.fromkeys(graph, 1.0)
    for _ in range(rounds):
        new = dict.fromkeys(graph, 0.15)
        for a, to in graph.items():
            for b, w in to:
                new[b] += 0.85 * w * found[a]
        found = new
    return found


def places(found):
    return {name: i for i, name in enumerate(sorted(found, key=lambda x: (-round(found[x], 9), x)), 1)}


def neighbors(rows):
    return {r.id: [tuple(n) for n in r.neighbors] for r in rows}


def test_adjacency_lists(spark, folder, mentioned):
    rows = cq.adjacency_lists(spark, folder).collect()
    assert neighbors(rows) == weights(mentioned.values())
    for r in rows:
        name, entries = r.line.split("\t")
        assert name == r.id and [(e.rsplit(":", 1)[0], float(e.rsplit(":", 1)[1])) for e in entries.split(" ")] == [tuple(n) for n in r.neighbors]


def test_graph_of_one_author(spark, folder, mentioned, tmp_path):
    expected = weights(names for (file, _), names in mentioned.items() if file.startswith("yunhai"))
    assert neighbors(cq.cooccurrence_graph_job(spark, folder, out=str(tmp_path / "out")).collect()) == expected
    assert neighbors(layouts.read_results(spark, str(tmp_path / "out"), "adjacency").collect()) == expected


def test_pairs_in_raw_text(spark, folder):
    lines = defaultdict(set)
    for r in cq.raw_text_mentions(spark, folder).collect():
        lines[r.file_name, r.line_no].add(r.name)
    found = defaultdict(list)
    for r in cq.raw_text_pair_counts(spark, folder).orderBy("dst").collect():
        found[r.src].append((r.dst, r.weight))
    assert found == weights(lines.values())


def test_ranks_within_each_author(spark, folder, mentioned):
    authors = defaultdict(list)
    for (file, _), names in mentioned.items():
        authors[file.split("_")[0]].append(names)
    expected = {(author, name): rank for author, lines in authors.items() for name, rank in ranks(weights(lines)).items()}
    rows = cq.pagerank_by_author(spark, folder).collect()
    assert {(r.author, r.id): r.rank for r in rows} == pytest.approx(expected, rel=1e-12)
    for author, lines in authors.items():
        assert {r.id: r.position for r in rows if r.author == author} == places(ranks(weights(lines)))


def test_profiles(spark, folder, mentioned):
    rows = {r.name: r for r in cq.name_profile(spark, folder).collect()}
    assert rows.keys() == {r.name for r in cq.dictionary_load(spark, folder).collect()}
    graph = weights(mentioned.values())
    rank, place = ranks(graph), places(ranks(graph))
    uses = Counter(name for names in mentioned.values() for name in names)
    lines = Counter(name for names in mentioned.values() for name in set(names))
    files = Counter(name for _, name in {(file, name) for (file, _), names in mentioned.items() for name in names})
    for name, r in rows.items():
        assert (r.mentions, r.lines, r.files) == (uses[name], lines[name], files[name])
        assert (r.position, r.degree) == (place.get(name), len(graph[name]) if name in graph else None)
        assert r.rank == (pytest.approx(rank[name], rel=1e-12) if name in graph else None)
        assert (r.sync_community is None) == (r.ordered_community is None) == (name not in graph)


def test_graph_document(spark, folder, mentioned, tmp_path):
    cq.gexf_export_job(spark, folder, out=str(tmp_path / "gexf"))
    document = ET.fromstring("".join(p.read_text(encoding="utf-8") for p in sorted(Path(tmp_path, "gexf").glob("part-*"))))
    space = "{http://www.gexf.net/1.2draft}"
    graph = weights(mentioned.values())
    names = {n.get("id"): n.get("label") for n in document.iter(f"{space}node")}
    assert sorted(names.values()) == sorted(graph)
    found = Counter(frozenset((names[e.get("source")], names[e.get("target")])) for e in document.iter(f"{space}edge"))
    assert found.keys() == {frozenset((a, b)) for a, to in graph.items() for b, _ in to}


def test_names_with_marks_that_files_give_a_meaning(spark, tmp_path):
    odd = ["A\\B C", "A\\nB", "A\\\\s", "A\nB\\", "\\\n\\t", "plain"]
    table = spark.createDataFrame([(x,) for x in odd], "names string")
    layouts.write_results(table, str(tmp_path / "lines"), "mentions", ["names"])
    assert "A\\B C" in [r.value for r in spark.read.text(str(tmp_path / "lines")).collect()]
    assert sorted(r.names for r in layouts.read_results(spark, str(tmp_path / "lines"), "mentions").collect()) == sorted(odd)
    nodes = spark.createDataFrame([(0, "a\x01<b\x0b", 0, 1.0)], "node_id long, label string, class long, pagerank double")
    edges = spark.createDataFrame([], "edge_id long, source long, target long, weight double")
    lines = [r.value for r in write_gexf(nodes, edges, str(tmp_path / "gexf")).orderBy("section", "seq").collect()]
    (node,) = ET.fromstring("\n".join(lines).encode()).iter("{http://www.gexf.net/1.2draft}node")
    assert node.get("label") == "a\ufffd<b\ufffd"
