"""Jobs that start from results of earlier runs, and measures of graphs, against plain Python. Made-up graphs where no table is read."""

from __future__ import annotations

import math
import random
import xml.etree.ElementTree as ET
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
import test_stored_graph_jobs as plain

from relgraph.operators import communities, lpa
from relgraph.plans import adjacency_queries as aq
from relgraph.plans import corpus_queries as cq
from relgraph.sources import tables
from relgraph.sources.rounds import RoundStore


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def cleaned(spark, folder, table):
    rows = tables.read_table(spark, folder, table, tables.LINK_LINES_SCHEMA).collect()
    return sorted((r.file_name, r.line_no, text) for r in rows if (text := plain.clean(r.line)) != "")


def number(text):
    return float(text) if plain.NUMBER.fullmatch(text) and math.isfinite(float(text)) else None


def test_labels_from_stored_ranking(spark, folder, tmp_path):
    good = []
    for *_, text in cleaned(spark, folder, "ranking_lines"):
        parts = text.split("\t", 2)
        if len(parts) < 3 or not parts[0] or number(parts[1]) is None:
            continue
        entries = plain.parse_line(f"{parts[0]}\t{parts[2]}") if parts[2] else (parts[0], [])
        if entries and all(w > 0 for _, w in entries[1]) and len({d for d, _ in entries[1]}) == len(entries[1]):
            good.append((parts[0], number(parts[1]), entries[1], text))
    texts = Counter(name for name, text in {(g[0], g[3]) for g in good})
    kept = {}
    for name, rank, entries, _ in good:
        if texts[name] == 1:
            kept.setdefault(name, (rank, entries))
    edges = {name: entries for name, (_, entries) in kept.items()}
    labels = plain.propagate(edges, {name: i + 1 for i, name in enumerate(kept)}, 12, ordered=True)
    dense = {label: i + 1 for i, label in enumerate(sorted(set(labels.values())))}
    found = aq.lpa_from_stored_ranking(spark, folder, out=str(tmp_path / "out")).collect()
    assert {r.id: (r.community, r.rank) for r in found} == {v: (dense[labels[v]], kept[v][0]) for v in kept}
    assert [r.id for r in sorted(found, key=lambda r: r.position)] == sorted(kept, key=lambda v: (dense[labels[v]], -round(kept[v][0], 9), v))


def test_export_of_stored_results(spark, folder, tmp_path):
    nodes = {}
    for *_, text in cleaned(spark, folder, "community_lines"):
        parts = text.split("\t")
        if len(parts) == 3 and parts[0] and parts[1].isascii() and parts[1].isdigit() and number(parts[2]) is not None:
            nodes.setdefault(parts[0], (len(nodes) + 1, int(parts[1]), number(parts[2])))
    *_, kept = plain.stored_graph([tuple(r) for r in tables.read_link_lines(spark, folder).collect()])
    edges = [(nodes[s][0], nodes[d][0]) for s, entries in kept.items() for d, _ in entries if s in nodes and d in nodes]
    found = aq.gexf_from_stored_results(spark, folder, out=str(tmp_path / "out")).collect()
    assert {r.label: (r.element_id, r["class"], r.pagerank) for r in found if r.element == "node"} == nodes
    assert [(r.source, r.target) for r in sorted(found, key=lambda r: r.element_id) if r.element == "edge"] == edges
    document = ET.fromstring("\n".join(p.read_text().rstrip("\n") for p in sorted(Path(tmp_path, "out", "gexf").glob("part-*"))))
    assert sum(1 for _ in document.iter("{http://www.gexf.net/1.2draft}edge")) == len(edges)


def test_pass_trace(spark, folder):
    *_, kept = plain.stored_graph([tuple(r) for r in tables.read_link_lines(spark, folder).collect()])
    labels, expected = {v: i + 1 for i, v in enumerate(plain.by_rank(plain.pagerank(kept, 10)))}, []
    for r in range(1, 6):
        now, passes, changes, n = dict(labels), 0, 0, 1
        while n:
            new = {}
            for v in labels:
                votes = {}
                for d, w in kept.get(v, []):
                    votes.setdefault(now[d] if d < v else labels[d], []).append(w)
                sums = {label: plain.vote_sum(ws) for label, ws in votes.items()}
                new[v] = min(sums, key=lambda label: (-sums[label], label)) if sums else labels[v]
            n = sum(new[v] != now[v] for v in new)
            now, passes, changes = new, passes + 1, changes + n
        expected.append((r, passes, sum(now[v] != labels[v] for v in now), changes))
        labels = now
    assert sorted(tuple(r) for r in aq.lpa_ordered_pass_trace(spark, folder).collect()) == expected


def test_stored_graph_job_resumes_without_its_input(spark, folder, tmp_path):
    whole = aq.lpa_ordered_job(spark, folder, label_rounds=3).collect()
    state = str(tmp_path / "state")
    aq.lpa_ordered_job(spark, folder, state=state, label_rounds=1)
    empty = str(tmp_path / "nothing")
    spark.createDataFrame([], tables.LINK_LINES_SCHEMA).write.parquet(f"{empty}/link_lines.parquet")
    assert aq.lpa_ordered_job(spark, empty, state=state, label_rounds=3).collect() == whole


@pytest.mark.parametrize("edges_per_range", [7, 40, 10_000])
def test_ordered_rounds_equal_a_sequential_sweep(spark, tmp_path, edges_per_range):
    """Also with a hub that most vertices are tied to, in ranges of few edges."""
    pick, names = random.Random(6), [f"v{i:02}" for i in range(40)]
    kept = {v: [(u, float(pick.randint(1, 3))) for u in pick.sample(names, 4) if u != v] for v in names}
    kept["v20"] = [(u, 1.0) for u in names if u != "v20"]
    edges = spark.createDataFrame([(v, u, w) for v, es in kept.items() for u, w in es], "src string, dst string, weight double")
    seeds = {v: i for i, v in enumerate(pick.sample(names, 40))}
    store = RoundStore(spark, str(tmp_path / "rounds"), lpa.LABEL_SCHEMA)
    graph = lpa.VoteGraph(edges, "weight", edges_per_range=edges_per_range)
    found = lpa.propagate(graph, spark.createDataFrame([*seeds.items()], lpa.LABEL_SCHEMA), 3, store, ordered=True)
    assert {r.id: r.label for r in found.collect()} == plain.propagate(kept, seeds, 3, ordered=True)


def test_quality(spark):
    """Two triangles and a tie between them: by halves, all in one, each alone."""
    ties = [(a, b) for a, b in ("ab", "bc", "ac", "de", "ef", "df", "cd") for a, b in ((a, b), (b, a))]
    pairs = spark.createDataFrame([(a, b, 2) for a, b in ties], "src string, dst string, cnt long")
    labels = {0: {v: i for i, v in enumerate("abcdef")}, 1: {v: int(v > "c") for v in "abcdef"}, 2: dict.fromkeys("abcdef", 5)}
    history = spark.createDataFrame([("x", r, v, label) for r, of in labels.items() for v, label in of.items()], "variant string, round int, id string, label long")
    found = {r["round"]: (r.communities, r.largest, r.modularity) for r in communities.quality(history, pairs).collect()}
    expected = {r: sum(sum(of[a] == of[b] == x for a, b in ties) / 14 - (sum(of[a] == x for a, _ in ties) / 14) ** 2 for x in {*of.values()}) for r, of in labels.items()}
    assert {r: f[:2] for r, f in found.items()} == {0: (6, 1), 1: (2, 3), 2: (1, 6)}
    assert found[2][2] == pytest.approx(0) and all(f[2] == pytest.approx(expected[r]) for r, f in found.items())


def test_groups_and_raw_ranking(spark, make_folder):
    """Names in text without spaces; two groups that never share a line, and a name that stands alone."""
    lines = ["甲x乙", "乙丙", "丁戊", "己", "甲甲"]
    day = datetime(2026, 1, 5)
    folder = make_folder(corpus_lines=[("a_1_x.txt", i, line, day) for i, line in enumerate(lines)], name_list=[(n,) for n in "甲乙丙丁戊己"])
    ranked = {r.id: r.rank for r in cq.raw_text_pagerank(spark, folder).collect()}
    assert set(ranked) == set("甲乙丙丁戊") and sum(ranked.values()) == pytest.approx(5) and max(ranked, key=ranked.get) == "乙"
    spaced = make_folder(corpus_lines=[("a_1_x.txt", i, " ".join(line), day) for i, line in enumerate(lines)], name_list=[(n,) for n in "甲乙丙丁戊己"])
    first = min("甲乙丙")
    assert {(r.id, r.group_id, r.size) for r in cq.separate_name_groups(spark, spaced).collect()} == {
        *((n, first, 3) for n in "甲乙丙"), *((n, min("丁戊"), 2) for n in "丁戊")}
