"""The jobs over stored adjacency files, checked against a plain-Python
reading of their rules on the test tables' link lines."""

from __future__ import annotations

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from relgraph.plans import adjacency_queries as aq
from relgraph.sources import tables

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def clean(line):
    if line.endswith("\r"):
        line = line[:-1]
    return line.rstrip(" ")


def parse_line(text):
    """The entries of a well-formed cleaned line, or None."""
    if "\t" not in text:
        return None
    src, rest = text.split("\t", 1)
    pieces = [p for p in rest.split(" ") if p != ""]
    if not src or not pieces:
        return None
    out = []
    for p in pieces:
        if p.count(":") != 1:
            return None
        dst, num = p.split(":")
        if not dst or not NUMBER.fullmatch(num) or not math.isfinite(float(num)):
            return None
        out.append((dst, float(num)))
    return src, out


def stored_graph(rows):
    """(parsed rows, quarantine reasons, kept lines) following the validation rules."""
    lines = sorted(((f, n, clean(line)) for f, n, line in rows), key=lambda r: (r[0], r[1]))
    lines = [r for r in lines if r[2] != ""]
    parsed, reason = {}, {}
    for f, n, text in lines:
        p = parse_line(text)
        if p is None:
            reason[(f, n)] = "malformed"
            continue
        parsed[(f, n)] = p
        if any(w <= 0 for _, w in p[1]):
            reason[(f, n)] = "non_positive_weight"
        elif len({d for d, _ in p[1]}) < len(p[1]):
            reason[(f, n)] = "repeated_target"
    texts = {}
    for f, n, text in lines:
        if (f, n) not in reason:
            texts.setdefault(parsed[(f, n)][0], set()).add(text)
    for f, n, text in lines:
        if (f, n) not in reason and len(texts[parsed[(f, n)][0]]) > 1:
            reason[(f, n)] = "conflicting_source"
    seen = set()
    for f, n, text in lines:
        if (f, n) not in reason:
            if text in seen:
                reason[(f, n)] = "repeated_line"
            seen.add(text)
    kept = {parsed[k][0]: parsed[k][1] for k in parsed if k not in reason}
    return lines, parsed, reason, kept


def vote_sum(weights):
    total = sum(Decimal(repr(w)).quantize(Decimal("1e-18"), ROUND_HALF_UP) for w in weights)
    return total.quantize(Decimal("1e-12"), ROUND_HALF_UP)


def pagerank(kept, rounds):
    vertices = set(kept) | {d for es in kept.values() for d, _ in es}
    ranks = {v: 1.0 for v in kept}
    for _ in range(rounds):
        incoming = {v: 0.0 for v in vertices}
        for s, es in kept.items():
            for d, w in es:
                incoming[d] += ranks.get(s, 0.0) * w
        ranks = {v: 0.15 + 0.85 * incoming[v] for v in vertices}
    return ranks


def by_rank(ranks):
    return sorted(ranks, key=lambda v: (-round(ranks[v], 9), v))


def propagate(kept, labels, rounds, ordered):
    labels = dict(labels)
    for _ in range(rounds):
        source = labels if ordered else dict(labels)
        new = labels if ordered else {}
        for v in sorted(labels):
            votes = {}
            for d, w in kept.get(v, []):
                if d in source:
                    votes.setdefault(source[d], []).append(w)
            if votes:
                sums = {label: vote_sum(ws) for label, ws in votes.items()}
                new[v] = min(sums, key=lambda label: (-sums[label], label))
            else:
                new[v] = labels[v]
        labels = new
    return labels


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    rows = [tuple(r) for r in tables.read_link_lines(spark, folder).collect()]
    return folder, stored_graph(rows)


def test_parse_and_quarantine(spark, stored):
    folder, (lines, parsed, reason, kept) = stored
    expected = {(f, n, i, p[0], d, w) for (f, n), p in parsed.items() for i, (d, w) in enumerate(p[1])}
    assert {tuple(r) for r in aq.adjacency_parse(spark, folder).collect()} == expected
    got = {(r.file_name, r.line_no): r.reason for r in aq.adjacency_quarantine(spark, folder).collect()}
    assert got == reason
    edges = {(r.src, r.dst, r.weight, r.degree) for r in aq.adjacency_clean_edges(spark, folder).collect()}
    assert edges == {(s, d, w, len(es)) for s, es in kept.items() for d, w in es}


def test_violations_and_weight_check(spark, stored):
    folder, (lines, parsed, reason, kept) = stored
    first = {}
    for f, n, text in lines:
        first.setdefault(text, (f, n))
    occurrences = {}
    for key in set(first.values()):
        if key in parsed:
            s, es = parsed[key]
            for d, _ in es:
                occurrences[(s, d)] = occurrences.get((s, d), 0) + 1
    expected = {(s, d, "repeated", k) for (s, d), k in occurrences.items() if k > 1}
    expected |= {(s, d, "no_reverse", k) for (s, d), k in occurrences.items() if (d, s) not in occurrences}
    assert {tuple(r) for r in aq.edge_violations(spark, folder).collect()} == expected
    check = {r.src: (r.entries, r.normalised) for r in aq.adjacency_weight_check(spark, folder).collect()}
    assert check == {s: (len(es), abs(sum(w for _, w in es) - 1.0) <= 1e-9) for s, es in kept.items()}


def test_rankings(spark, stored, tmp_path):
    folder, (_, _, _, kept) = stored
    one = pagerank(kept, 1)
    got = {r.id: r.rank for r in aq.pagerank_single_step(spark, folder).collect()}
    assert got.keys() == one.keys() and all(got[k] == pytest.approx(one[k], rel=1e-12) for k in one)
    ten = pagerank(kept, 10)
    full = aq.pagerank_full_ranking_job(spark, folder, out=str(tmp_path / "full")).collect()
    assert {r.id for r in full} == set(ten)
    assert [r.id for r in sorted(full, key=lambda r: r.position)] == by_rank(ten)
    for r in full:
        assert r.rank == pytest.approx(ten[r.id], rel=1e-12)
        assert [(n.dst, n.weight) for n in r.neighbors] == kept.get(r.id, [])


def test_label_propagation_jobs(spark, stored, tmp_path):
    folder, (_, _, _, kept) = stored
    sync = propagate(kept, {v: i for i, v in enumerate(sorted(kept))}, 5, ordered=False)
    dense = {label: i for i, label in enumerate(sorted(set(sync.values())))}
    rows = aq.lpa_sync_job(spark, folder, out=str(tmp_path / "sync")).collect()
    assert {r.id: r.community for r in rows} == {v: dense[label] for v, label in sync.items()}
    assert [r.id for r in sorted(rows, key=lambda r: r.position)] == sorted(
        sync, key=lambda v: (dense[sync[v]], -len(kept[v]), v))
    ten = pagerank(kept, 10)
    order = by_rank(ten)
    ordered = propagate(kept, {v: i + 1 for i, v in enumerate(order)}, 5, ordered=True)
    dense = {label: i + 1 for i, label in enumerate(sorted(set(ordered.values())))}
    rows = aq.lpa_ordered_job(spark, folder, out=str(tmp_path / "ordered")).collect()
    assert {r.id: r.community for r in rows} == {v: dense[label] for v, label in ordered.items()}
