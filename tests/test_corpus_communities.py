"""Ordered propagation on the corpus graph and the community jobs built on it,
checked against a sequential sweep and plain-Python summaries."""

from __future__ import annotations

import pytest

from relgraph.plans import corpus_queries as cq


@pytest.fixture(scope="module")
def truth(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    weights = [tuple(r) for r in cq.normalized_weights(spark, folder).select("src", "dst", "cnt").collect()]
    ranks = {r.id: r.rank for r in cq.pagerank_ranks(spark, folder).collect()}
    order = sorted(ranks, key=lambda v: (-round(ranks[v], 9), v))
    out = {}
    for s, d, c in weights:
        out.setdefault(s, []).append((d, c))
    labels = {v: i + 1 for i, v in enumerate(order)}
    for _ in range(5):
        for v in sorted(labels):
            votes = {}
            for d, c in out.get(v, []):
                votes[labels[d]] = votes.get(labels[d], 0) + c
            if votes:
                labels[v] = min(votes, key=lambda label: (-votes[label], label))
    dense = {label: i + 1 for i, label in enumerate(sorted(set(labels.values())))}
    community = {v: dense[label] for v, label in labels.items()}
    return folder, weights, ranks, labels, community


def test_ordered_labels_equal_the_sweep(spark, truth):
    folder, _, _, labels, _ = truth
    assert {r.id: r.label for r in cq.lpa_ordered_labels(spark, folder).collect()} == labels


def test_mine_relationships(spark, truth):
    folder, _, ranks, _, community = truth
    rows = cq.mine_relationships(spark, folder).collect()
    assert {r.id: r.community for r in rows} == community
    expected = sorted(community, key=lambda v: (community[v], -round(ranks[v], 9), v))
    assert [r.id for r in sorted(rows, key=lambda r: r.position)] == expected


def test_bridges_and_sizes(spark, truth):
    folder, weights, _, _, community = truth
    bridges = {}
    for s, d, c in weights:
        if s < d and community[s] != community[d]:
            key = (min(community[s], community[d]), max(community[s], community[d]))
            pairs, cnt = bridges.get(key, (0, 0))
            bridges[key] = (pairs + 1, cnt + c)
    got = {(r.community_a, r.community_b): (r.pairs, r.cnt) for r in cq.community_bridges(spark, folder).collect()}
    assert got == bridges
    sizes = {}
    for v, c in community.items():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.community: r.size for r in cq.community_sizes(spark, folder).where("variant = 'ordered'").collect()}
    assert got == sizes
