"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from relgraph.functions.joins import may_match
from relgraph.llm.near_duplicates import Similarity, near_duplicates, shingle_sets, sketches


def plain_set(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def plain_groups(rows, how):
    sets = [(i, plain_set(t, how.shingle)) for i, t in rows]
    group = {i: i for i, _ in rows}
    linked = [(i, j) for i, a in sets for j, b in sets if i < j and a and 100 * len(a & b) >= how.percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    return sorted((i, len(s), group[i], group[i] == i) for i, s in sets)


def edited(text, changes):
    found = text.split(" ")
    for at in random.sample(range(len(found)), changes):
        found[at] = f"x{random.randint(0, 9999)}"
    return " ".join(found)


def test_groups_equal_comparing_all_pairs(spark, documents):
    random.seed(11)
    base = [" ".join(f"w{random.randint(0, 800)}" for _ in range(random.randint(60, 300))) for _ in range(12)]
    texts = [*base, *(b.upper().replace(" ", "  ") for b in base[:4]), "", None, "  ", "one", "ONE", "one two", "one two three", "go " * 500]
    texts += [edited(random.choice(base), random.randint(1, 12)) for _ in range(150)]
    chain = base[0]
    for _ in range(15):  # neighbours are alike, the ends are not
        chain = edited(chain, 3)
        texts.append(chain)
    random.shuffle(texts)
    rows = [(7 * i - 100, t) for i, t in enumerate(texts)]
    for how in (Similarity(), Similarity(shingle=3, percent=85)):
        found = near_duplicates(documents(rows).withColumnRenamed("lang", "component"), how).collect()
        assert sorted(tuple(r) for r in found) == plain_groups(rows, how)


def test_many_documents_just_below_the_threshold(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr("relgraph.llm.near_duplicates.scratch_folder", lambda *_: str(tmp_path))
    random.seed(13)
    form = " ".join(f"w{i}" for i in range(200))
    rows = [(i, edited(form, 4)) for i in range(200)]
    how = Similarity(shingle=3, percent=85)
    found = near_duplicates(documents(rows), how).collect()
    assert sorted(tuple(r) for r in found) == plain_groups(rows, how)
    # A document has a row for each of its buckets at most, not one for each document that it resembles.
    stored = {p.name: spark.read.parquet(str(p)).count() for p in tmp_path.iterdir()}
    assert stored and max(stored.values()) <= how.bands * len(rows), stored


def test_large_buckets_are_compared_in_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr("relgraph.llm.near_duplicates._TOGETHER", 16)
    random.seed(14)
    form = " ".join(f"w{i}" for i in range(200))
    rows = [(i, edited(form, random.choice((2, 3, 4)))) for i in range(80)]
    how = Similarity(shingle=3, percent=85)
    assert sorted(tuple(r) for r in near_duplicates(documents(rows), how).collect()) == plain_groups(rows, how)


def test_texts_without_candidates_are_not_moved(spark, documents, monkeypatch):
    moved = []

    def watched(*args):
        found = may_match(*args)
        moved.append(found.count())
        return found

    monkeypatch.setattr("relgraph.llm.near_duplicates.may_match", watched)
    random.seed(15)
    texts = [" ".join(f"w{random.randint(0, 10**6)}" for _ in range(50)) for _ in range(400)]
    found = near_duplicates(documents([*texts, texts[0] + " more"])).where("not kept").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(400, 0)]
    assert 2 <= max(moved) < 60, moved


def test_odd_rows_and_tables(spark, documents):
    text = "a text that stands here more than once"
    found = near_duplicates(documents([(5, text), (5, text), (None, text), (3, text), (9, None)])).collect()
    assert sorted(((r.doc_id or 0), r.component_id, r.kept) for r in found) == [(0, None, True), (3, 3, True), (5, 3, False), (5, 3, False), (9, 9, True)]
    assert near_duplicates(documents([])).count() == 0


def test_sketches_estimate_similarity():
    random.seed(12)
    for size in (1, 3, 40, 2000):
        a = [f"s{i}" for i in range(size)]
        b = a[:int(size * 0.8)] + [f"t{i}" for i in range(size - int(size * 0.8))]
        rows, hashes = shingle_sets(pa.array([" ".join(a), " ".join(b), ""]), 1)
        found = sketches(rows, hashes, 3, 4000)
        exact = len({*a} & {*b}) / len({*a} | {*b})
        assert abs(np.mean(found[0] == found[1]) - exact) < 0.05
        assert (found[:2] < 2**64 - 1).all() and (found[2] == 2**64 - 1).all()
