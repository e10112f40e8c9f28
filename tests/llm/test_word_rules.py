"""Repetition measures and benchmark passages, against plain counting over words."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

from relgraph.llm import decontamination
from relgraph.llm.decontamination import find_contamination
from relgraph.llm.queries import benchmark_contamination, repetition_verdicts
from relgraph.llm.repetition import RepetitionLimits, measure, repetition_rules
from relgraph.llm.words import ALPHANUMERIC_FOLDED, SPACED_FOLDED, ngrams, words

BENCHMARK = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType())])


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_equal_words_and_only_they_have_equal_hashes():
    random.seed(2)
    texts = ["", None, "The a  b\nÉé x", "a" * 70, " lead", "trail "]
    texts += ["".join(random.choices("abA \t\nÄ1-", k=random.randint(0, 90))) for _ in range(300)]
    for array in (pa.array(texts), pa.array(texts)[3:200]):
        for kind, pattern in ((SPACED_FOLDED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC_FOLDED, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
            found, known = words(array, kind), {}
            for i, text in enumerate(array.to_pylist()):
                expected = re.findall(pattern, fold(text))
                hashes = found.hashes[found.rows[i]:found.rows[i + 1]]
                for n in (0, 1, 2, 3, 7, 20):
                    grams = ngrams(hashes, n) if n else hashes
                    assert len(grams) == max(0, len(expected) - max(n, 1) + 1)
                    for k, value in enumerate(grams.tolist()):
                        assert known.setdefault((n, *expected[k:k + max(n, 1)]), value) == value
            assert len(set(known.values())) == len(known)


def plain_measures(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = list(zip(found, found[1:], found[2:]))
    often = Counter(grams)
    inside = {i + k for i, gram in enumerate(grams) if often[gram] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)]


def test_measures_equal_plain_counting():
    random.seed(1)
    texts = ["", None, "word " * 30000] + ["".join(random.choices("ab  \n\t#É", k=random.randint(0, 80))) for _ in range(1000)]
    found = np.stack(measure(pa.array(texts), RepetitionLimits())[:5], 1)
    assert found.tolist() == [plain_measures(t) for t in texts]


def test_repeated_passages_are_rejected_and_prose_is_kept(spark, documents, corpus_folder):
    random.seed(4)
    prose = [" ".join(f"w{random.randint(0, 5000)}" for _ in range(300)) for _ in range(5)]
    stutter = " ".join(prose[0].split()[:200] + prose[0].split()[:60])
    lines = "\n".join([prose[1], prose[1][:600], prose[1][:600], prose[1][:600]])
    rows = [*enumerate([*prose, stutter, lines, "", None, "short text"]), (None, prose[0]), (3, prose[3])]
    table = documents(rows)
    assert repetition_rules(table.withColumnRenamed("lang", "n_words")).count() == len(rows)
    kept = Counter((r.doc_id, r.kept) for r in repetition_verdicts(spark, corpus_folder(documents=table)).collect())
    assert kept == Counter([*((i, i < 5) for i in range(10)), (None, True), (3, True)])


def plain_contamination(text, items):
    def split(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(x))

    found, hit, ids = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        n = min(10, len(item))
        for k in range(len(item) - n + 1 if n else 0):
            for i in range(len(found) - n + 1):
                if found[i:i + n] == item[k:k + n]:
                    hit |= {*range(i, i + n)}
                    ids.add(str(item_id))
    return len(found), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


def test_contamination_equals_comparing_all_windows(spark, documents, corpus_folder, monkeypatch):
    random.seed(8)

    def some(n, k=3):
        return " ".join(random.choices(["a", "B", "ç", "d,", "e"][:k], k=n))

    items = [(i, some(random.randint(0, 25), 5)) for i in range(30)] + [(5, "x y z"), (31, None), (32, ""), (33, "q"), (34, "u " * 40)]
    texts = [some(random.randint(0, 60), 5) for _ in range(150)]
    texts += [f"{some(20, 5)} {items[3][1].upper()} {some(9)}", "X-Y-Z", "q", "u " * 3000, "", None]
    folder = corpus_folder(documents=documents(texts), benchmark=spark.createDataFrame(items, BENCHMARK))
    expected = sorted((i, *plain_contamination(t, items)) for i, t in enumerate(texts))
    assert sorted(tuple(r) for r in benchmark_contamination(spark, folder).collect()) == expected
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 1000)  # several passes find the same
    assert sorted(tuple(r) for r in benchmark_contamination(spark, folder).collect()) == expected


def test_contamination_of_odd_tables(spark, documents):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], BENCHMARK)
    rows = [(None, "zero one two three four five six seven eight nine ten"), (1, None), (1, "one two three")]
    found = find_contamination(documents(rows).withColumnRenamed("lang", "item_id"), items).collect()
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.spans], r.items) for r in found) == [(0, [(1, 11)], ["1"]), (1, [], []), (1, [], [])]
    assert find_contamination(documents(rows), items.limit(0)).where("size(items) > 0").count() == 0
    assert find_contamination(documents([]), items).count() == 0
