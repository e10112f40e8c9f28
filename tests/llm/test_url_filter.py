"""URLs are judged by the longest rule, and by likeness to ruled ones. All URLs are made up for the tests."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from collections import Counter
from math import log

import pyarrow as pa
import pytest

from relgraph.llm import url_filter
from relgraph.llm.url_filter import UrlRule, judge_urls

PAGES = "page_id long, url string, html string, host string"
RULES = [UrlRule("com", "/", True), UrlRule("example.com", "/en/", False), UrlRule("www.example.com", "/en/", True), UrlRule("net", "/es/", False)]


def judged(spark, urls, rules=RULES):
    return {r.page_id: r for r in judge_urls(spark.createDataFrame([(i, u, "", "x") for i, u in enumerate(urls)], PAGES), rules).collect()}


def test_parts_and_rules(spark):
    cases = [
        ("http://WWW.Example.com/en/1?x=/en/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("//x://b.com/://c", "b.com", "/://c", "com/", "allow"),
        ("https://net/es/#a", "net", "/es/", "net/es/", "block"),
        ("https://b.com?/", "b.com", "", None, None),
        ("b.com/en/", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None),
    ]
    found = judged(spark, [c[0] for c in cases])
    assert len(found) == len(cases)
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        r = found[i]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block") and r.score is not None


def test_models_tell_kinds_of_urls(spark):
    """Ruled URLs of two kinds; those of other hosts are judged by their kind. One URL makes up half the rows."""
    pick = random.Random(1)
    good, bad = ["news", "story", "library", "garden"], ["casino", "pills", "xxx", "jackpot"]

    def url(host, words):
        return f"http://{host}/{pick.choice(words)}-{pick.choice(words)}/{pick.randrange(1000)}"

    urls = [url("a.good", good) for _ in range(300)] + [url("b.bad", bad) for _ in range(300)] + ["http://a.good/news-story/1"] * 600
    new = [url("c.new", good) for _ in range(50)] + [url("c.new", bad) for _ in range(50)] + ["http://c.new/garden-" + "garden-" * 60_000]
    found = judged(spark, urls + new, [UrlRule("good", "", True), UrlRule("bad", "", False)])
    verdicts = [found[len(urls) + i].verdict for i in range(len(new))]
    assert verdicts.count("allow") == 51 and set(verdicts[50:100]) == {"block"}


def test_score_equals_plain_model(monkeypatch):
    """Counts and score of a few URLs, against counting by string, also when URLs are cut into chunks."""
    monkeypatch.setattr(url_filter, "_CHUNK", 7)
    taught = {"abcabcabc": True, "abd": True, "xyzabq": False, "é": False}
    batch = pa.RecordBatch.from_arrays([pa.array(taught), pa.array(taught.values())], names=["text", "allow"])
    counts = pa.Table.from_batches(list(url_filter._count([batch]))).group_by("gram").aggregate([("allowed", "sum"), ("blocked", "sum")])
    counts = counts.rename_columns(["gram", "allowed", "blocked"])
    new = ["abcabq", "", "xyé"]
    scores = url_filter._score(pa.table({"text": new}), counts)["score"].to_pylist()

    def likelihood(text, kind):
        seen = Counter()
        for other, allow in taught.items():
            marked = [-1, *other.encode(), -2]
            if allow == kind:
                seen.update(tuple(marked[i:j]) for j in range(2, len(marked) + 1) for i in range(j + 1))
                seen[(-1,)] += 1
        marked, total = [-1, *text.encode(), -2], 0
        for j in range(1, len(marked)):
            chance = 1 / 258
            for i in range(j, max(j - 6, -1), -1):
                chance = (seen[tuple(marked[i:j + 1])] + 2 * chance) / (followed(seen, marked[i:j]) + 2)
            total += log(chance)
        return total / (len(marked) - 1)

    def followed(seen, stretch):
        return sum(n for s, n in seen.items() if len(s) == len(stretch) + 1 and list(s[:-1]) == stretch and s != (-1,))

    assert scores == pytest.approx([likelihood(t, True) - likelihood(t, False) for t in new])


def test_without_rules_or_rows(spark):
    assert {r.verdict for r in judged(spark, ["http://a.b/c", None], []).values()} == {"allow"}
    assert judged(spark, []) == {}


def test_a_new_python_process_counts_stretches():
    """A task's process may have loaded nothing else that brings in Arrow's functions."""
    code = ("import pyarrow as pa; from relgraph.llm.url_filter import _count; "
            "print(len(list(_count([pa.RecordBatch.from_arrays([pa.array(['a/b']), pa.array([False])], names=['text', 'allow'])]))) > 0)")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert done.stdout.strip() == "True", done.stderr
