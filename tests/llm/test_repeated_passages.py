"""Passage removal against looking at every window of every document."""

from __future__ import annotations

import random
import re

from relgraph.llm import repeated_passages
from relgraph.llm.repeated_passages import remove_repeated_passages


def plain(rows, n):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(found) - n + 1):
            window = tuple(found[i:i + n])
            if window in seen:
                gone |= {*range(i, i + n)}
            seen.add(window)
        out.append((str(doc_id), " ".join(x for i, x in enumerate(found) if i not in gone), len(found), len(gone)))
    return sorted(out)


def made_up():
    random.seed(21)
    passages = [" ".join(f"p{random.randint(0, 500)}" for _ in range(random.randint(18, 60))) for _ in range(8)]
    texts = ["", None, "  ", "é ü\t" * 40, "short text", "again " * 2000]
    for _ in range(120):
        parts = [" ".join(f"w{random.randint(0, 10**6)}" for _ in range(random.randint(0, 40))), random.choice([*passages, ""])]
        texts.append("  ".join(parts * random.randint(1, 2)) + random.choice(["", "\n"]))
    rows = [(13 * i - 300, t) for i, t in enumerate(texts)]
    return [*rows, (None, passages[0]), (None, None), (5, passages[0]), (5, passages[1]), rows[20]]


def test_removal_equals_looking_at_every_window(spark, documents, monkeypatch):
    rows = made_up()
    for block_bytes in (repeated_passages.BLOCK_BYTES, 5000):  # one block, and many
        monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
        found = remove_repeated_passages(documents(rows).withColumnRenamed("lang", "block")).collect()
        assert sorted((str(r.doc_id), *r[1:]) for r in found) == plain(rows, 20)


def test_empty_table(spark, documents):
    assert remove_repeated_passages(documents([])).count() == 0
