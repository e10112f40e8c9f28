"""Plain-text files are read in splits with exact line numbers, and mined with resumable rounds. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from relgraph.plans import corpus_queries as cq
from relgraph.sources.rounds import IncompleteRoundError
from relgraph.sources.tables import read_corpus_text


@pytest.fixture
def small_splits(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_lines_of_split_files(spark, tmp_path, small_splits):
    """Every kind of line end, also where splits meet; no line is lost, doubled or moved."""
    pick, texts = random.Random(3), {}
    for name, ends in (("a b+%20.txt", ["\n"]), ("mac.txt", ["\r"]), ("win.txt", ["\r\n"]), ("sub/mixed.txt", ["\n", "\r", "\r\n"]), ("empty.txt", [])):
        body = "".join(f"{'名' * pick.randrange(40)} {i}" * pick.randrange(2) + pick.choice(ends) for i in range(900)) if ends else ""
        texts[name] = "﻿" * (name == "win.txt") + body + "last" * (name == "mac.txt")
        (tmp_path / "in" / name).parent.mkdir(exist_ok=True, parents=True)
        (tmp_path / "in" / name).write_bytes(texts[name].encode())
    found = read_corpus_text(spark, str(tmp_path / "in")).collect()
    for name, text in texts.items():
        lines = re.split("\r\n|\r|\n", text.removeprefix("﻿"))
        expected = list(enumerate(lines if lines[-1] else lines[:-1]))
        assert sorted((r.line_no, r.line) for r in found if r.file_name == name.split("/")[-1]) == expected
    assert {r.file_name for r in read_corpus_text(spark, str(tmp_path / "in"), glob="m*.txt").select("file_name").distinct().collect()} == {"mac.txt", "mixed.txt"}


def test_mining_resumes_without_its_input(spark, tmp_path):
    """Stopped after a few rounds, a run goes on from its state folder alone and ends like an unbroken one."""
    pick, names = random.Random(4), [f"n{i}" for i in range(12)]
    files = tmp_path / "in"
    files.mkdir()
    for i in range(3):
        (files / f"{i}.txt").write_text("\n".join(" ".join(pick.sample(names[:6] if pick.random() < 0.5 else names[6:], 3)) for _ in range(40)))
    dictionary = spark.createDataFrame([(n,) for n in names], "name string")
    whole = cq.mine_text_folder(spark, str(files), dictionary, rank_rounds=6, label_rounds=4).collect()
    state = str(tmp_path / "state")
    cq.mine_text_folder(spark, str(files), dictionary, state=state, rank_rounds=6, label_rounds=1)
    files.rename(tmp_path / "moved")
    assert cq.mine_text_folder(spark, str(files), dictionary, state=state, rank_rounds=6, label_rounds=4).collect() == whole
    assert [r.position for r in sorted(whole, key=lambda r: r.position)] == list(range(1, 13))
    (tmp_path / "state" / "weights" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteRoundError):
        cq.mine_text_folder(spark, str(files), dictionary, state=state)
