"""The pipeline stage by stage on a small corpus; all texts and data are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from relgraph.functions.joins import may_match


def test_stages_drop_what_they_should_and_keep_the_rest(spark, documents, corpus_folder):
    random.seed(31)
    clean = [" ".join(f"word{random.randint(0, 3000)}" for _ in range(120)) for _ in range(12)]
    item = " ".join(f"exam{i}" for i in range(20))
    rows = [*enumerate(clean), (20, clean[0]), (21, clean[1] + " more"), (22, f"{clean[2][:200]} {item}"), (23, None), (None, "no id"), (23, None),
            (3, clean[4][:300]), (None, item), (24, "exam3 exam4 of another kind")]
    folder = corpus_folder(
        documents=documents(rows), labels=spark.createDataFrame([(i, 0) for i in range(12)], "doc_id long, toxic int"),
        benchmark=spark.createDataFrame([(1, item), (2, "exam3 exam4")], "item_id long, text string"))
    docs, kept = documents(rows), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), docs.schema)
        kept.append(sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect()))
    everyone = [-1, -1, *range(4), 3, *range(4, 12), 20, 21, 22, 23, 23, 24]
    assert kept[0] == everyone
    # Of a document and its copy either may stay; of the rows with id 3 both do.
    unique = [{20: 0, 21: 1}.get(i, i) for i in kept[1]]
    assert sorted(unique) == [-1, -1, *range(4), 3, *range(4, 12), 22, 23, 24]
    clean_ids = sorted([-1, *(i for i in kept[1] if i not in (-1, 22))])
    assert kept[2:] == [clean_ids, clean_ids]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {None if i == -1 else i for i in clean_ids}


def test_empty_tables(spark, documents, corpus_folder):
    folder = corpus_folder(documents=documents([]), labels=spark.createDataFrame([], "doc_id long, toxic int"),
                           benchmark=spark.createDataFrame([], "item_id long, text string"))
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_duplicates_are_dropped_without_moving_all_texts_to_compare(spark, documents, monkeypatch):
    moved = []

    def watched(*args):
        found = may_match(*args)
        moved.append(found.count())
        return found

    monkeypatch.setattr("relgraph.llm.near_duplicates.may_match", watched)
    random.seed(32)
    texts = [" ".join(f"word{random.randint(0, 10**6)}" for _ in range(50)) for _ in range(300)]
    docs = documents([*texts, texts[0] + " more"])
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 300
    assert 2 <= max(moved) < 50, moved
