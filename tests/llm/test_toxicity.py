"""The toxicity model finds held-out insults, misspelt ones too, and leaves clean texts alone."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from relgraph.llm import toxicity
from relgraph.llm.queries import toxicity_scores
from relgraph.llm.toxicity import score, score_toxicity, train, train_on

# Mild insults and sentences, made up for the test.
INSULTS = ["blockheaded", "nincompoop", "scoundrel"]
LABELS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("toxic", T.IntegerType())])


def made_up(n, seed):
    random.seed(0)  # one vocabulary for all
    common = ["".join(random.choices("aeioulmnrst", k=random.randint(2, 8))) for _ in range(300)]
    random.seed(seed)
    texts, labels = [], []
    for i in range(n):
        found = random.choices(common, k=random.randint(30, 200))
        labels.append(int(i % 5 == 0))
        if labels[-1]:
            for at in range(0, len(found), 20):
                found[at] = random.choice(INSULTS)
        texts.append(" ".join(found))
    return texts, labels


@pytest.fixture(scope="module")
def model():
    return train(*made_up(600, 1))


def test_misspellings_share_subwords(model):
    texts, labels = made_up(200, 3)
    unseen = {"blockheaded": "blokheaded", "nincompoop": "ninncompoop", "scoundrel": "scoundrell"}
    for word, misspelt in unseen.items():
        texts = [t.replace(word, misspelt) for t in texts]
    found = score(pa.array([*texts, "", None]), model) >= 0.3
    assert (found == [*map(bool, labels), False, False]).mean() > 0.97


def test_held_out_labels_of_the_tables(spark, data_dir):
    import pandas as pd

    folder = os.path.join(data_dir, "sf0.1")
    found = toxicity_scores(spark, folder).where("held_out").toPandas()
    labels = pd.read_parquet(os.path.join(folder, "labels.parquet"))
    both = found.merge(labels, on="doc_id")
    right = (both.predicted == 1) & (both.toxic == 1)
    assert right.sum() / (both.toxic == 1).sum() > 0.8  # some labels are wrong on purpose
    assert right.sum() / both.predicted.sum() > 0.8


def test_odd_rows_and_tables(spark, documents, model):
    texts, labels = made_up(60, 2)
    docs = documents([*enumerate(texts), (None, "no id"), (2, "twice"), (99, None)])
    marks = spark.createDataFrame([*enumerate(labels), (None, 1), (2, None), (99, 1)], LABELS)
    fitted = train_on(docs, marks)
    scored = score_toxicity(docs.withColumnRenamed("lang", "toxicity"), fitted)
    assert scored.columns.count("toxicity") == 1 and scored.where("toxicity between 0 and 1").count() == 63
    assert score_toxicity(docs.limit(0), fitted).count() == 0
    assert not train_on(docs, marks.limit(0)).weights.any()


def test_long_texts_are_scored_in_pieces(monkeypatch):
    """Pieces of a few bytes give the score of the whole text."""
    random = np.random.default_rng(5)
    model = toxicity.ToxicityModel(random.normal(size=1 << 18).astype(np.float32), 0.1)
    texts = pa.array(["ein Wort, noch EIN Wört " * 30, None, "", "x" * 500, "a b  c" * 40])
    whole = toxicity.score(texts, model)
    monkeypatch.setattr(toxicity, "_BLOCK_BYTES", 16)
    assert np.allclose(toxicity.score(texts, model), whole)
