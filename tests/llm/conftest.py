"""Small tables for the corpus operators; all texts here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
])


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text) pairs."""

    def build(rows, partitions: int = 3):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        data = [(i, t, None, None, None) for i, t in pairs]
        return spark.createDataFrame(data, DOCUMENTS).repartition(partitions)

    return build


@pytest.fixture
def corpus_folder(tmp_path):
    """Writes tables into a new folder and returns its path."""

    def build(**tables):
        for name, table in tables.items():
            table.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return build
