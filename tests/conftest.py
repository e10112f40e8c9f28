"""Shared fixtures: one local Spark session, the test-table folders, and a
factory for small input folders that a test builds itself."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from relgraph.sources import tables


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("relgraph-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="relgraph-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail("TEST_DATA_DIR must name the folder that holds the test tables")
    return folder


@pytest.fixture
def make_folder(spark, tmp_path):
    """Write small tables a test builds into a new folder and return its path."""
    schemas = {"corpus_lines": tables.CORPUS_LINES_SCHEMA, "name_list": tables.NAME_LIST_SCHEMA,
               "link_lines": tables.LINK_LINES_SCHEMA, "documents": tables.DOCUMENTS_SCHEMA,
               "lineitem": tables.LINEITEM_SCHEMA}

    made = []

    def build(**rows):
        made.append(1)
        folder = tmp_path / f"tables{len(made)}"
        for name, schema in schemas.items():
            data = rows.get(name, [])
            spark.createDataFrame(data, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return build
