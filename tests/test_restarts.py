"""Streams over tables of many files, and batches that a crash cut off; all rows are made up."""

from __future__ import annotations

from datetime import datetime

from relgraph.operators import corpus
from relgraph.sources import tables
from relgraph.streaming import ingest
from relgraph.streaming.line_store import complete_batches, write_batch

DAY = datetime(2026, 1, 5)


def test_streams_read_all_part_files(spark, tmp_path):
    rows = [(f"f{i}.txt", 0, "Ann Bob", DAY) for i in range(9)]
    spark.createDataFrame(rows, tables.CORPUS_LINES_SCHEMA).repartition(4).write.parquet(str(tmp_path / "corpus_lines.parquet"))
    spark.createDataFrame([("Ann",), ("Bob",)], tables.NAME_LIST_SCHEMA).write.parquet(str(tmp_path / "name_list.parquet"))
    assert ingest.streaming_mention_ingest(spark, str(tmp_path)).count() == 18
    assert {(r.src, r.cnt) for r in ingest.streaming_pair_counts(spark, str(tmp_path)).collect()} == {("Ann", 9), ("Bob", 9)}
    assert {r.mentions for r in ingest.streaming_daily_name_volume(spark, str(tmp_path)).collect()} == {9}


def test_a_batch_cut_off_is_written_anew(spark, tmp_path):
    root = tmp_path / "part"
    (root / "batch=0.crashed").mkdir(parents=True)
    for _ in range(2):  # the second is a replay
        write_batch(spark.range(5), str(root), 0)
    done = complete_batches(spark, str(root))
    assert [*done] == [0] and spark.read.parquet(*done.values()).count() == 5 and len([*root.iterdir()]) == 2


def test_older_copies_of_a_null_line_are_not_kept(spark):
    rows = [("a.txt", 0, "old", DAY), ("a.txt", 0, None, datetime(2026, 1, 6)), ("a.txt", 1, "text", DAY)]
    kept = corpus.kept_rows(spark.createDataFrame(rows, tables.CORPUS_LINES_SCHEMA)).collect()
    assert [(r.line_no, r.line) for r in kept] == [(1, "text")]
