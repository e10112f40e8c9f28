"""A versioned store of corpus lines and what is derived from them.

Batches of delivered rows (micro-batches of a stream, or one day of loads) are
applied in order.  For each physical line only the newest copy counts: a batch
records the lines whose copy is newer than every copy seen in earlier batches,
their token mentions, and the change in pair counts (pairs of the new copy
added, pairs of the replaced copy withdrawn).  The pair table is merged into a
new version per batch, with zero counts deleted.  Earlier batches are read
only through their stored mentions and one stamp row per stored copy, so a
batch never re-reads the text of the history.  Of these rows, only those from
the stretches of files that the batch delivers again are shuffled.

Everything a batch writes goes to folders named after the batch, computed only
from earlier batches, and written once.  Replaying a batch after a restart
finds its folders complete and changes nothing.  A folder that a crash left
partly written is never read; the replay writes the part to a new one.

Layout under ``path``::

    lines/batch=<b>      file_name, line_no, loaded_at, line, prior_at
                         (new copies, and the time of the copy each replaces)
    mentions/batch=<b>   file_name, line_no, loaded_at, pos, name (pos null: none)
    pairs/batch=<b>      src, dst, cnt                          (whole table)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.functions.joins import broadcast_if_small
from relgraph.operators import cooccurrence, corpus, mentions

LINE = ["file_name", "line_no"]

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("line", T.StringType()),
    T.StructField("prior_at", T.TimestampType())])
MENTION_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("pos", T.IntegerType()),
    T.StructField("name", T.StringType())])
PAIR_SCHEMA = T.StructType([
    T.StructField("src", T.StringType()), T.StructField("dst", T.StringType()),
    T.StructField("cnt", T.LongType())])


def complete_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """The batches under ``root`` that were written whole, in order, with their folders."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    done = {}
    for name in sorted(status.getPath().getName() for status in fs.listStatus(path)):
        if name.startswith("batch=") and fs.exists(path.suffix(f"/{name}/_SUCCESS")):
            done.setdefault(int(name.removeprefix("batch=").split(".")[0]), f"{root}/{name}")
    return dict(sorted(done.items()))


def write_batch(df: DataFrame, root: str, batch: int) -> None:
    """Write a batch once: a replay of a complete one changes nothing, one cut off is written anew beside it."""
    if batch not in complete_batches(df.sparkSession, root):
        df.write.mode("errorifexists").parquet(f"{root}/batch={batch}.{uuid.uuid4().hex}")


def near(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of ``stored`` between the first and the last of ``lines`` in the same file.

    Novels arrive by the file or chapter, so these are few, and finding them shuffles nothing
    but one row per file.
    """
    stretches = lines.groupBy(F.col("file_name").alias("_file")).agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
    return stored.join(broadcast_if_small(stretches), (F.col("file_name") == F.col("_file"))
                       & F.col("line_no").between(F.col("_first"), F.col("_last")), "left_semi")


class LineStore:
    def __init__(self, spark: SparkSession, path: str, names: DataFrame):
        self.spark = spark
        self.path = path.rstrip("/")
        self.names = names

    # -- folders --
    def batches(self, part: str) -> dict[int, str]:
        """The complete batches of ``part`` in order, with their folders."""
        return complete_batches(self.spark, f"{self.path}/{part}")

    def last_batch(self) -> int | None:
        """The last batch whose every part is complete."""
        complete = set(self.batches("lines")) & set(self.batches("mentions")) & set(self.batches("pairs"))
        return max(complete) if complete else None

    def _read(self, part: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        done = [path for b, path in self.batches(part).items() if before is None or b < before]
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*done)

    def _write_once(self, df: DataFrame, part: str, batch: int) -> None:
        write_batch(df, f"{self.path}/{part}", batch)

    # -- applying a batch --
    def prior_stamps(self, before: int, lines: DataFrame) -> DataFrame:
        """The newest stored copy time of each line near ``lines``, from batches before ``before``.

        Read from the stamp rows of the stored mentions (one per stored copy),
        so the history is scanned through three narrow columns, never its text.
        """
        stored = self._read("mentions", MENTION_SCHEMA, before)
        return (near(stored.where(F.col("pos").isNull()), lines)
                .groupBy(*LINE).agg(F.max("loaded_at").alias("prior_at")))

    def apply(self, rows: DataFrame, batch: int) -> None:
        """Apply one batch of delivered corpus rows (any order, any repeats)."""
        if batch not in self.batches("lines"):
            latest = corpus.current_lines(rows).select(*LINE, "loaded_at", "line")
            changed = (latest.join(self.prior_stamps(batch, rows), LINE, "left")
                       .where(F.col("prior_at").isNull() | (F.col("loaded_at") > F.col("prior_at"))))
            self._write_once(changed.select(*LINE_SCHEMA.fieldNames()), "lines", batch)
        new_lines = self.spark.read.schema(LINE_SCHEMA).parquet(self.batches("lines")[batch])

        if batch not in self.batches("mentions"):
            found = mentions.token_mentions(new_lines, self.names, key=[*LINE, "loaded_at"])
            markers = new_lines.select(*LINE, "loaded_at", F.lit(None).cast("int").alias("pos"),
                                       F.lit(None).cast("string").alias("name"))
            self._write_once(found.unionByName(markers), "mentions", batch)
        if batch in self.batches("pairs"):
            return
        found = self.spark.read.schema(MENTION_SCHEMA).parquet(self.batches("mentions")[batch]).where(F.col("pos").isNotNull())

        delta = cooccurrence.context_pairs(found, LINE)
        # The copies replaced by this batch: their mentions are already stored.
        replaced = new_lines.where(F.col("prior_at").isNotNull()).select(*LINE, F.col("prior_at").alias("loaded_at"))
        if not replaced.isEmpty():
            old = (near(self._read("mentions", MENTION_SCHEMA, batch).where(F.col("pos").isNotNull()), replaced)
                   .join(replaced, [*LINE, "loaded_at"], "left_semi"))
            withdrawn = cooccurrence.context_pairs(old, LINE)
            delta = delta.unionByName(withdrawn.select("src", "dst", (-F.col("cnt")).alias("cnt")))
        previous = [b for b in self.batches("pairs") if b < batch]
        base = (self.spark.read.schema(PAIR_SCHEMA).parquet(self.batches("pairs")[previous[-1]])
                if previous else self.spark.createDataFrame([], PAIR_SCHEMA))
        merged = (base.unionByName(delta).groupBy("src", "dst").agg(F.sum("cnt").cast("long").alias("cnt"))
                  .where(F.col("cnt") != 0))
        self._write_once(merged, "pairs", batch)

    # -- current results --
    def current_mentions(self) -> DataFrame:
        """Mentions of the newest copy of every line."""
        stored = self._read("mentions", MENTION_SCHEMA)
        newest = stored.groupBy(*LINE).agg(F.max("loaded_at").alias("loaded_at"))
        return (stored.join(newest, [*LINE, "loaded_at"], "left_semi")
                .where(F.col("pos").isNotNull()).select(*LINE, "pos", "name"))

    def current_pairs(self) -> DataFrame:
        last = self.last_batch()
        if last is None:
            return self.spark.createDataFrame([], PAIR_SCHEMA)
        return self.spark.read.schema(PAIR_SCHEMA).parquet(self.batches("pairs")[last]) \
            .where(F.col("cnt") > 0)
