"""Streaming and incremental jobs over delivered corpus lines.

Each takes ``(spark, folder)``: the ``corpus_lines`` table of ``folder`` is read
as a stream (with an explicit schema) or in daily batches, and the dictionary
as a static table.  Progress lives in a Structured Streaming checkpoint and
in the batch folders of a :class:`LineStore`, so a restarted job neither
loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgraph.functions.text import utc_day
from relgraph.operators import dictionary, mentions
from relgraph.session import scratch_folder
from relgraph.sources import tables
from relgraph.streaming.line_store import LineStore, complete_batches, write_batch

DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("name", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("mentions", T.LongType())])


def corpus_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Rows of the corpus table as a stream, whether it is one file or a folder of part files.

    A stream takes no single file as its path, but it takes a pattern that only this file matches.
    """
    return (spark.readStream.schema(tables.CORPUS_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(tables.table_path(folder, "corpus_lines").removesuffix("t") + "[t]"))


def run_stream(stream: DataFrame, handle, checkpoint: str) -> None:
    """Process everything available, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _names(spark, folder):
    return dictionary.load_dictionary(tables.read_name_list(spark, folder))


def ingest_stream(spark: SparkSession, folder: str, state: str | None = None) -> LineStore:
    state = state or scratch_folder(spark, "corpus-stream")
    store = LineStore(spark, f"{state}/store", _names(spark, folder))
    run_stream(corpus_stream(spark, folder), lambda df, batch: store.apply(df, batch), f"{state}/checkpoint")
    return store


def streaming_mention_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Token mentions of the newest copy of every line, kept current by a stream."""
    return ingest_stream(spark, folder, state).current_mentions()


def streaming_pair_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Pair counts kept current by a stream; replaced copies are withdrawn."""
    return ingest_stream(spark, folder, state).current_pairs()


def daily_volume(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Per (UTC day, name): delivered rows mentioning the name and its mentions."""
    tagged = rows.select(utc_day("loaded_at").alias("day"), F.monotonically_increasing_id().alias("row"),
                         "line")
    found = mentions.token_mentions(tagged, names, key=["day", "row"])
    per_row = found.groupBy("day", "row", "name").agg(F.count(F.lit(1)).alias("m"))
    return per_row.groupBy("day", "name").agg(F.count(F.lit(1)).alias("rows"), F.sum("m").alias("mentions"))


def streaming_daily_name_volume(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Daily delivered mention volume per name; every row counts, however late."""
    state = state or scratch_folder(spark, "daily-volume")
    names = _names(spark, folder)

    def handle(df, batch):
        write_batch(daily_volume(df, names), f"{state}/daily", batch)

    run_stream(corpus_stream(spark, folder), handle, f"{state}/checkpoint")
    done = complete_batches(spark, f"{state}/daily").values()
    stored = spark.read.schema(DAILY_SCHEMA).parquet(*done) if done else spark.createDataFrame([], DAILY_SCHEMA)
    return stored.groupBy("day", "name").agg(F.sum("rows").cast("long").alias("rows"),
                                             F.sum("mentions").cast("long").alias("mentions"))


def incremental_graph_merge(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Merge each UTC day's loads, in day order, into stored mentions and pair
    counts; a restart continues after the last merged day."""
    state = state or scratch_folder(spark, "incremental-merge")
    store = LineStore(spark, f"{state}/store", _names(spark, folder))
    corpus = tables.read_corpus_lines(spark, folder)
    day = utc_day("loaded_at")
    # One row per day with loads: bounded by the calendar span, not the data volume.
    days = [r[0] for r in corpus.select(F.unix_date(day).alias("d")).distinct().orderBy("d").collect()]
    done = store.last_batch()
    for d in days:
        if done is not None and d <= done:
            continue
        start = F.timestamp_micros(F.lit(d * 86_400_000_000))
        end = F.timestamp_micros(F.lit((d + 1) * 86_400_000_000))
        store.apply(corpus.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)), d)
    return store.current_pairs()
