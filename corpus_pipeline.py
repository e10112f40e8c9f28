"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept.  ``run`` writes a stage's result to the shared
checkpoint folder and reads it back, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.decontamination import find_contamination
from relgraph.llm.near_duplicates import near_duplicates
from relgraph.llm.packing import pack_documents
from relgraph.llm.queries import TOXIC_FROM
from relgraph.llm.surrogates import replace_personal_data
from relgraph.llm.toxicity import score_toxicity, train_on
from relgraph.session import scratch_folder
from relgraph.sources.tables import table_path

#: Replace by a secret of your own where surrogates must not be undone.
SURROGATE_KEY = "relgraph"
END_OF_TEXT = 49407


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column of ``docs`` has."""
    while name in docs.columns:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that only rows of the same id and text share."""
    key = _unused(docs, "row_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model trained on the labelled ones doesn't call toxic; null and empty texts stay."""
    labelled = spark.read.parquet(table_path(sf_dir, "documents"))
    model = train_on(labelled, spark.read.parquet(table_path(sf_dir, "labels")))
    score = _unused(docs, "toxicity")
    return score_toxicity(docs, model, score_col=score).where((F.col(score) < TOXIC_FROM) | (F.coalesce("text", F.lit("")) == "")).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group.

    Rows with the same id and text are one document.  Rows that only share an id are judged each
    by its text, and so are those without an id.  Documents without words all stay, once each.
    """
    keyed, key = _keyed(docs)
    kept = near_duplicates(keyed, id_col=key).where("kept").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(kept, key).dropDuplicates([key]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that share no ten words in a row with a benchmark item, whatever their id."""
    keyed, key = _keyed(docs)
    found = find_contamination(keyed, spark.read.parquet(table_path(sf_dir, "benchmark")), id_col=key)
    hit = found.where(F.exists("spans", lambda s: s["end"] - s["first"] >= 10)).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(hit, key, "left_anti").select(docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; surrogates are as long as what they replace, or nearly."""
    entities = _unused(docs, "entities")
    return replace_personal_data(docs, SURROGATE_KEY, entities_col=entities).drop(entities)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 4096."""
    return pack_documents(docs, end_id=END_OF_TEXT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = scratch_folder(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
