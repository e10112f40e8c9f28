"""The corpus jobs as queries over a folder of tables.

Each takes ``(spark, folder)``, runs its operator over a whole table and returns
one row a document (or page), with digests in place of long results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.decontamination import find_contamination
from relgraph.llm.near_duplicates import Similarity, near_duplicates
from relgraph.llm.packing import pack_documents, with_checksum
from relgraph.llm.page_text import extract_main_text, fit_word_odds
from relgraph.llm.repeated_passages import remove_repeated_passages
from relgraph.llm.repetition import repetition_rules
from relgraph.llm.surrogates import replace_personal_data
from relgraph.llm.token_files import read_token_files, write_token_files
from relgraph.llm.toxicity import score_toxicity, train_on
from relgraph.llm.url_filter import UrlRule, judge_urls
from relgraph.llm.whitening import whiten
from relgraph.session import scratch_folder
from relgraph.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token-id files and report each document from what the files hold."""
    out = scratch_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), out, end_id=1)
    return with_checksum(read_token_files(spark, out)).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences of 4096 tokens; one row for each piece of a document."""
    pieces = with_checksum(pack_documents(_table(spark, folder, "documents"), end_id=2))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document, and whether to keep it.

    Texts under 50 words, or with more than half their words in repeated three-word
    windows, fail before the other limits are looked at.
    """
    judged = repetition_rules(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in ten-word windows of a benchmark item, and a digest of those items."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


#: Documents whose score reaches this are toxic.
TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw the labels of a quarter of the ids."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")

    def held_out(doc_id):
        return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))

    model = train_on(docs, labels.where(~held_out("doc_id")))
    scored = score_toxicity(docs.select("doc_id", "text"), model, score_col="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), Similarity(shingle=3, percent=85))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 20 words and more that stand earlier in the corpus; a digest of what is left."""
    left = remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def surrogate_texts(spark: SparkSession, folder: str, key: str = "relgraph") -> DataFrame:
    """All documents with surrogates in place of personal data, and what was replaced."""
    return replace_personal_data(_table(spark, folder, "documents"), key).select("doc_id", "text", "entities")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, word_odds=fit_word_odds(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector on the four leading components of all, with unit variance."""
    return whiten(_table(spark, folder, "embeddings"))


#: Which pages to take, by host and path.
URL_RULES = [UrlRule("com", "/", True), UrlRule("example.com", "/en/", False), UrlRule("www.example.com", "/en/", True),
             UrlRule("net", "/es/", False), UrlRule("net", "/fr/", False)]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by its URL alone."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)
