"""Find secrets in texts, with a random forest that sorts out false positives.

One pattern proposes long words that mix letters and digits, another whatever is assigned
to a name such as "password" or stands before the host of an address.  Most are no secrets: commit hashes, file names, ids.  The forest judges each by its length, its changes between kinds
of characters, how much of it is common words, whether it is part of a path, and the words
around it.  It learns from findings that people have labelled.  All steps are DataFrame
expressions and Spark's own forest; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relgraph.llm.encoding import id_and_text

_CREDENTIAL = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|auth|bearer|credentials?)"
#: Stands before a word that the words before it assign to a credential's name.
_HERE = "\x02"
_ASSIGNS = rf"""(?:{_CREDENTIAL}["'\]\\]{{0,3}}[=:]{{1,2}}>?|{_HERE}[=:]{{0,2}}>?)\\?"""
#: A value in quotes, or one up to a space or a mark that separates assignments; of any length and characters.
_ASSIGNED = (rf"""(?<={_ASSIGNS}")[^"]*[^"\\]|(?<={_ASSIGNS}')[^']*[^'\\]|"""
             rf"""(?<={_ASSIGNS})[^\s;&,"'\\=:>{_HERE}](?:[^\s;&,]*[^\s;&,"')}}\].])?""")
#: A run of 16 characters or more that has a letter and a digit.
_LONG = r"(?=[A-Za-z+/_\-]*[0-9])(?=[0-9+/_\-]*[A-Za-z])[A-Za-z0-9+/_\-]{16,}"
#: The password in an address such as scheme://user:password@host.
_IN_ADDRESS = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]+(?=@)"
_ADDRESS = r"://[^\s:/@]{0,64}:[^\s/@]+@"
CANDIDATE = f"{_IN_ADDRESS}|{_ASSIGNED}|{_LONG}"
#: Words that name a credential, and words that name a harmless id.
_NAMES_SECRET = rf"{_CREDENTIAL}\W*$"
_NAMES_ID = r"(?i)(commit|revision|rev|sha1|sha256|md5|checksum|digest|etag|uuid|guid|id|build|version|image|file)\W*$"
_FEATURES = ["length", "changes", "upper", "digits", "hexadecimal", "marks", "word_share", "in_path", "assigned", "names_secret", "names_id"]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All candidates, one row each.

    Returns doc_id, word (its number in the text), match (the candidate's number in the word), candidate, rest (what
    stands around it in its word, up to the next candidates), and the words before and after.  A passphrase with
    spaces is found by its first word, an unquoted value up to the first comma, semicolon or ampersand.
    """
    found = id_and_text(docs, id_col, text_col).where(F.col("text").rlike(rf"{_CREDENTIAL}(?![A-Za-z0-9])|{_LONG}|{_ADDRESS}"))
    words = found.select("doc_id", F.split("text", r"\s+").alias("words")).select("doc_id", "words", F.posexplode("words").alias("word", "whole"))
    last, word = F.get("words", F.col("word") - 1), F.col("whole")
    # password: x, --password x, Bearer x (the parts of a long token count each), password = x and password =x
    assigned = F.coalesce(last.rlike(rf"""{_CREDENTIAL}["'\]]*[=:]+>?$|^--?[\w-]*{_CREDENTIAL}$""")
                          | (last.rlike("""(?i)^["']?bearer$""") & ~word.rlike(_LONG))
                          | (last.rlike("^(=|:|:=|=>)$") & F.get("words", F.col("word") - 2).rlike(rf"""{_CREDENTIAL}["'\]]*$"""))
                          | (word.rlike("^[=:]") & last.rlike(rf"""{_CREDENTIAL}["'\]]*$""")), F.lit(False))
    whole = (words.select("doc_id", "words", "word", F.when(assigned, F.concat(F.lit(_HERE), word)).otherwise(word).alias("whole"))
             .where(F.col("whole").rlike(CANDIDATE))
             .select("doc_id", F.col("word").cast("long").alias("word"), "whole",
                     F.concat_ws(" ", F.slice("words", F.greatest(F.col("word") - 1, F.lit(1)), F.least(F.col("word"), F.lit(2)))).alias("before"),
                     F.coalesce(F.get("words", F.col("word") + 1), F.lit("")).alias("after")))
    # What stands between the candidates is one piece more than there are candidates.
    between = F.split("whole", CANDIDATE)
    each = F.arrays_zip(F.regexp_extract_all("whole", F.lit(CANDIDATE), F.lit(0)), between, F.slice(between, 2, 1 << 30))
    return (whole.select("doc_id", "word", "before", "after", F.posexplode(each.cast("array<struct<candidate:string,left:string,right:string>>")).alias("match", "c"))
            .where("c.candidate is not null")
            .select("doc_id", "word", F.col("match").cast("long").alias("match"), "c.candidate",
                    F.concat_ws(" ", F.ltrim("c.left", F.lit(_HERE)), "c.right").alias("rest"), "before", "after"))


def common_words(docs: DataFrame, min_documents: int = 20, text_col: str = "text") -> DataFrame:
    """Words of four ASCII letters or more that stand in many documents, the dictionary of a corpus."""
    found = F.array_distinct(F.regexp_extract_all(F.lower(F.col(f"`{text_col}`")), F.lit(r"\b[a-z]{4,}\b"), F.lit(0)))
    return docs.select(F.explode(found).alias("common")).groupBy("common").count().where(F.col("count") >= min_documents).select("common")


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def with_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add what the forest looks at; ``dictionary`` has a column ``common``."""
    parts = (candidates.select("candidate").distinct()
             .select("candidate", F.explode_outer(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{4,}"), F.lit(0))).alias("common")))
    known = parts.join(dictionary.distinct().withColumn("known", F.lit(1)), "common", "left")
    shares = known.groupBy("candidate").agg(F.sum(F.when(F.col("known") == 1, F.length("common")).otherwise(0)).alias("in_words"))
    c, label = F.col("candidate"), F.concat_ws(" ", "before", F.regexp_extract("rest", r"^\S*", 0))
    return candidates.join(shares, "candidate").select(
        "*", F.length(c).cast("double").alias("length"),
        (_count(c, "(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]") / F.length(c)).alias("changes"),
        (_count(c, "[A-Z]") / F.length(c)).alias("upper"), (_count(c, "[0-9]") / F.length(c)).alias("digits"),
        (_count(c, "[0-9a-fA-F]") / F.length(c)).alias("hexadecimal"), (_count(c, r"[+/_\-]") / F.length(c)).alias("marks"),
        (F.col("in_words") / F.length(c)).alias("word_share"),
        (F.col("rest").rlike(r"://|\\|^\.{0,2}/|\s\.[A-Za-z]{2,5}\b") | c.rlike("/.*/")).cast("double").alias("in_path"),
        (F.col("rest").rlike(r"[=:]\W*\s") | F.col("before").rlike(r"[=:]\W*$")).cast("double").alias("assigned"),
        (label.rlike(_NAMES_SECRET) | F.col("rest").rlike(r"://[^\s:/@]*: @")).cast("double").alias("names_secret"), label.rlike(_NAMES_ID).cast("double").alias("names_id"))


def train_forest(findings: DataFrame, dictionary: DataFrame, max_findings: int = 50_000, trees: int = 40, depth: int = 8) -> PipelineModel:
    """Learn from labelled findings: the columns of ``find_candidates`` and ``secret``, 0 or 1.

    At most ``max_findings`` of them are used, chosen by a hash.
    """
    some = findings.where("secret in (0, 1)").orderBy(F.xxhash64("candidate", "before", "after")).limit(max_findings)
    forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=7, subsamplingRate=0.7)
    return Pipeline(stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), forest]).fit(
        with_features(some, dictionary).withColumn("secret", F.col("secret").cast("double")))


def scan_secrets(docs: DataFrame, findings: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every candidate in every whole text.

    Returns doc_id, word, match, candidate, probability and secret, one row a candidate.  Null and
    empty texts have none.  Rows with equal or null ids are scanned each by itself; other
    columns are ignored.  ``findings`` needs labels of both kinds.
    """
    dictionary = common_words(docs, text_col=text_col).persist()
    judged = train_forest(findings, dictionary).transform(with_features(find_candidates(docs, id_col, text_col), dictionary))
    chance = F.element_at(vector_to_array("probability"), 2)
    return judged.select("doc_id", "word", "match", "candidate", chance.alias("probability"), (chance >= threshold).alias("secret"))
