"""Judge URLs by rules, and those that no rule fits by two character language models.

The URLs that rules allow and those they block teach one Markov model each.  The models have
a variable order: a character is expected from the longest stretch before it that was seen, and
the less often that stretch was seen, the more a shorter one counts.  A URL's score is the
difference of its two log-likelihoods, divided by its length.  An eighth of the URLs with a
rule teaches nothing; it shows from which score on a URL is allowed.

The counts of both models grow with the corpus and stay a table of Spark.  URLs are scored in
blocks of bounded size, and each block is sent just the counts that it needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relgraph.llm.words import mix, string_buffers
from relgraph.session import scratch_folder


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool


#: Characters before another that it may depend on, and how many sightings of a stretch weigh as much as all shorter ones.
_ORDER, _PRIOR = 5, 2.0
#: URL text scored at once in a task, and characters whose likelihood is taken at once.
_BLOCK_BYTES, _CHUNK = 1 << 20, 1 << 18
#: Values of a character: start, end, and any byte.
_START, _END, _VALUES = 0, 1, 258
#: Scores are compared in steps of this part.
_STEPS = 100


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct with ``rule`` and ``allow``; of equals the one with the longer host."""
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(len(r.host)).alias("host"),
                            F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow"))) for r in rules]
    return F.array_max(F.array(*fits))


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some characters at a time: the text each is in, its place there, and keys of the stretches that end with it.

    Row ``n`` has the stretches of ``n`` characters; 0 marks those that would begin before the
    text.  The first column belongs to the character before the others.
    """
    offsets, data = string_buffers(texts)
    begins = np.concatenate([[0], np.cumsum(np.diff(offsets) + 2)])
    inside = np.ones(begins[-1], bool)
    inside[begins[:-1]] = inside[begins[1:] - 1] = False
    back = _ORDER + 1
    marked = np.full(back + begins[-1], _END, np.uint16)
    marked[back + begins[:-1]] = _START
    marked[back:][inside] = data[offsets[0]:offsets[-1]] + np.uint16(2)
    for at in range(0, begins[-1], _CHUNK):
        to = min(at + _CHUNK, begins[-1])
        row = np.searchsorted(begins, np.arange(at, to), side="right") - 1
        place = np.arange(at, to) - begins[row]
        known = np.concatenate([[place[0] - 1], place])
        keys = np.ones((back + 1, to - at + 1), np.int64)
        rolling, factor = np.zeros(to - at + 1, np.uint64), 1
        for n in range(1, back + 1):
            rolling += (marked[back + at - n:back + to - n + 1].astype(np.uint64) + np.uint64(1)) * np.uint64(factor)
            factor = factor * 0x9E3779B97F4A7C15 % 2**64
            keys[n] = np.where(known >= n - 1, mix(rolling + np.uint64(n)).view(np.int64), 0)
        yield row, place, keys


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often allowed and blocked URLs have each stretch; reads text and allow."""
    for batch in batches:
        for allow in (True, False):
            texts = batch.column(0).filter(batch.column(1) if allow else pc.invert(batch.column(1)))
            for _, place, keys in _grams(texts):
                seen = keys[:, 1:].copy()
                seen[0, place == 0] = 0  # the start is expected by nothing
                gram, count = np.unique(seen[seen != 0], return_counts=True)
                none = np.zeros(len(gram), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (gram, *((count, none) if allow else (none, count)))],
                                                 names=["gram", "allowed", "blocked"])


def _ask(urls: pa.Table) -> pa.Table:
    """The stretches that a block's URLs have."""
    found = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.unique(keys) for _, _, keys in _grams(_whole(urls["text"])))]))
    return pa.table({"block": pa.array(np.full(len(found), urls["block"][0].as_py())), "gram": pa.array(found)})


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())


def _score(urls: pa.Table, counts: pa.Table) -> pa.Table:
    """Each URL's score, given the counts its block asked for."""
    texts = _whole(urls["text"])
    counts = counts.sort_by("gram")
    # A last entry, never asked for, keeps the lookup within bounds.
    grams = np.append(counts["gram"].to_numpy(), np.int64(2**63 - 1))
    seen = [np.append(counts[c].to_numpy(), 0).astype(np.float64) for c in ("allowed", "blocked")]
    total = np.zeros(len(texts))
    for row, place, keys in _grams(texts):
        chance = np.full((2, len(row)), 1 / _VALUES)
        before = None
        for of_length in keys:
            at = np.searchsorted(grams, of_length)
            now = [np.where(grams[at] == of_length, s[at], 0) for s in seen]
            if before is not None:
                for p, n, b in zip(chance, now, before, strict=True):
                    p[:] = (n[1:] + _PRIOR * p) / (b[:-1] + _PRIOR)
            before = now
        gain = np.log(chance[0]) - np.log(chance[1])
        total += np.bincount(row[place > 0], gain[place > 0], len(texts))
    sizes = np.diff(string_buffers(texts)[0])
    return pa.table({"text": texts, "score": total / (sizes + 1)})


def _allowed_from(steps: list[tuple[int, bool, int]]) -> int:
    """The least score, in steps, that is allowed: it errs on the smallest shares of allowed and of blocked URLs.

    Of equally good ones the one nearest to 0 is taken.
    """
    all_of = {kind: max(sum(n for _, allow, n in steps if allow == kind), 1) for kind in (True, False)}

    def wrong(least: int) -> float:
        return sum(n / all_of[allow] for step, allow, n in steps if (step >= least) != allow)

    return min({0, *(s for s, _, _ in steps), *(s + 1 for s, _, _ in steps)}, key=lambda least: (wrong(least), abs(least), least))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row for each row of ``pages``: the id, host, path, rule, verdict (allow or block) and score.

    ``rule`` is the longest rule that fits, written as host and path, or null.  Without one the
    score decides; it is null where a rule does.  ``rules`` become part of the query plan, which suits
    some hundreds.  A null URL reads as an empty one.  Repeated URLs teach once and get one
    verdict.  Where no rule fits any URL, all are allowed.  Other columns are ignored.
    """
    spark, folder = pages.sparkSession, scratch_folder(pages.sparkSession, "url-filter")
    text = F.coalesce(F.col(f"`{url_col}`").cast("string"), F.lit(""))
    parts = pages.select(F.col(f"`{id_col}`").alias("id"), text.alias("text")).select("id", "text", *(
        c.alias(n) for n, c in zip(("host", "path"), url_parts(F.col("text")), strict=True)))
    fits = fitting_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast("struct<rule:string,allow:boolean>")
    ruled = parts.withColumn("fits", fits)

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    urls = stored(ruled.groupBy("text").agg(F.any_value("fits.allow").alias("allow")), "urls")
    size = urls.agg(F.sum(F.octet_length("text") + 2)).first()[0] or 0
    held_out = F.xxhash64("text") % 8 == 0
    counts = (urls.where(F.col("allow").isNotNull() & ~held_out).select("text", "allow")
              .mapInArrow(_count, "gram long, allowed long, blocked long").groupBy("gram").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")))
    blocks = (urls.where(F.col("allow").isNull() | held_out)
              .select(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(size // _BLOCK_BYTES + 1)).alias("block"), "text"))
    found = blocks.groupBy("block").applyInArrow(_ask, "block long, gram long").join(counts, "gram")
    scored = stored(blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_score, "text string, score double"), "scores")

    step = F.floor(F.col("score") * _STEPS)
    known = scored.join(urls.where(F.col("allow").isNotNull() & held_out), "text").groupBy(step.alias("step"), "allow").count()
    least = _allowed_from([tuple(r) for r in known.collect()])
    by_rule = ruled.where("fits is not null").select("id", "host", "path", "fits.rule", F.col("fits.allow").alias("allow"), F.lit(None).cast("double").alias("score"))
    by_score = (ruled.where("fits is null").join(scored, "text")
                .select("id", "host", "path", F.lit(None).cast("string").alias("rule"), (step >= least).alias("allow"), "score"))
    return by_rule.union(by_score).select(F.col("id").alias(id_col), "host", "path", "rule",
                                          F.when(F.col("allow"), "allow").otherwise("block").alias("verdict"), "score")
