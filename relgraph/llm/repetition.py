"""Quality rules on repetition: how much of a text lies in n-grams and lines it has already had."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from relgraph.llm.encoding import id_and_text
from relgraph.llm.words import SPACED, WordClass, mix, ngrams, row_blocks, string_buffers, words

_LINES = WordClass.without(b"\n", fold_case=False)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest shares of a text's characters that may be repeated."""

    #: By words in an n-gram: characters in repeated n-grams, as a share of all characters in words.
    ngram_chars: dict[int, float] = field(default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})
    #: Characters in repeated lines, as a share of those in all lines with a word.
    line_chars: float = 0.2


def _schema(limits: RepetitionLimits) -> T.StructType:
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = [*(f"dup_{n}gram_share" for n in limits.ngram_chars), "dup_line_share"]
    return T.StructType([T.StructField("doc_id", T.LongType()), *(T.StructField(c, T.LongType()) for c in counts),
                         *(T.StructField(c, T.DoubleType()) for c in shares), T.StructField("repetitive", T.BooleanType())])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it has occurred before, and whether it occurs again or before."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    before, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    any_other[order[:-1]] = same
    return before, any_other | before


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Positions within ``n`` of a start."""
    edges = np.zeros(size + 1, np.int32)
    edges[starts] += 1
    np.subtract.at(edges, starts + n, 1)
    return np.cumsum(edges[:-1]) > 0


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def measure(texts: pa.Array, limits: RepetitionLimits) -> list[np.ndarray]:
    """The columns of the result for some texts, without their ids."""
    w = words(texts, SPACED)
    begins_char = np.concatenate([[0], np.cumsum((w.text & 0xC0) != 0x80, dtype=np.int64)])
    chars = begins_char[w.ends] - begins_char[w.starts]
    n_words, word_chars = np.diff(w.rows), _sums(chars, w.rows)
    row_salt = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    of_word = np.repeat(row_salt, n_words)
    some = np.maximum(word_chars, 1)
    repeated_words, shares = np.zeros(len(texts), np.int64), []
    for n in (3, *limits.ngram_chars):
        at = w.windows(n)
        before, twice = _repeats(ngrams(w.hashes, n)[at] ^ of_word[at])
        if n == 3 and not shares:
            repeated_words = _sums(_covered(at[twice], n, len(w.hashes)), w.rows)
        if len(shares) < len(limits.ngram_chars) and n == [*limits.ngram_chars][len(shares)]:
            shares.append(_sums(chars * _covered(at[before], n, len(w.hashes)), w.rows) / some)
    line = words(texts, _LINES)
    full = np.searchsorted(w.starts, line.ends) > np.searchsorted(w.starts, line.starts)
    repeated = np.zeros(len(full), bool)
    repeated[full] = _repeats((line.hashes ^ np.repeat(row_salt, np.diff(line.rows)))[full])[0]
    line_chars = (begins_char[line.ends] - begins_char[line.starts]) * full
    n_dup_lines = _sums(repeated, line.rows)
    shares.append(_sums(line_chars * repeated, line.rows) / np.maximum(_sums(line_chars, line.rows), 1))
    allowed = [*limits.ngram_chars.values(), limits.line_chars]
    repetitive = np.any([share > most for share, most in zip(shares, allowed, strict=True)], axis=0)
    offsets = np.concatenate([[0], np.cumsum(np.diff(string_buffers(texts)[0]))])
    return [n_words, word_chars, _sums(_SYMBOLS[w.text], offsets), n_dup_lines, repeated_words, *shares, repetitive]




def repetition_rules(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(),
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every whole text and judge it; one row for each row of ``docs``.

    ``dup_<n>gram_share`` is the share of the characters in words that lies in n-grams
    the text has had before, ``dup_line_share`` the same of lines.  ``repetitive`` is true above any limit.  n_repeat_words counts words in
    three-word windows found twice or more.  A null or empty text has zeros and isn't
    repetitive.  Rows with equal or null ids are judged each by itself; other columns are ignored.
    """
    schema = _schema(limits)
    types = [np.int64] * 5 + [np.float64] * (len(schema) - 7) + [bool]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in row_blocks(batch.column(1)):
                part = batch.slice(at, to - at)
                columns = [pa.array(x.astype(t)) for x, t in zip(measure(part.column(1), limits), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=schema.names)

    return id_and_text(docs, id_col, text_col).mapInArrow(judge, schema)
