"""Toxicity scores from bags of subwords.

A word is its character n-grams, so a misspelling shares most vectors with the word it
hides.  The vectors of all subwords of a text are averaged and go to a linear softmax;
vectors and softmax are trained together.  With two classes the softmax needs only the
difference of its two rows.

Since the average and the softmax are both linear, a trained model is one number for
each subword, and scoring a corpus is a lookup and a sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.llm.encoding import id_and_text
from relgraph.llm.words import ALPHANUMERIC_FOLDED, cut_long_texts, mix, row_blocks, string_buffers

_SPACE = 0x20
#: Bytes of text whose subwords are held at once.
_BLOCK_BYTES = 1 << 20
_FOLDED = np.where(ALPHANUMERIC_FOLDED.member, np.arange(256), _SPACE).astype(np.uint8)
_FOLDED[65:91] = _FOLDED[97:123]


@dataclass(frozen=True)
class ToxicityTraining:
    """How a model is trained."""

    #: Labelled documents taken at most, chosen by a hash of their id, and the longest text among them in bytes.
    max_documents: int = 4000
    max_bytes: int = 200_000
    #: Texts a subword must occur in to get a vector.
    min_texts: int = 4
    bucket_bits: int = 18
    dimensions: int = 4
    steps: int = 120
    rate: float = 0.05
    decay: float = 3e-5
    seed: int = 7


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has a subword's part in the logit; ``bias`` the rest of it."""

    weights: np.ndarray
    bias: float


#: Bytes in a subword, with the space before and after a word.
_GRAMS = (3, 4, 5, 6)
#: Raises the averages, most of which are far below 1, to a scale that trains well.
_SCALE = 100.0


def _subwords(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords, and the text each stands in."""
    offsets, data = string_buffers(texts)
    sizes = np.diff(offsets)
    # Each text stands between two spaces, so no subword crosses from one to the next.
    starts = np.cumsum(sizes + 2) - sizes - 1
    text = np.full(sizes.sum() + 2 * len(texts), _SPACE, np.uint8)
    inside = np.ones(len(text), bool)
    inside[starts - 1] = inside[starts + sizes] = False
    text[inside] = _FOLDED[data[offsets[0]:offsets[-1]]]
    space, row = text == _SPACE, np.repeat(np.arange(len(texts), dtype=np.int32), sizes + 2)
    value = text.astype(np.uint64) + np.uint64(1)
    buckets, rows = [], []
    rolling, clean = value, np.ones(len(text), bool)
    for n in range(2, _GRAMS[-1] + 1):
        # A subword may begin or end with a space, but has none within.
        rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + value[n - 1:]
        clean = clean[:-1] & ~space[n - 2:-1] if n > 2 else clean[:-1]
        if n in _GRAMS:
            at = np.flatnonzero(clean)
            buckets.append((mix(rolling[at]) >> np.uint64(64 - bits)).astype(np.int32))
            rows.append(row[at])
    return np.concatenate(buckets), np.concatenate(rows)


def _bags(texts: pa.Array, bits: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts as bags of subwords: which texts, then text in the block, bucket and scaled share of each pair.

    Blocks keep the working arrays of a whole training small.
    """
    for at, to in row_blocks(texts, _BLOCK_BYTES):
        buckets, rows = _subwords(texts[at:to], bits)
        pairs, count = np.unique(rows.astype(np.int64) << bits | buckets, return_counts=True)
        row = (pairs >> bits).astype(np.int32)
        part = _SCALE * count / np.bincount(rows, minlength=to - at)[row]
        yield slice(at, to), row, (pairs & (1 << bits) - 1).astype(np.int32), part.astype(np.float32)


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


class _Adam:
    """Gradient steps scaled by each parameter's own history."""

    def __init__(self, like: np.ndarray, rate: float) -> None:
        self._mean, self._square, self._rate, self._n = np.zeros_like(like), np.zeros_like(like), rate, 0

    def step(self, values: np.ndarray, gradient: np.ndarray) -> None:
        self._n += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient ** 2 - self._square)
        values -= self._rate * self._mean / (1 - 0.9 ** self._n) / (np.sqrt(self._square / (1 - 0.99 ** self._n)) + 1e-7)


def train(texts: list[str], labels: list[int], how: ToxicityTraining = ToxicityTraining()) -> ToxicityModel:
    """Fit vectors and softmax together; a fifth of the texts decides when to stop.

    Labels of one kind only, or none, give a model that scores every text by their share.
    """
    weights = np.zeros(1 << how.bucket_bits, np.float32)
    truth = np.array(labels, np.float64)
    share = (truth.sum() + 0.1) / (len(truth) + 1)
    bias = np.array([np.log(share / (1 - share))])
    if len(np.unique(truth)) < 2:
        return ToxicityModel(weights, float(bias[0]))
    blocks = list(_bags(pa.array(texts, pa.string()), how.bucket_bits))
    often = sum(np.bincount(bucket, minlength=len(weights)) for _, _, bucket, _ in blocks) >= how.min_texts
    used, place = np.flatnonzero(often), (np.cumsum(often) - 1).astype(np.int32)
    for i, (texts_of, row, bucket, part) in enumerate(blocks):
        kept = often[bucket]
        blocks[i] = texts_of, row[kept], place[bucket[kept]], part[kept]

    random = np.random.default_rng(how.seed)
    vectors = random.normal(0, 0.1, (len(used), how.dimensions))
    softmax = random.normal(0, 1 / np.sqrt(how.dimensions), how.dimensions)
    steps = [(x, _Adam(x, how.rate)) for x in (vectors, softmax, bias)]
    judging = random.permutation(len(truth)) % 5 == 0
    learning = ~judging / max((~judging).sum(), 1)
    best, best_at = np.inf, 0
    for at in range(how.steps):
        logit = vectors @ softmax
        guess = _probability(bias + np.concatenate(
            [np.bincount(row, part * logit[bucket], len(truth[texts_of])) for texts_of, row, bucket, part in blocks]))
        right = np.where(truth == 1, guess, 1 - guess)[judging]
        loss = -np.log(np.maximum(right, 1e-9)).mean()
        if loss < best:
            best, best_at, best_bias = loss, at, float(bias[0])
            weights[used] = _SCALE * logit
        elif at - best_at > 30:
            break
        error = (guess - truth) * learning
        towards = sum(np.bincount(bucket, part * error[texts_of][row], len(used)) for texts_of, row, bucket, part in blocks)
        gradients = towards[:, None] * softmax + how.decay * vectors, vectors.T @ towards, error.sum(keepdims=True)
        for (values, adam), gradient in zip(steps, gradients, strict=True):
            adam.step(values, gradient)
    return ToxicityModel(weights, best_bias)


def score(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability of a toxic label for each text; one without words gets that of no evidence."""
    pieces, row_of = cut_long_texts(texts, _FOLDED == _SPACE, _BLOCK_BYTES)
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for at, to in row_blocks(pieces, _BLOCK_BYTES):
        buckets, rows = _subwords(pieces[at:to], len(model.weights).bit_length() - 1)
        rows = row_of[at:to][rows]
        total += np.bincount(rows, model.weights[buckets], len(texts))
        count += np.bincount(rows, minlength=len(texts))
    return _probability(total / np.maximum(count, 1) + model.bias)


def train_on(docs: DataFrame, labels: DataFrame, how: ToxicityTraining = ToxicityTraining(), id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample of labelled documents, the same one each time.

    Rows without an id, a text or a label of 0 or 1 teach nothing.
    """
    wanted = (labels.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{label_col}`").cast("int").alias("label"))
              .where("doc_id is not null and label in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(how.max_documents))
    rows = (id_and_text(docs, id_col, text_col).where(F.octet_length("text") <= how.max_bytes)
            .join(F.broadcast(wanted), "doc_id").orderBy(F.xxhash64("doc_id", "text"), "label").limit(how.max_documents).collect())
    return train([r.text for r in rows], [r.label for r in rows], how)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add each whole text's score from 0 to 1 to all columns of ``docs``; a column of that name is replaced.

    A null or empty text gets the score of no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts, shared.value))

    return docs.withColumn(score_col, scored(F.col(f"`{text_col}`").cast("string")))
