"""Token ids of whole Arrow batches, each distinct word encoded once.

The tokenizers this module accepts never form a token across white space.  A
batch is therefore cut at ASCII white space, and only words not seen before go
to the ``tokenizers`` library.  The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relgraph.llm.words import row_blocks

#: Words one Python worker remembers between batches (about 50 bytes each).
REMEMBERED_WORDS = 1 << 20
TOKENIZER_FILE = "word_bpe_49k.json"
_ASCII_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def load_tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file as text, read where the job starts and sent to the tasks (about 2 MB)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes words with a tokenizer that splits at white space, letters and marks."""

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # A digit is a token of its own, so it can stand between two words of letters.
        (self._between,) = self._tokenizer.encode("0", add_special_tokens=False).ids
        self._remembered = remembered
        self._words, self._ids, self._lengths = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and how many each has."""
        lengths = np.zeros(len(words), np.int64)
        plain = pc.match_substring_regex(words, r"^\p{L}+$").to_numpy(zero_copy_only=False)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        at = np.flatnonzero(plain)
        for some in np.array_split(at, len(at) // 5000 + 1):
            if len(some):
                text = " 0 ".join(words.take(pa.array(some)).to_pylist())
                (found,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
                ids = np.array(found.ids, np.uint32)
                ends = np.append(np.flatnonzero(ids == self._between), len(ids))
                lengths[some] = np.diff(ends, prepend=-1) - 1
                parts.append((some, ids[ids != self._between]))
        at = np.flatnonzero(~plain)
        if len(at):
            found = self._tokenizer.encode_batch(words.take(pa.array(at)).to_pylist(), add_special_tokens=False)
            lengths[at] = [len(x.ids) for x in found]
            parts.append((at, np.array([i for x in found for i in x.ids], np.uint32)))
        starts = np.cumsum(lengths) - lengths
        out = np.zeros(lengths.sum(), np.uint32)
        for some, ids in parts:
            out[_ranges(starts[some], lengths[some])] = ids
        return out, lengths

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        known = pc.index_in(words, value_set=self._words)
        new = words.filter(pc.is_null(known))
        ids, lengths = self._encode_new(new)
        at = known.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        at[at < 0] = len(self._words) + np.arange(len(new))
        all_ids, all_lengths = np.concatenate([self._ids, ids]), np.concatenate([self._lengths, lengths])
        if len(all_lengths) <= self._remembered:
            self._words = pa.concat_arrays([self._words, new])
            self._ids, self._lengths = all_ids, all_lengths
        return _joined(all_ids, all_lengths, at)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has; a null text reads as empty.

        ``end_id`` is appended to every text.
        """
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = lists.flatten().dictionary_encode()
        distinct, code = words.dictionary, words.indices.to_numpy()
        # "Word," and "word" share their letters: marks after a letter are tokens of their own.
        lower = pc.ascii_lower(distinct)
        core = pc.ascii_rtrim(lower, characters=_ASCII_MARKS)
        splits = pc.and_(pc.match_substring_regex(core, r"\p{L}$"), pc.invert(pc.match_substring(lower, "<|")))
        core = pc.if_else(splits, core, distinct)
        marks = pc.if_else(splits, _after(lower, core), "")
        both = pa.concat_arrays([core, marks]).dictionary_encode()
        ids, lengths = self._encode_distinct(both.dictionary)
        # The ids of each distinct word, then of each word in its place.
        ids, lengths = _joined(ids, lengths, np.stack(np.split(both.indices.to_numpy(), 2), 1).ravel())
        lengths = lengths.reshape(-1, 2).sum(1)
        counts = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        if end_id is not None:
            code = np.insert(code, np.cumsum(counts), len(lengths))
            ids, lengths, counts = np.append(ids, np.uint32(end_id)), np.append(lengths, 1), counts + 1
        ids, lengths = _joined(ids, lengths, code)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(ends)


def _joined(ids: np.ndarray, lengths: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the given pieces one after the other, and how many each has."""
    starts = np.cumsum(lengths) - lengths
    return ids[_ranges(starts[pieces], lengths[pieces])], lengths[pieces]


def _after(words: pa.Array, cores: pa.Array) -> pa.Array:
    """What follows each core in its word."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:][:len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    skip = np.minimum(pc.binary_length(cores).to_numpy(), np.diff(offsets))
    lengths = np.diff(offsets) - skip
    out = data[_ranges(offsets[:-1] + skip, lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(out)))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


_encoders: dict[int, WordEncoder] = {}


def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task with the words it has seen."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def encoded_rows(batches: Iterator[pa.RecordBatch], tokenizer_json: str,
                 end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For blocks of rows ``(doc_id, text)``: the doc_ids, all ids in a row, and where each document ends."""
    encoder = worker_encoder(tokenizer_json)
    for batch in batches:
        keys, texts = batch.column(0), batch.column(1)
        for at, to in row_blocks(texts, 16 << 20):
            ids, lengths = encoder.encode(texts[at:to], end_id)
            yield keys[at:to], ids, np.cumsum(lengths)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just a document's id and text, under fixed names that no other column can clash with."""
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
