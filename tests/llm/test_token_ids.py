"""Token files read back what the tokenizer gives, and packing loses and repeats no token."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from relgraph.llm.encoding import TOKENIZER_FILE, WordEncoder, load_tokenizer_json
from relgraph.llm.packing import AttentionCost, pack, pack_documents
from relgraph.llm.queries import packed_sequences, token_files
from relgraph.llm.token_files import FrameReader, read_token_files, write_token_files
from relgraph.session import scratch_folder

ODD = ["", None, "   ", "Don't stop, it's I'LL", "a<|endoftext|>b", "ΟΔΟΣ, Σ. İI", "foo''s 'S", "́abc a= ̸", "中文 字。 ok。,",
       "€. a€, 😀👍🏽.", "a\x85b\x1cc", "long " * 9000, "x" * 5000 + ".", "same text", "same text"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def expected(tokenizer, text, end):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_word_by_word_ids_equal_whole_text_ids(tokenizer):
    random.seed(3)
    pieces = ["a", "B", "é", "́", " ", "\n", ".", ",", "'", "s", "t", "0", "7", "<|", "|>", "Σ", "中", "€", "-"]
    texts = ODD + ["".join(random.choices(pieces, k=random.randint(0, 40))) for _ in range(1500)]
    encoder = WordEncoder(load_tokenizer_json(), remembered=500)
    for part in (texts[:700], texts[700:]):
        ids, lengths = encoder.encode(pa.array(part), end_id=1)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [expected(tokenizer, t, 1) for t in part]


def test_files_hold_all_documents_in_order(spark, documents, tokenizer):
    folder = scratch_folder(spark, "test")
    rows = [(7 * i - 20, t) for i, t in enumerate(ODD)] + [(None, "no id"), (1, "twice"), (1, "twice")]
    write_token_files(documents(rows), folder, end_id=1)
    found = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, folder).collect())
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert [(k, i) for _, k, i in found] == [(k, expected(tokenizer, t, 1)) for k, t in ordered]
    assert [s for s, _, _ in found] == list(np.cumsum([0] + [len(i) for _, _, i in found])[:-1])
    some = read_token_files(spark, folder, wanted=[1, 8, 999]).collect()
    assert sorted(r.doc_id for r in some) == [1, 1, 1, 8]


def test_damage_is_reported_for_the_damaged_document_only(spark, documents, tmp_path):
    write_token_files(documents([f"text number {i}" for i in range(200)], 1), str(tmp_path / "out"), end_id=1)
    path = max((tmp_path / "out").glob("*.zst"), key=lambda p: p.stat().st_size)
    data = bytearray(path.read_bytes())
    reader = FrameReader(pa.BufferReader(bytes(data)))
    data[int(reader.starts[1]) - 1] ^= 0xFF  # deliberately corrupted
    damaged = FrameReader(pa.BufferReader(bytes(data)))
    with pytest.raises(Exception):
        damaged.read(0)
    assert damaged.read(1) == reader.read(1)


def test_packing_covers_every_token_once():
    random.seed(5)
    for lengths in ([], [1], [4096], [5000, 1], [3000] * 9, [random.randint(1, 9000) for _ in range(400)]):
        seen, filled = defaultdict(list), defaultdict(int)
        for document, start, n, sequence in pack(lengths, 4096, AttentionCost()):
            seen[document].append((start, n))
            filled[sequence] += n
        for document, n in enumerate(lengths):
            at = 0
            for start, length in sorted(seen[document]):
                assert start == at and length > 0
                at += length
            assert at == n
        assert all(n == 4096 or n & (n - 1) == 0 for n in filled.values())


def test_sequences_cost_about_the_same():
    random.seed(6)
    cost, spent = AttentionCost(), defaultdict(float)
    lengths = [random.randint(20, 3000) for _ in range(2000)]
    for _, _, n, sequence in pack(lengths, 4096, cost):
        spent[sequence] += cost(n)
    full = [spent[i] for i in range(sum(lengths) // 4096)]
    in_order = np.add.reduceat([cost(n) for n in lengths], range(0, 2000, 3))
    assert np.std(full) / np.mean(full) < 0.5 * np.std(in_order) / np.mean(in_order)


def test_packed_rows(spark, documents, tokenizer):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "no id"), (3, "again")]
    found = pack_documents(documents(rows).withColumnRenamed("n_chars", "offset"), end_id=2).collect()
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096 and (at == 4096 or at & (at - 1) == 0)
    ids = b"".join(r.ids for r in sorted((r for r in found if r.doc_id == 11), key=lambda r: r.start))
    assert np.frombuffer(ids, "<u4").tolist() == expected(tokenizer, ODD[11], 2)
    assert sum(r.length for r in found) == sum(len(expected(tokenizer, t, 2)) for _, t in rows)


def test_jobs_report_the_tables_ids(spark, documents, corpus_folder, tokenizer):
    folder = corpus_folder(documents=documents(ODD))
    whole = [np.array(expected(tokenizer, t, 1), "<u4") for t in ODD]
    rows = sorted(tuple(r) for r in token_files(spark, folder).collect())
    starts = np.cumsum([0] + [len(x) for x in whole])
    assert rows == [(i, int(starts[i]), len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(whole)]
    for r in packed_sequences(spark, folder).collect():
        ids = np.array(expected(tokenizer, ODD[r.doc_id], 2), "<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())


def test_empty_tables(spark, documents, corpus_folder):
    folder = corpus_folder(documents=documents([]))
    assert token_files(spark, folder).count() == packed_sequences(spark, folder).count() == 0
