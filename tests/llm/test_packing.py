"""Packed sequences against the tokenizers library, and the cutting against its own sum."""

from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.packing import cut, pack_documents, packed_documents, read_sequences
from tidemark.llm.tokenize import read_tokenizer

# Made-up texts: null, empty, special strings, one that fills several sequences, repeated rows.
TEXTS = [None, "", " ", "Hello, WORLD! it's 1234", "<|endoftext|> x", "the sea " * 5000, "again", "again"]


def test_pieces_are_binary_lengths_in_order():
    sizes = np.array([1, 4096, 4097, 3 * 4096 + 11, 7])
    owner, start, length = cut(sizes)
    assert np.bincount(owner, length).tolist() == sizes.tolist()
    assert length[owner == 3].tolist() == [4096] * 3 + [8, 2, 1]
    for k in range(len(sizes)):
        assert start[owner == k].tolist() == [0, *np.cumsum(length[owner == k])[:-1].tolist()]


def test_sequences_hold_every_id_once(docs_of, tmp_path):
    docs = docs_of(TEXTS).repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark, path = docs.sparkSession, str(tmp_path / "sequences")
    report = packed_documents(spark, str(tmp_path), path).collect()
    library = Tokenizer.from_str(read_tokenizer(name="word_bpe_49k.json"))
    stored = {r.sequence_id: r for r in read_sequences(spark, path).collect()}
    assert len(stored) == len(report) == len({r.sequence_id for r in report})
    for k, text in enumerate(TEXTS):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in report if r.doc_id == k), key=lambda r: r.start)
        assert sum(r.length for r in own) == len(want)
        for r in own:
            ids = np.array(want[r.start:r.start + r.length], "<u4").tobytes()
            assert bytes(stored[r.sequence_id].ids) == ids and r.ids_crc32 == crc32(ids)
            assert r.doc_tokens == len(want) and r.offset == 0 and r.length <= 4096 and r.length & (r.length - 1) == 0
    assert read_sequences(spark, path, 4096).count() == sum(r.length == 4096 for r in report) > 0


def test_empty_table_and_wrong_length(docs_of, tmp_path):
    docs = docs_of(["x"]).limit(0)
    pack_documents(docs, str(tmp_path / "none"), read_tokenizer(name="word_bpe_49k.json"))
    assert read_sequences(docs.sparkSession, str(tmp_path / "none")).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, str(tmp_path / "odd"), "", longest=1000)
