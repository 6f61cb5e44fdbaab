"""Token ids, counts and files against the tokenizers library and exact round trips."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.huffman import Codebook, code_lengths
from tidemark.llm.textbytes import flat_text
from tidemark.llm.tokencounts import count_tokens
from tidemark.llm.tokenfiles import read_token_files, token_file_report, write_token_files
from tidemark.llm.tokenize import TextEncoder, read_tokenizer

# Made-up texts with odd spacing, marks, scripts and special strings.
ODD_TEXTS = [None, "", " ", "a", "it's 3x5, we'll see...'re", "a  b \n\n c\n d\t\te", "<|endoftext|> <|endoftext|>x",
             "naïve à la\u00a0carte\u3000x\u2028y\u0085 z", "\x1c\x1d a.\x1c,b", "Привет, мир! 你好 世界 1½²", "🙂🙂 e\u0301 \u0301x",
             "x" * 5000 + " " * 300 + "7" * 400]


def expected_ids(definition, text):
    return Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_library_on_random_texts(definition):
    import pyarrow as pa
    rng = random.Random(5)
    signs = "ab Z09 .,'\n\t\r-(é \u00a0ß\u3000“”\u1680яо世\u0301½ srtdvlm\x1f"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3000)]
    ids, at = TextEncoder(definition).encode(*flat_text(pa.array(texts)))
    library = Tokenizer.from_str(definition)
    for k, text in enumerate(texts):
        assert ids[at[k]:at[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json"])
def test_word_tokenizer_equals_library_on_random_texts(name):
    import pyarrow as pa
    rng = random.Random(6)
    signs = "ab ZÉ09 .,'\n\t\r-(é \u00a0ßİΣς\u3000“”\u1680яо世\u0301½ srtdvlm\x1f\x00|"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(3000)] + [t or "" for t in ODD_TEXTS]
    texts += ["<|startoftext|>a <|ENDOFTEXT|>"]
    definition = read_tokenizer(name=name)
    library = Tokenizer.from_str(definition)
    for part in (texts[:3000], texts[3000:]):
        ids, at = TextEncoder(definition).encode(*flat_text(pa.array(part)))
        for k, text in enumerate(part):
            assert ids[at[k]:at[k + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_counts_and_cache(docs_of, definition, tmp_path):
    cache = str(tmp_path / "cache")
    docs = docs_of([*ODD_TEXTS, "again", "again"])
    want = {k: len(expected_ids(definition, t)) for k, t in enumerate([*ODD_TEXTS, "again", "again"])}
    got = {r.id: r.n_tokens for r in count_tokens(docs, cache, definition).collect()}
    assert got == want
    stored = docs.sparkSession.read.parquet(cache).count()
    assert stored == len(ODD_TEXTS)  # null and "" are one text, and so are the repeated ones
    more = docs_of([*ODD_TEXTS, "new text"])
    assert count_tokens(more, cache, definition).count() == len(ODD_TEXTS) + 1
    assert docs.sparkSession.read.parquet(cache).count() == stored + 1
    assert count_tokens(docs.limit(0), str(tmp_path / "none"), definition).count() == 0


@pytest.mark.parametrize("max_bits", [6, 18])
def test_huffman_round_trip_in_blocks(max_bits):
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.geometric(0.2, 5000), 40).astype(np.uint32)
    counts = np.bincount(ids, minlength=50)
    lengths = code_lengths(counts, max_bits)
    assert lengths.max() <= max_bits and (lengths[counts == 0] == 0).all()
    assert sum(2.0 ** -int(n) for n in lengths if n) <= 1
    book = Codebook(lengths)
    bits, blocks = book.encode(ids)
    sizes = np.minimum(256, len(ids) - 256 * np.arange(len(blocks)))
    assert (book.decode(bits, blocks, sizes) == ids).all()
    assert (book.decode(bits, blocks[7:8], sizes[7:8]) == ids[7 * 256:8 * 256]).all()


def test_unlimited_lengths_are_optimal():
    import heapq
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 0, 21])
    heap, cost = [int(c) for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        cost += pair
        heapq.heappush(heap, pair)
    assert int((code_lengths(counts) * counts).sum()) == cost


def test_files_round_trip(docs_of, definition, tmp_path):
    rows = [(7 * k % 13, t, "a") for k, t in enumerate(ODD_TEXTS)] + [(3, "same id", "b")]
    docs = docs_of(rows).repartition(5)
    path = str(tmp_path / "files")
    write_token_files(docs, path, definition)
    got = read_token_files(docs.sparkSession, path).orderBy("start").collect()
    assert [r.id for r in got] == sorted(r[0] for r in rows)
    assert sorted((r.id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) \
        == sorted((i, expected_ids(definition, t) + [0]) for i, t, _ in rows)
    ends = np.cumsum([r.n_tokens for r in got])
    assert [r.start for r in got] == [0, *ends[:-1].tolist()]


def test_file_report_of_empty_and_small_tables(docs_of, definition):
    assert token_file_report(docs_of(["x"]).limit(0)).count() == 0
    row = token_file_report(docs_of([None])).first()
    assert tuple(row) == (0, 0, 1, crc32(bytes(4)))
