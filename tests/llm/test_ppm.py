"""Context model and base scores against plain Python versions, and held-out quality."""

import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import tidemark.llm.ppm as ppm


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def symbols(text):
    return " ".join(tokens(text)[:-1]).encode() + b"\xff"


def plain_score(text, training, order):
    counts = defaultdict(Counter)
    for t in training:
        s = b"\xff" * order + symbols(t)
        for k in range(order, len(s)):
            for n in range(order + 1):
                counts[s[k - n:k]][s[k]] += 1
    s, total = b"\xff" * order + symbols(text), 0.0
    for k in range(order, len(s)):
        out = set()
        for n in range(order, -1, -1):
            seen = {b: c for b, c in counts[s[k - n:k]].items() if b not in out}
            if not seen:
                continue
            whole = 2 * sum(seen.values())
            if s[k] in seen:
                total += math.log10((2 * seen[s[k]] - 1) / whole)
                break
            total += math.log10(len(seen) / whole)
            out |= set(seen)
        else:
            total -= math.log10(256 - len(out))
    return total


TEXTS = [None, "", " \n", "the cat sat", "The  cat\tsat on the mat", "a", "É é the", "the end", "the cat sat on the hat " * 40, "zzz q"]


def check(docs, training, texts):
    counts = Counter(w for t in training for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    model = ppm.learn(docs.where(F.col("source") == "train"))
    assert (model.tokens, model.distinct) == (n, v)
    got = {r.id: r for r in ppm.score_texts(docs, model).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        own = tokens(text)
        assert (got[k].n_tokens, got[k].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert math.isclose(got[k].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), abs_tol=1e-9)
        assert math.isclose(got[k].score, plain_score(text, training, ppm.ORDER), rel_tol=1e-9, abs_tol=1e-9), text


def test_scores_equal_plain_versions(docs_of):
    docs = docs_of([(k, t, "train" if k % 3 else "test") for k, t in enumerate(TEXTS)]).withColumn("kind", F.lit(1))
    check(docs, [t for k, t in enumerate(TEXTS) if k % 3], TEXTS)
    check(docs.withColumn("source", F.lit("test")), [], TEXTS)
    assert ppm.score_texts(docs.limit(0), ppm.learn(docs)).count() == 0


def test_rare_contexts_and_words_count_in_full(docs_of, monkeypatch):
    for name, value in {"HELD_ENTRIES": 20, "GRAMS": 30, "PIECE_BYTES": 40, "STORED_BYTES": 40, "PART_BYTES": 100}.items():
        monkeypatch.setattr(ppm, name, value)
    docs = docs_of([(k, t, "train" if k % 3 else "test") for k, t in enumerate(TEXTS)])
    model = ppm.learn(docs.where("source = 'train'"))
    assert len(model.words) < model.distinct and len(model.trie.levels) == ppm.SHORT + 1
    check(docs, [t for k, t in enumerate(TEXTS) if k % 3], TEXTS)


def test_probabilities_add_up():
    text = np.frombuffer(b"".join(symbols(t) for t in TEXTS), np.uint8)
    codes = ppm.gram_codes(text, np.cumsum([len(symbols(t)) for t in TEXTS]), ppm.ORDER)
    trie = ppm.ContextTrie(codes, np.ones(len(codes)))
    for context in (b"\xff" * 6, b"he cat", b" on th", b"zzzzzz", b" the q"):
        codes = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert math.isclose((10 ** trie.log10(codes)).sum(), 1, rel_tol=1e-9)


def test_a_bucket_may_span_batches():
    text = np.frombuffer(b"".join(symbols(t) for t in TEXTS), np.uint8)
    codes = ppm.gram_codes(text, np.cumsum([len(symbols(t)) for t in TEXTS]), ppm.ORDER)
    short = ppm.ContextTrie(codes, np.ones(len(codes)), ppm.SHORT)
    rank, buckets, ends = ppm._dealt(codes)
    keys, ones = ppm._packed(codes[rank], ends), ppm._packed(np.ones(len(codes), np.int64), ends)
    rows = sorted([(b, p, k.as_py(), n.as_py() if p < 0 else None) for b, k, n in zip(buckets.tolist(), keys, ones) for p in (-1, 0, 1)], key=lambda r: r[:2])
    batches = [pa.RecordBatch.from_pylist([{"key": b, "part": p if p >= 0 else None, "keys": k, "counts": n}], pa.schema(
        [("key", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])) for b, p, k, n in rows]
    found = pa.Table.from_batches(ppm._look_up(batches, short))
    got, scores = ppm._unpacked(found.column("keys"), np.uint64)[0], ppm._unpacked(found.column("scores"), np.float64)[0]
    assert len(got) == 2 * len(codes)
    np.testing.assert_allclose(scores, ppm.ContextTrie(codes, np.ones(len(codes))).log10(got))


def test_held_out_documents_are_predicted_better_than_by_word_counts(spark):
    rows = ppm.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).where("held_out").collect()
    assert all(crc32(str(r.doc_id).encode()) % 7 == 2 for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
