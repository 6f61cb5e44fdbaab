"""Repeated strings against a dictionary of all strings."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import tidemark.llm.repeats as repeats


def plain(texts, length, keep_first):
    places = defaultdict(list)
    for k in sorted(texts):
        for s in range(len(texts[k]) - length + 1):
            places[texts[k][s:s + length]].append((k, s))
    gone = {k: bytearray(len(t)) for k, t in texts.items()}
    for found in places.values():
        for k, s in found[keep_first:] if len(found) > 1 else ():
            gone[k][s:s + length] = b"\1" * length
    return {k: (len(t), sum(gone[k]), len(bytes(gone[k]).split(b"\0")) - bytes(gone[k]).split(b"\0").count(b""),
                bytes(b for b, g in zip(t, gone[k]) if not g)) for k, t in texts.items()}


@pytest.mark.parametrize("keep_first,per_task", [(False, 2000), (True, 2000), (False, 2), (True, 2)])
def test_removed_bytes_equal_those_of_all_strings(docs_of, monkeypatch, keep_first, per_task):
    # Made-up texts that share passages around the least length, copies, periodic texts and odd rows.
    monkeypatch.setattr(repeats, "STRETCHES_PER_TASK", per_task)
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [text(n) for n in (30, 38, 39, 40, 41, 60, 200, 500)]
    texts = [None, "", "short", "x" * 300, "x" * 39, "ab" * 100, text(3000)]
    for _ in range(80):
        texts.append("".join(rng.choice((text(rng.randrange(80)), rng.choice(shared), rng.choice(shared)[:45])) for _ in range(6)))
    texts += texts[10:20] + [text(5) + shared[7] + text(9) for _ in range(30)]
    docs = docs_of(texts).repartition(6).withColumn("hash", F.lit("x")).withColumn("n", F.lit(None).cast("int"))
    got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeats.remove_repeats(docs, length=40, gram=12, keep_first=keep_first).collect()}
    assert got == plain({k: (t or "").encode() for k, t in enumerate(texts)}, 40, keep_first)


def test_repeated_rows_and_no_rows(docs_of):
    docs = docs_of([(1, "y" * 30 + "z" * 500, ""), (1, "y" * 30 + "z" * 500, ""), (None, "own text", ""), (1, "other", "")])
    got = sorted((r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs).collect())
    assert got == [(5, 0, 0), (8, 0, 0), (530, 530, 1), (530, 530, 1)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
