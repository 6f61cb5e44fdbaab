"""Periodic runs against a brute-force search over all periods."""

import random
from hashlib import sha256

import numpy as np
import pytest

from tidemark.llm.wordruns import SquareCatcher, repeated_word_runs, run_report


def brute_force(words, least=6, times=4):
    """All longest stretches with smallest period p, found by comparing the words one period apart."""
    found = {}
    for p in range(1, len(words) // times + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(least, times * p):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def random_words(rng):
    words = []
    while rng.random() < 0.9 and len(words) < 400:
        part = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 40))]
        words += part * rng.choice([1, 1, 2, 4, 5, 9])
        if rng.random() < 0.5:
            words = words[:-1 - rng.randrange(5)]
    return words


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_brute_force_however_words_arrive(seed):
    rng = random.Random(seed)
    for _ in range(40):
        words = random_words(rng)
        want = brute_force(words)
        for most in (1, 7, 1000):
            catcher, at = SquareCatcher(), 0
            while at < len(words):
                n = rng.randrange(1, most + 1)
                catcher.append(np.array(words[at:at + n], np.int64))
                at += n
            assert catcher.runs() == want, (words, most)


def test_long_uniform_and_periodic_sequences():
    catcher = SquareCatcher()
    catcher.append(np.zeros(300_000, np.int64))
    assert catcher.runs() == [(0, 300_000, 1)]
    catcher = SquareCatcher()
    catcher.append(np.tile(np.arange(7_001), 12)[:-3])
    assert catcher.runs() == [(0, 12 * 7_001 - 3, 7_001)]


def collapsed(words, runs):
    gone = {k for s, n, p in runs for k in range(s + p, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


# Made-up texts: odd spacing, no words, one run, overlapping runs, a run to the very end.
TEXTS = [None, "", " \t\n", "a", "a a a a a a", "\vA b\t A b A  b\nA b A", "x x x x x x y x y x y x y é é é é é é é",
         "in the end " + "it's so " * 30, "a a a a b c", "no run at all here"]


def test_texts_and_report(docs_of):
    docs = docs_of([*TEXTS, TEXTS[4]])
    rows = {r.id: r for r in repeated_word_runs(docs).collect()}
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(rows) == len(report) == len(TEXTS) + 1
    for k, text in enumerate([*TEXTS, TEXTS[4]]):
        words = [w.decode() for w in (text or "").encode().split()]
        want = brute_force(words)
        assert [tuple(r) for r in rows[k].runs] == want
        assert rows[k].collapsed == collapsed(words, want)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in want)
        s, n, p = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(report[k]) == (k, len(want), s, n, p, n and 1000 * n // p, sha256(listed.encode()).hexdigest(),
                                    sha256(rows[k].collapsed.encode()).hexdigest())


def test_empty_table(docs_of):
    assert run_report(docs_of(["x"]).limit(0)).count() == 0
