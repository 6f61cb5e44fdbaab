"""Benchmark hits against a scan of all windows in plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

import tidemark.llm.decontaminate as decontamination
from tidemark.llm.decontaminate import decontaminate, scan_benchmark


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, window):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(window, len(item))
        grams = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
        for k in range(len(own) - n + 1):
            if tuple(own[k:k + n]) in grams:
                hit |= set(range(k, k + n))
                found.add(str(name))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("window,letters", [(10, 3), (4, 2), (3, 6)])
def test_hits_equal_those_of_all_windows(spark, docs_of, window, letters):
    rng = random.Random(window)
    some = ["é", "B2", "c", "世界", "e", "f"][:letters]
    text = lambda n: "".join(rng.choice(some) + rng.choice((" ", ", ", "\n", "-")) for _ in range(n))
    items = [(k, text(rng.choice((2, window - 1, window, window + 5, 30)))) for k in range(12)]
    items += [(50, None), (51, ""), (52, "..."), (3, items[4][1]), (None, text(window)), items[0]]
    texts = [None, "", "--", "x"] + [text(rng.randrange(60)) + rng.choice(("", "unknown ")) + text(rng.randrange(60)) for _ in range(150)]
    texts += ["zz " + items[3][1] + " zz", "far " * 30_000 + items[2][1]]
    docs = docs_of(texts).withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    for r in scan_benchmark(docs, benchmark, window=window).collect():
        want = plain_hits(texts[r.doc_id], items, window)
        got = r.benchmark_hits
        assert (got.n_words, got.n_hit, [i for i in got["items"]]) == (*want[:2], [i for i in want[2] if i != "None"])


def test_large_item_tables_are_scanned_for_in_sets(spark, docs_of, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_ITEM_BYTES", 250)
    test_hits_equal_those_of_all_windows(spark, docs_of, 4, 2)


def test_spans_go_and_clean_texts_stay(spark, docs_of):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    texts = [None, "", "clean text, untouched.", "Before: " + "own words " * 10 + item.upper() + "! After.", item, "x " + item]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = {r.doc_id: r.text for r in decontaminate(docs_of(texts), benchmark).collect()}
    assert left == {0: None, 1: "", 2: texts[2], 3: "Before: " + "own words " * 10 + "! After."}
    assert decontaminate(docs_of(texts), benchmark.limit(0)).count() == len(texts)
    assert decontaminate(docs_of(texts).limit(0), benchmark).count() == 0
