"""Near duplicates against a comparison of all pairs of full shingle sets."""

import random
import re

from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.minhash import near_duplicates


def plain_components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(1)
    pairs = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(200, 200), (301, 300), (300, 301)]
    pairs += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    want = plain_components({i for p in pairs for i in p if p[0] != p[1]},
                            [p for p in pairs if p[0] != p[1]])
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == want and len(got) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_equal_those_of_all_pairs(docs_of):
    # Made-up texts: chains of edited copies around the threshold, a hot group, boilerplate and odd rows.
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(3000)]
    texts = [None, "", " \n", "one", "ONE", "one two three", "one two three four five", "É a b", "é a b", "x " * 20_000]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randrange(30, 200))
        for _ in range(6):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.choice((0, 1, 2, 4))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    hot = rng.choices(vocabulary, k=120)
    texts += [" ".join(hot + rng.choices(vocabulary, k=5)) for _ in range(300)]
    texts += [" ".join(hot[:40] + rng.choices(vocabulary, k=60)) for _ in range(100)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    sets = {i: shingles(t) for i, t in zip(order, texts)}
    ids = sorted(sets)
    linked = [(a, b) for a in ids for b in ids
              if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = plain_components(ids, linked)
    docs = docs_of([(i, t, "a") for i, t in zip(order, texts)]).withColumn("bands", F.lit(1)).withColumn("id", F.lit("x"))
    got = near_duplicates(docs).collect()
    assert len(got) == len(texts)
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in got} \
        == {i: (len(sets[i]), want[i], want[i] == i) for i in ids}


def test_repeated_ids_null_ids_and_no_rows(docs_of):
    docs = docs_of([(1, "a b c", ""), (1, "a b c", ""), (2, "a b c", ""), (None, "a b c", ""), (None, None, "")])
    assert sorted(((str(r.id), r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str) == [
        ("1", 1, True), ("1", 1, True), ("2", 1, False), ("None", 1, False), ("None", None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_thousands_of_repeated_rows_cost_no_more_than_one(docs_of):
    # Made-up words: document 1 and its repeated rows, a near copy, and a text that shares half of it.
    words = [f"w{k}" for k in range(100)]
    own, near, half = " ".join(words), " ".join(words[:98] + ["x", "y"]), " ".join(words[:84] + [f"z{k}" for k in range(16)])
    rows = near_duplicates(docs_of([(1, own, "")] * 5000 + [(2, near, ""), (3, half, ""), (3, half, "")])).groupBy("id", "component_id", "kept").count()
    assert {tuple(r) for r in rows.collect()} == {(1, 1, True, 5000), (2, 1, False, 1), (3, 3, True, 2)}
