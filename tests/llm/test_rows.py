"""URL filter, exact duplicates and mixing against plain Python versions."""

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tidemark.llm.exactdedup import duplicate_groups
from tidemark.llm.mixing import copies_to_take, mix_sources, source_targets
from tidemark.llm.urlfilter import DEFAULT_RULES, filter_urls


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, tail = rest[:cut].lower(), rest[cut:]
    path = tail.split("?")[0].split("#")[0]
    fits = [(len(h.split(".")), len(p), h + p, v) for v, h, p in DEFAULT_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[2], max(fits)[3]) if fits else (host, path, None, "allow")


def test_urls_match_a_scan_of_all_entries(spark):
    urls = [None, "", "no scheme", "http://", "http://org", "http://ORG/", "https://a.example.org/es/x?y#z", "x://example.org/es",
            "http://example.org/en/12/3", "http://example.org/en/2", "http://badexample.org/es/", "http://b.com/fr/?q=://",
            "http://b.com/de/", "http://b.com/de", "http://example.org?x=/es/", "ftp://u@example.org:80/es/", "http://com//de/",
            "a\nb://x.com/de/\nq", "http://" + "a." * 3000 + "com/de/" + "b/" * 3000]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls + urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, DEFAULT_RULES).collect()}
    assert got == {k: plain_verdict(u) for k, u in enumerate(urls + urls)}
    assert filter_urls(pages.limit(0), DEFAULT_RULES).count() == 0


def test_duplicate_groups_even_when_all_digests_collide(docs_of):
    texts = [None, "", "a", "b", "a", "A", "a ", "x" * 100_000, "x" * 100_000, "a"] + ["hot"] * 200
    docs = docs_of(texts).repartition(7).withColumn("digest", F.lit(1)).withColumn("salt", F.lit(None).cast("int"))
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[t or ""].append(k)
    want = {k: (max(ids), len(ids), k == max(ids)) for ids in groups.values() for k in ids}
    for digest in (None, lambda text: F.lit("same")):
        found = duplicate_groups(docs, **({"digest": digest} if digest else {})).collect()
        assert {r.id: (r.keep_id, r.group_size, r.kept) for r in found} == want and len(found) == len(texts)
        if not digest:
            assert all(r.digest == sha256((texts[r.id] or "").encode()).hexdigest() for r in found)
    assert duplicate_groups(docs.limit(0)).count() == 0


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > 2 * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = 2.0 * sizes[s]
            left -= full[s]


def test_targets_fill_up_by_weight(spark):
    for sizes in ({"a": 100, "b": 2000, "c": 50, "é": 10, None: 700, "": 0}, {"a": 10}, {"a": 0, "b": 0}, {"a": 5, None: 5000}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(rows).collect()}
        want = plain_targets(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_mix_comes_near_its_targets_and_repeats_itself(docs_of):
    rows = [(k, "w " * (k * 37 % 90 + 1), ("a", "b", None)[k % 7 % 3]) for k in range(3000)]
    rows += [(9001, None, "a"), (9002, "", "empty"), (9003, " \t\n", None), (5, "repeated row", "b"), (5, "repeated row", "b")]
    docs = docs_of(rows)
    first = copies_to_take(docs).collect()
    assert len(first) == len(rows)
    assert sorted(map(str, first)) == sorted(map(str, copies_to_take(docs.repartition(3)).collect()))
    taken, target = defaultdict(int), {}
    for r in first:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 91 for s in target), (taken, target)
    mixed = mix_sources(docs.where("doc_id != 5"))
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in first if r.id != 5)
    assert copies_to_take(docs.limit(0)).count() == 0
