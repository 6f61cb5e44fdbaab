"""The queries on stored tables: their final columns on a small table with known answers."""

from hashlib import sha256

import pytest

from tidemark.llm import decontaminate, exactdedup, minhash, mixing, repeats, tokencounts, urlfilter

# Made-up texts: two share a long passage, one holds a test item, two are equal, one is long, one is null.
PASSAGE = " ".join(f"passage{k}" for k in range(60))
ITEM = "one two three four five six seven eight nine ten eleven"
TEXTS = {1: "first " + PASSAGE, 2: PASSAGE + " last", 3: "before " + ITEM + " after", 4: "the same text", 5: "the same text",
         6: "word " * 1500, 7: None}


@pytest.fixture(scope="module")
def folder(docs_of, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    docs = docs_of([(k, t, "ab"[k % 2]) for k, t in TEXTS.items()])
    docs.write.parquet(str(path / "documents.parquet"))
    spark = docs.sparkSession
    spark.createDataFrame([("q7", ITEM), ("q8", "not in any document at all")], "item_id string, text string") \
        .write.parquet(str(path / "benchmark.parquet"))
    spark.createDataFrame([(1, "https://www.example.org/es/a?x"), (2, "http://A.org/b"), (3, None)], "page_id long, url string") \
        .write.parquet(str(path / "pages.parquet"))
    return str(path)


def by_id(query, spark, folder):
    rows = query(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_token_counts(spark, folder):
    got = by_id(tokencounts.document_token_counts, spark, folder)
    assert [k for k in got if got[k].over_limit] == [6] and got[6].n_tokens > 1024 and got[7].n_tokens == 0


def test_duplicates(spark, folder):
    got = by_id(exactdedup.exact_duplicates, spark, folder)
    assert (got[4].keep_id, got[4].kept, got[5].kept, got[4].group_size) == (5, False, True, 2)
    assert got[7].text_sha256 == digest("")
    near = by_id(minhash.near_duplicate_documents, spark, folder)
    assert {k: r.component_id for k, r in near.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}


def test_benchmark_leaks(spark, folder):
    got = by_id(decontaminate.benchmark_leaks, spark, folder)
    assert [k for k in got if got[k].contaminated] == [3]
    assert (got[3].n_words, got[3].n_hit, got[3].n_items, got[3].items_sha256) == (13, 11, 1, digest("q7"))
    assert got[1].items_sha256 == digest("")


def test_repeated_passages(spark, folder):
    got = by_id(repeats.documents_without_repeats, spark, folder)
    assert got[1].kept_sha256 == digest("first ") and got[2].kept_sha256 == digest(" last")
    assert (got[1].n_removed, got[1].n_spans) == (len(PASSAGE), 1) and got[3].n_removed == 0


def test_mixed_words(spark, folder):
    got = by_id(mixing.mixed_documents, spark, folder)
    for r in got.values():
        assert r.size == len((TEXTS[r.doc_id] or "").split()) and 0 <= r.taken <= 2 * r.size
        assert not r.size or r.taken % r.size == 0


def test_url_verdicts(spark, folder):
    got = {r.page_id: r for r in urlfilter.page_url_verdicts(spark, folder).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("www.example.org", "/es/a", "example.org/es/", "block")
    assert (got[2].host, got[2].rule, got[2].verdict) == ("a.org", "org/", "allow")
    assert (got[3].host, got[3].path, got[3].rule) == ("", "", None)
