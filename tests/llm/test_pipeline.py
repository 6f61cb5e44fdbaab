"""The corpus pipeline on a small table with odd rows, stage by stage."""

import pytest
from pyspark.sql import functions as F

pipeline = pytest.importorskip("corpus_pipeline")

ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"


def test_every_stage_takes_effect_and_spares_clean_documents(spark, tmp_path):
    # Made-up documents: clean ones, a near copy, a test passage, letterless and null rows, repeated rows.
    clean = [f"the story number {k} tells of " + " ".join(f"thing{k}x{j}" for j in range(40)) for k in range(12)]
    host = "an essay about " + " ".join(f"subject{j}" for j in range(40))
    rows = [(k, t, "en", "ab"[k % 2], len(t)) for k, t in enumerate(clean)]
    rows += [(20, clean[3] + " end", "en", "a", 1), (21, host + " " + ITEM + " more", "en", "b", 1), (22, None, None, None, None),
             (23, "123 !!", "en", "a", 6), (0, clean[0], "en", "a", len(clean[0])), (None, "a row without an id", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", ITEM)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = docs
    for k, (name, stage) in enumerate(pipeline.STAGES[:-1]):
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
        texts = sorted(((r.doc_id, r.text) for r in left.collect()), key=str)
        ids = [i for i, _ in texts]
        assert 22 not in ids and 23 not in ids
        if k == 0:
            assert len(ids) == len(rows) - 2
        elif k == 1:
            assert sorted(map(str, ids)) == sorted(map(str, [None, *range(12), 21]))
        if k >= 2:
            assert not any(ITEM in t for _, t in texts)
    report = pipeline.run(spark, str(tmp_path))
    assert report.count() == left.count() and report.agg(F.min("start")).first()[0] == 0


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0
