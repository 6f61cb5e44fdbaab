"""Language identification: held-out accuracy on the stored documents, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.langid import RIDGE, document_languages, fit_languages, held_out, identify_languages


def test_held_out_accuracy(spark, sf_dir):
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf_dir).join(truth, "doc_id").where("held_out AND lang_pred != 'und'").collect()
    assert len(rows) > 150 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.95


def test_odd_rows_and_models(spark, docs_of):
    # Made-up labelled lines in two languages.
    lines = [("en", "the cat and the dog went with them"), ("de", "der Hund und die Katze gingen über die Straße")]
    known = [(k, lines[k % 2][1] + f" {k}", lines[k % 2][0]) for k in range(60)] + [(70, "12 34", "en"), (71, None, "de"), (72, "the", None)]
    learn = docs_of(known).withColumnRenamed("source", "lang")
    texts = [None, "", "123 $$$", "the dog", "die Straße", "世界", "the cat and the dog " * 20_000]
    docs = docs_of(texts + texts).withColumn("language", F.lit(3)).withColumn("lang", F.lit("xx"))
    got = {r.doc_id: r.language for r in identify_languages(docs, fit_languages(learn)).collect()}
    assert [got[k].label for k in (0, 1, 2, 3, 4, 6)] == ["und", "und", "und", "en", "de", "en"]
    assert got[5].label in ("de", "en") and all(got[k] == got[k + len(texts)] for k in range(len(texts)))
    none = identify_languages(docs, fit_languages(learn.limit(0))).collect()
    assert {(r.language.label, r.language.score) for r in none} == {("und", 0.0)}
    assert identify_languages(docs.limit(0), fit_languages(learn)).count() == 0


def gram_set(text):
    """Runs of one to three symbols, where ASCII letters lose their case and other ASCII is one separator."""
    symbols = [chr(b).lower() if chr(b).isalpha() and b < 128 else b if b >= 128 else " " for b in text.encode()]
    return {tuple(symbols[k:k + n]) for n in (1, 2, 3) for k in range(len(symbols) - n + 1)}


def test_scores_equal_a_plain_kernel_ridge_regression(spark, docs_of):
    # Made-up words of two alphabets; every learned text is a landmark.
    rng = random.Random(3)
    words = {"a": ["tal", "MORE", "sün", "ka-ri"], "b": ["plo", "more", "zëb", "ri 7"]}
    rows = [(k, " ".join(rng.choices(words["ab"[k % 2]] + ["und"], k=6)), "ab"[k % 2]) for k in range(24)]
    docs = docs_of(rows).withColumnRenamed("source", "lang")
    taught = [(r.text, r.lang) for r in docs.where(~held_out(F.col("doc_id"))).collect()]
    sets = [gram_set(t) for t, _ in taught]

    def alike(left, right):
        return np.array([[len(x & y) / (len(x) * len(y)) ** 0.5 for y in right] for x in left])
    among = alike(sets, sets)
    goal = np.array([[1.0 if lang == name else -1.0 for name in "ab"] for _, lang in taught])
    share = np.diag([1 / sum(other == lang for _, other in taught) for _, lang in taught])
    weights = np.linalg.lstsq(among @ share @ among + RIDGE * 2 * among + 1e-9 * np.eye(len(sets)), among @ share @ goal, rcond=None)[0]
    want = alike([gram_set(t) for _, t, _ in rows], sets) @ weights
    got = {r.doc_id: r.language for r in identify_languages(docs, fit_languages(docs)).collect()}
    for (k, _, _), scores in zip(rows, want):
        assert got[k].label == "ab"[int(scores.argmax())]
        assert abs(got[k].score - min(max((scores.max() + 1) / 2, 0), 1)) < 1e-3


def test_repeated_rows_teach_once(docs_of):
    lines = [(k, f"the cat {k} and the dog" if k % 2 else f"der Hund {k} und die Katze", "ed"[k % 2 == 0]) for k in range(40)]
    once = fit_languages(docs_of(lines), lang_col="source")
    hot = fit_languages(docs_of(lines + [lines[5]] * 5000 + [(k, "12", "e") for k in range(100, 900)]), lang_col="source")
    assert once.languages == hot.languages == ["d", "e"]
    assert np.array_equal(once.landmarks, hot.landmarks) and np.array_equal(once.weights, hot.weights)
