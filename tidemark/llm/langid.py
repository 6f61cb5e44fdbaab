"""Language identification with string kernels.

Two texts are as similar as the sets of their byte n-grams (one to three bytes) overlap. A
bounded sample of labelled texts serves as Nyström landmarks and training rows of a kernel ridge
regression, one language against the rest. Texts are scored in batches: gram presence times the landmarks'
gram presence gives the kernel, and the kernel times the dual weights gives the languages' scores.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.textbytes import text_chunks

UNDETERMINED = "und"
# Texts per language: the kernel's landmarks, and the rows that the regression learns from.
LANDMARKS, SAMPLE = 48, 300
RIDGE = 1e-4
BATCH_ROWS = 256
FOLDS, HELD_OUT_FOLD = 4, 2

# Letters of either case are one symbol, other ASCII is one separator, other bytes are themselves.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, 155)
_SYMBOLS = 155
_GRAMS = _SYMBOLS + _SYMBOLS ** 2 + _SYMBOLS ** 3


def gram_codes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of one to three bytes within each text, and the text each is in."""
    one = _SYMBOL[data]
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    two = one[:-1] * _SYMBOLS + one[1:]
    three = two[:-1] * _SYMBOLS + one[2:]
    same_two, same_three = row[:-1] == row[1:], row[:-2] == row[2:]
    return (np.concatenate([one, two[same_two] + _SYMBOLS, three[same_three] + _SYMBOLS + _SYMBOLS ** 2]),
            np.concatenate([row, row[:-1][same_two], row[:-2][same_three]]))


@dataclass
class LanguageModel:
    """What scoring needs: the landmarks' grams, and the languages' weights on the landmarks."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def position_table(self) -> np.ndarray:
        """Column of each gram in the presence matrix; grams of no landmark share a last, unused one."""
        table = np.full(_GRAMS, len(self.grams), np.int32)
        table[self.grams] = np.arange(len(self.grams))
        return table


def kernel(presence: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Overlap of gram sets over the geometric mean of their sizes."""
    sizes = np.outer(presence.sum(1), landmarks.sum(1))
    return presence @ landmarks.T / np.sqrt(np.maximum(sizes, 1))


def held_out(id_col: Column) -> Column:
    """Whether a row is kept from learning; it follows from the id alone, and a null id counts as empty."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample: int = SAMPLE, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn the non-null labels of ``docs`` from at most ``sample`` texts each, chosen by a hash of id and text.

    Rows of the held-out fold and texts without a letter teach nothing, and repeated rows count once. Without
    any labelled text the model knows no language.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), docs[lang_col].alias("lang"))
    rows = rows.where(~held_out(F.col("id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", F.xxhash64("id", "text").alias("key"), "text")
    turn = Window.partitionBy("lang").orderBy("key")
    chosen = rows.select("lang", "key").distinct().withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= sample)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in text_chunks(batches):
            sets = [np.unique(gram_codes(data[a:b], np.array([0, b - a]))[0]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("turn"), pa.array(sets, pa.list_(pa.int32()))], ["lang", "turn", "grams"])

    # The sample is bounded, and so is what comes back: sets of grams, not texts.
    texts = rows.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "turn").agg(F.first("text").alias("text"))
    found = texts.mapInArrow(grams, "lang string, turn int, grams array<int>").collect()
    found.sort(key=lambda r: (r.turn, r.lang, r.grams))
    languages = sorted({r.lang for r in found})
    if not languages:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    taken = dict.fromkeys(languages, 0)
    marks = []
    for r in found:
        taken[r.lang] += 1
        if taken[r.lang] <= landmarks:
            marks.append(np.array(r.grams))
    model = LanguageModel(languages, np.unique(np.concatenate(marks)), np.zeros(0), np.zeros(0))
    table = model.position_table()

    def presence(sets: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(sets), len(model.grams) + 1), np.float32)
        for k, own in enumerate(sets):
            out[k, table[own]] = 1
        return out[:, :-1]

    model.landmarks = presence(marks)
    seen = kernel(presence([np.array(r.grams) for r in found]), model.landmarks).astype(np.float64)
    among = kernel(model.landmarks, model.landmarks).astype(np.float64)
    goal = np.where(np.array([r.lang for r in found])[:, None] == np.array(languages), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    share = 1 / np.array([taken[r.lang] for r in found], np.float64)[:, None]
    system = seen.T @ (seen * share) + RIDGE * len(languages) * among + 1e-9 * np.eye(len(marks))
    model.weights = np.linalg.lstsq(system, seen.T @ (goal * share), rcond=None)[0].astype(np.float32)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", out: str = "language") -> DataFrame:
    """Add the struct ``out`` to every row: the predicted label and a score from 0 to 1.

    Only the text counts, all of it. A null text, one without a letter, and any text under a model without
    languages get ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<label:string,score:double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        table, names = model.position_table(), pa.array(model.languages, pa.string())
        presence = np.zeros((BATCH_ROWS, len(model.grams) + 1), np.float32)
        for column in columns:
            best, score = np.zeros(len(column), np.int64), np.zeros(len(column))
            row = 0
            for chunk, data, at in text_chunks([pa.RecordBatch.from_arrays([column], ["text"])] if model.languages else []):
                for k in range(0, len(at) - 1, BATCH_ROWS):
                    part = at[k:k + BATCH_ROWS + 1]
                    codes, owner = gram_codes(data[part[0]:part[-1]], part - part[0])
                    n = len(part) - 1
                    presence[:n] = 0
                    presence[owner, table[codes]] = 1
                    scores = kernel(presence[:n, :-1], model.landmarks) @ model.weights
                    best[row:row + n], score[row:row + n] = scores.argmax(1), scores.max(1)
                    row += n
            labels = names.take(pa.array(best)) if model.languages else pa.nulls(len(column), pa.string())
            yield pa.StructArray.from_arrays([labels, pa.array(np.clip((score + 1) / 2, 0, 1))], ["label", "score"])

    lettered = F.coalesce(docs[text_col].rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    found = docs.withColumn(out, predict(docs[text_col]))
    none = F.struct(F.lit(UNDETERMINED).alias("label"), F.lit(0.0).alias("score"))
    return found.withColumn(out, F.when(lettered, F.col(out)).otherwise(none))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("language.label").alias("lang_pred"), F.col("language.score").alias("score"))
