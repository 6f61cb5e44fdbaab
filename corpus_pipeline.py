"""From raw documents to token files: the stages that prepare a training corpus, in order.

Each stage takes (spark, docs, data_dir) and returns the documents it lets through, with their
columns; the last one returns the report of the written files. ``run`` stores every stage's result and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import decontaminate
from tidemark.llm.langid import UNDETERMINED, fit_languages, identify_languages
from tidemark.llm.minhash import near_duplicates
from tidemark.llm.mixing import mix_sources
from tidemark.llm.tokenfiles import token_file_report
from tidemark.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and those without a letter.

    Without any labelled document nothing is known of languages, and all stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model, out="_identified")
    return found.where(F.col("_identified.label") != UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; repeated rows stay once."""
    kept = near_duplicates(docs).where("kept").select(F.col("id").alias("kept_id")).distinct()
    # The ids grow with the corpus, so they are never broadcast.
    rows = docs.join(kept.hint("merge"), docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    return rows.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the test items' passages out of the documents; those that are mostly test items go."""
    clean = decontaminate(docs, spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token-id files and report each document's place in them."""
    return token_file_report(docs, keep_pieces=False)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("source_mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    folder = scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
