"""Token counts through a cache keyed by digests of content and tokenizer.

Documents are matched to stored counts by the digests of their normalised text and of the
tokenizer's definition. Each distinct text without a count is encoded once and appended to the
cache, a Parquet table that later runs with the same folder go on using.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbytes import id_and_text, text_chunks
from tidemark.llm.tokenize import encoder, read_tokenizer
from tidemark.session import scratch_path

CACHE_SCHEMA = "digest binary, n_bytes long, n_tokens long, tokenizer string"
CONTEXT_TOKENS = 1024


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """The stored counts for one tokenizer, once per text even if two runs stored them."""
    return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version) \
        .groupBy("digest").agg(F.max("n_bytes").alias("n_bytes"), F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache: str, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 normalise: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """One row per input row: id, n_bytes and n_tokens of its whole normalised text.

    ``cache`` is a folder on shared storage, created when missing. A null text counts as empty, with no
    tokens. Repeated texts are encoded once, repeated rows keep a row each, and an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(definition.encode()).hexdigest()[:32]
    rows = id_and_text(docs, id_col, text_col).select("id", normalise(F.col("text")).alias("text"))
    rows = rows.select("id", "text", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        for batch, data, at in text_chunks(batches, 4 << 20):
            _, ends = coder.encode(data, at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest").cast(pa.binary()), pa.array(np.diff(at)), pa.array(np.diff(ends))],
                ["digest", "n_bytes", "n_tokens"])

    # Equal texts are combined in each task, then by digest and text across tasks.
    misses = rows.select("digest", "text").distinct().join(read_cache(spark, cache, version), "digest", "left_anti")
    misses.mapInArrow(encode, "digest binary, n_bytes long, n_tokens long") \
        .withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    return rows.select("id", "digest").join(read_cache(spark, cache, version), "digest").select("id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                          cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds one context window.

    Without ``cache`` the counts are kept in a new folder, for this run alone.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    counts = count_tokens(docs, cache or scratch_path(spark, "token-counts"), read_tokenizer(tokenizer))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                         (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
