"""Exact duplicates: equal texts are combined in three steps that no hot text can overload.

Each task first combines the equal texts it reads. The survivors meet by (digest, salt),
so that the copies of one text spread over several tasks, and the salt winners meet last.
The text itself is a grouping key throughout: two texts count as equal only when
their whole contents are, whatever the digest says.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbytes import id_and_text

SALTS = 16


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     normalise: Callable[[Column], Column] = lambda text: text,
                     digest: Callable[[Column], Column] = sha256_hex, salts: int = SALTS) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and the text's digest.

    Of equal normalised texts the row with the largest id stays. A null text counts as
    empty, so null and empty texts are one group. Rows that repeat an id and its text are
    all marked kept, since nothing tells them apart; they count in group_size. Null ids
    lose to any other. An empty table gives no rows.
    """
    rows = id_and_text(docs, id_col, text_col).select("id", normalise(F.col("text")).alias("text"))
    rows = rows.select("id", "text", digest(F.col("text")).alias("digest"),
                       F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"))
    # Spark combines each task's equal texts before the first exchange.
    salted = rows.groupBy("digest", "salt", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("n"))
    groups = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    groups = groups.select("digest", _second_digest("text").alias("check"), "keep_id", "group_size")
    marks = rows.select("id", "digest", _second_digest("text").alias("check"))
    return marks.join(groups, ["digest", "check"]).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def _second_digest(text: str) -> Column:
    """Tells texts of one digest apart when rows look up their group, without the text."""
    return F.struct(F.octet_length(text).alias("size"), F.xxhash64(text).alias("hash"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one word for word, and which copy stays."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
