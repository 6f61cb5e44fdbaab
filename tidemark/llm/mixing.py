"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, the source's target over
its size. Along the documents of a source, in order of size, the expected copies add up;
with one random offset per source, a document is emitted once for every whole
number its stretch of the sum crosses. Neighbours are alike in size, so the words taken
stay within about one document of the target.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.textbytes import WORD_PATTERN
from tidemark.session import ensure_checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEAT = 2.0


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources take the weights in turn, by code point with null last. Together they get ``share``
    times all sizes, no source more than ``max_repeat`` times its own; what a full source
    leaves goes to the others by weight. So the targets are min(limit, level * weight), for
    the one level that gives the total. Only rows per source pass through one task here.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int")
    rows = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    rows = rows.withColumn("limit", F.col("source_size") * F.lit(max_repeat))
    fills = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fills.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.least(F.sum("source_size").over(everything) * F.lit(share), F.sum("limit").over(everything))
    # The level if exactly the sources before this one in filling order are full.
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    rows = rows.withColumn("level", level)
    fits = F.col("level") <= F.col("limit") / F.col("weight")
    rows = rows.withColumn("level", F.min(F.when(fits, F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
    return rows.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def copies_to_take(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeat: float = MAX_REPEAT, seed: int = 42) -> DataFrame:
    """One row per input row: id, row_hash, source, size in words, source_size, target and copies.

    The same rows and seed give the same mix. A null text has size 0, a null source is a source of its own,
    and a source without words has target 0 and no copies. Repeated rows are sampled
    one by one. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(docs[id_col].alias("id"), _row_hash(docs, id_col, text_col, source_col).alias("row_hash"),
                        docs[source_col].alias("source"), word_count(docs[text_col]).alias("size"))
    # The checkpoint fixes which row is where, for the positions below and for lost executors.
    placed = sized.repartitionByRange(F.col("source").asc_nulls_last(), "size", "id", "row_hash") \
        .sortWithinPartitions(F.col("source").asc_nulls_last(), "size", "id", "row_hash").checkpoint()
    placed = placed.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
    runs = placed.groupBy("source", "part").agg(
        F.min("row").alias("first"), F.count("*").alias("n"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_repeat)
    runs = runs.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select(
        "r.source", "part", "first", "before", "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "r.source"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    rank = F.col("before") + F.col("row") - F.col("first")
    crossed = F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset)
    return placed.alias("p").join(runs.alias("r"), F.expr("p.part = r.part AND p.source <=> r.source")).select(
        "p.id", "row_hash", "p.source", "size", "source_size", "target",
        F.least(crossed, F.ceil(rate)).cast("long").alias("copies"))


def _row_hash(docs: DataFrame, *columns: str) -> Column:
    return F.xxhash64(*(docs[c] for c in columns))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as it is taken, with its own columns.

    Rows that are equal in id, text and source are all taken as often as the one taken most.
    """
    taken = copies_to_take(docs, id_col, text_col, source_col, **options).where("copies > 0")
    taken = taken.groupBy(F.col("row_hash").alias("_taken")).agg(F.max("copies").alias("_copies"))
    rows = docs.withColumn("_row", _row_hash(docs, id_col, text_col, source_col))
    return rows.join(taken, rows["_row"] == taken["_taken"]) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mixed training corpus takes."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return copies_to_take(docs).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
