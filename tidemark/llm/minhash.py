"""Near duplicates by b-bit MinHash over word shingles.

Each text gets 1024 minima of its hashed shingles. Their low two bits are packed into a
signature; the first 128 whole minima make 32 bands of four. Texts that share a band are
candidates, the signatures estimate their similarity by counting equal bits, corrected for
chance, and only pairs that may reach the threshold are compared on their full sets.

Equal sets are one node from the start. In a band bucket, texts are first compared with one
leader each. What that links is settled, and only texts outside the bucket's largest linked group are then
compared with the rest. So a bucket of thousands of copies costs thousands of comparisons, not
their square, and no link between two components is left out.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.textbytes import LOWER_BYTES, NOT_SPACE, SpanHasher, id_and_text, mix, text_chunks, word_spans
from tidemark.session import scratch_path

SHINGLE_WORDS = 5
THRESHOLD = 0.75
MINIMA, BANDS, BAND_ROWS = 1024, 32, 4
# A pair exactly at the threshold is estimated this much lower once in a million times.
SLACK = 0.082
_MULTIPLIERS = np.random.default_rng(2024).integers(0, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, at: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A to Z lower-cased."""
    lower = LOWER_BYTES[data]
    starts, ends, words = word_spans(lower, at, NOT_SPACE)
    count = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    stops = np.cumsum(count)
    begin = np.repeat(np.cumsum(words) - words - stops + count, count) + np.arange(stops[-1] if len(stops) else 0)
    hashes = SpanHasher(SpanHasher(lower)(starts, ends))(begin, begin + np.repeat(np.minimum(words, size), count))
    sets = []
    for a, b in zip(stops - count, stops):
        own = np.sort(hashes[a:b])
        sets.append(own[np.flatnonzero(np.diff(own, prepend=~own[:1]))])
    return sets


def _lists(rows: np.ndarray) -> pa.Array:
    flat = np.ascontiguousarray(rows).view(np.int64).ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, max(rows.shape[1], 1), np.int32)), pa.array(flat))


def sketch(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Packed two-bit signatures (two planes of bits) and band hashes of non-empty sets."""
    flat = np.concatenate(sets)
    begin = np.cumsum([0, *map(len, sets[:-1])])
    minima = np.stack([np.minimum.reduceat(flat * m, begin) for m in _MULTIPLIERS], axis=1)
    bits = mix(minima)
    planes = [np.packbits((bits >> np.uint64(k)).astype(np.uint8) & 1, axis=1).view(np.uint64) for k in (0, 1)]
    groups = minima[:, :BANDS * BAND_ROWS].reshape(len(sets), BANDS, BAND_ROWS)
    bands = np.broadcast_to(np.arange(groups.shape[1], dtype=np.uint64), groups.shape[:2])
    for k in range(BAND_ROWS):
        bands = mix(bands + groups[:, :, k])
    return np.hstack(planes), bands


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_shingles", "digest", "planes", "bands"]
    for batch, data, at in text_chunks(batches):
        sets = shingle_sets(data, at)
        full = np.array([len(s) > 0 for s in sets])
        planes, bands = np.zeros((len(sets), 2 * MINIMA // 64), np.uint64), np.zeros((len(sets), BANDS), np.uint64)
        if full.any():
            planes[full], bands[full] = sketch([s for s in sets if len(s)])
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
             _lists(planes), _lists(bands)], names)


def _without_repeated_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of id, without those that repeat an id and its text."""
    last, seen = None, set()
    for batch in batches:
        fresh = []
        for own, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            if own != last:
                last, seen = own, set()
            digest = hashlib.blake2b(text.as_buffer(), digest_size=16).digest()
            fresh.append(digest not in seen)
            seen.add(digest)
        yield batch if all(fresh) else batch.filter(pa.array(fresh))


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, at in text_chunks(_without_repeated_rows(batches)):
        sets = [s.view(np.int64) for s in shingle_sets(data, at)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def estimated_similarity(left: Column, right: Column) -> Column:
    """Share of equal two-bit minima, less the quarter of the others that agree by chance."""
    plane = MINIMA // 64
    unequal = sum(F.bit_count(left[k].bitwiseXOR(right[k]).bitwiseOR(left[k + plane].bitwiseXOR(right[k + plane])))
                  for k in range(plane))
    return 1 - unequal / MINIMA * (4 / 3)


def _possible(a: str, b: str, threshold: float) -> Column:
    """Whether two sketched texts may be similar enough, by their sizes and signatures."""
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") >= threshold * F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return sizes & (estimated_similarity(F.col(f"{a}.planes"), F.col(f"{b}.planes")) >= threshold - SLACK)


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    percent = round(100 * threshold)
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: id, n_shingles, component_id and kept.

    Texts whose shingle sets have at least ``threshold`` (in whole percents) of their union in common are linked;
    ``component_id`` is the smallest id within reach, and its row is kept. A text of fewer than five words is one
    shingle. A text without words, or null, has none and is linked with nothing. Rows that share an id
    are one document with several texts, all kept or all dropped. An empty table gives no rows.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    texts = id_and_text(docs, id_col, text_col)
    folder = scratch_path(spark, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = texts.mapInArrow(
        _sketch_batches, f"id {kind}, n_shingles long, digest binary, planes array<long>, bands array<long>")
    rows = stored(sketches.withColumn("row", F.monotonically_increasing_id()), "sketches")
    # One row stands for each set, however often its document is repeated.
    first = rows.where("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest").agg(F.min(F.struct("id", "row")).alias("first"))
    classes = stored(first.select("digest", "first.*"), "classes")
    nodes = rows.join(classes.select("row"), "row")
    banded = nodes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    buckets = stored(banded.join(shared.drop("last"), "band"), "buckets")
    signatures = nodes.select("id", "n_shingles", "planes", "bands").join(buckets.select("id").distinct(), "id")
    signatures = stored(signatures, "signatures")
    # The ids grow with the corpus, so they are never broadcast.
    compared = texts.join(signatures.select("id").distinct().hint("merge"), "id", "left_semi").sortWithinPartitions("id")
    sets = stored(compared.mapInArrow(_set_batches, f"id {kind}, shingles array<long>"), "sets")

    # Each text with the leader that seems most similar.
    likeness = F.struct(estimated_similarity(F.col("x.planes"), F.col("y.planes")), -F.col("e.leader"))
    stars = buckets.where("id != leader").select("id", "leader").distinct().alias("e") \
        .join(signatures.alias("x"), F.expr("e.id = x.id")).join(signatures.alias("y"), F.expr("e.leader = y.id")) \
        .where(_possible("x", "y", threshold)).groupBy("e.id").agg(F.max_by("e.leader", likeness)).toDF("a", "b")
    links = stored(_confirmed(stars, sets, threshold), "star-links")

    groups = connected_components(links)
    members = buckets.select("band", "id").join(groups, "id", "left") \
        .select("band", "id", F.coalesce("component", "id").alias("label"))
    sizes = members.groupBy("band", "label").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels"))
    still_open = members.join(main.where("labels > 1").drop("labels"), "band").join(signatures, "id")
    across = F.expr("x.band = y.band AND x.label != y.label AND (y.label = y.main OR x.id < y.id)")
    # Similar texts share many bands; the first of them alone makes the pair.
    first = F.expr("x.band = array_intersect(x.bands, y.bands)[0]")
    pairs = still_open.where("label != main").alias("x").join(still_open.alias("y"), across & _possible("x", "y", threshold) & first) \
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    links = links.union(stored(_confirmed(pairs, sets, threshold), "other-links"))

    reached = classes.drop("row").join(connected_components(links), "id", "left") \
        .select("digest", F.coalesce("component", "id").alias("component_id"))
    found = rows.select("id", "n_shingles", "digest").join(reached, "digest", "left") \
        .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return found.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are nearly the same, and which one of each group stays."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return near_duplicates(docs).withColumnRenamed("id", "doc_id")
