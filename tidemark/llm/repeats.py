"""Removal of byte strings that occur more than once in a corpus.

A string of 400 bytes is found again by its anchor: the 100-byte gram in it with the least hash, which is the same
wherever the string occurs. Neighbouring strings mostly share their anchor and form one stretch of text. Stretches
that are equal as a whole, as in copied documents, need no further look. One copy of each different
stretch around a shared anchor is compared byte by byte: all its strings of 400 bytes are sorted, and equal neighbours are
copies of each other. Anchors with too many different stretches for one task compare hashes of their
strings instead, in a grouping that Spark spreads.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbytes import SpanHasher, id_and_text, mix, text_chunks
from tidemark.session import scratch_path

LENGTH, GRAM = 400, 100
# Different stretches around one anchor that a single task puts in suffix order.
STRETCHES_PER_TASK = 2000
SUFFIX_BYTES = 2 << 20


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def stretches(data: np.ndarray, at: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text number, first start, number of strings, anchor and content hash."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hasher = SpanHasher(data)
    grams = mix(hasher.raw(gram))
    mask = np.uint64((1 << len(grams).bit_length()) - 1)
    # The place in the low bits makes the first of equal grams the anchor.
    best = _sliding_min((grams & ~mask) | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
    anchor = (best & mask).astype(np.int64)
    size = np.maximum(np.diff(at) - length + 1, 0)
    row = np.repeat(np.arange(len(size)), size)
    start = np.repeat(at[:-1] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    anchor = anchor[start]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
    count = np.diff(np.append(first, len(start)))
    begin, anchor = start[first], anchor[first]
    content = hasher(begin, begin + count + length - 1) + (anchor - begin).astype(np.uint64) * np.uint64(1 << 32) + count.astype(np.uint64)
    return row[first], begin - at[row[first]], count, grams[anchor].view(np.int64), mix(content).view(np.int64)


def repeated_strings(texts: list[bytes], counts: list[int], length: int, keep_first: bool) -> list[np.ndarray]:
    """For each text, which of its first ``count`` strings occur elsewhere among those of all texts, or only earlier."""
    data = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])[:-1]
    # Ranks of 8 bytes, then of twice as many, until two overlapping ones cover the length.
    rank, width = data.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        rank = (rank[:len(rank) - step] << np.uint64(8 if width == 1 else 32)) | rank[step:]
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        width += step
    starts = np.concatenate([np.arange(o, o + n) for o, n in zip(offsets, counts)])
    order = np.argsort(rank[starts], kind="stable")
    same = np.diff(rank[starts][order]) == 0
    found = np.zeros(len(starts), bool)
    found[order[1:]] = same
    if not keep_first:
        found[order[:-1]] |= same
    return np.split(found, np.cumsum(counts)[:-1])


def _runs(marks: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False)).tolist()
    return zip(edges[::2], edges[1::2])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   gram: int = GRAM, keep_first: bool = False) -> DataFrame:
    """One row per input row: id, n_bytes, n_removed, n_spans and the kept bytes.

    Every byte within a string of ``length`` bytes that starts anywhere else too is removed, overlapping and within one text
    too. With ``keep_first`` the first of equal strings stays, by order of id. Texts shorter than that and null ones
    (empty) lose nothing. Rows that repeat an id and its text are copies of each other; ``keep_first`` treats them alike.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    # Id and text hash together name a text, even where ids repeat.
    texts = id_and_text(docs, id_col, text_col).select("id", F.xxhash64("text").alias("hash"), "text")
    folder = scratch_path(spark, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in text_chunks(batches):
            row, start, count, anchor, content = stretches(data, at, length, gram)
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), batch.column("hash").take(row), *map(pa.array, (start, count, anchor, content))],
                ["id", "hash", "start", "n", "anchor", "content"])

    key = f"id {kind}, hash long, "
    found = stored(texts.mapInArrow(find, key + "start long, n long, anchor long, content long"), "stretches")
    met = found.groupBy("anchor").agg(F.count("*").alias("times"), F.min("content").alias("low"), F.max("content").alias("high"))
    shared = stored(found.join(met.where("times > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "anchor"), "shared")
    place = F.struct("id", "hash", "start")
    classes = shared.groupBy("anchor", "content", "mixed").agg(
        F.count("*").alias("copies"), F.min(place).alias("first"), F.max("n").alias("n"))
    classes = stored(classes, "classes")
    copied = shared.join(classes.where("copies > 1").select("anchor", "content", "first"), ["anchor", "content"])
    if keep_first:
        copied = copied.where(~place.eqNullSafe(F.col("first")))
    spans = copied.select("id", "hash", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))

    # One copy of each stretch around an anchor that has different ones.
    mixed = classes.where("mixed")
    crowded = mixed.groupBy("anchor").agg((F.count("*") > STRETCHES_PER_TASK).alias("crowded"))
    wanted = mixed.join(crowded, "anchor").select("first.id", "first.hash", F.struct("anchor", "first.start", "n", "crowded").alias("want"))
    wanted = wanted.groupBy("id", "hash").agg(F.collect_list("want").alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in text_chunks(batches):
            hasher, rows = SpanHasher(data), []
            for row, (i, h, wants) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("id", "hash", "wanted")))):
                for want in wants:
                    begin = int(at[row]) + want["start"]
                    if want["crowded"]:
                        own = np.arange(begin, begin + want["n"])
                        strings = hasher(own, own + length).view(np.int64).tolist()
                        rows += [(i, h, want["start"] + k, 1, want["anchor"], s, None) for k, s in enumerate(strings)]
                    else:
                        piece = data[begin:begin + want["n"] + length - 1].tobytes()
                        rows.append((i, h, want["start"], want["n"], want["anchor"], None, piece))
            if rows:
                types = [batch.column("id").type, *[pa.int64()] * 5, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["id", "hash", "start", "n", "anchor", "string", "bytes"])

    # Requests grow with the corpus, so they are never broadcast.
    asked = texts.alias("t").join(wanted.hint("merge").alias("w"), F.expr("t.hash = w.hash AND t.id <=> w.id")) \
        .select("t.id", "t.hash", "t.text", "w.wanted").dropDuplicates(["id", "hash"])
    pieces = stored(asked.mapInArrow(cut, key + "start long, n long, anchor long, string long, bytes binary"), "pieces")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for k in range(0, batch.num_rows, 1000):
                    yield from batch.slice(k, 1000).to_pylist()

        def spans_of(group: list[dict]) -> pa.RecordBatch:
            group.sort(key=lambda r: (r["id"] is not None, r["id"], r["hash"], r["start"]))
            marks = repeated_strings([r["bytes"] for r in group], [r["n"] for r in group], length, keep_first)
            out = [(r["id"], r["hash"], r["start"] + a, r["start"] + b + length - 1) for r, m in zip(group, marks) for a, b in _runs(m)]
            return pa.RecordBatch.from_pylist([dict(zip(("id", "hash", "start", "end"), o)) for o in out], schema)

        schema, group = None, []
        for _, own in groupby(rows(), lambda r: r["anchor"]):
            group += own
            if schema is None:
                schema = pa.schema([("id", pa.string() if isinstance(group[0]["id"], str) else pa.int64()),
                                    ("hash", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
            if sum(len(r["bytes"]) for r in group) > SUFFIX_BYTES:
                yield spans_of(group)
                group = []
        if group:
            yield spans_of(group)

    compared = pieces.where("string IS NULL").repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(compare, key + "start long, end long")
    strings = pieces.where("string IS NOT NULL")
    twice = strings.groupBy("anchor", "string").agg(F.count("*").alias("times"), F.min(place).alias("first")).where("times > 1")
    hashed = strings.join(twice, ["anchor", "string"])
    if keep_first:
        hashed = hashed.where(~place.eqNullSafe(F.col("first")))
    spans = spans.union(compared).union(hashed.select("id", "hash", "start", (F.col("start") + length).alias("end")))
    spans = spans.groupBy("id", "hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in text_chunks(batches):
            kept, removed, runs = [], [], []
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                own = data[at[row]:at[row + 1]]
                edges = np.zeros(len(own) + 1, np.int32)
                for span in spans or ():
                    edges[span["start"]] += 1
                    edges[span["end"]] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                runs.append(sum(1 for _ in _runs(gone)))
                kept.append(own[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(at)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.alias("t").join(spans.hint("merge").alias("s"), F.expr("t.hash = s.hash AND t.id <=> s.id"), "left") \
        .select("t.id", "t.text", "s.spans").mapInArrow(clean, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages it shares with any other place."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return remove_repeats(docs).select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
