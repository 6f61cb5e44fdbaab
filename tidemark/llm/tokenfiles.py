"""Token-id files: the ids of a corpus under one Huffman code made from their global counts.

A corpus folder holds two Parquet tables. ``codes`` has the code length of each id, from which the
canonical code follows. ``documents`` has one row per document in ascending order of id: the
number of ids, the coded bits, and the first bit of every block of 256 ids, so that
readers can start at any block.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.huffman import BLOCK_IDS, Codebook, code_lengths
from tidemark.llm.textbytes import id_and_text, text_chunks
from tidemark.llm.tokenize import encoder, forget_encoders, read_tokenizer
from tidemark.session import scratch_path

END_ID = 0
# Documents decoded side by side, and documents coded before their bits are handed on.
ROWS, CODED_ROWS = 2048, 256


def _binary(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def _planes(ids: np.ndarray, width: int) -> bytes:
    """All lowest bytes first, then the next ones: the high bytes compress well together."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].T.tobytes()


def _from_planes(raw: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(raw) // width, 4), np.uint8)
    out[:, :width] = np.frombuffer(raw, np.uint8).reshape(width, -1).T
    return out.view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, definition: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, keep_pieces: bool = True) -> None:
    """Tokenise every row, count all ids, and write the coded corpus to the new folder ``path``.

    A null text counts as empty and has the end id alone. Rows that share an id are kept side by side,
    null ids come first, and an empty table gives empty tables. ``keep_pieces`` leaves the tokenizer's known pieces in
    the workers' memory, which speeds up further tokenising in the session.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    staged = scratch_path(spark, "token-ids")
    from tokenizers import Tokenizer
    vocabulary = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    width = (int(vocabulary - 1).bit_length() + 7) // 8

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = encoder(definition), np.array([end_id], np.uint32)
        for batch, data, at in text_chunks(batches, 4 << 20):
            ids, begin = coder.encode(data, at)
            rows = [_planes(np.concatenate([ids[a:b], end]), width) for a, b in zip(begin[:-1], begin[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), _binary(rows)], ["id", "ids"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                rows = [_from_planes(x, width) for x in batch.column("ids").slice(k, ROWS).to_pylist()]
                counts += np.bincount(np.concatenate(rows), minlength=vocabulary)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])

    id_and_text(docs, id_col, text_col).mapInArrow(tokenise, f"id {kind}, ids binary") \
        .write.option("compression", "zstd").parquet(staged)
    ids = spark.read.parquet(staged)
    # At most one row per id of the vocabulary comes back.
    totals = ids.select("ids").mapInArrow(tally, "token long, n long").groupBy("token").agg(F.sum("n")).collect()
    counts = np.zeros(vocabulary, np.int64)
    for token, n in totals:
        counts[token] = n
    lengths = code_lengths(counts)
    spark.createDataFrame([(int(t), int(lengths[t])) for t in np.flatnonzero(lengths)], "token int, bits int") \
        .coalesce(1).write.parquet(f"{path}/codes")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not keep_pieces:
            forget_encoders()
        book, before = Codebook(lengths), 0
        for whole in batches:
            for k in range(0, whole.num_rows, CODED_ROWS):
                batch = whole.slice(k, CODED_ROWS)
                rows = [_from_planes(x, width) for x in batch.column("ids").to_pylist()]
                done = [book.encode(x) for x in rows]
                n = np.array([len(x) for x in rows], np.int64)
                ends = before + np.cumsum(n)
                before = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(n), _binary([d[0] for d in done]),
                     pa.array([d[1] for d in done], pa.list_(pa.int64())), pa.array(ends - n)],
                    ["id", "n_tokens", "bits", "blocks", "start_in_part"])

    # Range partitioning reads its input twice, to sample it first, so the coding comes after it.
    ids.repartitionByRange("id").sortWithinPartitions("id") \
        .mapInArrow(code, f"id {kind}, n_tokens long, bits binary, blocks array<long>, start_in_part long") \
        .withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a corpus folder: id, start, n_tokens and ids (little-endian unsigned 32-bit) of each document.

    ``start`` is the number of ids of all documents before it in the files' order.
    """
    files = spark.read.parquet(f"{path}/documents")
    # At most one row per id of the vocabulary.
    codes = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max((c.token for c in codes), default=0) + 1, np.uint8)
    for c in codes:
        lengths[c.token] = c.bits

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS):
                batch = whole.slice(k, ROWS)
                bits = batch.column("bits").to_pylist()
                base = np.cumsum([0, *map(len, bits)])[:-1] * 8
                n = batch.column("n_tokens").to_numpy()
                owner = np.repeat(np.arange(len(n)), -(-n // BLOCK_IDS))
                within = np.arange(len(owner)) - np.searchsorted(owner, owner)
                ids = book.decode(b"".join(bits), batch.column("blocks").flatten().to_numpy() + base[owner],
                                  np.minimum(BLOCK_IDS, n[owner] - within * BLOCK_IDS)).astype("<u4").tobytes()
                ends = np.cumsum(n) * 4
                rows = [ids[b - 4 * m:b] for b, m in zip(ends.tolist(), n.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("part", "id", "start_in_part", "n_tokens")), _binary(rows)],
                    ["part", "id", "start_in_part", "n_tokens", "ids"])

    kind = files.schema["id"].dataType.simpleString()
    decoded = files.select("part", "id", "start_in_part", "n_tokens", "bits", "blocks").mapInArrow(
        decode, f"part int, id {kind}, start_in_part long, n_tokens long, ids binary")
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row per written file, so small however long the corpus is.
    return decoded.join(F.broadcast(totals), "part").select(
        "id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def corpus_token_files(spark: SparkSession, data_dir: str, path: str | None = None,
                       tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token-id files and report what a reader finds in them."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return token_file_report(docs, path, tokenizer)


def token_file_report(docs: DataFrame, path: str | None = None, tokenizer: str | None = None, **options) -> DataFrame:
    """Write ``docs`` to ``path`` (a new scratch folder if none) and list the documents read back from it."""
    path = path or scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, read_tokenizer(tokenizer), **options)
    return read_token_files(docs.sparkSession, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
