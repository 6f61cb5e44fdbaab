"""Training sequences without padding or mixed documents, by power-of-two decomposition.

Each tokenised document is cut into as many whole sequences of the greatest length as it fills, and the rest into
pieces whose lengths are the powers of two it adds up to. Every piece is a sequence of its own. Sequences of equal
length are stored together, so that batches can be read from one bucket at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbytes import id_and_text, text_chunks
from tidemark.llm.tokenize import encoder, read_tokenizer
from tidemark.session import scratch_path

SEQUENCE_TOKENS = 4096
END_ID = 2


def cut(sizes: np.ndarray, longest: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and length of every piece of documents with these sizes, in order; ``longest`` is a power of two."""
    powers = longest >> np.arange(longest.bit_length())
    # One column for the whole sequences, then one for each smaller power: is it part of the rest?
    parts = np.column_stack([sizes // longest, (sizes[:, None] & powers[1:]) > 0]).astype(np.int64)
    length = np.repeat(np.tile(powers, len(sizes)), parts.ravel())
    owner = np.repeat(np.arange(len(sizes)), parts.sum(1))
    ends = np.cumsum(length)
    return owner, ends - length - (np.cumsum(sizes) - sizes)[owner], length


def pack_documents(docs: DataFrame, path: str, definition: str, id_col: str = "doc_id", text_col: str = "text",
                   longest: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> None:
    """Tokenise every row and write its pieces to the new folder ``path``, ordered by length.

    A piece has sequence_id, id, start (its document's ids before it), doc_tokens, and its ids as little-endian unsigned
    32-bit numbers. A null or empty text has the end id alone. Rows that share an id are separate documents. An
    empty table gives no pieces.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    kind = docs.schema[id_col].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition)
        for batch, data, at in text_chunks(batches, 4 << 20):
            ids, ends = coder.encode(data, at)
            flat = np.insert(ids, ends[1:], end_id).astype("<u4")
            sizes = np.diff(ends) + 1
            owner, start, length = cut(sizes, longest)
            stops = np.concatenate([[0], np.cumsum(length)]) * 4
            pieces = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(length), [None, pa.py_buffer(stops), pa.py_buffer(flat.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), *map(pa.array, (start, length, sizes[owner])), pieces],
                ["id", "start", "length", "doc_tokens", "ids"])

    pieces = id_and_text(docs, id_col, text_col).mapInArrow(
        tokenise, f"id {kind}, start long, length long, doc_tokens long, ids binary")
    # Rebalancing brings a length's pieces together and splits those lengths that hold much of the corpus.
    pieces.hint("rebalance", "length").sortWithinPartitions("length") \
        .withColumn("sequence_id", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)


def read_sequences(spark: SparkSession, path: str, length: int | None = None) -> DataFrame:
    """The stored sequences: sequence_id, id, start, length, doc_tokens and ids.

    With ``length``, only that bucket's parts of the files are read.
    """
    rows = spark.read.parquet(path)
    return rows if length is None else rows.where(F.col("length") == length)


def packed_documents(spark: SparkSession, data_dir: str, path: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents and report every stored piece: where it comes from and the sequence it fills."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    path = path or scratch_path(spark, "sequences")
    pack_documents(docs, path, read_tokenizer(tokenizer, "word_bpe_49k.json"))
    return sequence_report(read_sequences(spark, path))


def sequence_report(sequences: DataFrame) -> DataFrame:
    """One row per piece with a checksum of its ids; each starts its own sequence, so ``offset`` is 0."""
    return sequences.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))
