"""Language-model scores by prediction by partial matching.

The model is a trie of byte contexts. A byte seen after its longest known context takes its share of the
counts there. Otherwise the model escapes to the next shorter context, with the share that method D gives to
novel bytes (half a count for each kind of byte seen), and leaves out the bytes it has just ruled out. A text is scored as its lower-cased
words with one blank between them and an end sign; the score is the sum of log10 probabilities.

Beside it stands a base score, from add-one word frequencies, to compare the model with.

Every context counts, however rare. Tasks hold only contexts of up to two bytes, which are few in any corpus,
and words that make up a fixed share of all positions. Longer contexts are dealt into buckets by the three bytes they end in.
So one task has all that the bytes seen there need. It gets each part's distinct byte strings, and the part their scores.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbytes import LOWER_BYTES, NOT_SPACE, SpanHasher, give_back_memory, mix, text_chunks, word_spans
from tidemark.session import scratch_path

ORDER = 6
FOLDS, HELD_OUT_FOLD = 7, 2
# A word that every task holds makes up at least this share of all positions, so there are at most as many.
HELD_ENTRIES = 1 << 21
# The longest contexts that every task holds.
SHORT = 2
BUCKETS = 1 << 10
# Bytes of text normalised at a time, stored in one piece, and looking up their grams together; and grams handled at a time.
PIECE_BYTES, STORED_BYTES, PART_BYTES, GRAMS = 1 << 20, 4 << 20, 64 << 20, 1 << 20
# Cells of grams unpacked together.
CELLS = 128
BLANK, END = 0x20, 0xFF  # 0xFF is in no UTF-8 text
END_WORD = 0


def held_out(id_col: Column) -> Column:
    """Whether a row is kept from learning; it follows from the id alone, and a null id counts as empty."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD


def normal_bytes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words with one sign after each, the last one END, and the texts' ends; word hashes and counts."""
    lower = LOWER_BYTES[data]
    starts, ends, counts = word_spans(lower, at, NOT_SPACE)
    # A text without words is an END alone.
    size = ends - starts + 1
    before = np.concatenate([[0], np.cumsum(size)])
    stops = np.cumsum(counts)
    empty = np.cumsum(counts == 0)
    text_ends = before[stops] + empty
    out = np.full(int(text_ends[-1]) if len(at) > 1 else 0, BLANK, np.uint8)
    row = np.repeat(np.arange(len(counts)), counts)
    place = before[:-1] + empty[row]
    inside = NOT_SPACE[lower]
    out[np.repeat(place - np.concatenate([[0], np.cumsum(size - 1)])[:-1], size - 1) + np.arange(inside.sum())] = lower[inside]
    out[text_ends - 1] = END
    return out, text_ends, SpanHasher(lower)(starts, ends).view(np.int64), counts


def gram_codes(symbols: np.ndarray, text_ends: np.ndarray, order: int) -> np.ndarray:
    """Each symbol with the ``order`` before it as one number; END stands before a text's start."""
    codes = symbols.astype(np.uint64)
    starts = np.concatenate([[0], text_ends[:-1]]) if len(text_ends) else text_ends
    for back in range(1, order + 1):
        earlier = np.full(len(symbols), END, np.uint8)
        earlier[back:] = symbols[:-back]
        for k in range(back):
            near = starts + k
            earlier[near[near < np.append(starts[1:], len(symbols))]] = END
        codes |= earlier.astype(np.uint64) << np.uint64(8 * back)
    return codes


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of the wanted values in sorted keys, or the number of keys."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and the sum of each one's counts."""
    if not len(codes):
        return codes, counts
    rank = np.argsort(codes)
    codes = codes[rank]
    first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
    return codes[first], np.add.reduceat(counts[rank], first)


@dataclass
class _Level:
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # What the same next bytes count in the context one byte shorter.
    ruled_out: np.ndarray


class ContextTrie:
    """Byte contexts up to the length ``order`` with the counts of their next bytes, from the codes and counts of grams.

    The contexts that ``shorter`` has are taken from there, so the grams may be all those with some longer contexts only."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, order: int = ORDER, shorter: ContextTrie | None = None):
        self.levels: list[_Level] = list(shorter.levels) if shorter else []
        for k in range(len(self.levels), order + 1):
            grams, n = _summed(codes & np.uint64(256 ** (k + 1) - 1), counts.astype(np.float64))
            contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
            ruled = self.levels[-1].counts[_find(self.levels[-1].grams, grams & np.uint64(256 ** k - 1))] if k else np.zeros(len(grams))
            add = (lambda x: np.add.reduceat(x, first)) if len(grams) else (lambda x: x)
            self.levels.append(_Level(grams, np.append(n, 0), contexts, np.append(add(n), 0),
                                      np.append(np.diff(np.append(first, len(grams))), 0).astype(np.float64), np.append(add(ruled), 0)))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each code's last byte after the bytes before it."""
        out = np.zeros(len(codes))
        left = np.arange(len(codes))
        out_n, out_kinds = np.zeros(len(codes)), np.zeros(len(codes))
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            gram = codes[left] & np.uint64(256 ** (k + 1) - 1)
            context = _find(level.contexts, gram >> np.uint64(8))
            novel = level.kinds[context] - out_kinds
            known = novel > 0
            whole = np.where(known, 2 * (level.totals[context] - out_n), 1)
            count = level.counts[_find(level.grams, gram)]
            seen = known & (count > 0)
            out[left] += np.log10(np.where(seen, 2 * count - 1, np.where(known, novel, 1)) / whole)
            out_n = np.where(context < len(level.contexts), level.ruled_out[context], out_n)[~seen]
            out_kinds = np.maximum(level.kinds[context], out_kinds)[~seen]
            left = left[~seen]
        out[left] -= np.log10(256 - out_kinds)
        return out


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Rows of 64-bit values as compressed cells, from all values and each row's end.

    Whole numbers are stored byte by byte, first all lowest bytes: in sorted codes most bytes repeat the one before."""
    cells = []
    for part in np.split(values, ends[:-1]):
        raw = part.tobytes() if part.dtype.kind == "f" else part.view(np.uint8).reshape(-1, 8).T.tobytes()
        cells.append(len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True))
    return pa.array(cells[:len(ends)], pa.binary())


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of such cells, and each row's end."""
    found = [np.zeros(0, kind)]
    for cell in column.to_pylist():
        raw = np.frombuffer(pa.decompress(cell[8:], int.from_bytes(cell[:8], "little"), "zstd"), np.uint8)
        found.append((raw if kind is np.float64 else np.ascontiguousarray(raw.reshape(8, -1).T).ravel()).view(kind))
    return np.concatenate(found), np.cumsum([len(x) for x in found[1:]], dtype=np.int64)


def _dealt(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the codes by bucket, the buckets, and each one's end. Codes with the same three bytes before the last share one."""
    near = (codes >> np.uint64(8)) & np.uint64(256 ** (SHORT + 1) - 1)
    bucket = mix(near) % np.uint64(BUCKETS)
    rank = np.argsort(bucket << np.uint64(32) | near, kind="stable")
    sizes = np.bincount(bucket.astype(np.int64), minlength=BUCKETS)
    buckets = np.flatnonzero(sizes)
    return rank, buckets, np.cumsum(sizes[buckets])


def _distinct(symbols: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = np.sort(gram_codes(symbols, text_ends, ORDER))
    first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
    return codes[first], np.diff(np.append(first, len(codes)))


class _GramCounts:
    """Distinct codes and their counts, summed up whenever enough have come together."""

    def __init__(self) -> None:
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, codes: np.ndarray, counts: np.ndarray) -> int:
        """The number of codes held after adding some."""
        self._waiting.append((codes, counts))
        self._size += len(codes)
        if self._size > 2 * GRAMS:
            self._waiting = [self.sums()]
            self._size = len(self._waiting[0][0])
        return self._size

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        return _summed(*(np.concatenate(x) for x in zip(*self._waiting))) if self._waiting else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


@dataclass
class CountedTexts:
    """The tables of texts in parts, and of each part's distinct words and grams with their counts."""

    texts: str
    counts: str
    id_type: str


WORD, SHORT_GRAM, BUCKET = range(3)
_TALLY = pa.schema([("kind", pa.int32()), ("key", pa.int64()), ("n", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed pieces of the rows, with the number of the part in which their texts look up their grams.

    A piece holds either texts to learn from or others."""
    part, size = TaskContext.get().partitionId() << 32, 0
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=7))
    sorted_out = (batch.filter(pc.equal(batch.column("learned"), learned)) for batch in batches for learned in (True, False))
    for batch, data, _ in text_chunks(sorted_out, STORED_BYTES):
        if size + len(data) > PART_BYTES and size:
            part, size = part + 1, 0
        size += len(data)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
            out.write_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([part]), batch.column("learned").slice(0, 1), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                         ["part", "learned", "rows"])
    give_back_memory()


def _pieces(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The rows of such pieces, with the bytes and offsets of their texts."""
    for cell in column:
        yield from text_chunks(pa.ipc.open_stream(cell.as_buffer()), PIECE_BYTES)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's words and short grams by key, and its longest grams by bucket.

    Only texts to learn from count; the longest grams of the others are there with a count of nought, to be looked up."""
    def rows(kind: int, key: np.ndarray, n: np.ndarray, *packed: pa.Array) -> pa.RecordBatch:
        packed = packed or (pa.nulls(len(key), pa.int64()), *(pa.nulls(len(key), pa.binary()),) * 2)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key.astype(np.int64)), pa.array(n), *packed], schema=_TALLY)

    pieces = (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows))
    for part, own in groupby(pieces, lambda row: row.column("part")[0].as_py()):
        grams, all_words = _GramCounts(), _GramCounts()
        for piece in own:
            learned = int(piece.column("learned")[0].as_py())
            for _, data, at in _pieces(piece.column("rows")):
                symbols, ends, words, _ = normal_bytes(data, at)
                codes, counts = _distinct(symbols, ends)
                grams.add(codes, counts * learned)
                if learned:
                    index, distinct = pd.factorize(np.append(words, np.full(len(ends), END_WORD)))
                    all_words.add(distinct, np.bincount(index, minlength=len(distinct)))
        yield rows(WORD, *all_words.sums())
        codes, counts = grams.sums()
        yield rows(SHORT_GRAM, *_summed(codes[counts > 0] & np.uint64(256 ** (SHORT + 1) - 1), counts[counts > 0]))
        rank, buckets, ends = _dealt(codes)
        yield rows(BUCKET, buckets, np.diff(ends, prepend=0), pa.array(np.full(len(buckets), part)), _packed(codes[rank], ends), _packed(counts[rank], ends))
        del grams, all_words, codes, counts, rank
        give_back_memory()


def count_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> CountedTexts:
    """Store all texts in parts and count their words and grams, once for learning and for scoring.

    Only rows where ``learned`` is true are learned from. A null text counts as empty."""
    spark = docs.sparkSession
    texts, counts = scratch_path(spark, "text-parts"), scratch_path(spark, "corpus-counts")
    docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned")) \
        .mapInArrow(_in_parts, "part long, learned boolean, rows binary").write.parquet(texts)
    spark.read.parquet(texts).mapInArrow(_tally, "kind int, key long, n long, part long, keys binary, counts binary").write.parquet(counts)
    return CountedTexts(texts, counts, docs.schema[id_col].dataType.simpleString())


@dataclass
class LanguageStatistics:
    """The short contexts, the frequent words' counts, the corpus totals, and the tables of all words' and all grams' counts."""

    trie: ContextTrie
    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    table: str
    grams: str


def learn_from(counted: CountedTexts, spark: SparkSession) -> LanguageStatistics:
    """The model of the counted texts that are there to learn from."""
    table = scratch_path(spark, "word-counts")
    counts = spark.read.parquet(counted.counts)

    def summed(kind: int) -> DataFrame:
        return counts.where(F.col("kind") == kind).groupBy("key").agg(F.sum("n").alias("n"))

    summed(WORD).write.parquet(table)
    all_words = spark.read.parquet(table)
    tokens, distinct = all_words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    short = summed(SHORT_GRAM).toPandas()
    held = all_words.where((F.col("n") >= tokens / HELD_ENTRIES) | (F.col("key") == END_WORD)).toPandas().sort_values("key")
    return LanguageStatistics(ContextTrie(short["key"].to_numpy(np.uint64), short["n"].to_numpy(np.int64), SHORT),
                              held["key"].to_numpy(np.int64), held["n"].to_numpy(np.int64), tokens, distinct, table, counted.counts)


def learn(docs: DataFrame, text_col: str = "text") -> LanguageStatistics:
    """Count all words and byte contexts of ``docs``; a null text counts as empty."""
    return learn_from(count_texts(docs, F.lit(True), text_col, text_col), docs.sparkSession)


def _look_up(batches: Iterable[pa.RecordBatch], short: ContextTrie) -> Iterator[pa.RecordBatch]:
    """Scores of the wanted grams. Rows come by bucket, and in each bucket the learned counts, which have no part, come first."""
    bucket, held, trie = None, _GramCounts(), None
    for batch in batches:
        key = batch.column("key").to_numpy()
        learned = batch.column("part").is_null().to_numpy(zero_copy_only=False)
        runs = np.flatnonzero((np.diff(key) != 0) | (learned[1:] != learned[:-1])) + 1
        for start, end in zip([0, *runs], [*runs, len(key)]):
            for k in range(start, end, CELLS):
                rows = batch.slice(k, min(CELLS, end - k))
                if key[k] != bucket:
                    bucket, held, trie = key[k], _GramCounts(), None
                keys, ends = _unpacked(rows.column("keys"), np.uint64)
                if learned[k]:
                    counts = _unpacked(rows.column("counts"), np.int64)[0]
                    held.add(keys[counts > 0], counts[counts > 0])
                    continue
                trie = trie or ContextTrie(*held.sums(), shorter=short)
                scores = np.concatenate([trie.log10(keys[n:n + GRAMS // 4]) for n in range(0, len(keys), GRAMS // 4)])
                yield pa.RecordBatch.from_arrays([rows.column("part"), rows.column("keys"), _packed(scores, ends)], ["part", "keys", "scores"])
    give_back_memory()


def score_texts(docs: DataFrame, model: LanguageStatistics, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_tokens, n_known, base_score and score.

    Every text ends with one end token, so a null or empty text has one. Repeated rows are scored alike.
    A model of no texts gives every byte the same probability.
    """
    return score_counted(count_texts(docs, F.lit(False), id_col, text_col), model, docs.sparkSession)


def score_counted(counted: CountedTexts, model: LanguageStatistics, spark: SparkSession) -> DataFrame:
    """``score_texts`` for texts that are counted already."""
    short = spark.sparkContext.broadcast(model.trie)
    shared = spark.sparkContext.broadcast((model.words, np.log10(model.counts + 1.0)))

    def score(texts: pa.Table, grams: pa.Table) -> pa.Table:
        known_words, logs = shared.value
        logs = np.append(logs, 0.0)
        codes, scores = _unpacked(grams.column("keys"), np.uint64)[0], _unpacked(grams.column("scores"), np.float64)[0]
        rank = np.argsort(codes)
        codes, scores = codes[rank], scores[rank]
        out = []
        for batch, data, at in _pieces(texts.column("rows")):
            symbols, ends, words, counts = normal_bytes(data, at)
            index, distinct = pd.factorize(gram_codes(symbols, ends, ORDER))
            # Searching in order keeps to neighbouring memory.
            rank = np.argsort(distinct)
            own = np.empty(len(distinct))
            own[rank] = scores[np.searchsorted(codes, distinct[rank])]
            sums = np.concatenate([[0.0], np.cumsum(own[index])])
            index, distinct = pd.factorize(np.append(words, END_WORD))
            found = _find(known_words, distinct)[index]
            end, found = found[-1], found[:-1]
            held = found < len(known_words)
            stops = np.cumsum(counts)
            word_sums = np.concatenate([[0.0], np.cumsum(logs[found])])
            known = np.concatenate([[0], np.cumsum(held)])
            rest = words[~held]
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, (stops - known[stops])).astype(np.int32)), pa.array(rest))
            out.append(pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts + 1), pa.array(known[stops] - known[stops - counts] + int(end < len(known_words))),
                 pa.array(word_sums[stops] - word_sums[stops - counts] + logs[end]), pa.array(sums[ends] - sums[np.append(0, ends[:-1])]), rare],
                ["id", "n_tokens", "n_known", "logs", "score", "rare"]))
        del codes, scores, rank
        give_back_memory()
        return pa.Table.from_batches(out)

    path = scratch_path(spark, "text-scores")
    texts = spark.read.parquet(counted.texts).drop("learned")
    wanted = spark.read.parquet(counted.counts).where(F.col("kind") == BUCKET).select("key", "part", "keys", F.lit(None).cast("binary").alias("counts"))
    learned = spark.read.parquet(model.grams).where(F.col("kind") == BUCKET).select("key", F.lit(None).cast("long").alias("part"), "keys", "counts")
    grams = wanted.union(learned) \
        .repartition("key").sortWithinPartitions("key", F.asc_nulls_first("part")) \
        .mapInArrow(lambda batches: _look_up(batches, short.value), "part long, keys binary, scores binary")
    texts.groupBy("part").cogroup(grams.groupBy("part")).applyInArrow(
        score, f"id {counted.id_type}, n_tokens long, n_known long, logs double, score double, rare array<long>") \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    table = spark.read.parquet(model.table)
    rare = rows.select("row", F.explode("rare").alias("key")).join(table, "key") \
        .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("rare_known"))
    unit = float(np.log10(model.tokens + model.distinct + 1))
    return rows.drop("rare").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(unit)).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of the training documents predicts each document, those it never saw included."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    counted = count_texts(docs, ~held_out(docs["doc_id"]))
    model = learn_from(counted, spark)
    return score_counted(counted, model, spark).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
