"""Runs of words that repeat with a fixed period, found as the words arrive.

For every power of two, the completed blocks of that many words serve as catchers. Each appended
word completes one suffix of the same length, and that suffix is compared with the single block that lies one to
two lengths before it. When two neighbouring blocks are met again at the same distance, a square is complete:
a stretch followed by itself. Squares of one period that touch merge into one repetition, whose ends are
found by comparing words. So every word costs one comparison for each power of two, whatever the period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.textbytes import NOT_SPACE, id_and_text, mix, text_chunks, word_spans

LEAST_WORDS, LEAST_REPEATS = 6, 4
# Words of a long text that are appended at once.
APPENDED = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


class SquareCatcher:
    """The repetitions of a sequence of word numbers that grows at its end."""

    def __init__(self) -> None:
        self.words = np.zeros(0, np.int64)
        # By length of block: where the kept hashes begin, and the hashes of that many words by start.
        self._blocks: list[tuple[int, np.ndarray]] = []
        self._found: list[list[int]] = []  # start, end and period
        self._newest: dict[int, list[int]] = {}

    def append(self, new: np.ndarray) -> None:
        """Take in further words; the result doesn't depend on how many come at once."""
        old, self.words = len(self.words), np.concatenate([self.words, new])
        for found in self._found:
            if found[1] == old:
                found[1] = self._end(old, found[2])
        n = len(self.words)
        for level in count():
            size = 1 << level
            first = max(0, old - size + 1)
            if n - size < first:
                break
            if level:
                below, half = self._blocks[level - 1], size >> 1
                left = below[1][first - below[0]:n - size + 1 - below[0]]
                right = below[1][first - below[0] + half:n - size + 1 - below[0] + half]
                fresh = mix(left * _ODD + right)
            else:
                fresh = mix(new.astype(np.uint64))
            if level == len(self._blocks):
                self._blocks.append((0, fresh))
            else:
                kept, hashes = self._blocks[level]
                self._blocks[level] = kept, np.concatenate([hashes, fresh])
            squares = self._squares(level, max(size, first - size), n - size + 1)
            if len(squares):
                self._merge(squares, size)
        for level, (kept, hashes) in enumerate(self._blocks):
            drop = n - (4 << level) - kept
            if drop > len(hashes) // 2:
                self._blocks[level] = kept + drop, hashes[drop:].copy()

    def _squares(self, level: int, begin: int, end: int) -> np.ndarray:
        """Where the second of two equal blocks starts, if their right neighbours are equal too."""
        kept, hashes = self._blocks[level]
        starts = np.arange(begin, end)
        caught = hashes[begin - kept:] == hashes[((starts >> level) - 1 << level) - kept]
        return begin + np.flatnonzero(caught[:-1 << level] & caught[1 << level:])

    def _merge(self, at: np.ndarray, size: int) -> None:
        period = size + at % size
        begin, end = at - period, at + 2 * size
        shorter = sorted((s, e) for s, e, p in self._found if p < size)
        if shorter:
            # A square inside a repetition of a shorter period only repeats that one.
            starts, reach = np.array(shorter).T
            before = np.searchsorted(starts, begin, "right")
            new = np.concatenate([[-1], np.maximum.accumulate(reach)])[before] < end
            period, begin = period[new], begin[new]
        order = np.lexsort((begin, period))
        period, begin = period[order], begin[order]
        apart = np.flatnonzero((np.diff(period, prepend=0) != 0) | (np.diff(begin, prepend=0) != size))
        for a, b in zip(apart.tolist(), [*apart[1:].tolist(), len(begin)]):
            p, block, last = int(period[a]), int(begin[a]), int(begin[b - 1])
            while block <= last:
                known = self._newest.get(p)
                if known is None or known[1] < block + p + 2 * size:
                    known = [self._start(block, p), self._end(block + p, p), p]
                    if known[1] - known[0] >= 2 * p:
                        self._found.append(known)
                        self._newest[p] = known
                # Equal hashes of different words would end the stretch early; then the next block is tried.
                block += size * max(1, -(-(known[1] - p - block) // size))

    def _end(self, at: int, period: int) -> int:
        """The first word from ``at`` on that differs from the one a period before it."""
        step = 64
        while at < len(self.words):
            now = self.words[at:at + step]
            differs = now != self.words[at - period:at - period + len(now)]
            k = int(differs.argmax())
            if differs[k]:
                return at + k
            at, step = at + len(now), step * 2
        return at

    def _start(self, at: int, period: int) -> int:
        """The first word of the stretch before ``at`` whose words all equal those a period later."""
        step = 64
        while at > 0:
            low = max(0, at - step)
            differs = (self.words[low:at] != self.words[low + period:at + period])[::-1]
            k = int(differs.argmax())
            if differs[k]:
                return at - k
            at, step = low, step * 2
        return 0

    def runs(self, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
        """(start, length, smallest period) of the repetitions so far that are long enough, by start and period."""
        return sorted((s, e - s, p) for s, e, p in self._found if e - s >= max(least_words, least_repeats * p))


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words, each followed by one blank, and where each begins; one more for the end."""
    size = ends - starts
    at = np.concatenate([[0], np.cumsum(size + 1)])
    out = np.full(at[-1], 0x20, np.uint8)
    flat = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())
    out[flat - np.repeat(starts - at[:-1], size)] = data[flat]
    return out, at


def repeated_word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """One row per input row: id, its runs (start, length, period) and the text without their repeats.

    Words are what white space separates. A run is a longest stretch in which words one period apart are equal; it has
    at least ``least_words`` words and ``least_repeats`` times its smallest period. ``collapsed`` keeps every word outside
    runs and each run's first period, joined by single blanks; a word that any run repeats goes. A null text, or
    one without words, has no runs and an empty ``collapsed``. Repeated rows are judged alike, an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, at in text_chunks(batches):
            starts, ends, words = word_spans(data, at, NOT_SPACE)
            spaced, where = _spaced(data, starts, ends)
            raw = spaced.tobytes()
            numbers = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(starts), [None, pa.py_buffer(where), pa.py_buffer(raw)]
            ).dictionary_encode().indices.to_numpy().astype(np.int64)
            runs, texts = [], []
            for end, n in zip(np.cumsum(words).tolist(), words.tolist()):
                first, found = end - n, []
                if n >= least_words:
                    catcher = SquareCatcher()
                    for k in range(first, end, APPENDED):
                        catcher.append(numbers[k:min(k + APPENDED, end)])
                    found = catcher.runs(least_words, least_repeats)
                runs.append([{"start": s, "length": m, "period": p} for s, m, p in found])
                if found:
                    kept = np.ones(n, bool)
                    for s, m, p in found:
                        kept[s + p:s + m] = False
                    texts.append(b" ".join([raw[where[k]:where[k + 1] - 1] for k in first + np.flatnonzero(kept)]))
                else:
                    texts.append(raw[where[first]:where[end] - 1] if n else b"")
            shape = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(runs, pa.list_(shape)), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "runs", "collapsed"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        find, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run is the one with most words, then the first one, then the one with the shorter period.
    A document without runs has nulls there.
    """
    found = repeated_word_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = found.select("id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                         F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return found.select(
        F.col("id").alias("doc_id"), "n_runs", (-F.col("longest.back")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.short")).alias("period"), F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
