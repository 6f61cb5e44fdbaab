"""Benchmark decontamination with a generalised suffix automaton.

The test items' words go into one automaton, which every task gets. Streaming a document's
words through it gives, at each word, the longest run of words ending there that some item
contains. A document word is hit when it lies in a run as long as the window, or in a whole item
that is shorter than the window.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbytes import LOWER_BYTES, flat_text, text_chunks, word_spans
from tidemark.session import scratch_path

WINDOW = 10
MAX_COVERAGE = 0.5
MAX_ITEM_BYTES = 16 << 20
# Digits, small letters and everything outside ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def words_of(data: np.ndarray, at: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased words of all texts in a row, their first and last bytes, and the number per text."""
    lower = LOWER_BYTES[data]
    starts, ends, counts = word_spans(lower, at, WORD_BYTES)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(lower[WORD_BYTES[lower]].tobytes())])
    return words, starts, ends, counts


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        self.window = window
        names, texts = zip(*items) if items else ((), ())
        words, _, _, counts = words_of(*flat_text(pa.array(texts, pa.string())))
        coded = words.dictionary_encode()
        self.vocabulary = coded.dictionary
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        own: list[set[str]] = [set()]
        short: list[list[tuple[int, str | None]]] = [[]]
        at = 0
        codes = coded.indices.to_pylist()
        for name, n in zip(names, counts.tolist()):
            state = 0
            for code in codes[at:at + n]:
                state = self._extend(state, code)
                for grown in (own, short):
                    grown += [type(grown[0])() for _ in range(len(self.next) - len(grown))]
                if name is not None:
                    own[state].add(name)
            if 0 < n < window:
                short[state].append((n, name))
            at += n
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in order:
            short[state] = short[state] + short[self.link[state]]
        for state in reversed(order):
            if self.length[self.link[state]] >= 1:
                own[self.link[state]] |= own[state]
        # Items are looked up only at the state that holds the last ``window`` words.
        self.items = {s: own[s] for s in order if self.length[self.link[s]] < window <= self.length[s]}
        self.short = {s: short[s] for s in order if short[s]}
        self.least = min([window, *(n for n in counts.tolist() if n)])

    def _extend(self, last: int, code: int) -> int:
        """The state of the item so far and one more word."""
        known = self.next[last].get(code)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, code, known)
        new = self._state({}, 0, self.length[last] + 1)
        state = last
        while state >= 0 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        if state >= 0:
            known = self.next[state][code]
            self.link[new] = known if self.length[known] == self.length[state] + 1 else self._split(state, code, known)
        return new

    def _state(self, edges: dict[int, int], link: int, length: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, code: int, known: int) -> int:
        """Part the shorter strings of ``known`` from its longer ones."""
        part = self._state(dict(self.next[known]), self.link[known], self.length[state] + 1)
        self.link[known] = part
        while state >= 0 and self.next[state].get(code) == known:
            self.next[state][code] = part
            state = self.link[state]
        return part

    def scan(self, codes: list[int], hit: np.ndarray, first: int, found: set[str]) -> None:
        """Mark the hit words of one run of known words, and add the items behind them to ``found``."""
        edges, link, length, window = self.next, self.link, self.length, self.window
        state = size = 0
        for k, code in enumerate(codes, first + 1):
            while state and code not in edges[state]:
                state = link[state]
                size = length[state]
            if code in edges[state]:
                state = edges[state][code]
                size += 1
            if size >= window:
                held = state
                while length[link[held]] >= window:
                    held = link[held]
                hit[k - window:k] = True
                found |= self.items[held]
            for n, name in self.short.get(state, ()):
                if n <= size:
                    hit[k - n:k] = True
                    if name is not None:
                        found.add(name)


def _without(raw: bytes, hit: np.ndarray, starts: np.ndarray, ends: np.ndarray, begin: int, end: int) -> str:
    """A text's bytes from ``begin`` to ``end`` without its runs of hit words."""
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    kept, at = [], begin
    for a, b in zip(edges[::2], edges[1::2]):
        kept.append(raw[at:starts[a]])
        at = int(ends[b - 1])
    return b"".join([*kept, raw[at:end]]).decode()


_MARKS = "struct<words:binary,items:array<string>>"
_HITS = "struct<n_words:long,n_hit:long,items:array<string>,clean_text:string>"


def _item_sets(items: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The distinct items in sets of up to ``MAX_ITEM_BYTES``, at least one set; a larger item is a set of its own."""
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= MAX_ITEM_BYTES:
        yield [tuple(r) for r in sorted(items.distinct().collect(), key=lambda r: (r.item or "", r.text or ""))]
        return
    own, size = [], 0
    for row in items.distinct().toLocalIterator():
        more = len((row.text or "").encode())
        if own and size + more > MAX_ITEM_BYTES:
            yield own
            own, size = [], 0
        own.append(tuple(row))
        size += more
    yield own


def _scanner(spark: SparkSession, items: list[tuple[str | None, str | None]], window: int, last: bool) -> Callable[[Column], Column]:
    """A function of texts and what earlier sets of items marked in them; it gives the hits, or before the last set the marks."""
    shared = spark.sparkContext.broadcast(ItemAutomaton(items, window))

    @F.arrow_udf(_HITS if last else _MARKS)
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = shared.value
        for column in columns:
            parts, done = [], 0
            marks, names = (column.field("earlier").field(k) for k in range(2))
            for _, data, at in text_chunks([pa.RecordBatch.from_arrays([column.field("text")], ["text"])]):
                words, starts, ends, counts = words_of(data, at)
                codes = pc.fill_null(pc.index_in(words, automaton.vocabulary), -1).to_numpy()
                hit = np.zeros(len(codes), bool)
                stops = np.cumsum(counts)
                found: list[set[str]] = [set() for _ in counts]
                # Only runs of known words inside one text, as long as the shortest window, can be hit.
                known = np.concatenate([[False], codes >= 0, [False]])
                first = np.zeros(len(codes) + 1, bool)
                first[stops] = True
                begin = np.flatnonzero(known[1:] & (first | ~known[:-1]))
                begin = np.union1d(begin, (stops - counts)[(counts > 0)])
                begin = begin[known[1:][begin]]
                end = np.flatnonzero(known[:-1] & (first | ~known[1:]))
                long = end - begin >= automaton.least
                for a, b, row in zip(begin[long].tolist(), end[long].tolist(), np.searchsorted(stops, begin[long], "right").tolist()):
                    automaton.scan(codes[a:b].tolist(), hit, a, found[row])
                for row, (stop, n) in enumerate(zip(stops.tolist(), counts.tolist())):
                    if (before := marks[done + row].as_py()) is not None:
                        hit[stop - n:stop] |= np.unpackbits(np.frombuffer(before, np.uint8), count=n).astype(bool)
                        found[row].update(names[done + row].as_py())
                done += len(counts)
                listed = pa.array([sorted(f) for f in found], pa.list_(pa.string()))
                if not last:
                    packed = [np.packbits(hit[b - n:b]).tobytes() for b, n in zip(stops.tolist(), counts.tolist())]
                    parts.append(pa.StructArray.from_arrays([pa.array(packed, pa.binary()), listed], ["words", "items"]))
                    continue
                sums = np.concatenate([[0], np.cumsum(hit)])
                n_hit = sums[stops] - sums[stops - counts]
                raw = data.tobytes()
                clean = [_without(raw, hit[b - n:b], starts[b - n:b], ends[b - n:b], int(at[k]), int(at[k + 1])) if h else None
                         for k, (b, n, h) in enumerate(zip(stops.tolist(), counts.tolist(), n_hit.tolist()))]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(counts, pa.int64()), pa.array(n_hit, pa.int64()), listed,
                     pa.array(clean, pa.string())], ["n_words", "n_hit", "items", "clean_text"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
                [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("clean_text", pa.string())]
                if last else [("words", pa.binary()), ("items", pa.list_(pa.string()))]))

    # Spark would otherwise scan once for a filter on the hits and once more for the hits.
    return scan.asNondeterministic()


def scan_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", window: int = WINDOW, out: str = "benchmark_hits") -> DataFrame:
    """Add the struct ``out`` to every row: n_words, n_hit, items and clean_text.

    Items shorter than the window count as one window. ``items`` has the distinct ids, as strings, of those found;
    items without an id are matched but not listed. ``clean_text`` is the text without its hit words and what
    lies between them, or null if there are none. A null or wordless text has no words; a null or wordless item
    has no windows. Tasks hold the automaton of up to ``MAX_ITEM_BYTES`` of items at a time; more items are scanned
    for in several passes, and the rows stored between them.
    """
    items = benchmark.select(benchmark[item_col].cast("string").alias("item"), benchmark[item_text_col].alias("text"))
    spark = docs.sparkSession
    column = docs[text_col]
    sets = _item_sets(items)
    own, following = next(sets), next(sets, None)
    earlier = F.lit(None).cast(_MARKS)
    while following is not None:
        path = scratch_path(spark, "benchmark-marks")
        docs.withColumn("benchmark_marks", _scanner(spark, own, window, False)(F.struct(column.alias("text"), earlier.alias("earlier")))) \
            .write.parquet(path)
        docs = spark.read.parquet(path)
        column, earlier = docs[text_col], docs["benchmark_marks"]
        own, following = following, next(sets, None)
    scan = _scanner(spark, own, window, True)
    return docs.withColumn(out, scan(F.struct(column.alias("text"), earlier.alias("earlier")))).drop("benchmark_marks")


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  max_coverage: float = MAX_COVERAGE, **options) -> DataFrame:
    """``docs`` with its own columns, without the spans shared with test items.

    Rows of which more than ``max_coverage`` of the words are hit go entirely. All other texts, null ones too, stay as they are.
    """
    hits = scan_benchmark(docs, benchmark, text_col, out="_hits", **options)
    kept = hits.where("_hits.n_hit <= _hits.n_words * " + repr(max_coverage))
    return kept.withColumn(text_col, F.coalesce("_hits.clean_text", text_col)).drop("_hits")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of the test items, and of how many items."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    hits = scan_benchmark(docs, spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))
    return hits.select("doc_id", "benchmark_hits.n_words", "benchmark_hits.n_hit",
                       F.size("benchmark_hits.items").cast("long").alias("n_items"),
                       F.sha2(F.array_join(F.array_sort("benchmark_hits.items"), ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("benchmark_hits.n_hit") > 0).alias("contaminated"))
