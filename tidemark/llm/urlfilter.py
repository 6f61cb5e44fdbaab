"""URL filter: allow and block entries on hosts and paths, the longest match deciding.

The entries become a trie over reversed host labels, then path segments. It is
broadcast, and each URL walks it once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbytes import ascii_lower

MAX_RULE_BYTES = 64 << 20

# (verdict, host, path): the host covers its subdomains, the path is a prefix.
DEFAULT_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


@dataclass
class _Node:
    hosts: dict[str, "_Node"] = field(default_factory=dict)
    segments: dict[str, "_Node"] = field(default_factory=dict)
    # Entries whose path ends inside the next segment: the part of it they fix.
    partial: dict[str, tuple[str, str]] = field(default_factory=dict)


def build_trie(rules: Iterable[tuple[str, str, str]]) -> _Node:
    """The trie of the entries. Of two entries for one host and path, block stands."""
    root = _Node()
    for verdict, host, path in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"verdict must be allow or block, not {verdict!r}")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.hosts.setdefault(label, _Node())
        *whole, rest = path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, _Node())
        if node.partial.get(rest, ("", ""))[1] != "block":
            node.partial[rest] = (host.lower() + path, verdict)
    return root


def _in_path(node: _Node, path: str) -> tuple[str, str] | None:
    """The entry below one host node with the longest path that starts ``path``."""
    found = None
    segments = path.split("/")
    for k, segment in enumerate(segments):
        if node.partial:
            # The entry's last piece is a prefix of this segment: try the longest first.
            for size in range(min(len(segment), max(map(len, node.partial))), -1, -1):
                if segment[:size] in node.partial:
                    found = node.partial[segment[:size]]
                    break
        if k == len(segments) - 1 or segment not in node.segments:
            break
        node = node.segments[segment]
    return found


def longest_match(trie: _Node, host: str, path: str) -> tuple[str, str] | None:
    """(entry, verdict) of the most specific host with a fitting path, or None."""
    node, found = trie, None
    for label in reversed(host.split(".")):
        node = node.hosts.get(label)
        if node is None:
            break
        found = _in_path(node, path) or found
    return found


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://`` or URL."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; empty without ``://`` or URL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The deepest fitting host wins, and for one host the longest path. A URL that no entry
    fits gets ``default`` and a null rule; so does a null URL, one without ``://`` and an empty
    one, with an empty host and path. Repeated rows are judged alike, and columns of
    the input with the four names are replaced. Entries of more than ``MAX_RULE_BYTES``
    raise ValueError, as every executor holds them.
    """
    rules = list(rules)
    if sum(len(host) + len(path) for _, host, path in rules) > MAX_RULE_BYTES:
        raise ValueError("the entries are too large to hold on every executor")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(hosts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for host, path in hosts:
            found = [longest_match(trie.value, h, p) or (None, default)
                     for h, p in zip(host.to_pylist(), path.to_pylist())]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())],
                ["rule", "verdict"])

    url = pages[url_col]
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"))
    judged = parts.withColumn("_judged", judge("host", "path"))
    return judged.select(*kept, "host", "path", "_judged.rule", "_judged.verdict")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the allow and block entries admit, and by which entry."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url")
    return filter_urls(pages, DEFAULT_RULES).select("page_id", "host", "path", "rule", "verdict")
