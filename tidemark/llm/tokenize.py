"""Exact token ids from the tokenizers library, at the cost of each task's distinct pieces.

A BPE splits a text into pieces before it merges bytes, and the ids of a text are those
of its pieces in order. Many of the split points follow from two neighbouring
ASCII bytes alone. Texts are cut there, each distinct cut is encoded once, and the
ids are put together again. This holds for byte-level tokenizers and for those that lower-case words and drop
white space. Texts that hold an added token, and all texts of other kinds of tokenizer, go through the library whole.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa

# Kinds of bytes: 0 not sure, 1 letter, 2 digit, 3 other sign, 4 apostrophe, 5 white space.
_KIND = np.zeros(256, np.uint8)
_KIND[:128] = 3
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[48:58] = 2
_KIND[39] = 4
_KIND[28:32] = 0
_KIND[[*range(9, 14), 32]] = 5
# An ASCII character that isn't white space always ends its piece before white space, and letters,
# digits and signs end it before each other. Only an apostrophe can take letters along.
_CUT = np.zeros(64, bool)
for _a, _b in ((1, 2), (1, 3), (1, 4), (2, 1), (2, 3), (2, 4), (3, 1), (3, 2), (1, 5), (2, 5), (3, 5), (4, 5)):
    _CUT[_a * 8 + _b] = True

# The last byte but one of every white-space character outside ASCII.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0xC2, 0x80, 0x81, 0x9A]] = True

KNOWN_PIECES = 300_000
# How tokenizers with word ends split a text: contractions, letters, single digits and other signs, no white space.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class TextEncoder:
    """Token ids of whole texts, without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        self._added = [t["content"].encode() for t in spec.get("added_tokens", [])]
        steps = [s.get("type") for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        words = (steps == ["NFC", "Replace", "Lowercase"] and split.get("type") == "Sequence"
                 and split["pretokenizers"][0].get("pattern") == {"Regex": _WORD_SPLIT})
        bytewise = (not spec.get("normalizer") and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                    and not split.get("add_prefix_space"))
        self._in_pieces = (spec["model"]["type"] == "BPE" and (words or bytewise)
                           and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", [])))
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        found = []
        for k in range(0, len(texts), 256):
            found += [np.array(e.ids, np.uint32) for e in
                      self._tokenizer.encode_batch_fast(texts[k:k + 256], add_special_tokens=False)]
        return found

    def _pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of distinct pieces. The pieces this process used last, up to twice a limit, stay known."""
        if len(self._recent) > KNOWN_PIECES:
            self._older, self._recent = self._recent, {}
        recent, older = self._recent, self._older
        new = [p for p in pieces if p not in recent and p not in older]
        for k in range(0, len(new), 4096):
            part = new[k:k + 4096]
            for piece, e in zip(part, self._tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False)):
                recent[piece] = np.array(e.ids, np.uint32).tobytes()
        packed = []
        for piece in pieces:
            ids = recent.get(piece)
            if ids is None:
                ids = recent[piece] = older[piece]
            packed.append(ids)
        return packed

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin; one more for the end."""
        raw = data.tobytes()
        if not self._in_pieces or any(a in raw for a in self._added):
            ids = self._library([raw[a:b].decode() for a, b in zip(at[:-1], at[1:])])
            ends = np.cumsum([0, *map(len, ids)])
            return (np.concatenate(ids) if ids else np.zeros(0, np.uint32)), ends
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        kind = _KIND[data]
        cut[1:-1] = _CUT[kind[:-1] * np.uint8(8) + kind[1:]]
        # Any other character ends its piece before white space too.
        space = 1 + np.flatnonzero((kind[1:] == 5) & (data[:-1] > 127))
        cut[space[~_MAYBE_SPACE[data[space - 2]]]] = True
        cut[at] = True
        where = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.binary(), len(where) - 1,
                                       [None, pa.py_buffer(where.astype(np.int32)), pa.py_buffer(raw)])
        coded = pieces.dictionary_encode()
        index = coded.indices.to_numpy()
        packed = self._pieces(coded.dictionary.to_pylist())
        flat = np.frombuffer(b"".join(packed), np.uint32)
        size = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        begin = np.cumsum(size) - size
        counts = size[index]
        ends = np.concatenate([[0], np.cumsum(counts)])
        # Each output position reads on from where its piece's ids begin.
        take = np.repeat(begin[index] - ends[:-1], counts) + np.arange(ends[-1])
        return flat[take], ends[np.searchsorted(where, at)]


_encoders: dict[int, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """This process's encoder for a tokenizer, so that later tasks find its pieces known."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def forget_encoders() -> None:
    """Give the memory of this process's known pieces back."""
    _encoders.clear()


def read_tokenizer(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's JSON definition; by default the one called ``name`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
