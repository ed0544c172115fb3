"""Byte-level byte-pair encoding of whole columns of texts.

Byte-level tokenizers cut a text into parts (a word with the blank before it, a number, a
run of punctuation or white space) and merge the bytes of each part alone. So the ids of a
text are those of its parts, and each distinct part of a column needs to be merged once only.

numpy finds the cuts, Arrow the distinct parts, and the tokenizer's own model merges them. A
cut is made only where the split pattern is sure to make one: what holds characters of unknown
kind, or may hold a contraction, stays in one piece, which the tokenizer encodes as a text.
No word is kept from one call to the next.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

UNKNOWN, BLANK, SPACE, LETTER, DIGIT, OTHER = range(6)
#: Characters whose kind is the same in all versions of Unicode.
KINDS = {
    BLANK: "  ",
    SPACE: "\t\r",
    LETTER: "AZazÀÖØöøʯЀҁҊԯぁゖァヺ一龥가힣",
    DIGIT: "09",
    OTHER: "\x00\x08\x0e\x1b!/:@[`{\x7f¡©«¬®±´´¶¸»»¿¿××÷÷‐‧‰⁞",
}
KIND = np.zeros(0x110000, np.uint8)
for _kind, _ranges in KINDS.items():
    for _first, _last in zip(_ranges[::2], _ranges[1::2]):
        KIND[ord(_first) : ord(_last) + 1] = _kind
APOSTROPHE = ord("'")

#: Bytes handled at once, to bound memory; a longer row is handled alone.
AT_ONCE = 1 << 20
#: As much text shares its distinct parts.
TEXT_AT_ONCE = 1 << 23


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_CHARACTERS = _byte_characters()


def values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of strings or binaries without nulls, one after another, and each row's end among them."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, offsets, data = column.buffers()
    tops = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[tops[0] : tops[-1]], tops[1:] - tops[0]


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column from its rows' bytes, one after another, and their ends."""
    offsets = np.append(0, ends).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def in_parts(batch: pa.RecordBatch, column: str, most: int = AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose rows start within ``most`` bytes of the column."""
    _, ends = values(batch[column])
    starts = np.append(0, ends[:-1]) // most
    cuts = [0, *(np.flatnonzero(np.diff(starts)) + 1).tolist(), len(batch)]
    return (batch.slice(s, e - s) for s, e in zip(cuts, cuts[1:]) if e > s)


class CachedEncoder:
    """Encodes texts with a tokenizer file, each distinct part of a column once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        #: The largest id.
        self.most = max(self.tokenizer.get_vocab().values(), default=0)
        config = json.loads(self.tokenizer.to_str())
        split = config["pre_tokenizer"] or {}
        # Texts for tokenizers of other kinds stay whole.
        self.cuts = (
            (split.get("type"), split.get("add_prefix_space"), split.get("use_regex")) == ("ByteLevel", False, True)
            and not any(config[x] for x in ("normalizer", "truncation", "padding"))
        )
        self.added = [t["content"].encode() for t in config["added_tokens"]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """As ``encode_column``, for a list."""
        return self.encode_column(pa.array(texts, pa.large_string())).to_pylist()

    def encode_column(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit integers, and ``end`` behind them."""
        data, ends = values(texts)
        cut, hard = self._cuts(data, ends)
        starts = np.flatnonzero(cut)
        parts = binaries(data, np.append(starts[1:], len(data)) if len(starts) else starts).dictionary_encode()
        which = parts.indices.to_numpy()
        whole = np.zeros(len(parts.dictionary), bool)
        whole[which[np.searchsorted(starts, np.flatnonzero(hard), "right") - 1]] = True
        codes = pa.array([*self._codes(parts.dictionary, whole), end], pa.large_binary())
        tops = np.searchsorted(starts, ends)  # parts up to the end of each text
        ids, tops_of_parts = values(codes.take(pa.array(np.insert(which, tops, len(codes) - 1))))
        return binaries(ids, tops_of_parts[tops + np.arange(len(tops))])

    def _cuts(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which bytes start a part, and which make theirs one that only the whole tokenizer can encode."""
        starts = np.append(0, ends[:-1])[: len(ends)]
        first = np.zeros(len(data) + 1, bool)
        first[starts] = True
        first = first[:-1]
        if not self.cuts:
            return first, first
        kind = _kinds(data)
        solid, space = kind >= LETTER, (kind == BLANK) | (kind == SPACE)
        before, after = kind[:-1], np.append(solid[1:], False)
        after[ends[ends > 0] - 1] = False
        # The last of several white space characters stands apart, or with the word behind it if it is a blank.
        cut = first | space & after
        cut[1:] |= solid[:-1] & (space[1:] | solid[1:] & (before != kind[1:]) & (data[:-1] != APOSTROPHE)) | solid[1:] & (before == SPACE)
        hard = kind == UNKNOWN
        hard[1:] |= (data[:-1] == APOSTROPHE) & (kind[1:] == LETTER)
        packed = data.tobytes() if self.added else b""
        for token in self.added:
            at = packed.find(token)
            while at >= 0:
                text = np.searchsorted(ends, at, "right")
                cut[starts[text] + 1 : ends[text]] = False
                hard[starts[text]] = True
                at = packed.find(token, ends[text])
        return cut, hard

    def _codes(self, parts: pa.Array, whole: np.ndarray) -> list[bytes]:
        """The ids of each part."""
        data, ends = values(parts)
        shown = data.tobytes().decode("latin-1").translate(BYTE_CHARACTERS)
        texts = parts.filter(pa.array(whole)).cast(pa.large_string()).to_pylist()
        encoded = iter(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        merge, id_of, tops = self.model.tokenize, attrgetter("id"), ends.tolist()
        ids, cuts = array("I"), [0]
        for s, e, w in zip([0, *tops], tops, whole.tolist()):
            ids.extend(next(encoded).ids if w else map(id_of, merge(shown[s:e])))
            cuts.append(4 * len(ids))
        packed = np.array(ids, "<u4").tobytes()
        return [packed[s:e] for s, e in zip(cuts, cuts[1:])]


def _kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to."""
    kind = KIND[:256][data]
    wide = np.flatnonzero(data >= 128)
    characters = np.frombuffer(data[wide].tobytes().decode().encode("utf-32-le"), "<u4")
    kind[wide] = np.repeat(KIND[characters], 2 + (characters >= 1 << 11) + (characters >= 1 << 16))
    return kind
