"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the same
byte, the text is cut into groups, and the two tokens are linked. How often a pair of ids
is linked in the whole corpus tells which tokens stand for each other.

The ends are merged in lockstep: one pointer into each of the two token streams for every
document, all moved at once with numpy. Each step moves the pointer whose token ends first,
or both where they end together, which is a cut. Finished documents leave the vectors. Long
documents are dealt as several, as merging can start behind any token.

Two linked tokens end in the same bytes, so one's bytes end the other's. Hence there are no
more distinct pairs than the tokens of both vocabularies have bytes (twice that where two
ids have equal bytes), however large the corpus, and tasks can hold the pairs' counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pagetally.llm.word_cache import JOINABLE, WordCache, cached_words, encode_words
from pagetally.sources.sinks import stored

#: Tokens of a document that one place in the vectors stands for.
LANE = 256
#: Bytes handled at once, to bound memory.
AT_ONCE = 1 << 21
#: Words that are encoded as one text. If one of them can't be, all are encoded alone.
JOINED = 64
#: Stands for a text whose tokens don't have its bytes.
UNLIKE = np.array([-1], "<i4").tobytes()


class ByteLevelTokens:
    """A byte-level vocabulary of the tokenizers library; strings of special tokens are plain text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Printable Latin-1 characters stand for their bytes; the others are numbered from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        pieces = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.bytes = [bytes(byte[c] for c in p) if all(c in byte for c in p) else p.encode() for p in pieces]

    def encode(self, texts: list[str]) -> list[bytes]:
        order, ids, sizes = encode_words(self.tokenizer, texts)
        codes = dict(zip(order, _checked(order, ids, sizes, self.bytes)))
        return [codes[t] for t in texts]


class SentencePieces:
    """A vocabulary of the sentencepiece library. Texts start with the blank that the library would add."""

    def __init__(self, path: str):
        self.tokenizer = SentencePieceProcessor(model_file=path)
        own = self.tokenizer
        self.bytes = [bytes([int(own.id_to_piece(i)[3:5], 16)]) if own.is_byte(i) else own.id_to_piece(i).replace("\u2581", " ").encode() for i in range(len(own))]

    def encode(self, texts: list[str]) -> list[bytes]:
        return self._checked(texts, self.tokenizer.encode([t[1:] for t in texts], num_threads=1))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """As ``encode``, for words that start with any white space, a lone blank among them."""
        codes: dict[str, bytes] = {}
        joined = [w for w in words if w[0] == " " and JOINABLE.fullmatch(w)]
        for at in range(0, len(joined), JOINED):
            codes.update(self._encode_joined(joined[at : at + JOINED]))
        rest = [w for w in words if w not in codes]
        codes.update(zip(rest, self._checked(rest, [ids[1:] for ids in self.tokenizer.encode(["a" + w for w in rest], num_threads=1)])))
        return [codes[w] for w in words]

    def _encode_joined(self, words: list[str]) -> Iterable[tuple[str, bytes]]:
        """Words with their ids, from one text of them all; none if its tokens have other bytes or cross words."""
        own = [w.encode() for w in words]
        ids = self.tokenizer.encode("a" + "".join(words), num_threads=1)[1:]
        tokens = list(map(self.bytes.__getitem__, ids))
        tops, ends = np.cumsum(list(map(len, tokens))), np.cumsum(list(map(len, own)))
        if b"".join(tokens) != b"".join(own) or not np.isin(ends, tops).all():
            return ()
        packed, cuts = np.array(ids, "<i4").tobytes(), (4 * np.searchsorted(tops, ends) + 4).tolist()
        return zip(words, map(packed.__getitem__, map(slice, [0, *cuts], cuts)))

    def _checked(self, texts: list[str], ids: list[list[int]]) -> list[bytes]:
        return _checked(texts, np.array(list(chain.from_iterable(ids)), "<i4"), np.array(list(map(len, ids)), np.int64), self.bytes)


def _checked(texts: list[str], ids: np.ndarray, sizes: np.ndarray, token_bytes: list[bytes]) -> list[bytes]:
    """Each text's ids as bytes, or ``UNLIKE``. The texts' ids stand one after another; ``sizes`` has their numbers."""
    own = [t.encode() for t in texts]
    packed, ends = ids.astype("<i4").tobytes(), [0, *(4 * np.cumsum(sizes)).tolist()]
    tokens = list(map(token_bytes.__getitem__, ids.tolist()))
    tops = np.append(0, np.cumsum(list(map(len, tokens)), dtype=np.int64))[np.array(ends) // 4]
    # Texts are compared one by one only where not all are alike.
    alike = b"".join(tokens) == b"".join(own) and np.array_equal(np.diff(tops), list(map(len, own)))
    return [packed[s:e] if alike or b"".join(tokens[s // 4 : e // 4]) == t else UNLIKE for s, e, t in zip(ends, ends[1:], own)]


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, byte_level_file: str, pieces_file: str):
        self.a, self.b = ByteLevelTokens(byte_level_file), SentencePieces(pieces_file)
        self.a_words, self.b_words = WordCache(self.a.encode), WordCache(self.b.encode_words)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side.bytes]) for side in (self.a, self.b))

    def align(self, texts: list[str]) -> list[pa.ListArray]:
        """For each text its ids of both tokenizers and the numbers of ids in its groups."""
        texts = [" " + t if t else "" for t in texts]
        # Some pieces have a carriage return behind other characters.
        words = [[] if "\r" in t else cached_words(t) for t in texts]
        a, b = self.a_words.codes(words), self.b_words.codes(words)
        whole = [i for i, (t, w) in enumerate(zip(texts, words)) if t and not w]
        for i, own_a, own_b in zip(whole, self.a.encode([texts[i] for i in whole]), self.b.encode([texts[i] for i in whole])):
            a[i], b[i] = own_a, own_b
        for i, own in enumerate(zip(a, b)):
            if any((np.frombuffer(x, "<i4") < 0).any() for x in own):
                a[i] = b[i] = b""
        ids_a, ids_b = (np.frombuffer(b"".join(x), "<i4") for x in (a, b))
        tops_a, tops_b = (np.cumsum([len(x) // 4 for x in side]) for side in (a, b))
        cuts_a, cuts_b = shared_ends(np.cumsum(self.a_sizes[ids_a]), np.cumsum(self.b_sizes[ids_b]), tops_a)
        tops = np.searchsorted(cuts_a, tops_a)  # every text ends with a cut
        sizes_a, sizes_b = (np.diff(c, prepend=-1) for c in (cuts_a, cuts_b))
        return [_lists(x, t) for x, t in ((ids_a, tops_a), (ids_b, tops_b), (sizes_a, tops), (sizes_b, tops))]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, pa.int32()))


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of two streams end together, as ascending places in both.

    The ends count from the start of all texts; ``tops`` is where each text's tokens of
    the first stream end.
    """
    lows = np.unique(np.concatenate([np.arange(0, len(a_ends), LANE), tops, [0]]))
    i, stop = lows[lows < len(a_ends)], np.append(lows[lows < len(a_ends)], len(a_ends))[1:]
    j = np.searchsorted(b_ends, np.append(0, a_ends)[i], "right")
    found_a, found_b = [i[:0]], [j[:0]]
    while len(i):
        a, b = a_ends[i], b_ends[j]
        cut = a == b
        found_a.append(i[cut])
        found_b.append(j[cut])
        i = i + (a <= b)
        j = j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligned(it: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """The aligned tokens of batches with ``doc_id`` and ``text``, in parts."""
    aligner = _aligners.get(files) or _aligners.setdefault(files, Aligner(*files))
    for batch in it:
        for some in _slices(batch, batch["text"]):
            yield pa.record_batch([some["doc_id"], *aligner.align([t.as_py() or "" for t in some["text"]])], ["doc_id", "a", "b", "a_groups", "b_groups"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """The tokens of every row of ``docs(doc_id, text)`` by two tokenizers, in groups of equal bytes.

    Returns ``doc_id``, ``a`` and ``b`` (the ids of a blank and the text) and ``a_groups`` and
    ``b_groups`` (how many ids of each the groups have). The last ids of a group are linked.
    Texts that are null or empty, or whose tokens have other bytes than they, have no ids.
    Other columns are ignored.
    """
    files = (byte_level_file, pieces_file)
    return _texts(docs).mapInArrow(lambda it: _aligned(it, files), "doc_id long, a array<int>, b array<int>, a_groups array<int>, b_groups array<int>")


def _slices(batch: pa.RecordBatch, values: pa.Array) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``AT_ONCE`` bytes in ``values``."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int32)
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + AT_ONCE)))
        yield batch.slice(at, end - at)
        at = end


def alignment_summary(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """How well the two tokenizers' tokens match in each document.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links that are
    the most frequent in the corpus for their id of the second tokenizer, ties included),
    ``count_sum`` (of the links' counts in the corpus) and ``groups_sha256`` (of all groups as
    ``a1,a2|b1;a3|b2``; empty without tokens).
    """
    files = (byte_level_file, pieces_file)
    # A pair of ids is one number: the first id times ``width`` plus the second.
    width = SentencePieceProcessor(model_file=pieces_file).get_piece_size()
    number = "<u4" if Tokenizer.from_file(byte_level_file).get_vocab_size() * width < 1 << 32 else "<i8"

    def described(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _aligned(it, files):
            a, b = (some[side].flatten().to_numpy()[np.cumsum(some[f"{side}_groups"].flatten().to_numpy()) - 1] for side in "ab")
            links, tops = (a.astype(np.int64) * width + b).astype(number), some["a_groups"].offsets.to_numpy()
            binary = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer((tops * links.itemsize).astype(np.int32)), pa.py_buffer(links)])
            sizes = [pa.array(np.diff(some[c].offsets.to_numpy()), pa.int64()) for c in ("a", "b", "a_groups")]
            yield pa.record_batch([some["doc_id"], *sizes, binary, pa.array(_digests(some))], ["doc_id", "n_a", "n_b", "n_groups", "links", "groups_sha256"])

    own = "doc_id long, n_a long, n_b long, n_groups long, links binary, groups_sha256 string"
    aligned = stored(_texts(docs).mapInArrow(described, own), "aligned")

    def counted(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for some in _slices(batch, batch["links"]):
                pairs, n = np.unique(_numbers(some["links"], number), return_counts=True)
                yield pa.record_batch([pa.array(pairs, pa.int64()), pa.array(n)], ["pair", "n"])

    # At most as many rows as the vocabularies have bytes, twice; see above.
    table = aligned.select("links").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").toArrow()
    pairs, counts = table["pair"].to_numpy().astype(number), table["n"].to_numpy()
    highest = np.zeros(width, np.int64)
    np.maximum.at(highest, pairs % width, counts)
    best = counts == highest[pairs % width]

    def summed(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for some in _slices(batch, batch["links"]):
                at = np.searchsorted(pairs, _numbers(some["links"], number))
                tops = np.append(0, np.cumsum(some["n_groups"].to_numpy()))
                sums = [pa.array(np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[tops])) for x in (best, counts)]
                yield pa.record_batch([*[some[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")], *sums, some["groups_sha256"]], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _numbers(values: pa.BinaryArray, number: str) -> np.ndarray:
    """The numbers in some binary values, one after another."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    return np.frombuffer((values.buffers()[2] or b"")[offsets[0] : offsets[-1]], number)


def _digests(batch: pa.RecordBatch) -> list[str]:
    """The SHA-256 of each row's groups as text."""
    sides = []
    for side, end in (("a", b"|"), ("b", b";")):
        ids, sizes = batch[side].flatten().to_numpy(), batch[f"{side}_groups"].flatten().to_numpy()
        text = np.char.add(np.arange(ids.max(initial=0) + 1).astype("S"), b",")
        last = np.char.add(np.arange(ids.max(initial=0) + 1).astype("S"), end)
        written = text[ids]
        at = np.cumsum(sizes) - 1
        written[at] = last[ids[at]]
        sides.append((written, sizes))
    (a, a_sizes), (b, b_sizes) = sides
    # Each group's ids of a come first, then those of b.
    out = np.empty(len(a) + len(b), max(a.dtype, b.dtype))
    out[np.arange(len(a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)] = a
    out[np.arange(len(b)) + np.repeat(np.cumsum(a_sizes), b_sizes)] = b
    ends = np.cumsum(np.diff(batch["a"].offsets.to_numpy()) + np.diff(batch["b"].offsets.to_numpy()))
    texts = [out[s:e].tobytes().translate(None, b"\0")[:-1] for s, e in zip([0, *ends], ends)]
    return [hashlib.sha256(t).hexdigest() if t else "" for t in texts]
