from __future__ import annotations

import os
import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagetally.llm.byte_level import KIND
from pagetally.llm.token_files import CachedEncoder, pack, pack_rows, read_token_files, token_file_summary, unpack, unpack_rows, write_token_files
from pagetally.llm.word_cache import encode_words
from pagetally.sources.sinks import fresh_folder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "\n\n  a", "don't  stop  now 　x", "a᠎ b​  c", "tab\tand\r\nline  \n x", "ÀÉ über straße", "日本語 テキスト", "x" * 3000, "word " * 5000, "12 345,6!? ...", "\x1c \x1c!a"]


@pytest.fixture(scope="module")
def whole():
    return Tokenizer.from_file(FILE)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("ab Zé'st1.,\n\t   \u0085\x1c᠎ßдñ漢-_"), max_size=30), max_size=4))
def test_words_encode_as_whole_texts(texts):
    encoder, plain = CachedEncoder(FILE), Tokenizer.from_file(FILE)
    encoder.encode(texts)
    assert encoder.encode(texts) == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_characters_of_known_kind_are_cut_as_the_tokenizer_does(whole):
    texts = [f"a{c}1{c}, {c}\n{c}  {c}b'{c}'t{c}" for c in map(chr, np.flatnonzero(KIND).tolist())]
    encoded = [e.ids for e in whole.encode_batch_fast(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in CachedEncoder(FILE).encode(texts)] == encoded


def test_special_tokens_within_texts(whole):
    texts = ["a<|endoftext|>b c", "", "x <|endoftext|>", "<|endoftext|><|endoftext|> \n y", "plain text"]
    assert [np.frombuffer(x, "<u4").tolist() for x in CachedEncoder(FILE).encode(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_each_distinct_part_is_merged_once():
    class Counted:
        parts = []

        def tokenize(self, part):
            self.parts.append(part)
            return model.tokenize(part)

    encoder = CachedEncoder(FILE)
    model, encoder.model = encoder.model, Counted()
    encoder.encode(["one two, two. (two) one", "one two! two"])
    assert len(Counted.parts) == len(set(Counted.parts)) and Counted.parts.count("\u0120two") == 1


def test_no_memory_is_kept_between_calls():
    encoder = CachedEncoder(FILE)
    encoder.encode(["warm up"])
    tracemalloc.start()
    try:
        for k in range(4):
            encoder.encode([" ".join(f"w{i}x{k}" for i in range(10_000))])
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_new_words_take_few_calls(whole):
    class Counted:
        texts = 0

        def encode(self, text, **options):
            return whole.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return whole.encode_batch_fast(texts, **options)

    words = [f" w{i}," for i in range(2000)] + ["start", "\n\n  far", " <|endoftext|>", " \n"]
    counted = Counted()
    order, ids, sizes = encode_words(counted, words)
    assert counted.texts < 10 and sorted(order) == sorted(words)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [whole.encode(w, add_special_tokens=False).ids for w in order]


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_numbers_come_back(numbers):
    x = np.array(numbers, "<u4")
    assert unpack(*pack(x), len(x)).tolist() == numbers


@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=9)))
def test_rows_are_packed_as_each_alone(rows):
    numbers, sizes = np.array([x for r in rows for x in r], "<u4"), np.array([len(r) for r in rows], np.int64)
    control, data = (c.to_pylist() for c in pack_rows(numbers, sizes))
    assert list(zip(control, data)) == [pack(np.array(r, "<u4")) for r in rows]
    assert unpack_rows(*(np.frombuffer(b"".join(x), np.uint8) for x in (control, data)), sizes).tolist() == numbers.tolist()


def test_small_numbers_take_one_byte():
    control, data = pack(np.array([0, 255, 256, 65536, 1 << 24], "<u4"))
    assert (len(control), len(data)) == (2, 1 + 1 + 2 + 3 + 4)


def expected(rows, whole, end):
    start = 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, end], "<u4")
        yield doc_id, start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)


def test_files_hold_all_documents_in_order(spark, whole):
    rows = [(i * 37 % 101, t) for i, t in enumerate(ODD * 3)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, block int").repartition(5)
    path = fresh_folder(spark, "tokens")
    write_token_files(docs, path, FILE, 2)
    assert sorted(map(tuple, token_file_summary(spark, path).collect())) == sorted(expected(rows, whole, 2))
    ids = {r["doc_id"]: r["ids"] for r in read_token_files(spark, path).collect()}
    assert all(ids[i] == [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows)


def test_files_hold_whole_tables(spark, whole, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    path = fresh_folder(spark, "tokens")
    write_token_files(docs, path, FILE, 2)
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, token_file_summary(spark, path).collect())) == sorted(expected(rows, whole, 2))


def test_repeated_ids_and_no_rows(spark):
    for rows, n in (([(1, "a"), (1, "a"), (None, "b"), (1, "c d")], 4), ([], 0)):
        path = fresh_folder(spark, "tokens")
        write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, FILE)
        found = token_file_summary(spark, path).collect()
        assert len(found) == n
        assert sorted(r["start"] for r in found) == [0, 1, 2, 3][:n]
