from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pagetally.llm import alignment
from pagetally.llm.alignment import align_tokens, alignment_summary, shared_ends


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(docs, files):
    """Encode each text alone and walk over its bytes."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(sorted({*range(256)} - {*shown}))}
    rows = []
    for doc_id, text in docs:
        groups = []
        if text:
            own_a = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            own_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("\u2581", " ").encode()) for i in b.encode(text)]
            if b"".join(x for _, x in own_a) == b"".join(x for _, x in own_b) == (" " + text).encode():
                ends, group = [0, 0], [[], []]
                while own_a or own_b:
                    side = ends[0] > ends[1]
                    i, x = (own_b if side else own_a).pop(0)
                    ends[side] += len(x)
                    group[side].append(i)
                    if ends[0] == ends[1]:
                        groups.append(group)
                        group = [[], []]
        rows.append((doc_id, groups))
    counts = Counter((x[-1], y[-1]) for _, groups in rows for x, y in groups)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    for doc_id, groups in rows:
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            doc_id, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links),
            sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else "",
        )


def check(docs, files):
    want = plain(docs.select("doc_id", "text").collect(), files)
    assert sorted(map(tuple, alignment_summary(docs, *files).collect()), key=repr) == sorted(want, key=repr)


def test_odd_texts(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "LANE", 3)
    docs = [
        (1, "The quick brown fox"), (2, None), (3, ""), (4, " "), (5, "  two  blanks  \n\n and lines\n"), (6, "if (x) {\r\n  y();\r\n}\r\n"), (7, "an \u2581 odd\u2581one"),
        (8, "été \U0001f600 日本語 ﬁ ①"), (9, "<|endoftext|></s><s> <unk> <0x41>"), (10, "no\u00a0break\u2003space\u3000"), (11, "\t\ttabs\tand\x0bothers\x0c\x00z"),
        (None, "word " * 5000), (1, "The quick brown fox"), (1, "x" * 3000), (12, "\u2028 a \u0085"), (13, "\n"), (14, "a \r b"),
    ]
    check(spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, a int"), files)
    assert alignment_summary(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_root, files, folder):
    check(spark.read.parquet(f"{data_root}/{folder}/documents.parquet"), files)


def test_groups_hold_all_ids(spark, files):
    row = align_tokens(spark.createDataFrame([(1, "unbelievable tokenizers")], "doc_id long, text string"), *files).first()
    assert sum(row["a_groups"]) == len(row["a"]) and sum(row["b_groups"]) == len(row["b"])


def test_shared_ends():
    rng = np.random.default_rng(5)
    ends = np.cumsum(rng.integers(1, 9, 5000))
    a, b = (np.unique(np.append(rng.choice(ends, 3000), ends[[999, -1]])) for _ in range(2))
    found = shared_ends(a, b, np.array([np.searchsorted(a, ends[999]) + 1, len(a)]))
    assert a[found[0]].tolist() == b[found[1]].tolist() == np.intersect1d(a, b).tolist()
