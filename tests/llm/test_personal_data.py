from __future__ import annotations

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagetally.llm import tagger
from pagetally.llm.personal_data import KINDS, luhn, pattern_spans, personal_data, training_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            n = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or kind == "card" and 13 <= len(n) <= 19 and luhn(n) or kind == "phone" and 9 <= len(n) <= 15:
                yield kind, *m.span()


#: Made-up fragments of addresses and numbers; the card is a public test number.
PIECES = st.lists(st.sampled_from([*"a.@-_+1 é(", "b.c", "a@b.c", "_d@e.f", "1.2.3.4", "4111 1111 1111 1111", "+1 (212) 555-0100", "256", "00000000255", "\n"])).map("".join)


@given(PIECES)
def test_patterns_match_plain_search(text):
    assert pattern_spans(text) == list(plain(text))


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "@" * 300_000, "1." * 100_000, "+1" + " " * 300_000):
        pattern_spans(text)


@pytest.fixture(scope="module")
def model_and_texts():
    # Made-up contacts in made-up prose.
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("aeinrst") for _ in range(draw.randint(2, 7)))
    card = lambda: next(n for n in iter(lambda: str(draw.randrange(10**15, 10**16)), None) if luhn(n))
    own = [lambda: f"{word()}@{word()}.example.com", lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4)), card, lambda: f"+1 ({draw.randint(100, 999)}) 555-{draw.randint(1000, 9999)}"]
    text = lambda: " ".join(word() for _ in range(30)) + f" {draw.choice(own)()} " + " ".join(word() for _ in range(30))
    train, held_out = [text() for _ in range(400)], [text() for _ in range(100)]
    return tagger.fit(*training_texts(train), len(KINDS)), held_out


def shared(found, wanted):
    """How many spans meet one of the same kind."""
    return sum(any(k == kind and s < end and start < e for k, s, e in wanted) for kind, start, end in found)


def test_tagger_finds_held_out_spans(model_and_texts):
    model, texts = model_and_texts
    passages, labels = training_texts(texts, seed=2)
    found = tagger.tag(passages, model)
    assert sum(map(shared, labels, found)) >= 0.85 * sum(map(len, labels))
    assert sum(map(shared, found, labels)) >= 0.85 * sum(map(len, found))


def test_windows_join_over_long_texts(model_and_texts):
    model, texts = model_and_texts
    long = " ".join(texts)
    apart, at = [], 0
    for text, spans in zip(texts, tagger.tag(texts, model)):
        apart += [(k, s + at, e + at) for k, s, e in spans]
        at += len(text) + 1
    joined = tagger.tag([long, "", "x"], model)[0]
    assert shared(apart, joined) >= 0.9 * len(apart) and shared(joined, apart) >= 0.9 * len(joined)


def test_texts_are_decoded_whole_and_alone(model_and_texts):
    model, texts = model_and_texts
    some = [texts[0], "", " ".join(texts[:9]), "x", *texts[9:30]]
    assert tagger.tag(some, model) == [tagger.tag([t], model)[0] for t in some]
    for moves in (model["moves"], 9 * model["moves"]):
        for text in (some[2], some[4]):
            scores = tagger.emissions([text], model).astype(float)
            # One pass over all characters, by the definition.
            best, back = scores[:, 0], []
            for own in scores.T[1:]:
                back.append((best[:, None] + moves).argmax(0))
                best = (best[:, None] + moves).max(0) + own
            path = [int(best.argmax())]
            for step in reversed(back):
                path.append(int(step[path[-1]]))
            assert tagger.decode(scores, moves, [len(text)]).tolist() == path[::-1]


def test_every_row_has_its_spans(spark, model_and_texts):
    model, texts = model_and_texts
    rows = [(i, t, 0) for i, t in enumerate([None, "", *texts, texts[0] * 300])] + [(5, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = personal_data(docs, model).collect()
    assert len(found) == len(rows)
    texts_by_id = {i: t or "" for i, t, _ in rows}
    for r in found:
        base = list(plain(texts_by_id[r["doc_id"]]))
        assert [r[f"n_{k}"] for k in KINDS] == [sum(b[0] == k for b in base) for k in KINDS]
        assert {f"{k}:{s}:{e}" for k, s, e in base} <= set(r["spans"].split(",")) | ({""} if not base else set())
    assert personal_data(docs.limit(0), model).count() == 0


def test_tagger_is_trained_on_the_documents_themselves(spark):
    """The addresses are made up for the test."""
    docs = spark.createDataFrame([(i, f"write to user{i}@example.org or call") for i in range(40)] + [(None, None)], "doc_id long, text string")
    assert sorted(r["n_email"] for r in personal_data(docs).collect()) == [0] + [1] * 40
