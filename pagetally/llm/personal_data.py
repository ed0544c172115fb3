"""Personal data in texts: fixed patterns, and a tagger for other ways to write the same.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual form. A character tagger, trained on such spans and on rewritten ones
(``name (at) host``, numbers without a plus or with dots), adds what patterns miss.
What it marks counts only if its digits or parts are plausible for the kind.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.llm import tagger

KINDS = ("email", "ip", "card", "phone")
#: Documents that the tagger is trained on, at most; it is so many times as many that are looked at for them.
MAX_LABELLED, CANDIDATES = 2_000, 8
#: Characters around each span in training.
CONTEXT = 120

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: How the tagger's additions are written.
AT = re.compile(r"[\w.%+-]+ ?(?:@|[(\[]at[)\]]) ?[\w-]+(?:\.[\w-]+)+", re.I)

Span = tuple[str, int, int]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    n = digits(text)
    if kind == "ip":
        parts = re.split(r"[^0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and 0 <= int(p[-3:] or 999) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(n) <= 19 and luhn(n)
    return 9 <= len(n) <= 15 if kind == "phone" else bool(AT.fullmatch(text))


def emails(text: str) -> Iterator[Span]:
    """Addresses around each at sign: the longest run before it, and a domain with a dot after it."""
    at, free = text.find("@"), 0
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield "email", at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind as in ``KINDS``, then by start."""
    found = list(emails(text))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if plausible(kind, m[0])]
    return found


def _rewritten(kind: str, text: str, draw: random.Random) -> str:
    """The same data as people also write it."""
    n = digits(text)
    if kind == "email":
        return text.replace("@", draw.choice((" (at) ", "[at]", " @ ")))
    if kind == "phone":
        return draw.choice((f"00{n}", f"({n[:3]}) {n[3:6]}-{n[6:]}", f"00 {n[:2]} {n[2:5]} {n[5:]}"))
    return ".".join(n[i : i + 4] for i in range(0, len(n), 4)) if kind == "card" else text


def training_texts(texts: Sequence[str], seed: int = 7) -> tuple[list[str], list[list[tuple[int, int, int]]]]:
    """Passages around the pattern spans of texts, half of them rewritten, with their labels."""
    draw = random.Random(seed)
    passages, labels = [], []
    for text in texts:
        done = 0
        for kind, start, end in sorted(pattern_spans(text), key=lambda s: s[1]):
            if start < done:
                continue
            own = text[start:end] if draw.random() < 0.5 else _rewritten(kind, text[start:end], draw)
            before = text[max(done, start - CONTEXT) : start]
            passages.append(before + own + text[end : end + CONTEXT // 4].partition("\n")[0].translate({ord(c): None for c in "0123456789@"}))
            labels.append([(KINDS.index(kind) + 1, len(before), len(before) + len(own))])
            done = end
        if not done:
            passages.append(text[: 4 * CONTEXT])
            labels.append([])
    return passages, labels


def train(docs: DataFrame) -> dict:
    """A tagger trained on at most ``MAX_LABELLED`` documents with digits or at signs, by hash order."""
    # A share of all documents by hash is enough to choose from, so the driver gets as much from a large corpus as from a small one.
    share = min(1.0, CANDIDATES * MAX_LABELLED / max(docs.count(), 1))
    drawn = docs.select(F.col("text").cast("string").alias("text"), F.xxhash64("doc_id").alias("draw")).where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20))
    # The characters around the first digits or at sign; finding the place alone keeps long texts cheap.
    some = drawn.withColumn("place", F.regexp_instr("text", F.lit("[0-9]{3}|@"))).where("place > 0")
    passages = some.select("draw", F.expr("substring(text, greatest(place - 400, 1), 800)").alias("text"))
    texts = [r["text"] for r in passages.orderBy("draw", "text").limit(MAX_LABELLED).collect()]
    return tagger.fit(*training_texts(texts), len(KINDS))


def all_spans(texts: Sequence[str], model: dict) -> Iterator[tuple[list[Span], list[Span]]]:
    """Pattern spans and the tagger's additions for each text."""
    for text, marked in zip(texts, tagger.tag(texts, model)):
        base = pattern_spans(text)
        taken = [(s, e) for _, s, e in base]
        added = []
        for number, start, end in marked:
            own = text[start:end]
            start += len(own) - len(own.lstrip(" \n.,;:"))
            end -= len(own) - len(own.rstrip(" \n.,;:"))
            if start < end and plausible(KINDS[number - 1], text[start:end]) and not any(s < end and start < e for s, e in taken):
                added.append((KINDS[number - 1], start, end))
        yield base, added


def personal_data(docs: DataFrame, model: dict | None = None) -> DataFrame:
    """Personal data in every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the number of pattern spans of each kind, ``base_sha256`` (hex
    digest of those spans) and ``spans``, all spans as ``kind:start:end`` by kind, then
    start, comma-joined. Offsets count code points. A null text counts as empty.
    """
    model = train(docs) if model is None else model
    counts = [f"n_{k}" for k in KINDS]
    schema = f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string"

    def found(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            texts = batch["text"].to_pylist()
            at = 0
            while at < len(texts):
                to, held = at, 0
                while to < len(texts) and (to == at or held + len(texts[to]) <= 1 << 19):  # bounds memory
                    held += len(texts[to])
                    to += 1
                rows = []
                for base, added in all_spans(texts[at:to], model):
                    joined = [",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1]))) for spans in (base, base + added)]
                    rows.append([sum(k == kind for k, _, _ in base) for kind in KINDS] + [hashlib.sha256(joined[0].encode()).hexdigest(), joined[1]])
                yield pa.record_batch([batch["doc_id"].slice(at, to - at), *map(pa.array, zip(*rows))], ["doc_id", *counts, "base_sha256", "spans"])
                at = to

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(found, schema)
