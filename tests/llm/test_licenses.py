from __future__ import annotations

import random
import re

import pytest

from pagetally.llm.licenses import NOTICES, TEMPLATES, Scanner, scan_licenses


def test_exact_changed_and_missing_notices(spark):
    gpl, mit = TEMPLATES["GPL-3.0/header"], TEMPLATES["MIT/text"]
    rows = [
        (1, "é è " * 50 + "Licensed under CC BY-NC 4.0. " + "end " * 9), (2, f"a {gpl.replace('redistribute', 'share').replace('the terms of ', '')} b"), (3, None), (4, ""),
        (5, "the license of the work is free"), (6, "/* " + mit.replace(" ", "\n * ") + " */ " + TEMPLATES["MIT/notice"]), (7, mit[:60]), (8, "Licensed under the Apache License, Version 2.0."), (8, "Licensed under the Apache License, Version 2.0."),
    ]
    found = sorted(map(tuple, scan_licenses(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")).collect()), key=lambda r: (r[0], r[4]))
    assert [(r[0], r[2]) for r in found] == [(1, "CC-BY-NC-4.0/notice"), (2, "GPL-3.0/header"), (6, "MIT/text"), (6, "MIT/notice"), (8, "Apache-2.0/notice"), (8, "Apache-2.0/notice")]
    assert rows[0][1][found[0][4] : found[0][5]] == "Licensed under CC BY-NC 4.0"
    assert 0.9 < found[1][3] < 1 and found[0][3] == 1


def test_every_template_finds_itself():
    scanner = Scanner(TEMPLATES, 0.8)
    for name, text in TEMPLATES.items():
        assert [m[:2] for m in scanner.scan(f"some words {text} and more")] == [(name, 1.0)]


def test_every_notice_of_a_list_is_found():
    scanner = Scanner(TEMPLATES, 0.8)
    for name, notice in TEMPLATES.items():
        text = "".join(f"{part}: {notice}\n" for part in "abcdefghi")
        found = scanner.scan(text)
        assert [m[:2] for m in found] == [(name, 1.0)] * 9
        assert [text[start:end] for _, _, start, end in found] == [notice.rstrip("!/>.:\n")] * 9


def test_whole_texts_and_close_relatives_are_told_apart():
    scanner = Scanner(TEMPLATES, 0.8)
    found = lambda text: [m[0] for m in scanner.scan(text)]
    for name in ("BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "Apache-2.0", "MPL-2.0", "MIT"):
        words = TEMPLATES[f"{name}/text"].split()
        assert found(" ".join(w for i, w in enumerate(words) if i % 25)) == [f"{name}/text"]
    # Without its conditions and disclaimer, a text is not the whole license.
    assert found(TEMPLATES["MIT/grant"]) == ["MIT/grant"]
    assert found("Released under the Apache License. Licensed under CC BY-ND 4.0.") == ["CC-BY-ND-4.0/notice"]
    assert found(TEMPLATES["LGPL-2.1/header"] + TEMPLATES["AGPL-3.0/header"]) == ["LGPL-2.1/header", "AGPL-3.0/header"]


def test_short_notices_are_found_without_any_one_word():
    scanner = Scanner(TEMPLATES, 0.8)
    assert [m[:2] for m in scanner.scan("Released under MIT License")] == [("MIT/notice", 0.8)]
    for name, notice in NOTICES.items():
        words = notice.split()
        own = set(re.findall("[a-z0-9]+", name.partition("/")[0].lower()))
        for i, word in enumerate(words):
            if not own & set(re.findall("[a-z0-9]+", word.lower())):
                found = scanner.scan(" ".join([*words[:i], "other", *words[i + 1 :]]))
                # Without the word that tells them apart, relatives are equally near.
                assert [m[0] for m in found] == [name] or word in ("Lesser", "Affero", "Library", "library", "program") and len(found) == 1, (name, word, found)


def in_order(a, b):
    """Most words that two lists have in the same order, by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


@pytest.mark.parametrize("name", ["MIT/notice", "MPL-2.0/header", "GPL-3.0/header", "MIT/grant", "ISC/text", "Apache-2.0/text"])
def test_changed_copies_match_full_alignment(name):
    """Copies with random changes are found where they are, with the coverage that a full alignment gives."""
    draw, scanner = random.Random(name), Scanner({name: TEMPLATES[name]}, 0.8)
    template = re.findall("[a-z0-9]+", TEMPLATES[name].lower())
    own = set(re.findall("[a-z0-9]+", name.partition("/")[0].lower()))
    filler = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    for _ in range(3 if len(template) > 500 else 40):
        rate, copies = draw.choice([0, 0.05, 0.1]), []
        words = filler(draw.randrange(30))
        for _ in range(draw.randrange(1, 4)):
            # First and last words stay, so that the copy's bounds are certain.
            copy = template[:1]
            for word in template[1:-1]:
                change = draw.random() if word not in own else 1
                copy += [] if change < rate / 2 else filler(1) if change < rate else [word] + filler(change > 1 - rate / 2 and word not in own)
            copy += template[-1:]
            n = in_order(template, copy)
            if n >= 0.8 * len(template):
                copies.append((n / len(template), len(" ".join([*words, ""])), len(" ".join([*words, *copy]))))
                words += copy
            words += filler(draw.randrange(20))
        found = scanner.scan(" ".join(words))
        assert [m[1:] for m in found] == [pytest.approx(c) for c in copies]


def test_extra_words_do_not_lower_the_coverage():
    words = TEMPLATES["MIT/grant"].split()
    text = " ".join(w + " moreover" * (i % 5 == 4 and i < len(words) - 1) for i, w in enumerate(words))
    assert [m[:2] for m in Scanner(TEMPLATES, 0.8).scan(text)] == [("MIT/grant", 1.0)]
