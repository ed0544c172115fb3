"""Encoding texts word by word, each distinct word once.

Tokenizers with byte-pair merges cut a text before white space that follows other
characters, so a text's ids are those of its words, each with the white space before it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

WORD = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: Split patterns may join white space other than ASCII differently.
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]")

#: Words that can be joined by line breaks: a blank at most, then no white space.
JOINABLE = re.compile(r" ?[^ \t-\r]+")
#: Words joined at once.
LINES = 512


def cached_words(text: str) -> list[str]:
    """The words of a text, each with the white space before it; none if the text must be encoded whole."""
    return [] if OTHER_SPACE.search(text) else WORD.findall(text)


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The words in a new order, all their ids one after another, and how many each has.

    Most words are encoded as lines of one text. That takes far fewer calls and objects
    than word by word.
    """
    line_break = tokenizer.encode("\n", add_special_tokens=False).ids
    joined = list(filter(JOINABLE.fullmatch, words)) if len(line_break) == 1 else []
    order, ids, sizes = [], [], []
    for at in range(0, len(joined), LINES):
        lines = joined[at : at + LINES]
        own = np.array(tokenizer.encode_batch_fast(["\n".join(lines)], add_special_tokens=False)[0].ids, "<u4")
        inside = own != line_break[0]
        breaks = np.flatnonzero(~inside)
        if len(breaks) == len(lines) - 1:  # else a line break has merged with other characters
            order += lines
            ids.append(own[inside])
            sizes.append(np.diff(np.concatenate([[-1], breaks, [len(own)]])) - 1)
    rest = list(set(words).difference(order)) if len(order) < len(words) else []
    for at in range(0, len(rest), 4096):
        each = [e.ids for e in tokenizer.encode_batch_fast(rest[at : at + 4096], add_special_tokens=False)]
        ids.append(np.array(list(chain.from_iterable(each)), "<u4"))
        sizes.append(np.array(list(map(len, each)), np.int64))
    return order + rest, np.concatenate([np.zeros(0, "<u4"), *ids]), np.concatenate([np.zeros(0, np.int64), *sizes])


class WordCache:
    """The codes of words, kept in two generations.

    When the young one is full it becomes the old one, and words still used move back to
    the young one. So frequent words are encoded once, and rare ones are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = 1 << 17):
        self.encode, self.most = encode, most
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def codes(self, texts: list[list[str]]) -> list[bytes]:
        """The joined codes of each text's words."""
        if len(self.young) > self.most:
            self.young, self.old = {}, self.young
        missing = set().union(*texts) - self.young.keys()
        known = missing & self.old.keys()
        self.young.update((w, self.old[w]) for w in known)
        new = list(missing - known)
        self.young.update(zip(new, self.encode(new)))
        code = self.young.__getitem__
        return [b"".join(map(code, words)) for words in texts]
