"""Token ids of whole texts, put together from the ids of words met before.

Byte-level tokenizers split a text before they merge bytes, and never join what
stands on both sides of a single space between two words.  Each such word can
therefore be encoded once and looked up afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from struct import pack

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: A space that does not stand between two words.  It starts with the space, which is quickly found.
OTHER_SPACE = re.compile(r" (?:(?!\S)|(?<!\S.))")


def split_words(text: str) -> list[str]:
    """The text cut at each single space between two words."""
    return BETWEEN_WORDS.split(text) if OTHER_SPACE.search(text) else text.split(" ")


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return pack(f"<{len(ids)}I", *ids)


def groups(texts: list[str | None], size: int) -> Iterator[list[str | None]]:
    """Consecutive texts of about ``size`` characters together."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text or "")
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


class WordCache:
    """Encodes texts with ``encode``, which turns a list of strings into their id lists.

    New words of many texts are encoded together.  The most recent words are
    remembered up to about ``limit`` characters, so memory stays bounded however
    many different words a corpus has.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 5_000_000):
        self.encode, self.limit = encode, limit
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def __getstate__(self) -> tuple:
        return self.encode, self.limit

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def learn(self, words: set[str]) -> None:
        """Make sure that the ids of these words, as they stand after a space, are among the recent ones."""
        if self.size > self.limit:
            self.older, self.recent, self.size = self.recent, {}, 0
        missing = words.difference(self.recent)
        known = {w: self.older[w] for w in missing if w in self.older}
        new = [w for w in missing if w not in known]
        ids = self.encode([" " + w for w in new])
        known.update(zip(new, map(as_bytes, ids), strict=True))
        self.recent.update(known)
        self.size += sum(map(len, known))

    def ids(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit numbers; none for a null or empty text."""
        for group in groups(texts, self.limit // 4):
            split = [split_words(t or "") for t in group]
            starts = self.encode([words[0] for words in split])
            self.learn(set().union(*(words[1:] for words in split)))
            for start, words in zip(starts, split, strict=True):
                yield as_bytes(start) + b"".join(map(self.recent.__getitem__, words[1:]))
