"""Splitting texts into the pieces that a byte-level BPE tokenizer encodes one by one."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import regex

# White space by the Unicode property, which leaves out the separators U+001C to U+001F.
_SPACE = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _pattern(letter: str, number: str) -> str:
    return (rf"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{_SPACE}{letter}{number}]+"
            rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


_ANY = regex.compile(_pattern(r"\p{L}", r"\p{N}"))
# The same for texts of the first 256 characters, which are most and which `re` splits twice as fast.
_LATIN = re.compile(_pattern("A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"))


def splitter(special: list[str]) -> Callable[[str], list[str]]:
    """A function from a text to its pieces; ``special`` are token strings that stay whole wherever they occur."""
    apart = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def plain(text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return _ANY.findall(text)
        return _LATIN.findall(text)

    def split(text: str) -> list[str]:
        if apart is None or not any(x in text for x in special):
            return plain(text)
        return [w for k, part in enumerate(apart.split(text)) for w in ([part] if k % 2 else plain(part))]

    return split


class PieceTable(dict):
    """Numbers each distinct piece on first sight; ``ids`` and ``ends`` hold the token ids of the pieces seen.

    A table serves many batches of a worker and starts anew once it holds ``most`` pieces, so its size is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 400_000) -> None:
        super().__init__()
        self.encode, self.most = encode, most
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.ids, self.begins, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number

    def _numbers(self, texts: list[str], split: Callable[[str], list[str]]) -> list[np.ndarray]:
        """The numbers of each text's pieces, after all new ones have been encoded."""
        if len(self) > self.most:
            self._reset()
        known = len(self)
        numbers = [np.fromiter(map(self.__getitem__, split(t)), np.int64) for t in texts]
        fresh = list(self)[known:] if len(self) > known else []
        if fresh:
            ids, sizes = self.encode(fresh)
            self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
        return numbers

    def _joined(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of pieces in a row, and where each piece ends in it, after a 0."""
        sizes = self.sizes[pieces]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(self.begins[pieces] - ends[:-1], sizes) + np.arange(ends[-1])], ends

    def encode_texts(self, texts: list[str], split: Callable[[str], list[str]]) -> list[np.ndarray]:
        """The token ids of each text."""
        return [self._joined(pieces)[0] for pieces in self._numbers(texts, split)]

    def encode_together(self, texts: list[str], split: Callable[[str], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and their number for each text."""
        numbers = self._numbers(texts, split)
        ids, ends = self._joined(np.concatenate([np.empty(0, np.int64), *numbers]))
        return ids, np.diff(ends[np.cumsum([0, *map(len, numbers)])])
