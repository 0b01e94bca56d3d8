"""Values of a text's words, each distinct word computed once per task process.

Byte-level BPE never joins characters across a space that stands between two
other characters: that space begins a new word. A text's tokens are therefore
those of its words in order, and words repeat so often that looking them up is
far cheaper than encoding the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


class _Spacing(Exception):
    """The text holds a run of white space that single spaces do not split rightly."""


class Words(dict):
    """Maps a word to ``value_of(" " + word)``.

    At most ``limit`` words of up to 64 characters are remembered; a full table
    starts afresh, which costs time and never changes a value.
    """

    def __init__(self, value_of: Callable[[str], object], limit: int = 1_000_000):
        super().__init__()
        self.value_of = value_of
        self.limit = limit

    def __missing__(self, word: str):
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Spacing
        value = self.value_of(" " + word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value

    def in_text(self, text: str) -> list:
        """The values of all words of ``text`` in order; none for an empty text."""
        if not text:
            return []
        parts = text.split(" ")
        try:
            if parts[0][-1:].isspace() or not parts[-1] or parts[-1][0].isspace():
                raise _Spacing
            middle = list(map(self.__getitem__, parts[1:-1]))
        except _Spacing:
            parts = _WORD_GAP.split(text)
            middle = list(map(self.__getitem__, parts[1:-1]))
        if len(parts) == 1:
            return [self.value_of(text)]
        return [self.value_of(parts[0]), *middle, self.value_of(" " + parts[-1])]
