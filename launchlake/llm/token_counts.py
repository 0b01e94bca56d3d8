"""Exact token counts of texts and of all their prefixes.

Byte-pair encoding has an optimal-substructure property: the encoding of a
prefix is the encoding of a shorter prefix followed by one token, and exactly
one token fits, the one that stays apart from the token before it. A dynamic
program over a word's prefixes therefore stores the exact token count at every
prefix in one pass, and questions about truncation or budgets are answered from
the stored counts, without encoding again.
"""

from __future__ import annotations

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from launchlake.llm.words import Words

# How byte-level BPE splits text before it merges bytes.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pieces of up to this many bytes share the program's table.
_SHARED = 100


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    the character itself where it prints, else the next unused one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TextEncoder:
    """Ids of whole texts, as the tokenizer gives them, by a faster library.

    That library merges the pair of lowest id first, which is the tokenizer's own order when its
    merges are numbered in turn; other tokenizers, and texts that hold added tokens, are encoded as usual.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        bytes_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        vocab = {token: i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in self.added}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in json.loads(self.tokenizer.to_str())["model"]["merges"]]
        self.fast = None
        if merged == sorted(merged):
            ranks = {bytes(bytes_of[c] for c in token): i for token, i in vocab.items()}
            self.fast = tiktoken.Encoding("texts", pat_str=_PIECES.pattern, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if self.fast is None or any(t in text for t in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text)


class PrefixCounts:
    """Token counts at every prefix of a text, for one byte-level BPE tokenizer."""

    def __init__(self, tokenizer_file: str, limit: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocab), default=1)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.symbols = dict(enumerate(byte_symbols()))
        self.limit = limit
        self.apart: dict[tuple[str, str], bool] = {}
        self.table: dict[str, tuple[str, int]] = {"": ("", 0)}
        self.words = Words(self._word, limit)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether ``left + right`` is encoded as just these two tokens (one, if left is empty)."""
        if len(self.apart) >= self.limit:
            self.apart.clear()
        found = [t.value for t in self.model.tokenize(left + right)] == [t for t in (left, right) if t]
        self.apart[left, right] = found
        return found

    def _reach(self, symbols: str) -> int:
        """The token count of ``symbols``, part of a piece; adds what is missing to the program's table.

        The table maps a prefix to its last token and its count. Words with the same beginning share it."""
        table, vocab, apart = self.table, self.vocab, self.apart
        done = len(symbols)
        while symbols[:done] not in table:
            done -= 1
        if done < len(symbols) and len(table) >= self.limit:
            table.clear()
            table[""] = ("", 0)
            done = 0
        for end in range(done + 1, len(symbols) + 1):
            for start in range(max(0, end - self.longest), end):
                token = symbols[start:end]
                if token in vocab:
                    last, count = table[symbols[:start]]
                    fits = apart.get((last, token))
                    if fits is None:
                        fits = self._stay_apart(last, token)
                    if fits:
                        table[symbols[:end]] = (token, count + 1)
                        break
            else:
                raise ValueError("the vocabulary has no token for a single byte")
        return table[symbols][1]

    def _long(self, symbols: str) -> list[int]:
        """The same program for a piece too long to share its beginnings with others."""
        last, counts = [""], [0]
        for end in range(1, len(symbols) + 1):
            for start in range(max(0, end - self.longest), end):
                token = symbols[start:end]
                if token in self.vocab:
                    fits = self.apart.get((last[start], token))
                    if self._stay_apart(last[start], token) if fits is None else fits:
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
            else:
                raise ValueError("the vocabulary has no token for a single byte")
        return counts

    def _symbols(self, piece: str) -> str:
        return piece.encode().decode("latin-1").translate(self.symbols)

    def _piece(self, piece: str) -> list[int]:
        """Token counts after each character of one piece."""
        symbols = self._symbols(piece)
        self._reach(symbols)
        ends = accumulate(len(c.encode()) for c in piece)
        if len(symbols) > _SHARED:
            counts = self._long(symbols)
            return [counts[end] for end in ends]
        return [self._reach(symbols[:end]) for end in ends]

    def counts(self, text: str) -> list[int]:
        """Token counts of ``text[:1]``, ``text[:2]`` and so on; ``[0]`` for an empty text."""
        if not text:
            return [0]
        if any(t in text for t in self.added):
            return [len(self.tokenizer.encode(text[:i], add_special_tokens=False)) for i in range(1, len(text) + 1)]
        found: list[int] = []
        before = run = 0  # tokens before the piece, and before the run of white space it may end
        spaces = ""
        for piece in _PIECES.findall(text):
            if piece.isspace():
                run, spaces = (run, spaces) if spaces else (before, "")
                tail = self._piece(spaces + piece)[len(spaces) :]
                found += [run + n for n in tail]
                spaces += piece
                before += self._piece(piece)[-1]
            else:
                inside = self._piece(piece) if piece[0] != "'" else self._contraction(piece)
                if spaces and piece[0] == " ":  # a prefix that ends here ends in the whole run of white space
                    inside[0] = run + self._piece(spaces + " ")[-1] - before
                found += [before + n for n in inside]
                before, spaces = found[-1], ""
        return found

    def _contraction(self, piece: str) -> list[int]:
        """A cut contraction is split otherwise than a whole one."""
        return [sum(self._piece(p)[-1] for p in _PIECES.findall(piece[:i])) for i in range(1, len(piece))] + [
            self._piece(piece)[-1]
        ]

    def _word(self, word: str) -> int:
        pieces = map(self._symbols, _PIECES.findall(word))
        return sum(self._reach(p) if len(p) <= _SHARED else self._long(p)[-1] for p in pieces)

    def total(self, text: str) -> int:
        """The token count of the whole text."""
        if any(t in text for t in self.added):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return sum(self.words.in_text(text))


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", prefixes: bool = False
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``prefixes`` adds ``prefix_tokens``, the token counts after each character, for
    ``tokens_of_prefix`` and ``longest_prefix``. Null and empty texts have no bytes and no
    tokens. Repeated rows and null ids are kept; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, n_bytes bigint, n_tokens bigint" + ", prefix_tokens array<int>" * prefixes

    def count(batches):
        counter = PrefixCounts(tokenizer_file)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64())]
            if prefixes:
                found = [counter.counts(t) if t else [] for t in texts]
                columns += [pa.array([c[-1] if c else 0 for c in found], pa.int64()), pa.array(found, pa.list_(pa.int32()))]
            else:
                columns.append(pa.array([counter.total(t) for t in texts], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "n_bytes", "n_tokens", "prefix_tokens"][: len(columns)])

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(count, schema)


def tokens_of_prefix(prefix_tokens: Column, characters: Column) -> Column:
    """The token count of the first ``characters`` characters."""
    return F.when(characters <= 0, F.lit(0)).otherwise(F.get(prefix_tokens, characters - 1))


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """The length in characters of the longest prefix of at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))
