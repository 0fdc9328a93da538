"""Exact token counts of every prefix of a text, for a byte-level BPE vocabulary.

The tokens of a prefix can be found from shorter prefixes: its last token t is the only
token ending there that a BPE encoder would leave unmerged after the last token of the
prefix before t. So one pass over a word fills a table with the count at every prefix, and
"where does this text reach 512 tokens?" is a lookup instead of another encoding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from buildlens.llm.batches import in_groups

COUNTS = ("doc_id long, n_bytes long, n_tokens long, over_limit boolean, fits_chars long, "
          "token_steps binary")
# Chunks remembered per worker process, and the longest: text without spaces has long ones
# that hardly repeat.
MEMO_CHUNKS, LONGEST = 800_000, 64
MEMO_PAIRS = 2_000_000

# Unicode white space, as the tokenizer's \s has it.
SPACE = "\t-\r \x85\xa0  -     　"
SPACES = "".join(c for c in map(chr, range(0x3001)) if regex.match(f"[{SPACE}]", c))
# A word with the white space before it, or white space that ends a text. The tokenizer
# never joins what such a chunk separates.
CHUNK = regex.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# The published split pattern of this family of vocabularies.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CONTRACTION = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}


def byte_letters() -> dict[int, str]:
    """The letter by which these vocabulary files write each byte: printable Latin-1
    characters stand for themselves, all others for the code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PrefixCounter:
    """Counts tokens at every prefix with the merges of one vocabulary file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        to_byte = {letter: bytes([b]) for b, letter in byte_letters().items()}
        as_bytes = lambda token: b"".join(to_byte[c] for c in token)
        self.rank: dict[tuple[bytes, bytes], int] = {}
        # Per token the rank of the merge that makes it, and its two parts.
        self.made: dict[bytes, tuple[int, bytes, bytes]] = {}
        for rank, (left, right) in enumerate(content["model"]["merges"]):
            pair = as_bytes(left), as_bytes(right)
            self.rank[pair] = rank
            self.made.setdefault(pair[0] + pair[1], (rank, *pair))
        # Every beginning of a token, and whether it is one itself.
        tokens = {bytes([b]) for b in range(256)} | set(self.made)
        self._starts = {t[:n]: False for t in tokens for n in range(1, len(t))} | dict.fromkeys(tokens, True)
        self.special = [t["content"] for t in content.get("added_tokens", [])]
        self._cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._apart: dict[tuple[bytes, bytes], bool] = {}
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self._memo: dict[str, bytes] = {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The pieces that touch the token's left (1) or right (2) end while it is merged
        together, each with the rank at which a merge within the token takes it up."""
        known = self._edges.get((token, side))
        if known is None:
            known, until, inner = [(token, float("inf"))], 0, token
            while inner in self.made:
                until, inner = self.made[inner][0], self.made[inner][side]
                known.append((inner, until))
            self._edges[token, side] = known
        return known

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the encoder leaves these neighbours as two tokens: no merge across
        their border comes before the merges that take its two sides up. Equal merges
        run from left to right."""
        known = self._apart.get((left, right))
        if known is None:
            known = not any(
                (rank := self.rank.get((x, y))) is not None and rank < x_until and rank <= y_until
                for x, x_until in self._edge(left, 2) for y, y_until in self._edge(right, 1))
            if len(self._apart) > MEMO_PAIRS:
                self._apart.clear()
            self._apart[left, right] = known
        return known

    def counts(self, word: bytes) -> list[int]:
        """Tokens of word[:i] for i from 0 to its length."""
        size = len(word)
        count, last = [0] + [-1] * size, [b""] * (size + 1)
        starts, apart = self._starts, self._apart
        for start in range(size):
            before, done = last[start], count[start] + 1
            for end in range(start + 1, size + 1):
                token = word[start:end]
                whole = starts.get(token)
                if whole is None:
                    break
                if whole and count[end] < 0:
                    fits = not start or apart.get((before, token))
                    if fits is None:
                        fits = self.stay_apart(before, token)
                    if fits:
                        count[end] = done
                        last[end] = token
        return count

    def steps(self, chunk: str) -> bytes:
        """Per character of a chunk, the change of the token count as a signed byte."""
        at = []
        done = 0
        blank = len(chunk) - len(chunk.lstrip(SPACES))
        if blank > 1:  # a prefix that ends in white space has it as one piece
            at += self._by_char(chunk[:blank], 0)
        else:
            blank = 0
        for part in SPLIT.findall(chunk):
            inner = self._by_char(part, done)
            if len(part) == 3 and part in CONTRACTION:  # cut short, its mark stands alone
                inner[1] = done + 2
            done = inner[-1]
            if blank >= len(part):
                blank -= len(part)
            else:
                at += inner[blank:]
                blank = 0
        return bytes([now - before & 255 for before, now in zip([0, *at], at)])

    def _by_char(self, part: str, base: int) -> list[int]:
        word = part.encode("utf-8", "replace")
        count = self.counts(word)
        if len(word) == len(part):
            return [base + c for c in count[1:]]
        # A character ends where the next byte doesn't continue it.
        return [base + count[i] for i in range(1, len(word) + 1)
                if i == len(word) or word[i] & 0xC0 != 0x80]

    def _chunked(self, text: str) -> bytes:
        """Steps of a text without special tokens."""
        # Most texts have single spaces between words: each word with the space before
        # it is a chunk. The first word is kept under a key that no other word can have.
        words = text.split(" ")
        words[0] += " "
        memo = self._memo
        steps = list(map(memo.get, words))
        if None in steps:
            for i, known in enumerate(steps):
                if known is None:
                    word = words[i] if i else words[0][:-1]
                    if not word or word[0] in SPACES or word[-1] in SPACES:
                        return b"".join([memo.get(c + "  ") or self._keep(c + "  ", c)
                                         for c in CHUNK.findall(text)])
                    steps[i] = memo.get(words[i]) or self._keep(words[i], " " + word if i else word)
        return b"".join(steps)

    def _keep(self, key: str, chunk: str) -> bytes:
        found = b"".join(map(self.steps, CHUNK.findall(chunk)))
        if len(key) <= LONGEST:
            self._memo[key] = found
        return found

    def text_steps(self, text: str) -> bytes:
        """Per character of a text, the change of the token count as a signed byte; the
        sum of the first p steps is the exact token count of text[:p]. A special token's
        string counts as one token once it is complete."""
        if len(self._memo) > MEMO_CHUNKS:
            self._memo.clear()
        if not any(token in text for token in self.special):
            return self._chunked(text)
        out, start = b"", 0
        for special in self._cut.finditer(text):
            before = np.frombuffer(self._chunked(text[start:special.start()]), np.int8).sum(dtype=int)
            open_ended = self._chunked(text[start:special.end() - 1])
            now = np.frombuffer(open_ended, np.int8).sum(dtype=int)
            out += open_ended + bytes([int(before + 1 - now) & 255])
            start = special.end()
        return out + self._chunked(text[start:])


@lru_cache(maxsize=2)
def prefix_counter(tokenizer_file: str) -> PrefixCounter:
    """One counter with its memo per worker process and file, kept between tasks."""
    return PrefixCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int = 512,
                 keep_steps: bool = True) -> DataFrame:
    """Token counts of every document, whole and at every prefix.

    n_tokens is the count of the whole text, over_limit whether it exceeds the budget,
    fits_chars the length of the longest prefix from which on the text stays over it (the
    characters to keep when truncating). token_steps (null without keep_steps) answers
    every other budget: the sum of its first p signed bytes is the count of text[:p].
    docs needs doc_id and text; other columns are ignored. A null text counts as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer_file)
        for batch in batches:
            for ids, texts in in_groups(batch):
                rows = []
                for doc_id, text in zip(ids, texts):
                    text = text or ""
                    steps = counter.text_steps(text)
                    at = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
                    n_tokens = int(at[-1]) if len(at) else 0
                    fits = len(at) if n_tokens <= budget else int(np.flatnonzero(at <= budget)[-1]) + 1 if at[0] <= budget else 0
                    rows.append((doc_id, len(text.encode("utf-8", "replace")), n_tokens,
                                 n_tokens > budget, fits, steps if keep_steps else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [part.split()[0] for part in COUNTS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()]
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, COUNTS)
