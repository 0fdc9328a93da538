"""Token ids of whole texts from a memo of their words.

A tokenizer that drops white space encodes each white-space-separated word on its own,
so a text's ids are its words' ids in a row. Words repeat, texts don't: remembering each
word's ids encodes a corpus many times faster than encoding every text anew.

New words are encoded together. For words in Latin letters the vocabulary's merges run in
tiktoken, which is several times faster than one call per word; it has no notion of a word's
end, so a NUL stands for it. All other words go to the tokenizer itself.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex

from buildlens.llm.prefix_tokens import byte_letters

# Words remembered per worker process before the memo starts afresh, and the bytes of the
# longest: about 200 MB. Text without spaces has long words that hardly repeat.
MEMO_WORDS, LONGEST = 800_000, 64
# Printable ASCII and Latin letters: nothing here changes in Unicode normalisation, and
# lower case is one character for each. Special tokens have a "<".
PLAIN = regex.compile(r"[!-;=-~\u00a1-\u012f\u0134-\u0148\u014a-\u017e]+")
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"


class WordCodes:
    """Encodes texts with a tokenizer file of lower-case BPE with word ends, whose
    pre-tokenizer removes white space."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = byte_letters()
        to_byte = {letter: bytes([b]) for b, letter in letters.items()}

        def as_bytes(token: str) -> bytes:
            body = token.removesuffix(WORD_END)
            return b"".join(to_byte[c] for c in body) + b"\0" * (body != token)

        # Ranks: single bytes, a last byte with the word's end, then the merges in order.
        order = {bytes([b]): None for b in range(256)}
        order |= {bytes([b, 0]): None for b in range(1, 256)}
        order |= {as_bytes(a) + as_bytes(b): None for a, b in model["merges"]}
        ids = {as_bytes(token): i for token, i in model["vocab"].items()}
        self._ids = np.array([ids.get(token, 0) for token in order], np.uint32)
        self._ends = np.array([token[-1] == 0 for token in order])
        self._merges = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", special_tokens={},
                                         mergeable_ranks={t: i for i, t in enumerate(order)})
        self._memo: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers; null is empty."""
        memo = self._memo
        if len(memo) > MEMO_WORDS:
            memo.clear()
        # bytes.split() splits at ASCII white space only, which the tokenizer drops too;
        # other white space stays inside a word and is dropped by the tokenizer.
        # Special tokens are found in the text as written, so words with their sign keep their case.
        words = [(text or "").encode("utf-8", "replace") for text in texts]
        words = [[w if b"<" in w else w.lower() for w in text.split()] if b"<" in text else text.lower().split() for text in words]
        codes = [list(map(memo.get, ws)) for ws in words]
        new = {w for ws, cs in zip(words, codes) if None in cs for w, c in zip(ws, cs) if c is None}
        if new:
            self._learn([w.decode("utf-8") for w in new])
            codes = [list(map(memo.get, ws)) if None in cs else cs for ws, cs in zip(words, codes)]
            for word in new:
                if len(word) > LONGEST:
                    del memo[word]
        return [b"".join(cs) for cs in codes]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if PLAIN.fullmatch(w)]
        parts = [PARTS.findall(w.lower()) for w in plain]
        if plain:
            ranks = np.array(self._merges.encode_ordinary("".join([p + "\0" for ps in parts for p in ps])))
            ends = np.flatnonzero(self._ends[ranks]) + 1  # after each part
            last = 4 * ends[np.cumsum([len(ps) for ps in parts]) - 1]
            ids, start = self._ids[ranks].tobytes(), 0
            for word, end in zip(plain, last.tolist()):
                self._memo[word.encode()] = ids[start:end]
                start = end
        others = [w for w in words if not PLAIN.fullmatch(w)]
        for word, code in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._memo[word.encode()] = np.array(code.ids, np.uint32).tobytes()


@lru_cache(maxsize=2)
def word_codes(tokenizer_file: str) -> WordCodes:
    """One memo per worker process and file, kept between tasks."""
    return WordCodes(tokenizer_file)
