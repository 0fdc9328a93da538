"""Find credentials in texts, with a trigram index to spare most of the regex work.

Every rule is a regular expression. From its syntax tree follows which trigrams a text must
hold to match it at all: a Boolean query such as (tok AND oke AND ken) OR (api AND key). A
task indexes the texts it holds by trigram, evaluates each rule's query by intersecting the
postings, and runs the expression on the candidates only. Rules without mandatory trigrams
run on every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from buildlens.llm.batches import in_groups

FOUND = ("n_assign long, n_access long, n_hex long, base_sha256 string, "
         "spans string, masked string")


class Rule(NamedTuple):
    kind: str
    pattern: str
    least: int = 0      # characters that the group below needs for a match to count
    group: int = 0


# A private key: its first line and all up to its last one. Where that is missing or far off,
# the lines of base64 that follow, which may be quoted, indented or joined by written-out
# line ends; a short run of letters counts only as a whole line.
_GAP = r"""(?:\\+[nrt]?|[\s"'>#*|,+/])*+"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----)){0,20000}+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"""(?:{_GAP}(?:[A-Za-z0-9+/]{{16,}}+=*|[A-Za-z0-9+/]++=*(?=[\x20\t]*(?:[\r\n\\"'<]|\Z))))*+)"""
)

# The first three are the base rules; the others find keys with a known shape.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # Matches of [0-9a-f]+ with 24 or more characters.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("forge_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE = ("assign", "access", "hex")
MASK = "[secret]"


def required_trigrams(pattern: str) -> list[frozenset[int]] | None:
    """Alternatives, one of which must hold with all its trigrams in any text that the
    pattern matches; None if a match needs none. Letters count in either case."""
    found = _required(parser.parse(pattern, re.ASCII))
    return None if frozenset() in found else sorted(found, key=sorted)


def _required(tree) -> set[frozenset[int]]:
    """The alternatives of one sequence: those of its parts, combined."""
    total, run = {frozenset()}, b""

    def both(part: set[frozenset[int]]) -> None:
        nonlocal total
        total = {a | b for a in total for b in part}

    def end_run() -> None:
        nonlocal run
        both({frozenset(int.from_bytes(run[i:i + 3]) for i in range(len(run) - 2))})
        run = b""

    for kind, value in tree:
        if kind is syntax.LITERAL and value < 128:
            run += chr(value).lower().encode()
            continue
        end_run()
        if kind is syntax.SUBPATTERN:
            both(_required(value[-1]))
        elif kind is syntax.BRANCH:
            both(set().union(*map(_required, value[1])))
        elif kind is syntax.MAX_REPEAT and value[0]:
            both(_required(value[2]))
    end_run()
    return total


class _Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), required_trigrams(rule.pattern)) for rule in rules]
        self.trigrams = sorted(set().union(*(a for _, _, query in self.rules for a in query or [])))
        # Number of each trigram that a rule asks for, by its three bytes; 0 for all others.
        self.number = np.zeros(1 << 24, np.uint8 if len(self.trigrams) < 256 else np.uint16)
        self.number[self.trigrams] = np.arange(1, len(self.trigrams) + 1)

    def index(self, texts: list[str]) -> dict[int, np.ndarray]:
        """Postings: per trigram that a rule asks for, which of the texts hold it."""
        raw = [t.encode("utf-8", "replace").lower() for t in texts]
        data = np.frombuffer(b"\0\0\0".join([*raw, b""]), np.uint8).astype(np.uint32)
        numbers = self.number[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
        at = np.flatnonzero(numbers)
        text = np.searchsorted(np.cumsum([len(r) + 3 for r in raw]), at, side="right")
        holds = np.zeros((len(self.trigrams) + 1, len(texts)), bool)
        holds[numbers[at], text] = True
        return {trigram: holds[i] for i, trigram in enumerate(self.trigrams, 1)}

    def scan(self, texts: list[str]) -> list[list[tuple[int, int, str, int]]]:
        """Per text its matches (start, rule's place, kind, end), in order."""
        out: list[list] = [[] for _ in texts]
        postings = self.index(texts) if texts else {}
        for place, (rule, pattern, query) in enumerate(self.rules):
            if query is None:
                candidates = range(len(texts))
            else:
                candidates = np.flatnonzero(np.any([np.all([postings[t] for t in a], axis=0) for a in query], axis=0))
            for i in candidates:
                out[i] += [(m.start(), place, rule.kind, m.end()) for m in pattern.finditer(texts[i])
                           if len(m[rule.group]) >= rule.least]
        return [sorted(spans) for spans in out]


@lru_cache(maxsize=2)
def _scanner(rules: tuple[Rule, ...]) -> _Scanner:
    return _Scanner(rules)


def _joined(spans: list[tuple[int, int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def mask(text: str, spans: list[tuple[int, int, str, int]]) -> str:
    """The text with every found span, or run of overlapping ones, replaced by MASK."""
    out, done = [], 0
    for start, _, _, end in spans:
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*out, text[done:]])


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, keep: list[str] | None = None) -> DataFrame:
    """Per document the credentials in its whole text.

    Counts of the three base kinds; base_sha256, the SHA-256 of their spans written
    kind:start:end and joined by commas; spans, all kinds written likewise (code points, end
    exclusive, by start and then in the order of the rules); masked, the text without them. A null text counts as
    empty and stays null in masked. docs needs doc_id and text; of its columns, those named
    in keep stay beside the results (doc_id alone by default).
    """
    keep = ["doc_id"] if keep is None else keep

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(rules)
        for batch in batches:
            at = 0
            for _, texts in in_groups(batch):
                rows = []
                for text, spans in zip(texts, scanner.scan([t or "" for t in texts])):
                    base = [s for s in spans if s[2] in BASE]
                    rows.append((*(sum(s[2] == kind for s in base) for kind in BASE),
                                 hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans),
                                 text and mask(text, spans)))
                kept = batch.slice(at, len(texts)).select(keep)
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, *(pa.array(c, t) for c, t in zip(zip(*rows), types))], [*keep, *names])

    names = [part.split()[0] for part in FOUND.split(", ")]
    types = [pa.int64()] * 3 + [pa.string()] * 3
    used = docs.select(*dict.fromkeys([*keep, "doc_id", "text"]))
    schema = StructType([*docs.select(*keep).schema, *StructType.fromDDL(FOUND)])
    return used.mapInArrow(scan, schema)
