"""Pack documents into fixed token windows with the least slack.

Each document is cut at whole windows; its last, shorter piece waits in a pool. A window
is then filled from the pool: it takes the longest waiting piece and, among all multisets
of the remaining lengths, the one whose sum comes closest to the free room. Which sums can
be reached is a bitset (bit s set: some multiset of lengths sums to s), extended one length
at a time; walking the saved bitsets backwards gives how many pieces of each length to take.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from buildlens.llm.batches import in_groups
from buildlens.llm.word_codes import word_codes

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

# Pieces that wait at once: enough lengths to fill a window exactly, about 10 MB of ids.
POOL = 4096


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as close to `room`
    as it can be without exceeding it. counts: pieces waiting per length."""
    inside = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for length in sorted((n for n, have in counts.items() if have and n <= room), reverse=True):
        before, step, have = reach, length, min(counts[length], room // length)
        # 1, 2, 4, ... copies and a rest reach every count from 0 to `have`.
        copies = 1
        while have:
            take = min(copies, have)
            reach |= (reach << (step * take)) & inside
            have -= take
            copies *= 2
        steps.append((length, before))
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    chosen = {}
    for length, before in reversed(steps):
        taken = 0
        while not before >> total & 1:
            total -= length
            taken += 1
        if taken:
            chosen[length] = taken
    return chosen


class _Windows:
    """Places pieces into windows; `rows` holds what has been placed."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.held = 0
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total = len(ids) // 4
        for start in range(0, total, self.window):
            piece = (doc_id, start, ids[4 * start:4 * (start + self.window)], total)
            length = len(piece[2]) // 4
            if length == self.window:
                self._place([piece])
            else:
                self.waiting[length].append(piece)
                self.held += 1
        while self.held > POOL:
            self.fill_one()

    def fill_one(self) -> None:
        longest = max(n for n, pieces in self.waiting.items() if pieces)
        chosen = [self._take(longest)]
        room = self.window - longest
        for length, n in fill({n: len(p) for n, p in self.waiting.items() if p}, room).items():
            chosen += [self._take(length) for _ in range(n)]
            room -= n * length
        if room and self.held:
            # No multiset fits exactly (few pieces are left): cut one to fill the rest.
            doc_id, start, ids, total = self._take(min(n for n, p in self.waiting.items() if p))
            chosen.append((doc_id, start, ids[:4 * room], total))
            rest = (doc_id, start + room, ids[4 * room:], total)
            self.waiting[len(rest[2]) // 4].append(rest)
            self.held += 1
        self._place(chosen)

    def _take(self, length: int) -> tuple:
        self.held -= 1
        return self.waiting[length].pop()

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // 4
            self.rows.append((doc_id, start, length, zlib.crc32(ids), total, self.next_id, offset))
            offset += length
        self.next_id += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Pieces of all documents with the window (sequence_id) and place (offset) of each.

    docs needs doc_id and text; other columns are ignored. A document is its text's ids
    and end_id, so a null or empty text is one token. Every id lies in exactly one piece.
    Repeated rows are packed as often as they occur; an empty table gives no rows. Each
    task packs the documents it reads and leaves at most one window short, so no document
    is moved; ids are stored nowhere, only their checksum (ids_crc32).
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes(tokenizer_file)
        windows = _Windows(window, TaskContext.get().partitionId() << 40)

        def placed() -> pa.RecordBatch:
            columns = list(zip(*windows.rows)) or [()] * len(names)
            windows.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for ids, texts in in_groups(batch):
                for doc_id, encoded in zip(ids, codes.encode(texts)):
                    windows.add(doc_id, encoded + end)
                yield placed()
        while windows.held:
            windows.fill_one()
        yield placed()

    names = [part.split()[0] for part in PIECES.split(", ")]
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES)
