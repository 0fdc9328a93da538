"""Remove every byte that lies in a long string found elsewhere in the corpus.

Prefix-free parsing turns each text into phrases. The rolling hash of every 128 bytes is a
possible trigger; the smallest one in each 200-byte string is that string's trigger, and the
strings that share a trigger in a row make a phrase. Which trigger a string has depends on
its bytes alone, so equal strings have equal triggers wherever they stand, and the dictionary
of phrases says what repeats:

- a trigger seen once: nothing in its phrases repeats;
- a phrase seen twice or more: all of its strings repeat;
- a trigger with different phrases (at the edges of a repeat): the strings of each phrase are
  compared one by one, for a phrase seen often only once.

So only text near the edges of repeats is looked at string by string, and no suffix array of
the whole corpus is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.llm.hot_keys import join_counted
from buildlens.session import cut_lineage

TRIGGER = 128
_BYTES = np.random.default_rng(11).integers(1, 1 << 64, 256, np.uint64, endpoint=False) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes hashed at once; longer texts are read in overlapping stretches.
STRETCH = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, STRETCH + 1024), _powers(_INVERSE, STRETCH + 1024)


class _Rolling:
    """Hashes of any substring of some bytes: differences of one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _UP[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * _DOWN[start]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
        return h ^ (h >> np.uint64(29))


def phrases(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of bytes: first and last start of a string of `length` bytes that belongs to
    each, the trigger's hash, and the hash of all that the phrase's strings cover."""
    rolling, n = _Rolling(data), len(data) - length + 1
    at = np.arange(len(data) - TRIGGER + 1)
    triggers = rolling.of(at, at + TRIGGER)
    # The smallest trigger of every string; its place in the low bits makes it the first one.
    least = triggers & ~np.uint64(0xFFFFFF) | at.astype(np.uint64)
    width, reach = length - TRIGGER + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[width - reach:][:n])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.concatenate([first[1:] - 1, [n - 1]])
    trigger = triggers[(least[first] & np.uint64(0xFFFFFF)).astype(np.int64)]
    # The place of the trigger within the phrase is part of what makes phrases equal.
    place = (least[first] & np.uint64(0xFFFFFF)) - first.astype(np.uint64)
    return first, last, trigger, rolling.of(first, last + length) + place


def _stretches(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that together hold each string once, with where they start."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - length + 1, STRETCH):
        yield start, data[start:start + STRETCH + length - 1]


def remove_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Per document its UTF-8 text without any byte of a string of `length` bytes that also
    starts anywhere else, in the same document or another; matches overlap freely.

    n_bytes, n_removed and n_spans (runs of removed bytes) are counts, kept the remaining
    bytes. docs needs doc_id and text; other columns are ignored. A null text counts as
    empty. Every row counts, so a repeated row with `length` bytes or more is all repeat.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text")):
                for start, data in _stretches((text.as_py() or "").encode("utf-8", "replace"), length):
                    first, last, trigger, phrase = phrases(data, length)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64)), pa.array(np.full(len(first), key.as_py())),
                        pa.array((first + start).astype(np.int64) << 10 | last - first)], ["trigger", "phrase", "key", "place"])

    parsed = docs.select("key", "text").mapInArrow(parse, "trigger long, phrase long, key long, place long")
    dictionary = parsed.groupBy("trigger").agg(F.count("*").alias("total")).where("total > 1")
    repeated = cut_lineage(join_counted(parsed, dictionary, "trigger", "total").drop("trigger"))
    seen = repeated.groupBy("phrase").agg(F.count("*").alias("seen"), F.min(F.struct("key", "place")).alias("one")).where("seen > 1")
    known = join_counted(repeated, seen, "phrase", "seen", "left").withColumn("seen", F.coalesce("seen", F.lit(1)))
    # Places where all strings repeat, and those whose strings must be compared; of these an
    # odd number marks a phrase that is seen once, so that its strings are still in question.
    first_seen = F.col("one").isNull() | (F.struct("key", "place") == F.col("one"))
    places = cut_lineage(known.groupBy("key").agg(
        F.collect_set(F.when(F.col("seen") > 1, F.col("place"))).alias("whole"),
        F.collect_set(F.when((F.col("total") > F.col("seen")) & first_seen, 2 * F.col("place") + (F.col("seen") == 1).cast("long"))).alias("edges")))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = [packer.compress((t.as_py() or "").encode("utf-8", "replace")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "key"]).columns, pa.array(packed, pa.binary())], ["doc_id", "key", "packed"])

    # Texts travel twice to meet what is known of them, so they travel compressed.
    packed = docs.mapInArrow(compress, "doc_id long, key long, packed binary")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, edges in zip(*[batch.column(c) for c in ("key", "packed", "edges")]):
                edge = np.sort(edges.values.to_numpy())
                place, open_ = edge >> 1, edge & 1
                for start, data in _stretches(zstandard.decompress(text.as_py()), length):
                    here = (place >> 10 >= start) & (place >> 10 < start + STRETCH)
                    if here.any():
                        first, n = (place[here] >> 10) - start, (place[here] & 1023) + 1
                        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                        hashes = _Rolling(data).of(at, at + length)
                        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.full(len(at), key.as_py())),
                                                          pa.array(at + start), pa.array(np.repeat(open_[here], n) > 0)], ["string", "key", "start", "open"])

    # Rows that repeat another one's doc_id and text have one key. All their phrases are seen
    # more than once, so none is in question, and counting their strings by key and place
    # keeps a repeated row from passing for another place.
    compared = cut_lineage(packed.join(places.where(F.size("edges") > 0), "key").select("key", "packed", "edges")
                           .mapInArrow(strings, "string long, key long, start long, open boolean"))
    place = F.struct("key", "start")
    twice = compared.groupBy("string").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("string")
    single = compared.where("open").join(twice, "string", "left_semi").groupBy("key").agg(F.collect_set("start").alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, whole, starts in zip(*[batch.column(c) for c in ("doc_id", "packed", "whole", "starts")]):
                data = np.frombuffer(zstandard.decompress(text.as_py()), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if whole.is_valid:
                    place = whole.values.to_numpy()
                    np.add.at(change, place >> 10, 1)
                    np.add.at(change, (place >> 10) + (place & 1023) + length, -1)
                if starts.is_valid:
                    start = starts.values.to_numpy()
                    np.add.at(change, start, 1)
                    np.add.at(change, start + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) and gone[0])
                rows.append((doc_id.as_py(), len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names, types = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"], [pa.int64()] * 4 + [pa.binary()]
    return (packed.join(places.select("key", "whole"), "key", "left").join(single, "key", "left")
            .select("doc_id", "packed", "whole", "starts")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
