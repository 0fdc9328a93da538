"""Remove sentences that repeat what stands elsewhere in the corpus.

Runs of several consecutive sentences are spans; one starts and one ends at each sentence,
so that spans reach both ends of a repeated passage. Equal spans meet by their hash, the first one in order of documents stays, and the sentences that
any other one covers are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buildlens.llm.batches import in_groups
from buildlens.llm.hot_keys import join_counted

# A sentence ends with its mark and the white space after it, or with a line.
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+(?=\s|$)\s*|[.!?]+|\n\s*|$)")
# A span has three sentences and 15 words, so that a few short common sentences are no
# repeat. Long sentences need no third: 40 words are a span too.
SENTENCES, WORDS, ENOUGH_WORDS = 3, 15, 40


def sentences_of(text: str) -> list[str]:
    """The text's sentences; joined, they are the text."""
    out, start, end = [], 0, 0
    for found in SENTENCE.finditer(text):
        end = found.end()
        # A mark within a word or number ends nothing.
        if end > start and (text[end - 1].isspace() or end == len(text)):
            out.append(text[start:end])
            start = end
    return out


def spans_of(sentences: list[str]) -> list[tuple[int, int, int]]:
    """(first sentence, number of sentences, hash) of every span: the shortest that starts
    and the shortest that ends at each sentence. Together they cover every sentence of any
    longer run."""
    bare = [" ".join(s.split()) for s in sentences]
    before = [0, *accumulate(len(s.split()) for s in sentences)]

    def enough(start: int, end: int) -> bool:
        words = before[end] - before[start]
        return words >= ENOUGH_WORDS or end - start >= SENTENCES and words >= WORDS

    runs, end = set(), 0
    for start in range(len(sentences)):
        while end < len(sentences) and not enough(start, end):
            end += 1
        if not enough(start, end):
            break
        runs.add((start, end))
    start = 0
    for end in range(1, len(sentences) + 1):
        while enough(start + 1, end):
            start += 1
        if enough(start, end):
            runs.add((start, end))
    return [(start, end - start, xxhash.xxh3_64_intdigest(" ".join(bare[start:end]).encode("utf-8", "replace")) - (1 << 63))
            for start, end in sorted(runs)]


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document its text without sentences that repeat an earlier span.

    n_sentences and n_removed count sentences, removed lists the removed ones' places, kept
    is the remaining text. First is the span with the smallest doc_id, then the smallest
    place; a row without doc_id comes last. docs needs doc_id and text; other columns are
    ignored. A null text has no sentences and stays null. Rows that repeat another one's
    doc_id and text have the same result.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, at = batch.column("key").to_pylist(), 0
            for ids, texts in in_groups(batch):
                found = [(doc_id, key, *span) for doc_id, key, text in zip(ids, keys[at:], texts)
                         for span in spans_of(sentences_of(text or ""))]
                at += len(ids)
                columns = list(zip(*found)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "key", "start", "length", "span"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    found = docs.mapInArrow(spans, "doc_id long, key long, start int, length int, span long")
    place = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "key", "start")
    first = (found.groupBy("span").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n"))
             .where("first != last").select("span", "first", "n"))
    again = join_counted(found, first, "span", "n").where(place != F.col("first")).groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, at = batch.column("spans"), 0
            for ids, texts in in_groups(batch):
                rows = []
                for doc_id, text, covered in zip(ids, texts, spans[at:at + len(ids)]):
                    sentences = sentences_of(text or "")
                    removed = {i for s in covered.as_py() or [] for i in range(s["start"], s["start"] + s["length"])}
                    kept = "".join(s for i, s in enumerate(sentences) if i not in removed)
                    rows.append((doc_id, len(sentences), len(removed), sorted(removed), kept if text is not None else None))
                at += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), out_types)], out_names)

    out_names = ["doc_id", "n_sentences", "n_removed", "removed", "kept"]
    out_types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.string()]
    # A document's own spans are at most as many as its sentences.
    return docs.join(again, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_sentences long, n_removed long, removed array<int>, kept string")
