"""Ranked search for many questions over all documents, with exact integer scores.

Documents are searched in blocks that fit a task. A block has one list per term, ordered by
what the term adds to a document's score. For a question its lists are read in turn from the
top. What has been read of a document is a lower bound of its score; the last value read in
each list where it has not appeared bounds the rest. Reading ends when every document that may
still be among the best has a final score, ties included. The best of all blocks are then
ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buildlens.llm.batches import in_groups
from buildlens.session import cut_lineage

# ASCII letters and digits and all other characters stand in terms, A-Z as a-z; the rest of
# ASCII separates them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Questions that are searched together; more take a further pass over the documents.
QUESTIONS = 10_000
# Entries of a block's lists: about 100 MB while they are built.
BLOCK_ENTRIES = 2_000_000
FIRST_READ = 256


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def _found_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with a term: doc_id, n (its terms), and those of the vocabulary with how
    often they occur."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for ids, texts in in_groups(batch):
                n, codes = [], []
                for text in texts:
                    terms = terms_of(text)
                    n.append(len(terms))
                    codes.append(np.array([known[t] for t in terms if t in known], np.int64))
                row = np.repeat(np.arange(len(ids)), [len(c) for c in codes])
                found, often = np.unique(row * len(known) + np.concatenate(codes), return_counts=True)
                ends = np.searchsorted(found, np.arange(len(ids) + 1) * len(known))
                some = np.flatnonzero(n)
                offsets = np.concatenate([[0], np.cumsum(np.diff(ends)[some])]).astype(np.int32)
                # Texts without terms have no entries, so the others' entries stay in place.
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[i] for i in some], pa.int64()), pa.array(np.array(n, np.int64)[some]),
                    pa.ListArray.from_arrays(offsets, pa.array((found % max(1, len(known))).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(often.astype(np.int32)))], ["doc_id", "n", "terms", "often"])

    found = docs.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null")
    return found.mapInArrow(find, "doc_id long, n long, terms array<int>, often array<int>")


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k documents with the highest sums over all lists, equal sums by doc_id, and those
    sums. A list has places in doc_ids, each once, and values above 0 in falling order."""
    low = np.zeros(len(doc_ids), np.int64)
    start, end = 0, FIRST_READ
    while True:
        for places, values in lists:
            low[places[start:end]] += values[start:end]
        bars = [int(values[end - 1]) if end < len(values) else 0 for _, values in lists]
        unseen = sum(bars)
        high = low + unseen
        for bar, (places, _) in zip(bars, lists):
            if bar:
                high[places[:end]] -= bar
        least = max(1, int(np.partition(low, -k)[-k])) if len(low) > k else 1
        rivals = np.flatnonzero(high >= least)
        if not unseen or (unseen < least and np.array_equal(high[rivals], low[rivals])):
            rivals = rivals[low[rivals] >= least]
            best = rivals[np.lexsort((doc_ids[rivals], -low[rivals]))][:k]
            return doc_ids[best], low[best]
        start, end = end, 4 * end


def search_documents(docs: DataFrame, questions: DataFrame, k: int = 20) -> DataFrame:
    """Per question its k documents with the highest scores above 0: item_id, rank, doc_id, score.

    A term weighs more the fewer documents hold it, and counts less the longer the document and
    the more often it has occurred there; repeated terms of a question count again. docs needs
    doc_id and text, questions item_id and text; other columns are ignored. Rows without an id
    are left out and repeated questions count once; null texts have no terms, and questions
    without a match have no rows. Repeated documents are ranked as often as they occur.
    """
    questions = questions.selectExpr("cast(item_id as long) item_id", "text").where("item_id is not null").distinct()
    passes = -(-questions.count() // QUESTIONS) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [_search(docs, [(i, Counter(terms_of(t))) for i, t in questions.where(block == n).collect()], k) for n in range(passes)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, questions: list[tuple[int, Counter]], k: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, terms in questions for t in terms}))}
    entries = cut_lineage(_found_terms(docs, vocabulary))
    n_docs, n_terms = entries.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(entries.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    wanted = [(item, [(vocabulary[t], n) for t, n in terms.items() if vocabulary[t] in held]) for item, terms in questions]
    shared = docs.sparkSession.sparkContext.broadcast((weights, wanted))

    def best_of_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        weights, wanted = shared.value
        block = pa.Table.from_batches(batches)
        doc_ids, n = block["doc_id"].to_numpy(), block["n"].to_numpy()
        per_doc = block["terms"].combine_chunks()
        term, often = per_doc.flatten().to_numpy(), block["often"].combine_chunks().flatten().to_numpy().astype(np.int64)
        place = np.repeat(np.arange(len(doc_ids), dtype=np.int32), np.asarray(per_doc.value_lengths()))
        length = 75 + 25 * n * n_docs // n_terms
        value = weights[term] * (1_000_000_000 * often // (1000 * often + 12 * length[place]))
        place, term, value = (a[value > 0] for a in (place, term, value))
        order = np.lexsort((-value, term))
        place, value = place[order], value[order]
        ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
        out = []
        for item, terms in wanted:
            lists = [(place[ends[t]:ends[t + 1]], value[ends[t]:ends[t + 1]] * times) for t, times in terms]
            best, scores = best_of_lists(lists, doc_ids, k)
            out.append((np.full(len(best), item), best, scores))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], ["item_id", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= BLOCK_ENTRIES:
                yield best_of_block(held)
                held, size = [], 0
        if held and shared.value[1]:
            yield best_of_block(held)

    return entries.mapInArrow(search, "item_id long, doc_id long, score long")
