"""Source mixing, prefix trees and ranked search against plain models on small built rows.
All texts and conversations are made up."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from buildlens.llm import prefix_trie
from buildlens.llm.lexical_search import best_of_lists, search_documents
from buildlens.llm.prefix_trie import build_prefix_trie
from buildlens.llm.source_mix import mix_sources

WEIGHT = "1 + (position - 1) % 3"


def _mixed_documents():
    rng, rows = random.Random(1), []
    for source, n in (("b", 300), ("a", 5), (None, 40), ("B", 1), ("é", 30), ("c", 0)):
        rows += [(source, rng.choice([3, 40, 400])) for _ in range(n)]
    rows.append(("b", 20_000))
    texts = [(i, " ".join(["w"] * n), s, "x", 1.5) for i, (s, n) in enumerate(rows)]
    return texts + [(9000, None, "d", "x", 0.0), (9001, "", "b", "x", 0.0), (9002, "one\t two\n", "b", "x", 0.0)]


def _targets(sizes: dict) -> dict:
    """All words shared by weight; what is above three times a source's size goes round again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        open_ = [s for s in order if s not in full]
        shares = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if shares[s] > 3 * sizes[s]}
        if not above:
            return shares | {s: 3 * sizes[s] for s in full}
        full |= above


def test_sources_reach_their_targets(spark):
    rows = _mixed_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position string, size double")
    found = mix_sources(docs, WEIGHT).collect()
    size = {i: len((t or "").split()) for i, t, *_ in rows}
    sizes = collections.Counter()
    for i, _, source, *_ in rows:
        sizes[source] += size[i]
    targets, taken = _targets(sizes), collections.Counter()
    assert sorted(r["doc_id"] for r in found) == sorted(size)
    for r in found:
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]]) and 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
    again = mix_sources(docs.repartition(3, "text"), WEIGHT).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in found}


def test_mixing_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x")] * 50 + [(2, "a b", "y")] * 3, "doc_id long, text string, source string")
    found = mix_sources(docs, WEIGHT).collect()
    assert len(found) == 53 and len({(r["doc_id"], r["taken"]) for r in found}) == 2
    assert mix_sources(docs.limit(0), WEIGHT).count() == 0


def _trie(conversations: dict[int, list]) -> set:
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node))))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _trie_rows(found):
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    return [tuple(r[n] for n in names) for r in found.collect()]


def test_prefix_trie_matches_model(spark):
    rng = random.Random(5)
    system = ("system", "You help. é")
    conversations = {c: [system, ("user", f"hello {rng.randrange(3)}")][:rng.randrange(4)] + [("user", f"q {rng.randrange(9)}") for _ in range(rng.randrange(4))]
                     for c in range(120)}
    conversations |= {c: [system, ("user", "copied"), ("assistant", "")] for c in range(200, 290)}
    conversations |= {300: [("", "")] * 40, 301: [("", "")] * 39, 302: [("", "ab")], 303: [("a", "b")], 304: []}
    rows = [(c, i or None, r or None, t or None, 1, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1, "x")],
                                  "conv_id long, turn long, role string, text string, depth int, digest string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = _trie_rows(build_prefix_trie(turns, ids))
    assert len(found) == len(set(found)) and set(found) == _trie(conversations)


def test_prefix_trie_where_the_sketch_proves_little(spark, monkeypatch):
    cells = prefix_trie._cells
    monkeypatch.setattr(prefix_trie, "_cells", lambda depth, digest, width: cells(depth, digest, 64))
    rng = random.Random(8)
    conversations = {c: [("user", str(rng.randrange(12))) for _ in range(rng.randrange(7))] for c in range(40)}
    rows = [(c, i, r, t) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert set(_trie_rows(build_prefix_trie(turns, ids))) == _trie(conversations)


def test_prefix_trie_of_nothing_and_repeated_turns(spark):
    turns = spark.createDataFrame([(7, 1, "user", "a")] * 2, "conv_id long, turn long, role string, text string")
    assert set(_trie_rows(build_prefix_trie(turns))) == _trie({7: [("user", "a")] * 2})
    assert build_prefix_trie(turns.limit(0)).count() == 0


def _ranking(docs, questions, k=20):
    def terms_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    terms = {i: terms_of(t) for i, t in docs if terms_of(t)}
    n_docs, total = len(terms), sum(map(len, terms.values()))
    df = collections.Counter(t for ts in terms.values() for t in set(ts))
    tf = {i: collections.Counter(ts) for i, ts in terms.items()}
    out = []
    for item, text in questions:
        scores = []
        for i, ts in terms.items():
            m = 100 - 25 + (25 * len(ts) * n_docs) // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * tf[i][t] // (1000 * tf[i][t] + 12 * m))
                        for t in terms_of(text) if t in tf[i])
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_matches_model(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["Ünder", "東京", "a_b", "x-Y"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 50, 900])))) for i in range(700)]
    docs += [(i, "w1 w2 W3") for i in range(1000, 1060)] + [(2000, None), (2001, ""), (2002, "_ -- !"), (2003, "w1 " * 30_000)]
    questions = [(0, "w1 w2 w2"), (1, "nothing here"), (2, "W3 Ünder! 東京"), (3, " ".join(words)), (4, ""), (5, "w1")]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs] + [(None, "w1", 1, "x")], "doc_id long, text string, n int, score string").repartition(5)
    asked = spark.createDataFrame(questions + [questions[0]], "item_id long, text string")
    found = [tuple(r[c] for c in ("item_id", "rank", "doc_id", "score")) for r in search_documents(table, asked).collect()]
    assert sorted(found) == _ranking(docs, questions)
    assert search_documents(table.limit(0), asked).count() == search_documents(table, asked.limit(0)).count() == 0


def test_best_of_lists_resolves_ties():
    rng = np.random.default_rng(4)
    for n in (1, 30, 5000):
        ids = rng.permutation(n) * 3
        lists = []
        for _ in range(6):
            places = rng.permutation(n)[:rng.integers(0, n + 1)]
            lists.append((places, np.sort(rng.integers(1, 6, len(places)))[::-1]))
        sums = np.zeros(n, np.int64)
        for places, values in lists:
            sums[places] += values
        want = sorted((-s, i) for s, i in zip(sums.tolist(), ids.tolist()) if s)[:20]
        best, scores = best_of_lists(lists, ids, 20)
        assert list(zip((-scores).tolist(), best.tolist())) == want
