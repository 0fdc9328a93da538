"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of a letter after the three before it.
Letters fall into 64 classes, so a four-letter sequence is a 24-bit code and a model has at
most 2**24 of them, however large the corpus is. The codes seen in training are kept in one
sorted array with a log-probability per language; codes never seen get their probability
from the next shorter context. A text's language is the one with the lowest cross-entropy
per letter; `rejected` marks texts that fit even that one far worse than its own training
texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildlens.llm.batches import in_groups

PREDICTIONS = "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean"
UNKNOWN = "und"
BITS = 6
CODES = 1 << 4 * BITS
DISCOUNT = 0.75
# Letters counted at once per language; a count table takes 128 MB.
HELD = 8_000_000
# Deviations (of a text's mean from its language's) from which on a text is rejected. Letters
# depend on each other, so a text of n letters counts as n / 16 draws.
REJECT_AT, DEPENDENT = 6.0, 16.0


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """Class by code point: 0 for what isn't a letter, 1 to 26 for a to z in either case,
    27 to 63 for other letters by their lower-case code point."""
    classes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            classes[point] = low - 96 if low < 128 else 27 + low % 37
    return classes


def sequence_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all four-letter sequences that end in a letter or just after one, and the
    number of the text that each belongs to. Texts don't see each other."""
    # Four separators between texts keep every sequence within one of them.
    points = np.frombuffer("    ".join(["", *(t or "" for t in texts), ""]).encode("utf-32-le", "replace"), np.uint32)
    classes = letter_classes()[points].astype(np.uint32)
    codes = classes[3:] | classes[2:-1] << BITS | classes[1:-2] << 2 * BITS | classes[:-3] << 3 * BITS
    lengths = np.array([len(t or "") + 4 for t in texts])
    text = np.repeat(np.arange(len(texts)), lengths)
    codes = codes[1:len(text) + 1]
    kept = np.flatnonzero(codes & (1 << 2 * BITS) - 1)
    return codes[kept], text[kept]


def count_sequences(docs: DataFrame) -> DataFrame:
    """Rows (lang, code, n): how often each sequence occurs in the texts of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}

        def counted(lang: str) -> pa.RecordBatch:
            codes = np.concatenate(held.pop(lang))
            if len(codes) > 1_000_000:
                counts = np.bincount(codes, minlength=CODES)
                found = np.flatnonzero(counts)
                counts = counts[found]
            else:
                found, counts = np.unique(codes, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(found.astype(np.int32)), pa.array(counts.astype(np.int64))],
                ["lang", "code", "n"])

        for batch in batches:
            for langs, texts in in_groups(batch.rename_columns(["doc_id", "text"])):
                codes, text = sequence_codes(texts)
                number = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
                of = np.array([number[lang] for lang in langs])[text] if len(text) else text
                for lang, i in number.items():
                    held.setdefault(lang, []).append(codes[of == i])
                    if sum(map(len, held[lang])) > HELD:
                        yield counted(lang)
        for lang in list(held):
            yield counted(lang)

    return (docs.select("lang", "text").mapInArrow(count, "lang string, code int, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")))


@dataclass
class LanguageModels:
    langs: list[str]
    codes: np.ndarray        # sorted sequence codes seen in any language
    scores: np.ndarray       # their log-probability, a column per language
    back_off: np.ndarray     # log-weight of the shorter context, by the first three letters
    shorter: np.ndarray      # log-probability by the last three letters
    expected: np.ndarray     # cross-entropy per language on its own training texts
    deviation: np.ndarray    # its standard deviation per letter

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.codes, codes)
        at[at == len(self.codes)] = 0
        out = self.scores[at]
        new = np.flatnonzero(self.codes[at] != codes)
        out[new] = self.back_off[codes[new] >> BITS] + self.shorter[codes[new] & (1 << 3 * BITS) - 1]
        return out


def _interpolate(codes: np.ndarray, counts: np.ndarray, letters: int, shorter: np.ndarray):
    """Discounted probability of each code's last letter after the letters before it, plus
    its context's share of the probability that a shorter context gives. Also the shares by
    context. shorter: probabilities by the last letters - 1 letters."""
    context = codes >> BITS
    size = 1 << (letters - 1) * BITS
    total = np.bincount(context, counts, minlength=size)
    share = np.ones(size)
    seen = total > 0
    share[seen] = DISCOUNT * np.bincount(context, minlength=size)[seen] / total[seen]
    own = np.maximum(counts - DISCOUNT, 0) / total[context]
    return own + share[context] * shorter[codes & size - 1], share


def _model(codes: np.ndarray, counts: np.ndarray):
    """Probabilities by three letters, the shares of shorter contexts, and those by four."""
    # Below the longest sequences, what counts is in how many contexts a sequence occurs.
    levels = [(codes, counts)]
    for letters in (3, 2, 1):
        levels.append(np.unique(levels[-1][0] & (1 << letters * BITS) - 1, return_counts=True))
    probability = np.full(1, 1 / (1 << BITS))
    for letters, (found, n) in zip((1, 2, 3), reversed(levels[1:])):
        own, share = _interpolate(found, n, letters, probability)
        every = np.arange(1 << letters * BITS)
        new = share[every >> BITS] * probability[every & (1 << (letters - 1) * BITS) - 1]
        new[found] = own
        probability = new
    own, share = _interpolate(codes, counts, 4, probability)
    return probability, share, own


def fit_languages(labelled: DataFrame) -> LanguageModels:
    """Models of all languages in `labelled` (lang, text), counted over all its rows.

    Only counts by letter sequence reach the driver: at most 2**24 per language by
    construction, and a few hundred thousand for the letters of one script.
    """
    counts = count_sequences(labelled.where("lang is not null and text is not null")).toPandas()
    langs = sorted(counts["lang"].unique())
    codes = np.unique(counts["code"].to_numpy())
    scores = np.zeros((len(codes), len(langs)), np.float32)
    back_off = np.zeros((1 << 3 * BITS, len(langs)), np.float32)
    shorter = np.zeros_like(back_off)
    expected, deviation = np.zeros(len(langs)), np.ones(len(langs))
    for i, lang in enumerate(langs):
        own = counts[counts["lang"] == lang].sort_values("code")
        found, n = own["code"].to_numpy(), own["n"].to_numpy()
        by_three, share, by_four = _model(found, n)
        back_off[:, i], shorter[:, i] = np.log(share), np.log(by_three)
        scores[:, i] = back_off[codes >> BITS, i] + shorter[codes & (1 << 3 * BITS) - 1, i]
        scores[np.searchsorted(codes, found), i] = np.log(by_four)
        surprise = -np.log(by_four)
        expected[i] = np.average(surprise, weights=n)
        deviation[i] = np.sqrt(np.average((surprise - expected[i]) ** 2, weights=n))
    return LanguageModels(langs, codes, scores, back_off, shorter, expected, deviation)


def predict_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Per document the most likely language of its whole text.

    lang_pred is one of the learned languages, or `und` for a text that is null or has no
    letter, or if nothing was learned. score (0 to 1) is its weight against the others,
    cross_entropy its nats per letter. docs needs doc_id and text; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            for ids, texts in in_groups(batch, chars=500_000):
                codes, text = sequence_codes(texts)
                letters = np.bincount(text, minlength=len(ids))
                best = np.full(len(ids), -1)
                score, entropy, rejected = np.zeros(len(ids)), np.full(len(ids), np.nan), np.zeros(len(ids), bool)
                if len(text) and models.langs:
                    some = np.flatnonzero(letters)
                    n = letters[some]
                    first = np.concatenate([[0], np.cumsum(n)[:-1]])
                    each = -np.add.reduceat(models.log_probabilities(codes), first, dtype=np.float64) / n[:, None]
                    found = each.argmin(axis=1)
                    lowest = each.min(axis=1)
                    weight = np.exp((lowest[:, None] - each) * np.minimum(n, 100)[:, None])
                    best[some], entropy[some], score[some] = found, lowest, 1 / weight.sum(axis=1)
                    usual = models.deviation[found] * np.sqrt(DEPENDENT / n)
                    rejected[some] = lowest > models.expected[found] + REJECT_AT * usual
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array([models.langs[i] if i >= 0 else UNKNOWN for i in best]),
                    pa.array(score), pa.array(entropy, from_pandas=True), pa.array(rejected)],
                    ["doc_id", "lang_pred", "score", "cross_entropy", "rejected"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(predict, PREDICTIONS)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents by their id, kept from learning. A null id is not held
    out, but isn't learned from either."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
