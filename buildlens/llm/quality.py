"""Quality rules: how far a document's characters and words are from written prose.

Two histograms are compared with references by Jensen-Shannon distance (0: equal, 1: nothing
in common): the classes of all characters in words, with that of prose in general, and the
most common words, with those of the nearest language. Machine output, word lists, tables
and shouting differ from prose in at least one of them. Base rules on length and repetition
come first. Everything is a column expression, so the whole verdict is computed where the
document is read, without a shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The twenty most common words of each language, most common first.
COMMON_WORDS = {
    "en": "the of and to a in is that it on for was with as be this by are at from",
    "de": "der die und in den von zu das mit sich des für auf ist im nicht dem eine ein als",
    "fr": "de la le et les des en un du une est que pour dans qui au sur par pas avec",
    "es": "de la que el en y los se del las por un con no una para su es al lo",
}
# Looked at only where a text is far from those above.
FURTHER_WORDS = {
    "it": "di e il la che in a per un è del non con le si da una i sono al",
    "pt": "de a o e que do da em um para é com não uma os no se na por as",
    "nl": "de van een het en in is dat op te zijn met voor niet die aan er om ook als",
    "sv": "och i att det som en på är av för med den till inte har de om ett var jag",
    "da": "og i at det er en til af på for med den der som ikke de har et jeg var",
    "pl": "i w na z się do nie to że jest o od a po jak za przez ale co tym",
    "cs": "a se v na je že to s z do o i ve jako by za pro byl které od",
    "ro": "și de în a la cu pe că o nu din un mai este care se pentru au fi să",
    "hu": "a az és hogy nem is egy ez meg van de volt csak el azt ha már még mint vagy",
    "fi": "ja on ei että oli se hän en joka mutta ovat kun niin myös sen tai olla mitä kuin ole",
    "tr": "ve bir bu da de için ile çok o ne olarak daha gibi olan en var sonra kadar ki mi",
    "id": "yang dan di dengan untuk dari pada dalam ini itu tidak adalah ke akan oleh juga sebagai ada atau karena",
    "vi": "và của là có không được trong một cho người các với những này đã để khi về ở từ",
}
# Part of all words that they are, spread by rank as 1/rank.
COMMON_SHARE = 0.35
# Characters of prose by class: capitals, digits, punctuation, other signs; the rest is
# small letters.
CHARACTER_CLASSES = {
    r"\p{Lu}": 0.03,
    r"\p{N}": 0.01,
    r"""[.,;:?'"()\-’“”]""": 0.03,
    r"""[^\p{L}\p{M}\p{N}\s.,;:?'"()\-’“”]""": 0.002,
}
# Distances beyond which a document is rejected, and the words that it must have to be judged
# by them: a short text's histogram says little. Characters, words, least words; both
# distances must be exceeded.
LIMITS = ((0.30, 0.0, 60), (0.0, 0.43, 100), (0.20, 0.30, 30))
# Up to here no limit for words is exceeded.
NEAR = min(common for _, common, _ in LIMITS if common)

SPACE = r"\x20\x09-\x0D"
WINDOW = 8


def _let(value: Column, use) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _divergence(p: Column, q: Column) -> Column:
    """What one bin adds to the Jensen-Shannon divergence in bits."""
    half = lambda a: F.when(a > 0, a * F.log2(2 * a / (p + q))).otherwise(0.0)
    return (half(p) + half(q)) / 2


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    inner = F.btrim(text, F.lit("\t\n\x0b\x0c\r "))
    return F.when(inner != "", F.split(inner, f"[{SPACE}]+")).otherwise(F.array().cast("array<string>"))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text."""
    def with_later(values: Column, distance: int) -> Column:
        return _let(values, lambda h: F.zip_with(
            h, F.slice(h, distance + 1, F.greatest(F.size(h), F.lit(1))), lambda a, b: F.xxhash64(a, b)))

    def windows(words: Column) -> Column:
        # A window of 2, 4 and then 8 words is two windows of half its length.
        return with_later(with_later(with_later(words, 1), 2), 4)

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(placed, lambda s: F.filter(s, lambda x, k: (
            F.get(s, k + 1)["h"].eqNullSafe(x["h"]) | F.get(s, F.greatest(k, F.lit(1)) - 1)["h"].eqNullSafe(x["h"]) & (k > 0))))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return _let(places, lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.greatest(F.size(p), F.lit(1))), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b))

    long_enough = F.size(words) >= WINDOW
    found = F.slice(windows(words), F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    # Most texts repeat no window; only the others pay for sorting theirs.
    return F.when(long_enough, _let(found, lambda f: F.when(F.size(F.array_distinct(f)) < F.size(f), covered(f)).otherwise(0))).otherwise(0)


def word_distance(words: Column) -> Column:
    """Distance of the common words' frequencies from those of the nearest language."""
    return _let(_distance_from(words, COMMON_WORDS), lambda d: F.when(d > NEAR, F.least(d, _distance_from(words, FURTHER_WORDS))).otherwise(d))


def _distance_from(words: Column, languages: dict[str, str]) -> Column:
    known = sorted({w for ws in languages.values() for w in ws.split()})
    hits = F.sort_array(F.filter(words, lambda w: w.isin(known)))

    def counted(hits: Column) -> Column:
        """(word, count) of each common word that occurs, from where it starts in order."""
        def counts(found: Column) -> Column:
            starts = F.transform(found, lambda w: F.array_position(hits, w))
            return _let(starts, lambda s: F.zip_with(found, F.zip_with(
                s, F.slice(s, 2, F.greatest(F.size(s), F.lit(1))), lambda a, b: F.coalesce(b, F.size(hits) + 1) - a),
                lambda w, n: F.struct(w.alias("w"), n.alias("n"))))
        return _let(F.array_distinct(hits), counts)

    def from_language(found: Column, language: str) -> Column:
        ranked = languages[language].split()
        scale = COMMON_SHARE / sum(1 / r for r in range(1, len(ranked) + 1))
        usual = F.create_map(*[F.lit(x) for r, w in enumerate(ranked, 1) for x in (w, scale / r)])
        both = F.filter(F.transform(found, lambda x: F.struct(
            (x["n"] / F.size(words)).alias("p"), F.try_element_at(usual, x["w"]).alias("q"))), lambda x: x["q"].isNotNull())
        return _let(both, lambda b: _total(F.transform(b, lambda x: _divergence(x["p"], x["q"])))
                    + (COMMON_SHARE - _total(F.transform(b, lambda x: x["q"]))) / 2
                    + _divergence(1 - _total(F.transform(b, lambda x: x["p"])), F.lit(1 - COMMON_SHARE)))

    nearest = _let(_let(hits, counted), lambda found: F.least(*[from_language(found, k) for k in languages]))
    return F.when(F.size(words) > 0, F.sqrt(F.greatest(nearest, F.lit(0.0))))


def _in_latin_script(text: Column) -> Column:
    """Whether half of the letters or more are Latin, as in all languages with common words here."""
    return 2 * F.regexp_count(text, F.lit(r"\p{IsLatin}")) >= F.regexp_count(text, F.lit(r"\p{L}"))


def _figures(s: Column) -> Column:
    """Counts and the common words' distance of a text; s has text, words and signs."""
    words, signs = s["words"], s["signs"]
    lines = F.filter(F.split(s["text"], "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.aggregate(words, F.lit(0), lambda n, w: n + F.length(w)).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(signs, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
        F.array(*[F.regexp_count(signs, F.lit(c)) for c in CHARACTER_CLASSES]).alias("classes"),
        word_distance(words).alias("word_distance"),
    )


def _character_distance(f: Column) -> Column:
    """Distance of the character classes' shares from those of prose."""
    usual = list(CHARACTER_CLASSES.values())

    def compared(p: Column) -> Column:
        small = F.greatest(1 - _total(p), F.lit(0.0))
        both = F.zip_with(F.concat(p, F.array(small)), F.array(*map(F.lit, [*usual, 1 - math.fsum(usual)])), _divergence)
        return F.sqrt(F.greatest(_total(both), F.lit(0.0)))

    return F.when(f["word_chars"] > 0, _let(F.transform(f["classes"], lambda n: n / f["word_chars"]), compared))


def _verdict(f: Column, character_distance: Column, text: Column) -> Column:
    base_failed = (f["n_words"] < 20) | (100 * f["n_repeat_words"] > 30 * f["n_words"])
    # In another script every text is far from all common words, so that says nothing.
    far = reduce(lambda a, b: a | b, [
        (f["n_words"] >= least) & (character_distance > characters) & (f["word_distance"] > common)
        & (_in_latin_script(text) if common else F.lit(True))
        for characters, common, least in LIMITS])
    plain = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "word_distance")
    return F.struct(*[f[c].alias(c) for c in plain], character_distance.alias("character_distance"),
                    base_failed.alias("base_failed"), (~base_failed & ~F.coalesce(far, F.lit(False))).alias("kept"))


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "word_distance",
           "character_distance", "base_failed", "kept")


def judge_quality(docs: DataFrame) -> DataFrame:
    """docs with its quality figures and verdict; needs a column text and keeps all others,
    but for those that have a figure's name.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words are plain counts over the
    whole text, character_distance and word_distance the two distances (null without words).
    base_failed: under 20 words, or over 30 % of them in repeated windows of eight words.
    kept: base rules and both distances passed. A null or empty text has no words and fails.
    """
    text = F.col("text")
    # All figures are one expression whose steps are bound to names, so that a filter on the
    # verdict, which Spark moves below the figures, computes each step once too. Signs are all
    # characters but small letters and white space: a small part of most texts.
    start = F.struct(text.alias("text"), words_of(text).alias("words"), F.regexp_replace(text, r"[\p{Ll}\s]+", "").alias("signs"))
    judged = _let(_let(start, _figures), lambda f: _let(F.struct(f.alias("f"), _character_distance(f).alias("d")),
                                                       lambda x: _verdict(x["f"], x["d"], text)))
    rest = [c for c in docs.columns if c not in FIGURES]
    return docs.select(*rest, judged.alias("_quality")).select(*rest, *[F.col(f"_quality.{c}").alias(c) for c in FIGURES])
