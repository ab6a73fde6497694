"""Near-duplicate lines by an exact set-similarity join, with built-in functions only.

A line's set holds its distinct words, ordered from rare to common. Two sets with a Jaccard similarity
of 0.8 share a word among the first fifth of each, so only these prefixes are joined. Sizes, positions
and a 128-bit summary of each set rule out most pairs; the texts of the others are compared.

Large groups of similar lines would give all their pairs. Each line is therefore first compared with
the earliest lines that have its least or its greatest word hash. If one is similar, only lines before
that one can be the earliest match, and the join looks for no others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import Scratch

#: Similarity in percent.
PERCENT = 80
#: Cells of the word-count table that orders words; its size does not depend on the corpus.
_CELLS = 1 << 17
#: A word in the order from rare to common is its level above this many bits of its hash.
_HASH_BITS = 55
_HALVES = ("low", "high")


def _place() -> Column:
    return F.struct("doc_id", "line")


def _words(text: str) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), " ")), "")


def _cell(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(_CELLS))


def _word_hashes(text: str) -> Column:
    """``_words`` as hashes; distinct numbers are found faster than distinct texts."""
    hashes = F.transform(F.split(F.lower(text), " "), lambda w: F.xxhash64(w))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def word_levels(lines: DataFrame) -> Column:
    """An array literal with a level for each cell of hashed words, higher for more frequent ones."""
    words = lines.select(F.explode(F.split(F.lower("text"), " ")).alias("word"))
    counts = dict(words.groupBy(_cell(F.xxhash64("word"))).count().collect())
    levels = (int(4 * math.log2(counts.get(k, 0) + 1)) for k in range(_CELLS))
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<bigint>")


def _shift(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value.cast("bigint"), bits.cast("int"))


def _summary(hashes: Column, half: int) -> Column:
    """One bit for each of 64 classes of words: whether the set has an odd number of them."""
    own = F.filter(hashes, lambda h: h.bitwiseAND(F.lit(64)) == 64 * half)
    return F.aggregate(own, F.lit(0).cast("bigint"), lambda bits, h: bits.bitwiseXOR(_shift(F.lit(1), h.bitwiseAND(F.lit(63)))))


def _may_match(x: str, y: str) -> Column:
    """Whether sizes and summaries leave room for the similarity: every odd class that differs is a
    word that only one of the sets has."""
    a, b = F.col(f"{x}.size"), F.col(f"{y}.size")
    apart = sum(F.bit_count(F.col(f"{x}.{half}").bitwiseXOR(F.col(f"{y}.{half}"))) for half in _HALVES)
    return (a * 100 >= b * PERCENT) & (b * 100 >= a * PERCENT) & (apart * (100 + PERCENT) <= (a + b) * (100 - PERCENT))


def _earliest_similar(pairs: DataFrame, lines: DataFrame, scratch: Scratch) -> DataFrame:
    """(place, match): of the candidates in ``pairs`` (place, other), the earliest that is similar."""
    pairs = scratch.keep(pairs.distinct())
    used = pairs.select(F.explode(F.array("place", "other")).alias("place")).distinct()
    texts = scratch.keep(used.join(lines.select(_place().alias("place"), "text"), "place"))
    sets = texts.select("place", _words("text").alias("words"))
    others = sets.select(F.col("place").alias("other"), F.col("words").alias("other_words"))
    common, sizes = F.size(F.array_intersect("words", "other_words")), F.size("words") + F.size("other_words")
    similar = pairs.join(sets, "place").join(others, "other").filter(common * 100 >= (sizes - common) * PERCENT)
    found = scratch.keep(similar.groupBy("place").agg(F.min("other").alias("match")))
    scratch.drop(pairs, texts)
    return found


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, first_doc_id, first_line) for each line similar to an earlier one, and the earliest such.

    Lines are ordered by doc_id and position and count from 0. Words stand between spaces, A-Z as a-z.
    Blank lines, NULL texts and rows without id have no matches.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    lines = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line", "text")
    ).filter("trim(text) != ''")
    levels, hashes, words, size = word_levels(lines), F.col("hashes"), F.col("words"), F.size("words")
    hashed = lines.select("doc_id", "line", _word_hashes("text").alias("hashes"))
    ranked = F.transform(
        hashes,
        lambda h: _shift(F.element_at(levels, _cell(h).cast("int") + 1), F.lit(_HASH_BITS)).bitwiseOR(h.bitwiseAND(F.lit((1 << _HASH_BITS) - 1))),
    )
    prefix = F.slice(words, F.lit(1), size - F.ceil(size * PERCENT / 100).cast("int") + 1)
    sets = scratch.keep(
        hashed.select("doc_id", "line", "hashes", F.sort_array(ranked).alias("words")).select(
            "doc_id",
            "line",
            F.xxhash64(words).alias("id"),
            size.alias("size"),
            *[_summary(hashes, k).alias(half) for k, half in enumerate(_HALVES)],
            F.array_min(hashes).alias("least"),
            F.array_max(hashes).alias("greatest"),
            F.transform(prefix, lambda w: F.pmod(w, F.lit((1 << 31) - 1)).cast("int")).alias("prefix"),
        )
    )
    about = ["size", *_HALVES, "least", "greatest", "prefix"]
    heads = scratch.keep(
        sets.groupBy("id").agg(F.min(_place()).alias("place"), *[F.any_value(c).alias(c) for c in about])
    )

    near = []
    for key in ("least", "greatest"):
        leaders = heads.groupBy(key).agg(F.min(F.struct("place", "size", *_HALVES)).alias("y")).select(key, "y.*")
        met = heads.alias("x").join(leaders.alias("y"), key).filter((F.col("y.place") < F.col("x.place")) & _may_match("x", "y"))
        near.append(met.select("x.place", F.col("y.place").alias("other")))
    bounds = _earliest_similar(near[0].union(near[1]), lines, scratch)

    tokens = heads.join(bounds, "place", "left").select(
        "place", F.coalesce("match", "place").alias("before"), "size", *_HALVES, F.posexplode("prefix").alias("at", "word")
    )
    x, y = tokens.alias("x"), tokens.alias("y")
    left = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at")) + F.least("x.at", "y.at")
    enough = left * (100 + PERCENT) >= (F.col("x.size") + F.col("y.size")) * PERCENT
    met = x.join(y, (F.col("x.word") == F.col("y.word")) & (F.col("y.place") < F.col("x.before")) & _may_match("x", "y") & enough)
    earlier = _earliest_similar(met.select("x.place", F.col("y.place").alias("other")), lines, scratch)

    matches = bounds.union(earlier).groupBy("place").agg(F.min("match").alias("match"))
    firsts = heads.join(matches, "place", "left").select("id", F.coalesce("match", "place").alias("first"))
    return (
        sets.select("doc_id", "line", "id")
        .join(firsts, "id")
        .filter(_place() > F.col("first"))
        .select("doc_id", "line", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"))
    )
