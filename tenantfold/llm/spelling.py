"""Spelling variants: words one edit away from a far more frequent word.

The words of a corpus are counted; those that occur at least ``MIN_COUNT`` times form the vocabulary. Two of
them are near if one inserted, deleted or replaced letter turns one into the other. To find near words without
comparing all pairs, letters are hashed to a few symbols:

1. Every word is reduced to its symbols. One edit of a word is at most one edit of its reduced form.
2. Each word generates the one-edit neighbourhood of its reduced form: the form itself, every deletion, and every
   replacement by a higher symbol. Insertions and the other replacements are the same pairs seen from the other
   word, so both neighbourhoods together are complete and each pair is met once.
3. The neighbourhoods are joined with the reduced vocabulary, and candidates are verified on the words themselves.

The more words there are, the more symbols are used, so a reduced form keeps standing for a few words only. Words
of over ``LONG`` letters, whose neighbourhoods would be large, are looked up by their first and last letters
instead: one edit leaves one end of a word as it was.

A word's ``form`` is its most frequent near word (of equals the first in code-point order), if that occurs at
least ``ratio`` times as often as the word. Its ``root`` is where following the forms ends.

Words are runs of Latin letters with A-Z in lower case. Everything is DataFrame expressions. Defined results for
unusual input: null and empty texts have no words; very long texts are read whole; repeated rows count each time;
other columns are ignored; an empty table has an empty vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantfold.runtime import cut_lineage

MIN_LETTERS, MIN_COUNT, RATIO = 7, 2, 10
LONG = 64
_END = LONG // 2  # letters of an end by which long words are looked up

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LETTERS = _LOWER + "".join(map(chr, range(0xC0, 0x100)))


def vocabulary(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the words of at least so many letters that occur at least so often."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"([a-z\\u00C0-\\u00FF]{{{min_letters},}})"), 1)
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def symbols_for(words: int) -> int:
    """How many symbols make reduced words of eight letters outnumber a vocabulary."""
    return min(30, max(4, round(words ** (1 / 8)) + 1))


def reduced(word: Column | str, symbols: int) -> Column:
    """``word`` with every letter hashed to one of so many symbols."""
    return F.translate(word, _LETTERS, "".join(chr(48 + ord(letter) % symbols) for letter in _LETTERS))


def neighbourhood(form: Column, symbols: int) -> Column:
    """The reduced form, its deletions, and its replacements by higher symbols, each once."""
    alphabet = F.array(*(F.lit(chr(48 + s)) for s in range(symbols)))

    def edits(place: Column) -> Column:
        before, after = F.substring(form, F.lit(1), place - 1), F.substring(form, place + 1, F.length(form))
        higher = F.slice(alphabet, F.ascii(F.substring(form, place, F.lit(1))) - 46, F.lit(symbols))
        return F.concat(F.array(F.concat(before, after)), F.transform(higher, lambda symbol: F.concat(before, symbol, after)))

    places = F.sequence(F.lit(1), F.length(form))
    return F.array_distinct(F.concat(F.array(form), F.flatten(F.transform(places, edits))))


def near_pairs(words: DataFrame, symbols: int) -> DataFrame:
    """(a, a_n, b, b_n): all pairs of near words in ``words`` (word, n), each pair once."""
    one_edit = F.levenshtein("a", "b", 1) == 1
    a, b = ([F.col("word").alias(side), F.col("n").alias(f"{side}_n")] for side in "ab")

    short = words.where(F.length("word") <= LONG + 1)
    around = short.select(*a, F.explode(neighbourhood(reduced("word", symbols), symbols)).alias("form")).withColumn("form", F.xxhash64("form"))
    known = short.select(*b, F.xxhash64(reduced("word", symbols)).alias("form"))
    once = (reduced("a", symbols) != reduced("b", symbols)) | (F.col("a") < F.col("b"))
    pairs = around.join(known, "form").where(one_edit).where(once).drop("form")

    long = words.where(F.length("word") > LONG)
    first, last = (lambda word: F.left(word, F.lit(_END))), (lambda word: F.right(word, F.lit(_END)))
    ends = lambda side: F.posexplode(F.array(*(F.xxhash64(F.lit(i), end(F.col("word"))) for i, end in enumerate((first, last))))).alias("end", side)
    met = long.select(*a, ends("key")).join(long.select(*b, ends("key")).drop("end"), "key")
    once = (F.col("a") < F.col("b")) & ((F.col("end") == 0) | (first(F.col("a")) != first(F.col("b"))))
    above = F.greatest(F.length("a"), F.length("b")) > LONG + 1
    return pairs.unionByName(met.where(once & above).where(one_edit).drop("key", "end"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form. Each round doubles the length of the chains that are followed."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = step.drop("moved")
        if not step.where("moved").limit(1).count():
            return roots


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO, symbols: int | None = None
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the vocabulary of ``docs``; see the top of the module."""
    words = cut_lineage(vocabulary(docs, min_letters, min_count))
    pairs = near_pairs(words, symbols or symbols_for(words.count()))
    seen = F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b_n").alias("near_n"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("word"), F.col("a_n").alias("near_n"), F.col("a").alias("near")),
    ))
    best = pairs.select(seen).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    follows = -F.col("best.less") >= ratio * F.col("n")
    judged = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(follows, F.col("best.near")).alias("form"),
        F.when(follows, -F.col("best.less")).alias("form_n"),
    ))
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
