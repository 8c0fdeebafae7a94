"""Document fingerprints whose share of equal entries estimates how alike two texts are.

A text is a set of words weighted by how often they occur. Consistent weighted sampling draws one word from it
per entry: hashes of the word and the entry's number stand in for two gamma-distributed numbers and a uniform
one, from which each word of the text gets a rank, and the lowest wins. Two texts draw the same sample with a
probability equal to their generalised Jaccard similarity (the sum of smaller weights over that of larger ones).

Everything is DataFrame expressions. Words are split at ASCII white space. Equal texts have equal fingerprints.
Defined results for unusual input: a text without words, or null, has an empty fingerprint, which is like
another empty one (1.0) and unlike any other (0.0); rows that share a key must share their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.llm import tables
from tenantfold.operators.ids import dense_sequence
from tenantfold.runtime import cut_lineage

SAMPLES = 32


def _weighted_words(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, word, weight): a row for each distinct word of a text, or one of nulls for a text without words."""
    split = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    # equal words lie side by side in the sorted array, so a word's weight is the length of its stretch
    sorted_words = texts.select(*keys, F.sort_array(F.transform(split, lambda word: F.xxhash64(word))).alias("hashes"))
    begins = F.filter(
        F.when(F.size("hashes") > 0, F.sequence(F.lit(0), F.size("hashes") - 1)),
        lambda i: (i == 0) | (F.get("hashes", i) != F.get("hashes", i - 1)),
    )
    weighted = F.transform(
        "begins",
        lambda begin, i: F.struct(
            F.get("hashes", begin).alias("word"),
            (F.coalesce(F.get("begins", i + 1), F.size("hashes")) - begin).alias("weight"),
        ),
    )
    return sorted_words.select(*keys, "hashes", begins.alias("begins")).select(*keys, F.inline_outer(weighted))


def _sample(entry: int) -> Column:
    """Rank (high bits) and identity (low 16 bits) of the sample that a weighted word offers for one entry."""
    bits = [F.xxhash64("word", F.lit(2 * entry + i)) for i in (0, 1)]
    uniform = lambda hashed, shift: (F.shiftrightunsigned(hashed, shift).bitwiseAND(0x1FFFFF) + 0.5) / float(1 << 21)
    gamma = lambda hashed: -F.log(uniform(hashed, 0) * uniform(hashed, 21))
    step, offset = gamma(bits[0]), uniform(bits[0], 42)
    level = F.floor(F.log("weight") / step + offset)
    rank = F.log(gamma(bits[1])) - step * (level - offset + 1)
    identity = F.xxhash64("word", level).bitwiseAND(0xFFFF)
    # ranks are logarithms: below 4 always, and above -100 for any weight that fits in memory
    return F.shiftleft(((rank + 128) * float(1 << 38)).cast("long"), 16).bitwiseOR(identity)


def fingerprint(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """(keys, fingerprint) of rows (keys, text): four hexadecimal digits for each sample."""
    lowest = _weighted_words(texts, keys).groupBy(*keys).agg(*(F.min(_sample(i)).alias(f"_s{i}") for i in range(samples)))
    digits = (F.lpad(F.hex(F.col(f"_s{i}").bitwiseAND(0xFFFF)), 4, "0") for i in range(samples))
    return lowest.select(*keys, F.coalesce(F.concat(*digits), F.lit("")).alias("fingerprint"))


def likeness(a: Column | str, b: Column | str, samples: int = SAMPLES) -> Column:
    """The share of equal entries of two fingerprints."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    equal = sum((F.substring(a, 4 * i + 1, 4) == F.substring(b, 4 * i + 1, 4)).cast("int") for i in range(samples))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(equal / F.lit(float(samples)))


def with_edited_half(docs: DataFrame) -> DataFrame:
    """Documents numbered in the order of their ids, with the second half of each text replaced from the next one.

    Returns (number, next, doc_id, text, edited). The replacement is as many characters from the start of the
    next text as it has, up to what was removed; the first document follows the last. Null texts count as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    light = texts.select("doc_id", F.xxhash64("text").alias("hash"), F.length("text").alias("n")).distinct()
    numbered = dense_sequence(light, ["doc_id"]).withColumnRenamed("_seq", "number")
    total = numbered.count()
    before = numbered.select((F.col("number") % total + 1).alias("number"), F.floor(F.col("n") / 2).cast("int").alias("wanted"))
    numbered = tables.shipped_if_small(numbered.join(before, "number").toDF("number", "id", "text_hash", "n", "wanted"), F.lit(48))
    known = texts.join(numbered, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash")))
    heads = (
        known.select(
            F.when(F.col("number") == 1, total).otherwise(F.col("number") - 1).alias("number"),
            F.substring("text", F.lit(1), F.col("wanted")).alias("head"),
        )
        .groupBy("number")
        .agg(F.first("head").alias("head"))
    )
    kept = F.substring("text", F.lit(1), F.col("n") - F.floor(F.col("n") / 2).cast("int"))
    return known.join(heads, "number").select(
        "number", (F.col("number") % total + 1).alias("next"), "doc_id", "text", F.concat(kept, "head").alias("edited")
    )


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how like the copy and the next document are."""
    docs = with_edited_half(tables.documents(spark, root))
    keys = ["number", "next", "doc_id", "n_chars", "edited_sha256"]
    versions = docs.withColumns({"n_chars": F.length("text"), "edited_sha256": F.sha2("edited", 256)}).select(
        *keys, F.posexplode(F.array("text", "edited")).alias("version", "text")
    )
    of = lambda version: F.max(F.when(F.col("version") == version, F.col("fingerprint")))
    prints = cut_lineage(
        fingerprint(versions, [*keys, "version"]).groupBy(*keys).agg(of(0).alias("fingerprint"), of(1).alias("edited_fingerprint"))
    )
    following = prints.select(F.col("number").alias("next"), F.col("fingerprint").alias("next_fingerprint"))
    return prints.join(following, "next").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
