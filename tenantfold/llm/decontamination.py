"""Benchmark passages in training texts, found through a positional index of their rarest terms.

A passage is ``length`` successive words of a benchmark item, or a whole shorter item. Where words may differ, its
terms are its pairs of neighbouring words, which are far rarer than words. First the corpus frequency of every benchmark term is counted.
A replaced word breaks two pairs at most, so each passage is represented by its rarest terms, two more than a near
match may break, and only their places in the corpus are stored as postings (term, document, position). Shifted by
the term's position in the item, the postings of one match fall on the same alignment of item and document;
alignments on which fewer than two terms meet cannot hold a passage, not even with any of its words replaced. The
others are compared word by word. For exact matches, the two rarest single words of a passage do; and where so many
words may differ that no pair need be left, terms are single words as well.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. Everything is DataFrame
expressions. Defined results for unusual input: null and empty texts have no words and no hits; documents
without an id are returned with their words counted and no hits; documents that share an id are each compared
on their own; repeated or null benchmark rows change nothing, and an empty benchmark hits nothing; other
columns are passed through, unless named like a result column, which replaces them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantfold.llm import tables
from tenantfold.runtime import cut_lineage

LENGTH = 10
NEAR_WORDS = 7

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RESULTS = ("n_words", "n_hit", "items", "near_items")


def terms(text: Column | str) -> Column:
    """The words of a text."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _items(benchmark: DataFrame, length: int, near_words: int) -> DataFrame:
    """Items with words: their words, the length of their passages, and how these are looked up.

    ``span`` is the number of words in a term, ``terms`` how many terms stand for a passage, and ``need`` how many of
    them meet in any match.
    """
    size = F.least(F.lit(length), F.size("words"))
    differ = F.greatest(F.lit(0), F.col("length") - near_words)
    left = F.col("length") - 1 - 2 * differ  # pairs that are left at least
    pairs = (differ > 0) & (left > 0)
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), terms("text").alias("words"))
        .where("item_id is not null and size(words) > 0")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
        .withColumn("length", size)
        .withColumns({"span": F.when(pairs, 2).otherwise(1), "need": F.least(F.lit(2), F.when(pairs, left).otherwise(F.least(F.lit(near_words), "length")))})
        .withColumn("terms", F.when(pairs, 2 * differ).otherwise(differ) + F.col("need"))
    )


def _placed(words: Column | str, span: int) -> Column:
    """Every term of so many words with its position, as rows."""
    words = F.col(words) if isinstance(words, str) else words
    pairs = lambda words: F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.posexplode(words if span == 1 else F.transform(F.array(words), pairs)[0])


def _anchors(items: DataFrame, docs: DataFrame, spans: list[int]) -> DataFrame:
    """(item, place, term, need): the rarest terms of every passage, without those that the corpus lacks.

    Terms that the corpus lacks are the rarest, and count as places that differ.
    """
    fields = ["item", "length", F.size("words").alias("size"), "span", "terms", "need"]
    placed = _union([items.where(F.col("span") == span).select(*fields, _placed("words", span).alias("place", "term")) for span in spans]).where("term is not null")
    wanted = cut_lineage(placed.select("term").distinct())
    wanted = tables.shipped_if_small(wanted, 16 + F.octet_length("term"))
    counts = _union([docs.select(_placed(terms("text"), span).alias("place", "term")).select("term") for span in spans]).join(wanted, "term").groupBy("term").count()
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") + F.col("span") - F.col("length")), F.least("place", F.col("size") - F.col("length")))
    passages = placed.join(counts, "term", "left").withColumn("start", F.explode(starts))
    passage = Window.partitionBy("item", "start")
    return (
        passages.withColumn("rank", F.row_number().over(passage.orderBy(F.asc_nulls_first("count"), "term", "place")))
        .where((F.col("rank") <= F.col("terms")) & F.col("count").isNotNull())
        .select("item", "place", "term", "need")
        .distinct()
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _alignments(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(id, alignments): for each document, the items that may match and where their first word would stand."""
    spans = sorted(r.span for r in items.select("span").distinct().collect()) or [2]  # 1, 2 or both
    anchors = cut_lineage(_anchors(items, docs, spans))
    rare = tables.shipped_if_small(anchors.select("term").distinct(), 16 + F.octet_length("term"))
    # Dealt out by document, postings meet their anchors and are counted where they lie: there are many more
    # alignments than postings, and only those with enough terms leave the task.
    ids = docs.where("doc_id is not null")
    postings = (
        _union([ids.select(F.col("doc_id").alias("id"), _placed(terms("text"), span).alias("position", "term")) for span in spans])
        .join(rare, "term")
        .repartition(tables.partitions(docs.sparkSession), "id")
    )
    anchors = tables.shipped_if_small(anchors, 40 + F.octet_length("term"))
    met = (
        postings.join(anchors, "term")
        .groupBy("id", "item", (F.col("position") - F.col("place")).alias("shift"))
        .agg(F.count(F.lit(1)).alias("met"), F.first("need").alias("need"))
        .where("met >= need")
    )
    items = tables.shipped_if_small(items.select("item", "item_id", "length", "words"), 40 + F.octet_length(F.concat_ws("    ", "words")))
    return (
        met.drop("need")
        .join(items, "item")
        .groupBy("id")
        .agg(F.collect_list(F.struct("item_id", "shift", "length", "words")).alias("alignments"))
    )


def find_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = LENGTH, near_words: int = NEAR_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside benchmark passages), ``items`` and ``near_items``.

    ``items`` are the ids of the items with an exact passage in the text, as sorted strings. ``near_items`` are
    those of which ``near_words`` of some passage's words stand in their places, whichever these are.
    """
    items = cut_lineage(_items(benchmark, length, near_words))
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = cut_lineage(_alignments(slim, items))
    found = tables.shipped_if_small(found, 24 + F.size("alignments") * 40 + F.octet_length(F.to_json("alignments")))
    rest = [c for c in docs.columns if c not in _RESULTS]
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(found, F.col("row")["doc_id"] == F.col("id"), "left")

    def exact(words: Column, a: Column) -> Column:
        """Positions in the document at which a passage of the aligned item starts."""
        starts = F.sequence(F.lit(0), F.size(a["words"]) - a["length"])
        same = lambda i: (a["shift"] + i >= 0) & (
            F.slice(words, F.greatest(a["shift"] + i, F.lit(0)) + 1, a["length"]) == F.slice(a["words"], i + 1, a["length"])
        )
        return F.transform(F.filter(starts, same), lambda i: a["shift"] + i)

    def near(words: Column, a: Column) -> Column:
        """Whether enough words of some passage stand in their places."""
        aligned = F.transform(a["words"], lambda w, i: F.get(words, a["shift"] + i).eqNullSafe(w))
        enough = lambda i: F.size(F.filter(F.slice(aligned, i + 1, a["length"]), lambda same: same)) >= F.least(F.lit(near_words), a["length"])
        return F.exists(F.sequence(F.lit(0), F.size(a["words"]) - a["length"]), enough)

    def matched(words: Column) -> Column:
        """The aligned items with their exact starts; documents without alignments have none."""
        return F.transform(
            "alignments",
            lambda a: F.struct(a["item_id"].alias("item_id"), a["length"].alias("length"), exact(words, a).alias("starts"), near(words, a).alias("near")),
        )

    # The words are bound as the one element of an array: where the optimizer moves a filter on the result down
    # to the texts, they are still split once a row and not once for every comparison.
    compared = F.transform(
        F.array(F.coalesce(terms(F.col("row")["text"]), F.array())),
        lambda words: F.struct(F.size(words).alias("n_words"), F.coalesce(matched(words), F.array()).alias("matched")),
    )[0]
    hits = rows.select("row", compared.alias("found")).select("row", "found.n_words", "found.matched")
    covered = F.flatten(
        F.transform("matched", lambda m: F.flatten(F.transform(m["starts"], lambda s: F.sequence(s, s + m["length"] - 1))))
    )
    ids = lambda kept: F.array_sort(F.array_distinct(F.transform(F.filter("matched", kept), lambda m: m["item_id"])))
    return hits.select(
        *(F.col("row")[c].alias(c) for c in rest),
        F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        ids(lambda m: F.size(m["starts"]) > 0).alias("items"),
        ids(lambda m: m["near"]).alias("near_items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that hold an exact benchmark passage."""
    plain = tables.unclashing(docs, "doc_id", "text")
    exact = find_benchmark(plain, benchmark, near_words=LENGTH)  # near matches are kept, so none are looked for
    return exact.where("n_hit = 0").select(plain.columns).toDF(*docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words inside benchmark passages and the items they come from."""
    found = find_benchmark(
        tables.documents(spark, root).select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
