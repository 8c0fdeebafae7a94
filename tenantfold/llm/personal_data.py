"""Personal data in texts: known formats that validate, and looser ones that boosted trees accept.

Generators propose spans, which may overlap: four strict formats (email addresses, IP addresses, payment cards
and international phone numbers) and two loose ones (disguised email addresses, other long numbers). Strict
candidates that pass their check, such as the card checksum, are always reported. They are also examples from
which gradient-boosted trees learn how personal data looks: its digits, separators and the words before it.
Numbers without separators that fail are examples of other text. Those with separators may still be local phone
or identity numbers, which no check tells apart; for these, a list of typical forms stands in, with as much
weight as the texts' own examples. Loose candidates are reported, as kind ``other``, if the trees give them a
probability of one half or more at which at least ``precision`` of held-out examples are personal data.

Everything on documents is DataFrame expressions and Spark's own boosted trees. Spans are counted in characters,
with the end excluded, sorted by start and kind. Every example counts: three quarters of them, by a hash, fit the
trees, and the others set the threshold. Examples with equal features are one row that weighs as much. Defined results for unusual input: a null or empty text has no spans; repeated rows, missing
ids and rows that share an id are each judged by their own text; other columns are passed through, and a column
named ``spans`` is replaced.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.llm import tables
from tenantfold.runtime import cut_lineage

PRECISION = 0.95

# Kind, what a text must hold for a search to pay, and the pattern. Quantifiers are possessive where nothing that
# follows could match what they took, so that long texts need neither backtracking nor a deep stack.
STRICT = [
    ("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
]
LOOSE = [
    ("contact", r"(?i)[(\[ ]at[)\] ]", r"(?i)(?<![a-z0-9._-])[a-z0-9][a-z0-9._-]*+ ?[(\[]at[)\]] ?[a-z0-9-]++ ?(?:\.|[(\[]dot[)\]]) ?[a-z]{2,}+"),
    ("number", r"[0-9][ ().-]*[0-9]", r"(?<![0-9A-Za-z.+-])[(]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++"),
]
_ORDER = [kind for kind, *_ in STRICT] + ["other"]
_FEATURES = ["digits", "length", "groups", "dots", "dashes", "blanks", "brackets", "plus", "at", "letters", "checksum", "date", "named"]
_DATE = r"^(?:(?:19|20)[0-9]{2}([ .-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([ .-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])"
# Typical loose candidates, all made up: personal data, and what only looks like it.
_PERSONAL = [
    "555-010-4477", "(555) 010-4477", "555.010.4477", "555 010 4477", "(555)010-4477", "1-555-010-4477", "555-0104",
    "030 5550104", "0555 010447", "05 55 01 04 47", "(030) 5550 1044", "020 5550 1044",
    "900-45-6789", "900 45 6789", "900-456-789", "90 045678 9", "4111 1111 1111 1111", "4111-1111-1111-1111",
    "ann [at] mail [dot] example", "ann.lee(at)mail.example",
]
_OTHER = [
    "2024-05-17", "17.05.2024", "5-17-2024", "2024-05-17 10", "17.05.2024 10", "1999-2004", "1999 - 2004", "3.14", "1250.00",
    "1.2.3", "10.15.7", "2.0.1.3", "300.1.1.1", "10-20", "10 - 20", "3 4", "1 2 3 4 5 6 7 8", "1. 2", "(1) 2", "12 500", "12 500 000",
    "0.12345678", "4111 1111 1111 1112", "4111-1111-1111-1112",
]
_BEFORE = ["", "call ", "", "account "]
_STRETCH = 256


def _spans(text: Column, kind: str, hint: str, pattern: str) -> tuple[Column, Column]:
    """All matches of a pattern, and the stretches of text between them."""
    search = text.rlike(hint)
    return F.when(search, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), F.when(search, F.split(text, pattern, -1))


def _starts(sizes: Column) -> Column:
    """Running totals before each element, from totals of stretches, so that long arrays take near-linear time."""
    total = lambda values: F.aggregate(values, F.lit(0), lambda a, b: a + b)
    stretches = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(sizes) / _STRETCH).cast("int")),
        lambda k: total(F.slice(sizes, k * _STRETCH + 1, _STRETCH)),
    )
    return F.transform(
        sizes,
        lambda _, i: total(F.slice(stretches, 1, F.floor(i / _STRETCH).cast("int")))
        + total(F.slice(sizes, F.floor(i / _STRETCH).cast("int") * _STRETCH + 1, i % _STRETCH)),
    )


def _candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, kind, start, end, value, before) of every proposed span."""
    generators = STRICT + LOOSE
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), *(
        column.alias(f"{name}_{kind}")
        for kind, hint, pattern in generators
        for name, column in zip(("values", "gaps"), _spans(F.col("text"), kind, hint, pattern))
    )).where(F.greatest(*(F.size(F.coalesce(f"values_{kind}", F.array())) for kind, *_ in generators)) > 0)
    size = lambda kind: F.transform(f"values_{kind}", lambda v, i: F.length(v) + F.length(F.get(f"gaps_{kind}", i)))
    placed = found.select("*", *(size(kind).alias(f"sizes_{kind}") for kind, *_ in generators)).select("*", *(_starts(F.col(f"sizes_{k}")).alias(f"starts_{k}") for k, *_ in generators))

    def spans(kind: str) -> Column:
        gap = lambda i: F.get(f"gaps_{kind}", i)
        start = lambda i: F.get(f"starts_{kind}", i) + F.length(gap(i))
        return F.transform(
            f"values_{kind}",
            lambda v, i: F.struct(
                F.lit(kind).alias("kind"), start(i).alias("start"), (start(i) + F.length(v)).alias("end"),
                v.alias("value"), F.lower(F.right(gap(i), F.lit(24))).alias("before"),
            ),
        )

    every = F.flatten(F.array(*(F.coalesce(spans(kind), F.array()) for kind, *_ in generators)))
    return placed.select("doc_id", "text_hash", F.inline(every)).distinct()


def _checksum(digits: Column) -> Column:
    """Whether a string of digits passes the card checksum (Luhn)."""
    def worth(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _described(candidates: DataFrame) -> DataFrame:
    """Candidates with ``valid`` (null for loose ones) and the features of the trees."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    count = lambda pattern: F.regexp_count("value", F.lit(pattern)).cast("double")
    rows = candidates.withColumn("number", digits).withColumn("n", F.length("number"))
    small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255)
    sound = F.when(F.col("n").between(14, 19), _checksum(F.col("number"))).otherwise(False)
    return rows.withColumn("sound", sound).select(
        *candidates.columns,
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.forall(F.split("value", r"\."), small))
        .when(F.col("kind") == "card", F.col("sound"))
        .when(F.col("kind") == "phone", F.col("n").between(10, 15))
        .alias("valid"),
        F.col("n").cast("double").alias("digits"), F.length("value").cast("double").alias("length"),
        count("[0-9]+").alias("groups"), count(r"\.").alias("dots"), count("-").alias("dashes"), count(" ").alias("blanks"),
        count(r"[()\[\]]").alias("brackets"), count(r"^\+").alias("plus"), count(r"@|[(\[]at[)\]]").alias("at"),
        count("[A-Za-z]").alias("letters"), F.col("sound").cast("double").alias("checksum"),
        F.col("value").rlike(_DATE).cast("double").alias("date"),
        F.col("before").rlike(r"\b(?:e?-?mail|phone|tel|call|mobile|fax|card|account|ssn|ip|contact)\b").cast("double").alias("named"),
    )


def _typical(spark: SparkSession) -> DataFrame:
    """The typical loose candidates with their ``label``, after each of the texts in ``_BEFORE``."""
    known = [F.struct(F.lit(v).alias("value"), F.lit(y).alias("label")) for y, values in ((1.0, _PERSONAL), (0.0, _OTHER)) for v in values]
    before = F.posexplode(F.array(*map(F.lit, _BEFORE))).alias("pick", "before")
    return _described(spark.range(1).select(F.inline(F.array(*known))).select(F.lit("number").alias("kind"), "value", "label", before))


def _accepted(rows: DataFrame, precision: float) -> DataFrame:
    """Loose candidates that trees take for personal data."""
    features = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    rows = features.transform(rows)
    loose = rows.where("valid is null")
    if loose.isEmpty():
        return loose
    clear = rows.where(F.col("valid") | (~F.col("valid") & ~F.col("value").rlike("[^0-9]")))
    group = ["held_out", "label", *_FEATURES]
    known = cut_lineage(
        clear.withColumns({"held_out": F.xxhash64("value", "before") % 4 == 0, "label": F.col("valid").cast("double")})
        .groupBy(group).agg(F.count(F.lit(1)).cast("double").alias("weight")).orderBy(group)
    )
    total = known.agg(F.sum("weight")).first()[0] or 0.0
    weight = max(1.0, total / (len(_PERSONAL + _OTHER) * len(_BEFORE)))
    typical = _typical(rows.sparkSession).select((F.col("pick") % 4 == 0).alias("held_out"), *group[1:], F.lit(weight).alias("weight"))
    examples = features.transform(known.union(typical))
    trees = GBTClassifier(maxIter=10, maxDepth=3, seed=1, weightCol="weight").fit(examples.where("not held_out"))
    chance = vector_to_array("probability")[1]
    tally = trees.transform(examples.where("held_out")).groupBy(F.floor(chance * 100).alias("percent")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("n")
    )
    threshold, good, n = 101, 0, 0
    for row in tally.where("percent >= 50").orderBy(F.desc("percent")).collect():  # 51 rows at most
        good, n = good + row["good"], n + row["n"]
        if good >= precision * n:
            threshold = row["percent"]
    return trees.transform(loose).where(F.floor(chance * 100) >= threshold)


def find_personal_data(docs: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``docs`` with ``spans``: an array of (kind, start, end)."""
    rows = cut_lineage(_described(_candidates(docs.select("doc_id", "text"))))
    span = ["doc_id", "text_hash", "kind", "start", "end"]
    strict = rows.where("valid").select(span)
    loose = _accepted(rows, precision).select(*span[:2], F.lit("other").alias("kind"), "start", "end").alias("l")
    same = F.col("l.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("l.text_hash") == F.col("s.text_hash"))
    apart = loose.join(
        strict.alias("s"), same & (F.col("l.start") < F.col("s.end")) & (F.col("s.start") < F.col("l.end")), "left_anti"
    )
    order = F.array_position(F.array(*map(F.lit, _ORDER)), F.col("kind"))
    spans = strict.union(apart.distinct()).groupBy("doc_id", "text_hash").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))),
            lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
        ).alias("spans")
    )
    rest = docs.drop("spans")
    plain = tables.unclashing(rest, "doc_id", "text")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    joined = plain.join(spans.toDF("_doc", "_hash", "spans"), same, "left")
    return joined.select(*plain.columns, F.coalesce("spans", F.array())).toDF(*rest.columns, "spans")


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data: how many of each known format, their digest, and all spans."""
    found = find_personal_data(tables.documents(spark, root).select("doc_id", "text"))
    kinds = _ORDER[:-1]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, kinds),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
