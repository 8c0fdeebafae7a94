"""Cleansing jobs: delimited lists on members and promotions, and the support-ticket export.

Each is a projection (plus, for splitting, a generator) over the whole table; none shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.catalog import read_table
from tenantfold.functions.lists import (
    affix_tokens,
    comparable_tokens,
    is_blank,
    list_contains,
    literal_split,
    split_to_rows,
    template_tokens,
    tokens_within,
)
from tenantfold.functions.tickets import parse_ticket_time, whole_minutes_between

PATH_DELIM = "_"   # agent paths: _41008_41377_
TAG_DELIM = ","    # member tag lists: slots,live


# ------------------------------------------------------------------ lists


def affix_path_tokens(spark: SparkSession, root: str, prefix: str = "1") -> DataFrame:
    """Every member's agent path with a prefix put before each non-empty token."""
    m = read_table(spark, root, "member_user")
    return m.select("tenant", "user_id", affix_tokens("proxy_link_code", PATH_DELIM, prefix).alias("proxy_link_code"))


def template_tag_tokens(spark: SparkSession, root: str, a: str = "sum(", b: str = ") ", c: str = "") -> DataFrame:
    """Every member's tag list with each non-empty token t rewritten as a + t + b + t + c."""
    m = read_table(spark, root, "member_user")
    return m.select("tenant", "user_id", template_tokens("tag_list", TAG_DELIM, a, b, c).alias("tag_list"))


def split_tags_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of each member's tag list, in order, untrimmed, empty tokens kept."""
    m = read_table(spark, root, "member_user").select("tenant", "user_id", "tag_list")
    return split_to_rows(m, "tag_list", TAG_DELIM)


def _activities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "discount_activity")


def match_tag_lists(spark: SparkSession, root: str) -> DataFrame:
    """For every member and every promotion: are the promotion's required tags all among the member's?

    The result has a row for each pair, so members are paired with all promotions; either
    side's lists are split once, before the pairing.
    """
    promotions = _activities(spark, root).select(
        F.col("activity_id").cast("int").alias("activity_id"), is_blank(F.col("tag_delim")).alias("blank"),
        comparable_tokens("required_tags", F.col("tag_delim")).alias("required"),
    )
    members = read_table(spark, root, "member_user").select("tenant", "user_id", comparable_tokens("tag_list", TAG_DELIM).alias("held"))
    matches = ~F.col("blank") & tokens_within(F.col("required"), F.col("held"))
    return members.crossJoin(promotions).select("tenant", "user_id", "activity_id", matches.alias("matches"))


def activity_eligible_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of each enabled promotion: level in its level path and tags containing its required tags.

    Members join the (activity, level) pairs of the promotion table on their level.
    """
    acts = _activities(spark, root).filter(F.col("is_enable"))
    levels = acts.select(
        "activity_id", "required_tags", "tag_delim",
        F.explode(F.filter(literal_split("level_path", PATH_DELIM), lambda t: t != F.lit(""))).alias("level_token"),
    )
    # a level qualifies when its decimal text is a token, so "07" or " 7" does not stand for level 7
    members = (read_table(spark, root, "member_user").filter(F.col("user_level_id").isNotNull())
               .withColumn("_level_text", F.col("user_level_id").cast("string")))
    joined = members.join(levels, members["_level_text"] == levels["level_token"])
    return (
        joined.filter(list_contains(F.col("required_tags"), F.col("tag_list"), F.col("tag_delim"), TAG_DELIM))
        .select(F.col("activity_id").cast("int"), "tenant", "user_id")
        .distinct()
    )


# ------------------------------------------------------------------ tickets


def clean_blank_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Tickets without an empty code or opening time; an empty resolution time becomes NULL."""
    return clean_blanks(read_table(spark, root, "ticket_raw"), ["code", "t1"], ["t2"])


def clean_blanks(df: DataFrame, required: list[str], optional: list[str]) -> DataFrame:
    """Drop rows whose required string is exactly empty (NULL is kept); empty optional strings become NULL."""
    keep = F.lit(True)
    for c in required:
        keep = keep & ~F.col(c).eqNullSafe(F.lit(""))
    return df.filter(keep).withColumns({c: F.nullif(F.col(c), F.lit("")) for c in optional})


def normalize_ticket_times(spark: SparkSession, root: str) -> DataFrame:
    """Ticket times parsed into timestamps, with ``bad`` flagging non-empty values that do not parse."""
    t = read_table(spark, root, "ticket_raw")
    p1, p2 = parse_ticket_time("t1"), parse_ticket_time("t2")

    def failed(raw: str, parsed) -> F.Column:
        return F.col(raw).isNotNull() & (F.col(raw) != F.lit("")) & parsed.isNull()

    return t.select("code", p1.alias("t1"), p2.alias("t2"), (failed("t1", p1) | failed("t2", p2)).alias("bad"))


def resolution_minutes(df: DataFrame) -> DataFrame:
    """Parse both times of cleaned tickets and add whole minutes from opening to resolution."""
    parsed = df.select("code", parse_ticket_time("t1").alias("t1"), parse_ticket_time("t2").alias("t2"))
    return parsed.withColumn("minutes", whole_minutes_between("t1", "t2"))


def ticket_resolution_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Ticket report: cleaned export, parsed times and whole minutes to resolution (NULL while open)."""
    return resolution_minutes(clean_blanks(read_table(spark, root, "ticket_raw"), ["code", "t1"], ["t2"]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) for the jobs above.


def _rewrite_tokens_sql(col: str, delim: str, token_expr: str) -> str:
    return (f"CASE WHEN strpos({col}, '{delim}') > 0 THEN array_to_string(list_transform(string_split({col}, '{delim}'), "
            f"lambda x: CASE WHEN x = '' THEN '' ELSE {token_expr} END), '{delim}') ELSE {col} END")


def _contains_sql(left: str, right: str, left_delim: str) -> str:
    return f"""CASE WHEN {left_delim} IS NULL OR length(trim({left_delim})) = 0 THEN false
         WHEN {left} IS NULL AND {right} IS NULL THEN true
         WHEN {left} IS NULL OR {right} IS NULL THEN false
         ELSE len(list_filter(list_transform(string_split(upper(trim({left})), {left_delim}), lambda x: trim(x)),
                  lambda x: x <> '' AND NOT list_contains(
                      list_transform(string_split(upper(trim({right})), ','), lambda y: trim(y)), x))) = 0 END"""


AFFIXED_PATHS_SQL = f"""
SELECT tenant, user_id, {_rewrite_tokens_sql("proxy_link_code", "_", "'1' || x")} AS proxy_link_code FROM member_user
"""

TEMPLATED_TAGS_SQL = f"""
SELECT tenant, user_id, {_rewrite_tokens_sql("tag_list", ",", "'sum(' || x || ') ' || x")} AS tag_list FROM member_user
"""

TAG_ROWS_SQL = """
SELECT tenant, user_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS tag FROM (
  SELECT tenant, user_id, string_split(tag_list, ',') AS toks FROM member_user WHERE tag_list IS NOT NULL) m,
  range(1, len(toks) + 1) t(i)
"""

TAG_MATCHES_SQL = f"""
SELECT m.tenant, m.user_id, a.activity_id, {_contains_sql("a.required_tags", "m.tag_list", "a.tag_delim")} AS matches
FROM member_user m CROSS JOIN discount_activity a
"""

ELIGIBLE_MEMBERS_SQL = f"""
SELECT DISTINCT a.activity_id, m.tenant, m.user_id
FROM discount_activity a JOIN member_user m
  ON list_contains(list_filter(string_split(a.level_path, '_'), lambda x: x <> ''), CAST(m.user_level_id AS VARCHAR))
WHERE a.is_enable AND {_contains_sql("a.required_tags", "m.tag_list", "a.tag_delim")}
"""

CLEAN_TICKETS_SQL = """
SELECT code, t1, nullif(t2, '') AS t2 FROM ticket_raw
WHERE coalesce(code <> '', true) AND coalesce(t1 <> '', true)
"""

_TICKET_PATTERN = ("'^(\\d{1,2})/(一月|二月|三月|四月|五月|六月|七月|八月|九月|十月|十一月|十二月)/(\\d{2}) "
                   "(\\d{1,2}):(\\d{2}) (上午|下午)$'")
_MONTHS_LIST = "['一月','二月','三月','四月','五月','六月','七月','八月','九月','十月','十一月','十二月']"


def _parse_sql(col: str) -> str:
    s = f"trim({col})"

    def g(i: int) -> str:
        return f"regexp_extract({s}, {_TICKET_PATTERN}, {i})"

    hour = (f"(CASE WHEN CAST({g(4)} AS INTEGER) = 12 THEN 0 ELSE CAST({g(4)} AS INTEGER) END"
            f" + CASE WHEN {g(6)} = '下午' THEN 12 ELSE 0 END)")
    return (f"CASE WHEN regexp_matches({s}, {_TICKET_PATTERN}) AND CAST({g(4)} AS INTEGER) BETWEEN 1 AND 12 "
            f"AND CAST({g(5)} AS INTEGER) BETWEEN 0 AND 59 THEN try(make_timestamp(2000 + CAST({g(3)} AS INTEGER), "
            f"list_position({_MONTHS_LIST}, {g(2)}), CAST({g(1)} AS INTEGER), {hour}, CAST({g(5)} AS INTEGER), 0)) END")


NORMALIZED_TICKETS_SQL = f"""
WITH p AS (SELECT code, t1 AS r1, t2 AS r2, {_parse_sql("t1")} AS t1, {_parse_sql("t2")} AS t2 FROM ticket_raw)
SELECT code, t1, t2,
       (r1 IS NOT NULL AND r1 <> '' AND t1 IS NULL) OR (r2 IS NOT NULL AND r2 <> '' AND t2 IS NULL) AS bad
FROM p
"""

TICKET_MINUTES_SQL = f"""
WITH c AS ({CLEAN_TICKETS_SQL}),
p AS (SELECT code, {_parse_sql("t1")} AS t1, {_parse_sql("t2")} AS t2 FROM c)
SELECT code, t1, t2, CAST(trunc(epoch(t2 - t1) / 60) AS BIGINT) AS minutes FROM p
"""
