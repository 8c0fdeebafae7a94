"""Data-quality checks run before a merge: orphans, account clashes inside a tenant, broken paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantfold.catalog import lower_key
from tenantfold.functions.lists import literal_split


def orphan_rows(facts: DataFrame, key_col: str, members: DataFrame, member_key: str = "user_id") -> DataFrame:
    """Fact rows (repeats kept) whose key has no member of the same tenant."""
    m = members.select("tenant", F.col(member_key).alias("_mk"))
    return facts.join(m, (facts["tenant"] == m["tenant"]) & (F.col(key_col) == F.col("_mk")), "left_anti")


def shared_accounts(members: DataFrame, account_col: str = "user_account") -> DataFrame:
    """(tenant, lower-cased account) pairs held by more than one member."""
    return (
        members.groupBy("tenant", lower_key(account_col).alias("account_key"))
        .agg(F.count(F.lit(1)).alias("members"))
        .filter(F.col("members") > 1)
    )


def path_problems(members: DataFrame, path_col: str = "proxy_link_code", key_col: str = "user_id",
                  parent_col: str = "parent_id", delim: str = "_") -> DataFrame:
    """Members whose agent path is missing or disagrees with their own and parent keys.

    The first problem that applies: ``null``, ``empty``, ``no_delimiter``,
    ``last_not_self`` (last non-empty token is not the member's key) and
    ``parent_mismatch`` (a positive parent that is not the token before it).
    """
    path = F.col(path_col)
    toks = F.filter(literal_split(path, delim), lambda t: t != F.lit(""))
    last = F.try_element_at(toks, F.lit(-1))
    prev = F.when(F.size(toks) >= 2, F.try_element_at(toks, F.lit(-2)))
    key_txt = F.col(key_col).cast("string")
    parent_txt = F.col(parent_col).cast("string")
    problem = (
        F.when(path.isNull(), "null")
        .when(path == "", "empty")
        .when(F.instr(path, delim) == 0, "no_delimiter")
        .when(last.isNull() | (last != key_txt), "last_not_self")
        .when((F.col(parent_col) > 0) & (prev.isNull() | (prev != parent_txt)), "parent_mismatch")
    )
    return members.select("tenant", key_col, problem.alias("problem")).filter(F.col("problem").isNotNull())
