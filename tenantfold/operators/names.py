"""Account-name clashes between tenants and the rename ladder that resolves them.

Names compare ignoring case and keep their stored spelling. Lengths are UTF-8
bytes. Every source account that also exists in the target gets a new name:

* rule 0   -- a manual override, if its new name is free in both tenants;
* rules 1-7  -- for names over 12 bytes, the first ``8 - r`` and last ``r`` characters;
* rules 8-14 -- the same seven candidates followed by the suffix;
* rule 99  -- for names up to 12 bytes, the name followed by the suffix.

A candidate is usable when neither tenant holds it and, for rules 1-14, no other
long clashing name (resolved or not) yields the same candidate under the same
rule. The lowest usable rule wins. Because usability never depends on another
rule's outcome, the whole ladder is one plan: explode candidates, count them per
rule, drop taken ones, and keep the lowest rule per name.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantfold.catalog import SOURCE, TARGET, lower_key, ntz, tenant_rows
from tenantfold.functions.keys import row_hash
from tenantfold.runtime import cut_lineage

MAX_SHORT_BYTES = 12  # names longer than this (in bytes) take the truncating rules
MIN_OVERRIDE_BYTES, MAX_OVERRIDE_BYTES = 6, 12  # allowed length of a manual new name
LONG_RULES = tuple(range(1, 15))
SHORT_RULE = 99
OVERRIDE_RULE = 0


def taken_names(members: DataFrame, account_col: str = "user_account") -> DataFrame:
    """Every account of either tenant, lower-cased, once."""
    return members.select(lower_key(account_col).alias("taken")).distinct()


def find_collisions(members: DataFrame, account_col: str = "user_account", key_col: str = "user_id") -> DataFrame:
    """Pairs of a source member and a target member whose accounts are equal ignoring case."""
    src = tenant_rows(members, SOURCE).select(
        F.col(key_col).alias("source_user_id"), F.col(account_col).alias("source_account"),
        lower_key(account_col).alias("_lk"),
    )
    tgt = tenant_rows(members, TARGET).select(
        F.col(key_col).alias("target_user_id"), F.col(account_col).alias("target_account"),
        lower_key(account_col).alias("_lk"),
    )
    return src.join(tgt, "_lk").drop("_lk")


def clashing_accounts(members: DataFrame, account_col: str = "user_account") -> DataFrame:
    """Source accounts also held in the target: ``old_user_account`` (source spelling), ``lk``, ``nbytes``."""
    src = tenant_rows(members, SOURCE).select(F.col(account_col).alias("old_user_account"))
    tgt = tenant_rows(members, TARGET).select(lower_key(account_col).alias("lk"))
    return (
        src.withColumn("lk", lower_key("old_user_account"))
        .join(tgt, "lk", "left_semi")
        .dropDuplicates(["lk"])
        .withColumn("nbytes", F.octet_length("old_user_account"))
    )


def check_overrides(overrides: DataFrame) -> None:
    """Fail when a manual new name is shorter than 6 or longer than 12 bytes after trimming."""
    n = F.octet_length(F.trim(F.col("new_user_account")))
    bad = overrides.filter(
        F.col("new_user_account").isNull() | (n < MIN_OVERRIDE_BYTES) | (n > MAX_OVERRIDE_BYTES)
    ).count()
    if bad:
        raise ValueError(f"{bad} rename override(s) have a new name outside {MIN_OVERRIDE_BYTES}-{MAX_OVERRIDE_BYTES} bytes")


def override_renames(overrides: DataFrame, clashes: DataFrame, taken: DataFrame) -> DataFrame:
    """Every override row with ``applied``: its old name clashes and its new name is free."""
    check_overrides(overrides)
    ov = overrides.select("old_user_account", "new_user_account").withColumn("_lk", lower_key("old_user_account"))
    free = (
        ov.select(lower_key("new_user_account").alias("taken")).distinct()
        .join(taken, "taken", "left_anti")
        .withColumn("_free", F.lit(True))
    )
    return (
        ov.join(clashes.select(F.col("lk").alias("_lk"), F.lit(True).alias("_clash")), "_lk", "left")
        .join(free, lower_key("new_user_account") == F.col("taken"), "left")
        .select(
            "old_user_account",
            "new_user_account",
            (F.coalesce(F.col("_clash"), F.lit(False)) & F.coalesce(F.col("_free"), F.lit(False))).alias("applied"),
        )
    )


def _ladder_candidate(rule: int, name, suffix: str):
    k = rule if rule <= 7 else rule - 7
    cand = F.concat(F.left(name, F.lit(8 - k)), F.right(name, F.lit(k)))
    return cand if rule <= 7 else F.concat(cand, F.lit(suffix))


def best_candidates(clashes: DataFrame, overrides: DataFrame, taken: DataFrame, suffix: str) -> DataFrame:
    """The winning rule and new name per clashing name (``lk``), for every rule at once.

    All candidates -- the override's new name (rule 0), the fourteen truncations of a
    long name (rules 1-14) and name plus suffix for a short one (rule 99) -- go
    through one join with the taken names. Rules 1-14 also need their candidate to
    come from one long name only, counted over all long names with a partial
    aggregation. The lowest usable rule per name wins; names with no usable rule
    are absent.
    """
    check_overrides(overrides)
    name = F.col("old_user_account")
    by_override = clashes.join(
        overrides.select(lower_key("old_user_account").alias("lk"), F.col("new_user_account").alias("cand")), "lk"
    ).select("lk", F.lit(OVERRIDE_RULE).alias("rule"), "cand")
    long_cands = clashes.filter(F.col("nbytes") > MAX_SHORT_BYTES).select(
        "lk",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _ladder_candidate(r, name, suffix).alias("cand"))
                            for r in LONG_RULES])).alias("c"),
    ).select("lk", "c.rule", "c.cand")
    short_cands = clashes.filter(F.col("nbytes") <= MAX_SHORT_BYTES).select(
        "lk", F.lit(SHORT_RULE).alias("rule"), F.concat(name, F.lit(suffix)).alias("cand"))
    shared = (
        long_cands.groupBy("rule", lower_key("cand").alias("cand_lk")).count()
        .filter(F.col("count") > 1).select("rule", "cand_lk", F.lit(True).alias("_shared"))
    )
    cands = by_override.unionByName(long_cands).unionByName(short_cands).withColumn("cand_lk", lower_key("cand"))
    usable = (
        cands.join(taken, F.col("cand_lk") == F.col("taken"), "left_anti")
        .join(shared, ["rule", "cand_lk"], "left")
        .filter(F.col("_shared").isNull())
    )
    return usable.groupBy("lk").agg(F.min("rule").alias("rule"), F.min_by("cand", "rule").alias("new_user_account"))


def applied_overrides(overrides: DataFrame, clashes: DataFrame, taken: DataFrame) -> DataFrame:
    """Clashing source names settled by an override: ``lk``, ``new_user_account``."""
    return (
        override_renames(overrides, clashes, taken)
        .filter("applied")
        .select(lower_key("old_user_account").alias("lk"), "new_user_account")
        .dropDuplicates(["lk"])
    )


def _outcome(clashes: DataFrame, best: DataFrame, long_names: bool | None) -> DataFrame:
    rows = clashes
    if long_names is True:
        rows = rows.filter(F.col("nbytes") > MAX_SHORT_BYTES)
    elif long_names is False:
        rows = rows.filter(F.col("nbytes") <= MAX_SHORT_BYTES)
    out = rows.join(best, "lk", "left")
    if long_names is not None:
        out = out.filter(F.col("rule").isNull() | (F.col("rule") != OVERRIDE_RULE))
    return out.select("old_user_account", "new_user_account", F.col("rule").cast("int"))


def resolve_long_names(clashes: DataFrame, overrides: DataFrame, taken: DataFrame, suffix: str) -> DataFrame:
    """New names for clashing names over 12 bytes that no override settled (NULL name and rule if none works)."""
    return _outcome(clashes, best_candidates(clashes, overrides, taken, suffix), long_names=True)


def resolve_short_names(clashes: DataFrame, overrides: DataFrame, taken: DataFrame, suffix: str) -> DataFrame:
    """Clashing names up to 12 bytes that no override settled: the name plus the suffix if free, else NULL."""
    out = _outcome(clashes, best_candidates(clashes, overrides, taken, suffix), long_names=False)
    return out.select("old_user_account", "new_user_account")


def build_rename_map(members: DataFrame, overrides: DataFrame, suffix: str) -> DataFrame:
    """The rename map: one row per clashing source account with its new name and winning rule.

    The clashing names are checkpointed first: they feed every rule, and at scale they
    are a small fraction of all accounts.
    """
    clashes = cut_lineage(clashing_accounts(members))
    return _outcome(clashes, best_candidates(clashes, overrides, taken_names(members), suffix), long_names=None)


def audit_renames(rename_map: DataFrame) -> DataFrame:
    """One row: collisions, unresolved names, new names given twice (ignoring case), blocked."""
    counts = rename_map.agg(
        F.count(F.lit(1)).alias("collisions"),
        F.count_if(F.col("new_user_account").isNull()).alias("unresolved"),
    )
    twice = (
        rename_map.filter(F.col("new_user_account").isNotNull())
        .groupBy(lower_key("new_user_account").alias("n"))
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("duplicated"))
    )
    both = counts.unionByName(twice, allowMissingColumns=True).agg(
        F.coalesce(F.sum("collisions"), F.lit(0)).cast("long").alias("collisions"),
        F.coalesce(F.sum("unresolved"), F.lit(0)).cast("long").alias("unresolved"),
        F.coalesce(F.sum("duplicated"), F.lit(0)).cast("long").alias("duplicated"),
    )
    return both.withColumn("blocked", (F.col("unresolved") > 0) | (F.col("duplicated") > 0))


def rename_members(
    members: DataFrame,
    rename_map: DataFrame,
    as_of: datetime,
    account_col: str = "user_account",
    system_id_col: str = "user_system_id",
    updated_col: str = "last_updated_time",
) -> DataFrame:
    """New account, ``-old`` replaced by ``-new`` in the system ID (old account used), update time stamped."""
    m = rename_map.filter(F.col("new_user_account").isNotNull()).select(
        lower_key("old_user_account").alias("_lk"), F.col("new_user_account").alias("_new")
    )
    joined = members.join(m, lower_key(account_col) == F.col("_lk"), "left")
    hit = F.col("_new").isNotNull()
    out = joined.withColumns(
        {
            system_id_col: F.when(
                hit,
                F.replace(F.col(system_id_col), F.concat(F.lit("-"), F.col(account_col)), F.concat(F.lit("-"), F.col("_new"))),
            ).otherwise(F.col(system_id_col)),
            updated_col: F.when(hit, ntz(as_of)).otherwise(F.col(updated_col)),
            account_col: F.when(hit, F.col("_new")).otherwise(F.col(account_col)),
        }
    )
    return out.select(*members.columns)


def propagate_renames(df: DataFrame, account_col: str, rename_map: DataFrame) -> DataFrame:
    """Replace ``account_col`` by its new name where it matches a renamed old name (ignoring case).

    Rows without an account match nothing; a key of their own spreads them over the tasks.
    """
    apart = F.concat(F.lit("\x00"), row_hash(df).cast("string"))
    m = rename_map.filter(F.col("new_user_account").isNotNull()).select(
        lower_key("old_user_account").alias("_lk"), F.col("new_user_account").alias("_new")
    )
    return (
        df.join(m, F.coalesce(lower_key(account_col), apart) == F.col("_lk"), "left")
        .withColumn(account_col, F.coalesce(F.col("_new"), F.col(account_col)))
        .select(*df.columns)
    )
