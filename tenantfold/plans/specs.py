"""What each table of the platform means to a merge: keys, paths, codes, accounts, measures.

Parquet has no primary key, unique index or auto-increment, so these roles are
declared here instead of being read from a catalog. Tables that nobody declared get
their roles by column names, which mean the same all over the platform.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    name: str
    pk: str
    shift_cols: tuple[str, ...] = ()          # keys and foreign keys moved by the offset
    path_cols: tuple[str, ...] = ()           # '_'-delimited ID paths moved by the offset
    code_cols: tuple[tuple[str, str], ...] = ()  # (code column, key column embedded as '-<key>')
    account_cols: tuple[str, ...] = ()        # columns holding member accounts
    new_ids: str | None = None                # 'above' / 'below' the target's IDs, or None to keep
    sum_keys: tuple[str, ...] = ()            # business key of an additive table
    sum_cols: tuple[str, ...] = ()            # measures of an additive table
    period_col: str | None = None             # timestamp whose month names the monthly tables


REPORT_MEASURES = ("ios_download_count", "an_download_count", "ios_member_count", "an_member_count", "h5_member_count")

SPECS: dict[str, TableSpec] = {
    "member_user": TableSpec(
        "member_user", "user_id", shift_cols=("user_id", "parent_id"), path_cols=("proxy_link_code",),
        account_cols=("user_account",),
    ),
    "member_level": TableSpec("member_level", "member_level_id"),
    "commission_settlement": TableSpec(
        "commission_settlement", "id", shift_cols=("member_id", "parent_id"), path_cols=("proxy_link_code",),
        account_cols=("member_account",), new_ids="below",
    ),
    "recharge_order": TableSpec(
        "recharge_order", "id", shift_cols=("user_id",), code_cols=(("order_code", "user_id"),),
        account_cols=("user_account",), new_ids="above", period_col="creation_time",
    ),
    "withdraw_order": TableSpec(
        "withdraw_order", "id", shift_cols=("user_id",), code_cols=(("order_code", "user_id"),),
        account_cols=("user_account",), new_ids="above", period_col="creation_time",
    ),
    "download_report": TableSpec(
        "download_report", "id", sum_keys=("bundle_version_id", "report_date"), sum_cols=REPORT_MEASURES,
        new_ids="above",
    ),
}

# Column names with the same meaning in every table of the platform ("platfrom" is how it spells them).
KEY_COLUMNS = ("user_id", "member_id", "parent_id", "task_id")
PATH_COLUMNS = ("proxy_link_code",)
ACCOUNT_COLUMNS = ("user_account", "member_account")
CODE_COLUMNS = ("order_code", "recharge_order_code", "platfrom_order_code")  # each embeds the row's user_id


def named_columns(text: str | None, columns: list[str]) -> tuple[str, ...]:
    """The columns that a comma list such as ``,a,b,`` names, in any case; none if the table lacks one of them."""
    by_name = {c.lower(): c for c in columns}
    wanted = [name.strip().lower() for name in (text or "").split(",") if name.strip()]
    return tuple(by_name[name] for name in wanted) if all(name in by_name for name in wanted) else ()


def described(name: str, columns: list[str]) -> TableSpec:
    """The roles that the column names of an undeclared table give them. A table with an ``id`` gets new ones."""
    present = lambda names: tuple(c for c in columns if c.lower() in names)
    key, surrogate = present(("user_id",)), present(("id",))
    return TableSpec(
        name, surrogate[0] if surrogate else columns[0], shift_cols=present(KEY_COLUMNS), path_cols=present(PATH_COLUMNS),
        code_cols=tuple((code, key[0]) for code in present(CODE_COLUMNS)) if key else (), account_cols=present(ACCOUNT_COLUMNS),
        new_ids="above" if surrogate else None, period_col=next(iter(present(("creation_time",))), None),
    )


_PERIOD = re.compile(r"^(?P<base>.+)_(?P<period>\d{6})$")


def logical_name(table: str) -> tuple[str, str | None]:
    """``schema.name_YYYYMM`` to (``name``, ``YYYYMM``); the period is None for plain tables."""
    name = table.split(".", 1)[1] if "." in table else table
    m = _PERIOD.match(name)
    if m:
        return m.group("base"), m.group("period")
    return name, None
