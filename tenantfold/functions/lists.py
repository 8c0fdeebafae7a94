"""Delimiter-encoded lists such as agent paths (``_41963_4196_``) and tag lists (``slots,live``).

Delimiters are literal text, never patterns, and empty tokens are kept, so
``_a__b_`` has the tokens ``'' a '' b ''``. A list that does not contain its
delimiter is a single token; the rewriting functions leave such a value as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(value: str | Column) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def _lit(value: str | Column | None) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _quoted(delim: str | Column) -> Column:
    """A regular expression matching ``delim`` literally."""
    if isinstance(delim, Column):
        return F.concat(F.lit("\\Q"), F.replace(delim, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.lit("\\Q" + delim.replace("\\E", "\\E\\\\E\\Q") + "\\E")


def literal_split(col: str | Column, delim: str | Column) -> Column:
    """All tokens of ``col`` split on the literal ``delim``, empty tokens kept."""
    return F.split(_as_col(col), _quoted(delim), -1)


def _rewrite_tokens(col: str | Column, delim: str, fn, single_token: bool = False) -> Column:
    c = _as_col(col)
    rewritten = F.array_join(
        F.transform(literal_split(c, delim), lambda t: F.when(t == F.lit(""), t).otherwise(fn(t))),
        delim,
    )
    if single_token:
        return rewritten
    return F.when(F.instr(c, delim) > 0, rewritten).otherwise(c)


def shift_path_ids(col: str | Column, offset: int | Column, delim: str = "_", single_token: bool = False) -> Column:
    """Add ``offset`` to every ID of a path; a path without the delimiter is unchanged.

    With ``single_token`` a bare ID such as ``41963`` is shifted too (an empty value
    stays empty). A non-numeric token raises an error rather than being silently dropped.
    """
    off = _lit(offset).cast("long")

    def shift(t: Column) -> Column:
        as_long = t.try_cast("long")
        return F.when(as_long.isNull(), F.raise_error(F.concat(F.lit("non-numeric path token: "), t))).otherwise(
            (as_long + off).cast("string")
        )

    return _rewrite_tokens(col, delim, shift, single_token)


def affix_tokens(col: str | Column, delim: str, text: str, side: str = "before") -> Column:
    """Put ``text`` before (default) or after every non-empty token."""
    if side not in ("before", "after"):
        raise ValueError("side must be 'before' or 'after'")
    txt = F.lit(text if text is not None else "")
    if side == "before":
        return _rewrite_tokens(col, delim, lambda t: F.concat(txt, t))
    return _rewrite_tokens(col, delim, lambda t: F.concat(t, txt))


def template_tokens(col: str | Column, delim: str, a: str | None, b: str | None, c: str | None) -> Column:
    """Rewrite every non-empty token ``t`` as ``a + t + b + t + c``; a NULL part counts as empty."""
    pa, pb, pc = (F.lit(p if p is not None else "") for p in (a, b, c))
    return _rewrite_tokens(col, delim, lambda t: F.concat(pa, t, pb, t, pc))


def comparable_tokens(col: str | Column, delim: str | Column) -> Column:
    """The tokens of a list, trimmed and in upper case. The list is split first: a delimiter may be a letter."""
    return F.transform(literal_split(col, delim), lambda t: F.upper(F.trim(t)))


def tokens_within(left: Column, right: Column) -> Column:
    """True when every non-empty token of ``left`` is in ``right``; two NULLs give true, exactly one gives false."""
    every = F.forall(left, lambda t: (t == F.lit("")) | F.array_contains(right, t))
    return F.when(left.isNull() & right.isNull(), F.lit(True)).otherwise(F.coalesce(left.isNotNull() & right.isNotNull() & every, F.lit(False)))


def is_blank(delim: Column) -> Column:
    return delim.isNull() | (F.length(F.trim(delim)) == 0)


def list_contains(
    left: str | Column,
    right: str | Column,
    left_delim: str | Column,
    right_delim: str | Column = ",",
) -> Column:
    """True when every token of ``left`` occurs in ``right``, trimmed and ignoring case.

    Empty left tokens always match. A blank or NULL left delimiter gives false;
    two NULL lists give true and exactly one NULL list gives false.
    """
    ld = _lit(left_delim)
    within = tokens_within(comparable_tokens(left, ld), comparable_tokens(right, right_delim))
    return F.when(is_blank(ld), F.lit(False)).otherwise(within)


def split_to_rows(df, col: str, delim: str, pos_col: str = "pos", token_col: str = "tag"):
    """One row per token of ``col`` (in order, untrimmed, empty tokens kept); NULL lists give no rows.

    A blank delimiter is refused; a list without the delimiter gives one row.
    """
    if delim is None or delim == "":
        raise ValueError("a delimiter is required")
    rows = df.filter(F.col(col).isNotNull())
    others = [c for c in df.columns if c != col]
    return rows.select(*others, F.posexplode(literal_split(col, delim)).alias(pos_col, token_col))
