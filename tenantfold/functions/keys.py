"""Key arithmetic used when one tenant's keys are moved above the other's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_STEP = 10000  # keys are shifted in whole multiples of this step


def offset_from_max(max_key: Column, step: int = DEFAULT_STEP) -> Column:
    """Largest key plus one step, rounded half-up to a multiple of the step.

    ``((max + 1.5 * step) div step) * step``; with no key at all the offset is one step.
    """
    half = step + step // 2
    shifted = max_key.cast("long") + F.lit(half).cast("long")
    rounded = shifted - (shifted % F.lit(step).cast("long"))  # integer division, truncating like ``div``
    return F.coalesce(rounded, F.lit(step).cast("long"))


def shift_key(col: str | Column, offset: int | Column) -> Column:
    """``col + offset`` in 64 bits; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return c.cast("long") + off.cast("long")


def shift_embedded_id(code: str | Column, key: str | Column, offset: int | Column) -> Column:
    """Replace every ``-<key>`` in ``code`` with ``-<key + offset>``.

    The key has no terminator inside the code, so an occurrence that starts a longer
    number is replaced too. The unshifted key of the same row is used; a NULL key
    leaves the code as it is.
    """
    c = F.col(code) if isinstance(code, str) else code
    k = (F.col(key) if isinstance(key, str) else key).cast("long")
    off = offset if isinstance(offset, Column) else F.lit(offset)
    replaced = F.replace(c, F.concat(F.lit("-"), k.cast("string")), F.concat(F.lit("-"), (k + off.cast("long")).cast("string")))
    return F.when(k.isNull(), c).otherwise(replaced)


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of the whole row.

    Added as the last range-partitioning key, it splits a value shared by a large
    share of the rows over several range partitions (identical rows stay together).
    """
    return F.xxhash64(*[F.col(c) for c in df.columns])
