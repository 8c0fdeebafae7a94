"""Localized 12-hour ticket times such as ``05/六月/26 3:07 下午``.

The format is ``d/<month>/yy h:mm <period>``: a one- or two-digit day, a Chinese
month name matched as a whole token, a two-digit year in the 2000s, an hour from 1
to 12, two-digit minutes and 上午 (a.m.) or 下午 (p.m.). 12 上午 is midnight and
下午 adds twelve hours to 1-11. Seconds are zero. Anything else parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chinese month names, January to December.
MONTH_NAMES = ("一月", "二月", "三月", "四月", "五月", "六月", "七月", "八月", "九月", "十月", "十一月", "十二月")
AM, PM = "上午", "下午"  # a.m. and p.m. markers

_PATTERN = (
    r"^(\d{1,2})/(" + "|".join(MONTH_NAMES) + r")/(\d{2}) (\d{1,2}):(\d{2}) (" + AM + "|" + PM + r")$"
)


def parse_ticket_time(col: str | Column) -> Column:
    """Timestamp (without zone) of a ticket time string, or NULL if it does not parse."""
    raw = F.trim(F.col(col) if isinstance(col, str) else col)
    ok = raw.rlike(_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(raw, _PATTERN, i)

    month_no = F.create_map(*[x for i, name in enumerate(MONTH_NAMES, 1) for x in (F.lit(name), F.lit(i))])
    day = part(1).try_cast("int")
    month = F.element_at(month_no, part(2))
    year = F.lit(2000) + part(3).try_cast("int")
    hour12 = part(4).try_cast("int")
    minute = part(5).try_cast("int")
    hour = F.when(hour12 == 12, F.lit(0)).otherwise(hour12) + F.when(part(6) == PM, F.lit(12)).otherwise(F.lit(0))
    valid = ok & hour12.between(1, 12) & minute.between(0, 59)
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(valid, ts)


def whole_minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (zone-free timestamps), truncated toward zero; NULL if either is NULL.

    Computed from the day-time interval ``end - start``, so no session time zone is involved.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    iv = e - s
    seconds = (
        F.extract(F.lit("DAY"), iv).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), iv) * 3600
        + F.extract(F.lit("MINUTE"), iv) * 60
        + F.extract(F.lit("SECOND"), iv)
    )
    return (seconds / F.lit(60)).cast("long")
