"""Day arithmetic on DateType columns.

Offsets are whole days as ``int``: ``date_add`` keeps a DateType result, unlike the
``dateadd`` SQL form that returns a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_shift(date: Column, days) -> Column:
    """``date`` moved by a signed number of days (an int or an integer column)."""
    if isinstance(days, int):
        return F.date_add(date, days) if days else date
    return F.date_add(date, days.cast("int"))


def date_from_parts(year, month, day) -> Column:
    """A date from year, month and day (ints or integer columns). Under ANSI mode an
    impossible date raises instead of becoming NULL."""
    def part(v):
        return F.lit(int(v)) if isinstance(v, int) else v.cast("int")

    return F.make_date(part(year), part(month), part(day))


def next_day(date: Column) -> Column:
    return F.date_add(date, 1)


def end_date_fallback(start: Column, end: Column | None = None, days_supply: Column | None = None) -> Column:
    """The first known end: the recorded end, else start plus days of supply, else the next day."""
    options = []
    if end is not None:
        options.append(end)
    if days_supply is not None:
        options.append(F.date_add(start, days_supply.cast("int")))
    options.append(next_day(start))
    return F.coalesce(*options) if len(options) > 1 else options[0]


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def day_span(start: Column, end: Column) -> Column:
    """Days from start to end, both counted."""
    return F.datediff(end, start) + 1
