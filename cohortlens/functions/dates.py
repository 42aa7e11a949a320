"""Date text as the study forms write it.

Dates arrive as text: mostly ``yyyymmdd``, sometimes ``yyyy-m-d`` or
``yyyy/m/d``; ``99`` stands for an unknown month or day (``20140399``); some
values are empty or NULL.  Parsing never raises: anything that is not a real
calendar date becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_PATTERN = r"^[0-9]{8}$"
SEPARATED_PATTERN = r"^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}$"
SENTINEL = "99"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date_text(col: Column | str) -> Column:
    """Parse ``yyyymmdd`` or ``yyyy-m-d`` (``-`` or ``/``) text to a date; otherwise NULL."""
    s = _c(col)
    compact = F.try_to_date(s, "yyyyMMdd")
    separated = F.try_to_date(F.regexp_replace(s, "/", "-"), "yyyy-M-d")
    return (
        F.when(s.rlike(COMPACT_PATTERN), compact)
        .when(s.rlike(SEPARATED_PATTERN), separated)
    )


def contains_sentinel(col: Column | str, sentinel: str = SENTINEL) -> Column:
    """True where the raw text contains the unknown-part marker anywhere (NULL stays NULL)."""
    return _c(col).contains(sentinel)


def has_unknown_part(col: Column | str) -> Column:
    """True where 99 stands as the month or the day of ``yyyymmdd`` or ``yyyy-m-d`` (``-`` or ``/``) text."""
    return _c(col).rlike(r"^[0-9]{4}(99[0-9]{2}|[0-9]{2}99|[-/]99[-/][0-9]{1,2}|[-/][0-9]{1,2}[-/]99)$")


def possible_days(col: Column | str) -> tuple[Column, Column]:
    """First and last day that date text can mean; both NULL for text that names no day, month or year.

    A readable date means itself.  In eight digits, 99 as the month stands for
    any day of the year, and 99 as the day for any day of the month.
    """
    s = _c(col)
    parsed = parse_date_text(s)
    compact = s.rlike(COMPACT_PATTERN)
    any_month = compact & (F.substring(s, 5, 2) == SENTINEL)
    any_day = compact & (F.substring(s, 7, 2) == SENTINEL)

    def day(known: int, rest: str) -> Column:
        return F.try_to_date(F.concat(F.substring(s, 1, known), F.lit(rest)), "yyyyMMdd")

    first = F.when(any_month, day(4, "0101")).when(any_day, day(6, "01")).otherwise(parsed)
    last = F.when(any_month, day(4, "1231")).when(any_day, F.last_day(day(6, "01"))).otherwise(parsed)
    return first, last


def half_year(date: Column | str) -> Column:
    """First day of the calendar half-year of a date: 1 January or 1 July."""
    d = _c(date)
    return F.make_date(F.year(d), F.when(F.month(d) < 7, 1).otherwise(7), F.lit(1))


def date_text_outcome(col: Column | str, parsed: Column | None = None) -> Column:
    """Classify date text as 'null', 'empty', 'partial', 'valid' or 'malformed'.

    'partial' is eight digits whose month or day is 99; 'valid' is a real date in
    one of the accepted layouts.  Pass ``parsed`` (``parse_date_text`` of the same
    text, already computed) to avoid parsing twice.
    """
    s = _c(col)
    parsed = parse_date_text(s) if parsed is None else parsed
    partial = s.rlike(COMPACT_PATTERN) & (
        (F.substring(s, 5, 2) == F.lit(SENTINEL)) | (F.substring(s, 7, 2) == F.lit(SENTINEL))
    )
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(F.length(s) == 0, F.lit("empty"))
        .when(partial, F.lit("partial"))
        .when(parsed.isNotNull(), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )
