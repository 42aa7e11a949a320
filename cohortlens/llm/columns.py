"""Column expressions shared by the text operators that run on built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: Words between white space, for ``regexp_extract_all``.
SPACED_WORDS = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for a row, even where ``use`` repeats it for every element."""
    return F.transform(F.array(value), lambda held: use(held))[0]


def span(last: Column) -> Column:
    """The numbers 1 to ``last``; none if ``last`` is below 1."""
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def find_words(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``; null texts have none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({pattern})"), F.lit(1))


def split_words(text: Column, separators: str) -> Column:
    """The pieces between matches of ``separators``; null texts have none.  Faster than ``find_words``."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")
