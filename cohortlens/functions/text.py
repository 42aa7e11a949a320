"""Text cells for published reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fmt_fixed(value: Column, digits: int) -> Column:
    """Fixed-point text with ``digits`` decimals, rounding half away from zero; NULL prints 'NA'.

    ``round`` works on the decimal form of the double, so 6.25 gives 6.3; the
    decimal cast then prints exactly ``digits`` places without grouping commas.
    """
    rounded = F.round(value, digits).cast(f"decimal(38,{digits})").cast("string")
    return F.coalesce(rounded, F.lit("NA"))


def paste_label(*parts: Column | str) -> Column:
    """Concatenate parts, printing NULL as 'NA'."""
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit("NA")) for p in parts]
    return F.concat(*cols)
