"""Canonical patient keys.

Extracts write the patient number with or without leading zeros.  The
canonical form left-pads the text with zeros to a fixed width; text that is
already as long or longer is kept whole (``lpad`` alone would truncate it).
Numbers are cast through ``long`` first so that ``123.0`` becomes ``0000000123``
rather than ``00000123.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

PATID_WIDTH = 10


def canonical_id(col: Column | str, width: int = PATID_WIDTH, dtype: DataType | None = None) -> Column:
    """Zero-pad a patient key to ``width`` characters, never truncating; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (FractionalType, IntegralType)):
        c = c.try_cast("long")
    s = c.cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))
