"""Column-name repair for raw extracts.

Extracts come with upper-case names, dots, blanks and repeated headers.  Names
are turned into lower snake case and made unique by position, so that Spark
never reads a dot as field access and ``PATID`` and ``patid`` cannot collide.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame


def snake_case(name: str) -> str:
    """Lower snake case: camel humps split, runs of other characters become one underscore."""
    s = re.sub(r"([a-z])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    if not s:
        s = "x"
    if s[0].isdigit():
        s = "x" + s
    return s


def unique_names(names: Sequence[str]) -> list[str]:
    """Make names unique: the first keeps its name, later clashes get _2, _3, ..."""
    out: list[str] = []
    seen: dict[str, int] = {}
    taken = set()
    for n in names:
        if n not in taken:
            out.append(n)
            taken.add(n)
            seen.setdefault(n, 1)
            continue
        k = seen.get(n, 1) + 1
        while f"{n}_{k}" in taken:
            k += 1
        seen[n] = k
        out.append(f"{n}_{k}")
        taken.add(f"{n}_{k}")
    return out


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique lower snake case (a metadata-only projection)."""
    return df.toDF(*unique_names([snake_case(c) for c in df.columns]))
