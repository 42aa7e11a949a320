"""Small study folders made for a test: given rows for some extracts, empty tables for the others."""

from __future__ import annotations

from cohortlens.sources.tables import EXTRACT_SCHEMAS


def write_study(spark, folder: str, **tables) -> str:
    """Write each extract; rows are dicts, and columns they leave out are NULL."""
    for name, schema in EXTRACT_SCHEMAS.items():
        columns = [part.split()[0] for part in schema.split(",")]
        rows = [tuple(row.get(c) for c in columns) for row in tables.pop(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    assert not tables, f"unknown extracts: {', '.join(tables)}"
    return folder
