"""Column profiles: completeness, numeric summaries and text statistics.

Counts, moments and text lengths of all columns of a table come from one
aggregate over the table.  Quantiles and distinct counts need the values
themselves: the table is unpivoted into long (table, variable, value) rows
and grouped by variable, so the number of Spark jobs does not grow with the
number of columns.  Quantiles use the rank scan, which holds no per-group value map, so
columns with millions of distinct values are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from cohortlens.operators.quantiles import exact_quantiles, qcol

PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
NUMERIC_STATS = ("mean", "sd", "p0", "p25", "p50", "p75", "p100")
TEXT_STATS = ("min_len", "max_len", "n_empty", "n_whitespace", "n_unique")
PROFILE_COLUMNS = ("table_name", "variable", "kind", "rows", "n_missing", "complete_rate",
                   *NUMERIC_STATS, *TEXT_STATS)


def _long(df: DataFrame, table: str, cols: Sequence[str], cast: str) -> DataFrame:
    """(table_name, variable, value) rows, produced in the same single pass over the table."""
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast(cast).alias("value"))
                            for c in cols])).alias("_kv"),
    ).select("table_name", "_kv.variable", "_kv.value")


def _wide_stats(name: str, df: DataFrame, ncols: Sequence[str], tcols: Sequence[str]) -> DataFrame:
    """One pass over the table: per-column counts, moments and text lengths, unpivoted to rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in ncols:
        v = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__sd")]
    for c in tcols:
        ln = F.length(c)
        aggs += [F.count(c).alias(f"{c}__n"), F.min(ln).alias(f"{c}__min"), F.max(ln).alias(f"{c}__max"),
                 F.sum(F.when(ln == 0, 1).otherwise(0)).alias(f"{c}__empty"),
                 F.sum(F.when((ln > 0) & F.col(c).rlike(r"(?U)^\s+$"), 1).otherwise(0)).alias(f"{c}__ws")]
    one = df.agg(*aggs)

    def cell(c, kind):
        num = kind == "number"
        return F.struct(
            F.lit(c).alias("variable"), F.lit(kind).alias("kind"), F.col(f"{c}__n").cast("long").alias("_n"),
            (F.col(f"{c}__mean") if num else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"{c}__sd") if num else F.lit(None).cast("double")).alias("sd"),
            *[(F.lit(None) if num else F.col(f"{c}__{k}")).cast("long").alias(out)
              for k, out in (("min", "min_len"), ("max", "max_len"), ("empty", "n_empty"), ("ws", "n_whitespace"))])

    cells = [cell(c, "number") for c in ncols] + [cell(c, "text") for c in tcols]
    return one.select(F.lit(name).alias("table_name"), F.col("_rows").cast("long").alias("rows"),
                      F.explode(F.array(*cells)).alias("_s")).select("table_name", "rows", "_s.*")


def profile_tables(tables: Sequence[tuple[str, DataFrame]], quantile_method: str = "scan") -> DataFrame:
    """Profile every numeric and string column of every (name, DataFrame) pair.

    One row per (table_name, variable).  Numbers: mean, sample sd, p0..p100 by
    linear interpolation.  Text: min/max length in characters, empty,
    whitespace-only and distinct counts.  Fields of the other kind are NULL.
    Counts and moments come from one aggregate per table; only the quantiles
    and distinct counts need the values in long form.
    """
    stats, nums, texts = [], [], []
    for name, df in tables:
        ncols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
        tcols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not ncols and not tcols:
            continue
        stats.append(_wide_stats(name, df, ncols, tcols))
        if ncols:
            nums.append(_long(df, name, ncols, "double"))
        if tcols:
            texts.append(_long(df, name, tcols, "string"))
    out = _union(stats)
    keys = ["table_name", "variable"]
    if nums:
        qs = exact_quantiles(_union(nums), keys, "value", PROBS, method=quantile_method)
        out = out.join(qs.select(*keys, *[F.col(qcol(q)).alias(f"p{int(q * 100)}") for q in PROBS]), keys, "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(f"p{int(q * 100)}") for q in PROBS])
    if texts:
        uniq = (_union(texts).where(F.col("value").isNotNull()).select(*keys, "value").distinct()
                .groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("_u")))
        out = out.join(uniq, keys, "left")
    else:
        out = out.withColumn("_u", F.lit(None).cast("long"))
    text = F.col("kind") == "text"
    return out.select(
        "table_name", "variable", "kind", "rows",
        (F.col("rows") - F.col("_n")).cast("long").alias("n_missing"),
        F.try_divide(F.col("_n").cast("double"), F.col("rows").cast("double")).alias("complete_rate"),
        "mean", "sd", *[f"p{int(q * 100)}" for q in PROBS], "min_len", "max_len", "n_empty", "n_whitespace",
        F.when(text, F.coalesce("_u", F.lit(0))).cast("long").alias("n_unique"))


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 5) -> DataFrame:
    """Equal-width histograms of numeric columns: (variable, bin, lower, upper, count).

    The ranges of all columns come from one aggregate, and all counts from a
    second pass.  The top edge falls in the last bin, and a constant column puts
    every value in bin 0.  Every bin is listed, with 0 where empty.
    """
    values = {c: F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in columns}
    ranges = df.agg(*[F.struct(F.min(v), F.max(v)).alias(c) for c, v in values.items()]).first()
    grid, cells = [], []
    for name, value in values.items():
        low, high = ranges[name]
        if low is None:
            continue
        width = (high - low) / bins
        grid += [(name, k, low + k * width, low + k * width + width) for k in range(bins)]
        place = F.least(F.floor((value - F.lit(low)) / F.lit(width)), F.lit(bins - 1)) if width else F.lit(0)
        cells.append(F.struct(F.lit(name).alias("variable"), F.when(value.isNotNull(), place).cast("int").alias("bin")))
    table = df.sparkSession.createDataFrame(grid, "variable string, bin int, lower double, upper double")
    if not cells:
        return table.withColumn("count", F.lit(0).cast("long"))
    counts = df.select(F.inline(F.array(*cells))).where("bin IS NOT NULL").groupBy("variable", "bin").agg(
        F.count(F.lit(1)).alias("count"))
    return table.join(counts, ["variable", "bin"], "left").fillna(0, ["count"])


def distributions(df: DataFrame, bins: int = 5, top: int = 4, leave_out: Sequence[str] = ()) -> DataFrame:
    """Histograms of all numeric columns and the ``top`` most frequent values of all text columns.

    Numeric columns have ``bins`` bins of equal width from ``lo`` to ``hi``,
    which hold ``lo < value <= hi``, the first one also its ``lo``; a constant
    column has one.  Text values rank by frequency, then by code point, as
    ``level``.  ``share`` is of the rows with a value; NULL and NaN are none.
    Columns without a value have no rows.  The table is read twice, whatever
    its number of columns: for the ranges, and for all counts together.
    """
    spark = df.sparkSession
    fields = [f for f in df.schema.fields if f.name not in leave_out]
    texts = [f.name for f in fields if isinstance(f.dataType, StringType)]
    numbers = {f.name: F.nanvl(F.col(f.name).cast("double"), F.lit(None)) for f in fields if isinstance(f.dataType, NumericType)}
    row = df.agg(*[F.count(c).alias(c) for c in texts],
                 *[F.struct(F.count(v), F.min(v), F.max(v)).alias(c) for c, v in numbers.items()]).first()
    rows_with = {c: row[c] for c in texts} | {c: row[c][0] for c in numbers}

    def cell(name, position, level):
        return F.struct(F.lit(name).alias("variable"), position.alias("position"), level.alias("level"))

    cells, grid = [cell(c, F.lit(None).cast("int"), F.col(c)) for c in texts if rows_with[c]], []
    for name, value in numbers.items():
        count, least, most = row[name]
        if not count:
            continue
        edges = [least + k * (most - least) / bins for k in range(bins)] + [most]
        used = bins if least < most else 1
        grid += [(name, k + 1, edges[k], edges[k + 1] if used > 1 else most) for k in range(used)]
        position = sum(((value > F.lit(edge)).cast("int") for edge in edges[1:bins]), F.lit(1))
        cells.append(cell(name, F.when(value.isNotNull(), position), F.lit(None).cast("string")))
    shape = "variable string, position int, lo double, hi double, level string, n long, share double"
    if not cells:
        return spark.createDataFrame([], shape)

    counts = (df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
              .where("position IS NOT NULL OR level IS NOT NULL")
              .groupBy("variable", "position", "level").agg(F.count(F.lit(1)).alias("n")))
    totals = F.create_map(*[F.lit(x) for item in rows_with.items() for x in item])
    binned = spark.createDataFrame(grid, "variable string, position int, lo double, hi double").join(
        counts.where("position IS NOT NULL").drop("level"), ["variable", "position"], "left")
    ranked = counts.where("position IS NULL").withColumn("position", F.row_number().over(
        Window.partitionBy("variable").orderBy(F.desc("n"), "level"))).where(F.col("position") <= top)
    found = binned.unionByName(ranked, allowMissingColumns=True).withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    return found.select("variable", "position", "lo", "hi", "level", "n", (F.col("n") / totals[F.col("variable")]).alias("share"))
