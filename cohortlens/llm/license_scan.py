"""Licences of files, from their own notices or from the nearest licence file above them.

The passages of a file that mention a licence, a copyright or a permission are
compared with whole licences, headers and short notices by the cosine of their
TF-IDF vectors.  Passages are the whole file and its comments, paragraphs,
sentences and lines, so a notice is found in one line, wrapped over several, or
as a licence text.  A file takes the licence of its most similar passage.  A
file without one inherits that of the licence file in the nearest directory
above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .license_notices import known_notices

SIMILARITY = 0.6
_MENTIONS = r"(?i)licen[sc]|copyright|permission|redistribut|creative commons|\bCC[ -]?(BY|0)\b|\bA?L?GPL"
_LICENSE_FILE = r"(?i)^(licen[sc]e|copying)([.-].*)?$"
_MARK = r"[ \t]*(?:/\*|\*|//|#|--|;|%|<!--|dnl\b|REM\b)"


def _passages(text: Column) -> Column:
    """The whole text and its comments, paragraphs, sentences and lines."""
    plain = F.regexp_replace(text, rf"(?m)^{_MARK}[/*#;%-]*", "")
    paragraphs = F.split(plain, r"\n[ \t\r]*\n")
    sentences = F.flatten(F.transform(paragraphs, lambda x: F.split(x, r"(?<=[.!?])\s+(?=\p{Lu})")))
    # Comments are what lines without a comment mark leave, and what stands between a pair of marks.
    comments = F.concat(F.split(text, rf"(?m)^(?!{_MARK})[^\n]*\n?"),
                        F.regexp_extract_all(text, F.lit(r"(?s)(/\*.*?\*/|<!--.*?-->)"), F.lit(1)))
    return F.concat(F.array(plain), comments, paragraphs, sentences, F.split(plain, "\n"))


def _words(text: Column) -> Column:
    """Lower-cased words, with versions written in one way: GPLv3, GPL v3.0 and GPL-3 are all ``gpl 3``."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), "licence", "license"), r"(\b|gpl)v\.? ?(?=\d)", "$1 ")
    return F.regexp_extract_all(F.regexp_replace(text, r"(\d)\.0\b", "$1"), F.lit(r"([\p{L}\p{N}.]*[\p{L}\p{N}])"), F.lit(1))


def scan_licenses(files: DataFrame, notices: list[tuple[str, str]] | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """``path``, ``license`` and ``inherited`` for every row of ``files`` (path, text).

    ``notices`` are pairs of a licence and a text that grants it, by default
    ``known_notices()``.  Null and empty texts have no notice of their own.
    Among equally similar passages the longest counts, then the first licence
    by name.  Files without any licence have null.  Repeated rows of a path are
    one file; a null path is left out.
    """
    spark = files.sparkSession
    notices = known_notices() if notices is None else notices
    files = files.select("path", "text").filter("path is not null")
    held = (files.filter(F.col("text").rlike(_MENTIONS)).select("path", F.explode(_passages(F.col("text"))).alias("passage"))
            .filter(F.col("passage").rlike(_MENTIONS)).select("path", _words(F.col("passage")).alias("words"))
            .select("path", F.md5(F.array_join("words", " ")).alias("passage"), "words").checkpoint())
    passages = held.select("path", "passage", F.size("words").alias("length")).distinct()
    # Equal passages are compared once, however many files hold them.
    kinds = held.groupBy("passage").agg(F.count("*").alias("n"), F.first("words").alias("words"))
    known = spark.createDataFrame([(i, *x) for i, x in enumerate(notices)], "notice int, license string, line string")

    def terms(rows: DataFrame, *keep: str) -> DataFrame:
        return rows.select(*keep, F.explode("words").alias("term")).groupBy(*keep, "term").agg(F.count("*").alias("tf"))

    of_passages = terms(kinds, "passage", "n").checkpoint()
    of_notices = terms(known.withColumn("words", _words(F.col("line"))), "notice", "license")
    # Rare terms weigh more.  A term's frequency is its share of the files' passages plus its share of the licences,
    # so weights don't depend on the number of files, and a term that only the notices have isn't taken for a rare one.
    total = held.count() or 1
    licenses = len({license for license, _ in notices}) or 1
    seen = (of_passages.select("term", (F.col("n") / total).alias("share"))
            .union(of_notices.select("term", "license").distinct().select("term", F.lit(1 / licenses)))
            .groupBy("term").agg(F.sum("share").alias("share")))
    idf = F.log(F.lit(2 + 1 / licenses) / (F.col("share") + 1 / licenses)) + 1

    def weighted(rows: DataFrame, key: str) -> DataFrame:
        """Terms of every vector of length 1; rows of a vector stay together."""
        weights = rows.join(seen, "term").select(key, "term", (F.col("tf") * idf).alias("w"))
        vectors = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"), F.collect_list(F.struct("term", "w")).alias("all"))
        return vectors.select(key, "norm", F.inline("all")).select(key, "term", (F.col("w") / F.col("norm")).alias(f"{key}_w"))

    matched = (weighted(of_passages, "passage").join(F.broadcast(weighted(of_notices, "notice")), "term").groupBy("passage", "notice")
               .agg(F.sum(F.col("passage_w") * F.col("notice_w")).alias("cosine")).filter(F.col("cosine") >= similarity)
               .join(F.broadcast(known.select("notice", "license")), "notice"))
    best = matched.groupBy("passage").agg(F.min(F.struct(-F.round("cosine", 9), F.col("license"))).alias("best"))
    order = F.struct(F.col("best.col1"), -F.col("length"), F.col("best.license").alias("license"))
    own = (passages.join(best, "passage").groupBy("path").agg(F.min(order).alias("best"))
           .select("path", F.col("best.license").alias("own")).checkpoint())

    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 1), "/")
    above = (own.filter(F.element_at(parts, -1).rlike(_LICENSE_FILE)).groupBy(folder.alias("folder"))
             .agg(F.min("own").alias("given")))
    found = files.select("path").distinct().join(own, "path", "left")
    # Files of a folder share their ancestors, so only folders meet the licence files.
    folders = found.filter("own is null").select(folder.alias("of")).distinct()
    steps = F.split("of", "/")
    levels = folders.select("of", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
    nearest = (levels.withColumn("folder", F.array_join(F.slice(F.split("of", "/"), F.lit(1), F.col("depth")), "/"))
               .join(above, "folder").groupBy("of").agg(F.max_by("given", "depth").alias("given")))
    return found.withColumn("of", folder).join(nearest, "of", "left").select(
        "path", F.coalesce("own", "given").alias("license"), (F.col("own").isNull() & F.col("given").isNotNull()).alias("inherited"))
