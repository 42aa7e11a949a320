"""Benchmark passages in documents, found by winnowing.

Texts are lower-cased (A-Z) and cut into words of letters, digits and all
characters beyond ASCII.  Every run of ``K`` words has a hash, and of the runs
in each window of ``width`` words the one with the smallest hash is kept as a
fingerprint, the leftmost of equals.  Two texts that share ``width`` words in a
row therefore share a fingerprint at the same place in them.  Documents meet
benchmark items on fingerprints, and each hit is extended over the whole item,
word by word, so that only true matches count.

An item of fewer than ``width`` words must occur as a whole.  For such items
documents also offer every run of that many words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .columns import let, span, split_words

K = 5
WIDTH = 13

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A fingerprint's low bits hold its first word's place, the others a hash.
_PLACE_BITS = 29


def _words(text: Column) -> Column:
    return split_words(F.translate(text, _UPPER, _LOWER), _SEPARATORS)


def _prints(words: Column, length: int) -> Column:
    """Hash and place of every run of ``length`` words."""
    runs = F.slice(words, F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(0)))
    return F.transform(runs, lambda word, i: F.shiftleft(
        F.xxhash64(F.lit(length), word, *(F.get(words, i + j) for j in range(1, length))), _PLACE_BITS)
        .bitwiseOR(i.cast("long")))


def _fingerprints(words: Column, width: int) -> Column:
    """The smallest print of each window of ``width`` words."""
    inner = width - K + 1

    def smallest(prints: Column, reach: int = 1, least: Column | None = None) -> Column:
        # ``least`` holds the minimum of ``reach`` prints from each on; doubling takes few steps.
        least = prints if least is None else least
        if reach == inner:
            return F.array_distinct(F.slice(least, F.lit(1), F.greatest(F.size(prints) - (inner - 1), F.lit(0))))
        step = min(reach, inner - reach)
        return let(F.transform(least, lambda x, i: F.least(x, F.get(least, i + step))),
                   lambda wider: smallest(prints, reach + step, wider))

    return let(_prints(words, K), smallest)


def _matches(part: Column, item: Column, offset: Column, width: int) -> Column:
    """Runs (first, last) of document words that match ``item`` laid at ``offset``, long enough to count.

    ``part`` has the document's words under the item, from the document's first word at the earliest.
    """
    size, shift = F.size(item), F.least(offset, F.lit(0))
    differ = F.filter(span(size), lambda i: ~F.coalesce(F.get(part, i + shift - 1) == F.get(item, i - 1), F.lit(False)))

    def between(stops: Column) -> Column:
        found = F.transform(span(F.size(stops) - 1), lambda j: F.struct(
            (F.get(stops, j - 1) + 1 + offset).alias("first"), (F.get(stops, j) - 1 + offset).alias("last")))
        return F.filter(found, lambda r: r["last"] - r["first"] + 1 >= F.least(F.lit(width), size))

    return let(F.concat(F.array(F.lit(0)), differ, F.array(size + 1)), between)


def _parts(words: Column, hits: Column) -> Column:
    """``hits`` (key, offset, size) with the words that each of them covers instead of its size."""
    def part(hit: Column) -> Column:
        first = F.greatest(hit["offset"], F.lit(0))
        return F.struct(hit["key"].alias("key"), hit["offset"].alias("offset"),
                        F.slice(words, first + 1, hit["offset"] + hit["size"] - first).alias("part"))

    return F.transform(hits, part)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """Where items of ``benchmark`` (item_id, text) occur in ``documents`` (doc_id, text).

    Returns the documents with ``n_words``, and the matches: doc_id, item_id,
    and ``first`` and ``last`` word of every stretch of at least ``width``
    words (or of a shorter item's whole text) in common.  Null texts have no
    words, items without words or id match nothing, and an item given twice
    counts once.
    """
    items = (benchmark.filter("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("item"))
             .distinct().filter(F.size("item") > 0).withColumn("key", F.xxhash64("item_id", "item")))
    short = sorted(r[0] for r in items.select(F.size("item")).filter(F.size("item") < width).distinct().collect())
    of_item = F.when(F.size("item") >= width, _fingerprints(F.col("item"), width))
    for length in short:
        of_item = of_item.when(F.size("item") == length, _prints(F.col("item"), length))

    def placed(prints: str) -> list[Column]:
        """The hash that sides meet on, and the place."""
        return [F.shiftright(prints, _PLACE_BITS).alias("print"),
                F.col(prints).bitwiseAND((1 << _PLACE_BITS) - 1).cast("int").alias("at")]

    item_prints = (items.select("key", F.size("item").alias("size"), F.explode(of_item).alias("p")).select("key", "size", *placed("p"))
                   .withColumnRenamed("at", "item_at"))
    texts = documents.select("doc_id", "text")
    # One pass over the words of all texts; later steps read them again only where there are hits.
    printed = texts.select("doc_id", let(_words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.concat(_fingerprints(w, width), *(_prints(w, length) for length in short)).alias("prints"))).alias("of"))
    printed = printed.select("doc_id", "of.n_words", "of.prints").checkpoint()
    offsets = (printed.select("doc_id", F.explode("prints").alias("p")).select("doc_id", *placed("p"))
               .join(item_prints, "print")
               .select("doc_id", "key", (F.col("at") - F.col("item_at")).alias("offset"), "size").distinct()
               .groupBy("doc_id").agg(F.collect_list(F.struct("key", "offset", "size")).alias("hits")).checkpoint())
    counted = printed.select("doc_id", "n_words")
    matches = (texts.join(offsets, "doc_id").select("doc_id", _words(F.col("text")).alias("words"), "hits")
               .select("doc_id", F.inline(_parts(F.col("words"), F.col("hits")))).join(items, "key")
               .select("doc_id", "item_id", F.inline(_matches(F.col("part"), F.col("item"), F.col("offset"), width))))
    return counted, matches


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """For every document: words, words inside benchmark passages, the items found, and the verdict.

    A document is contaminated if a twentieth of its words or more are hit.
    """
    counted, matches = benchmark_hits(documents, benchmark, width)
    matches = matches.distinct().checkpoint()
    before = Window.partitionBy("doc_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = (matches.select("doc_id", "first", "last").distinct()
               .withColumn("until", F.coalesce(F.max("last").over(before), F.lit(0)))
               .groupBy("doc_id").agg(F.sum(F.greatest(F.lit(0), F.col("last") - F.greatest("until", F.col("first") - 1))).alias("n_hit")))
    found = matches.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    none = F.array().cast("array<string>")
    return (counted.join(covered.join(found, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
