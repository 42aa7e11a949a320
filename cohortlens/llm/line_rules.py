"""Line-first quality rules.

Each line of a text must pass rules of its own: it ends like prose or is long
enough to be prose, it isn't navigation (menus, bars, lists of links), it isn't
boilerplate, few of its characters are symbols, and it doesn't repeat an
earlier line.  Lines that fail go.  A text is rejected if it loses more than
half of its words with them, if it has too few words, or if it is mostly made
of repeated phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .columns import SPACED_WORDS, let, split_words

_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "[#*$%&|<>]"
_SEPARATORS = "[|»›•]"

#: Marks that end a line of prose: of Latin, Chinese and Japanese, Arabic and Indic scripts.
_LINE_END = r"[.!?:;,…»”\"')\]。！？：；，、．｡」』）】》؟؛،۔।॥][\x20\x09-\x0D]*$"

#: Phrases of page furniture, in lower case; they start where a word starts.
BOILERPLATE = (
    r"©|\b(?:cookie (policy|notice|settings|preferences|consent)|(we|site|website|accept|reject)( all| uses?)? cookies|use of cookies"
    r"|verwende[nt] cookies|utilis\w+ des cookies|utiliza\w* cookies|all rights reserved|terms of (use|service)|privacy policy|javascript|subscribe to|sign up|log ?in\b"
    r"|click here|read more|share this|powered by|newsletter|alle rechte vorbehalten|datenschutz"
    r"|tous droits réservés|todos los derechos reservados)"
)

MIN_WORDS = 50
MOST_REPEATED = 0.5
LEAST_KEPT = 0.5


def _word_characters(text: Column) -> Column:
    return F.length(F.translate(text, _SPACES, ""))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose; lines without words pass."""
    def fails(words: Column) -> Column:
        punctuated = (words >= 8) | line.rlike(_LINE_END)
        navigation = (words > 1) & (_count(line, _SEPARATORS) * 5 >= words)
        symbols = _count(line, _SYMBOLS) * 10 > F.length(line)
        return ~punctuated | navigation | symbols | F.lower(line).rlike(BOILERPLATE)

    return (F.trim(line) == "") | ~let(F.size(F.split(line, " ")), fails)


def _repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that the text has twice or more."""

    def covered(places: Column) -> Column:
        # Each place adds the words up to the next one, three at most.
        steps = F.transform(places, lambda p, i: F.least(
            F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def places(windows: Column) -> Column:
        def twice(ordered: Column) -> Column:
            marked = F.transform(ordered, lambda x, i: F.when(
                (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]), x["i"]))
            return let(F.array_sort(F.array_compact(marked)), covered)

        pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(F.sort_array(pairs), twice))

    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    windows = F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return let(windows, places)


def _measured(text: Column) -> Column:
    """All counts of a text in one struct."""
    def of_lines(lines: Column) -> Column:
        distinct = F.array_distinct(lines)
        kept = F.array_join(F.filter(distinct, line_passes), "\n")
        return F.struct((F.size(lines) - F.size(distinct)).alias("n_dup_lines"), kept.alias("kept_text"))

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(SPACED_WORDS))
    return F.struct(
        let(split_words(text, _SPACE), lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        _word_characters(text).alias("word_chars"),
        _count(text, _SYMBOLS).alias("n_symbols"),
        let(lines, of_lines).alias("l"))


def clean_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``kept_text`` (the lines that pass), what was counted, and the verdict ``kept``.

    Null texts count as empty: they have no words and aren't kept.  Columns of
    the same names as the new ones are replaced.
    """
    counts = ("w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words")
    found = documents.withColumn("_of", _measured(F.coalesce(F.col(text), F.lit(""))))
    new = {"kept_text", "base_failed", "kept", *(c.split(".")[-1] for c in counts)}
    found = found.select(*(c for c in documents.columns if c not in new), F.col("_of.l.kept_text").alias("kept_text"),
                         *(F.col(f"_of.{c}").cast("long").alias(c.split(".")[-1]) for c in counts))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = _word_characters(F.col("kept_text"))
    return (found.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= LEAST_KEPT * F.col("word_chars"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return clean_lines(documents).drop("text", "kept_text")
