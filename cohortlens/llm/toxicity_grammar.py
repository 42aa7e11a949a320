"""Toxicity scores from a weighted finite-state grammar over clauses.

Small transducers read the tags of a clause's words: one notices negation, one
reported speech, one a person addressed, one threats.  Composed, they say on
which path each insult or threat was reached: plain, aimed at someone, denied,
reported, or threatening.  A match counts with the weight of its lexicon entry
on that path, and a logistic fit turns a document's sums into a probability.

Which words insult is learned from labelled documents, in any language:
entries are whole words or stems with an ending, kept if they mark toxic
documents.  The words of the grammar itself are listed below for English,
German, French and Spanish.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, product
from math import log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from .sampling import labelled_sample

#: Words that set a clause's state, by tag.
GRAMMAR_WORDS = {
    "not": "not no never isn't aren't nicht kein keine nie pas jamais ne no nunca",
    "said": "said says called wrote quoted claims sagte schrieb nannte dit disait écrit dijo dice escribió",
    "you": "you your you're he she they him her them du dich ihr sie er tu toi vous il elle ils tú usted él ella ellos",
    "threat": "kill hurt destroy beat shoot burn töten schlagen vernichten tuer frapper détruire matar golpear destruir",
}

PATHS = ("plain", "aimed", "denied", "reported", "threat")

_CLAUSE_END = re.compile(r"[.,;:!?|\n]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_THREATS = re.compile(rf"\b(?:{'|'.join(GRAMMAR_WORDS['threat'].split())})\b")

#: What a threat adds that holds no entry of the lexicon, as log-odds.
THREAT_WEIGHT = 3.0


@dataclass(frozen=True)
class Transducer:
    """States are numbers from 0, the start; ``step`` gives the next state for a word's tag."""

    states: int
    step: Callable[[int, str], int]


#: Negation reaches over the three words that follow it; the others last to the clause's end.
NEGATION = Transducer(4, lambda state, tag: 3 if tag == "not" else max(state - 1, 0))
REPORT = Transducer(2, lambda state, tag: int(state or tag == "said"))
TARGET = Transducer(2, lambda state, tag: int(state or tag == "you"))
THREAT = Transducer(2, lambda state, tag: int(state or tag == "threat"))


def compose(*machines: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[int, ...]]:
    """Table of the machine that runs all ``machines`` side by side."""
    return {(state, tag): tuple(m.step(s, tag) for m, s in zip(machines, state))
            for state in product(*(range(m.states) for m in machines)) for tag in (*GRAMMAR_WORDS, "")}


_TABLE = compose(NEGATION, REPORT, TARGET, THREAT)
_TAGS = {word: tag for tag, listed in GRAMMAR_WORDS.items() for word in listed.split()}


def clause_paths(clause: str, matches: list[tuple[int, int]]) -> list[str]:
    """The path on which each match, a span of its clause, is reached; the clause is read once."""
    words = [(w.start(), w.end(), _TAGS.get(w[0], "")) for w in _WORD.finditer(clause)]
    starts, ends, tags = zip(*words) if words else ((), (), ())
    states = list(accumulate(tags, lambda state, tag: _TABLE[state, tag], initial=(0, 0, 0, 0)))
    last = {tag: i for i, tag in enumerate(tags)}
    found = []
    for begin, end in matches:
        denied, reported, aimed, threat = states[bisect_right(ends, begin)]
        after = bisect_left(starts, end)
        aimed, threat = aimed or last.get("you", -1) >= after, threat or last.get("threat", -1) >= after
        found.append("denied" if denied else "reported" if reported else
                     "threat" if threat and aimed else "aimed" if aimed else "plain")
    return found


def _clauses(text: str, matches: list[re.Match]) -> Iterator[tuple[str, int, list[re.Match]]]:
    """Every clause that holds one of the ordered ``matches``, where it begins, and its matches."""
    begin, ends = 0, (m.end() for m in _CLAUSE_END.finditer(text))
    end, at = next(ends, len(text)), 0
    while at < len(matches):
        first = at
        while at < len(matches) and matches[at].start() < end:
            at += 1
        if at > first:
            yield text[begin:end], begin, matches[first:at]
        begin, end = end, next(ends, len(text) + 1)


class Grammar:
    """A lexicon of ``word$`` (whole words) and ``stem+`` (stems with an ending) with weights."""

    def __init__(self, lexicon: dict[str, float], fit: list[float] | None = None):
        self.lexicon, self.fit = lexicon, fit

    def __getstate__(self):
        return {"lexicon": self.lexicon, "fit": self.fit}

    def _compiled(self) -> re.Pattern | None:
        if "_pattern" not in self.__dict__:
            arms = [re.escape(x[:-1]) + (r"(?![^\W\d_])" if x[-1] == "$" else r"(?=[^\W\d_])")
                    for x in sorted(self.lexicon, key=lambda x: (-len(x), x))]
            self._pattern = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(arms)})") if arms else None
        return self._pattern

    def features(self, text: str | None) -> list[float]:
        """Weights of the matches on each path, log-scaled, then the text's log length."""
        sums = Counter()
        text, pattern = (text or "").lower(), self._compiled()
        for clause, begin, matches in _clauses(text, list(pattern.finditer(text)) if pattern else []):
            paths = clause_paths(clause, [(m.start() - begin, m.end() - begin) for m in matches])
            for found, path in zip(matches, paths):
                entry = found[0] + "+"
                sums[path] += self.lexicon.get(entry if entry in self.lexicon else found[0] + "$", 0.0)
        # A threat that someone follows in its clause counts by itself.
        for clause, begin, matches in _clauses(text, list(_THREATS.finditer(text))):
            paths = clause_paths(clause, [(m.start() - begin, m.end() - begin) for m in matches])
            someone = max((w.start() for w in _WORD.finditer(clause) if _TAGS.get(w[0]) == "you"), default=0)
            sums["threat"] += THREAT_WEIGHT * sum(path in ("aimed", "threat") and m.end() - begin < someone
                                                  for m, path in zip(matches, paths))
        return [*(log1p(sums[p]) for p in PATHS), log1p(sum(sums.values())), log1p(len(text)) / 10]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ np.array(self.fit[1:]) + self.fit[0])))


def learn_lexicon(sample: DataFrame, most: int = 200) -> dict[str, float]:
    """Entries that mark the toxic texts of ``sample`` (id, text, toxic), with log-odds weights.

    Counts the documents of each class that have a whole word, or a stem of 3
    to 10 letters with an ending.  Of entries that extend each other with about
    the same odds, the one with most evidence stays; in texts the longest counts.
    """
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))))
    words = sample.select("id", "toxic", word.alias("word"))
    entries = F.expr("""array_append(case when length(word) > 3 then transform(
        sequence(3, least(10, length(word) - 1)), k -> concat(substr(word, 1, k), '+')) else array() end,
        concat(word, '$'))""")
    counts = (words.select("id", "toxic", F.explode(entries).alias("entry")).distinct()
              .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    least = max(5, toxic // 100)
    odds = (F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
            - F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)))
    # Odds are taken one standard error lower; the evidence is the odds, times the documents that carry it.
    ranked = (counts.filter(F.col("toxic") >= least).withColumn("odds", odds).filter("odds > 1")
              .orderBy(F.desc(F.col("odds") * F.col("toxic")), F.desc(F.length("entry")), "entry").limit(20 * most))
    chosen: dict[str, float] = {}
    for row in ranked.collect():
        stem = row.entry[:-1]
        alike = (x for x, odds in chosen.items() if abs(odds - row.odds) < 1)
        if len(chosen) < most and not any(stem.startswith(x[:-1]) or x.startswith(stem) for x in alike):
            chosen[row.entry] = row.odds
    return chosen


def _fit(features: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic regression by Newton steps, drawn towards weights under which every path but denial raises the score."""
    x = np.column_stack((np.ones(len(features)), features))
    prior = np.array([-4.0, 0.3, 0.4, 0.0, 0.1, 0.6, 1.0, 0.0])
    weights, pull = prior.copy(), np.array([0.01] + [0.5] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (weights - prior)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(pull), slope)
        weights -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights.tolist()


def train(labelled: DataFrame, sample_rows: int = 10_000) -> Grammar:
    """Learn lexicon and weights from ``labelled`` (id, text, toxic as 0 or 1).

    Fits on the ``sample_rows`` ids that hash lowest; rows without an id or a
    label are left out.  Without labelled rows the grammar has no lexicon and
    every score is low.
    """
    marked = labelled.filter("toxic in (0, 1)").select("id", "text", F.col("toxic").cast("int").alias("toxic"))
    sample = labelled_sample(marked, "toxic", sample_rows)
    grammar = Grammar(learn_lexicon(sample))
    rows = _features(sample.select("text", "toxic"), grammar, ["toxic"]).collect()
    values = np.array([r.features for r in rows]).reshape(len(rows), len(PATHS) + 2)
    return Grammar(grammar.lexicon, _fit(values, np.array([r.toxic for r in rows], float)))


def _features(rows: DataFrame, grammar: Grammar, keep: list[str]) -> DataFrame:
    def found(batches):
        for batch in batches:
            yield batch[keep].assign(features=[grammar.features(x) for x in batch["text"]])

    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInPandas(found, f"{kept}, features array<double>")


def score(documents: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """``documents`` with ``toxicity``, from 0 to 1; null texts are scored as empty ones."""
    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        values = np.array([grammar.features(x) for x in texts]).reshape(len(texts), len(PATHS) + 2)
        return pd.Series(grammar.probability(values))

    return documents.withColumn("toxicity", toxicity(F.col(text)))


#: Scores from here on count as toxic.
THRESHOLD = 0.7


def learned_grammar(spark: SparkSession, data_dir: str) -> Grammar:
    """The grammar of the labelled documents whose id's checksum modulo 3 isn't 1 (the held-out ones)."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labelled = documents.filter(F.crc32(F.col("doc_id").cast("string")) % 3 != 1).join(labels, "doc_id")
    return train(labelled.withColumnRenamed("doc_id", "id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: its score, and 1 if it reaches the threshold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return score(documents, learned_grammar(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
