"""Language identification by averaged subword embeddings and a linear softmax.

A text's subwords are the runs of three bytes within a word and one space on
either side of it, lower-cased (A-Z).  Each falls into one of ``BUCKETS``
embeddings; their average goes through a linear layer and a softmax over the
learned languages.  Both layers are trained by stochastic gradient descent on a
bounded sample of labelled texts.  A fifth of the sample sets the softmax's
temperature and the score below which a prediction counts as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from .sampling import labelled_sample
from .wordhash import slices, text_bytes

BUCKETS = 1 << 13
DIMENSIONS = 12

#: Prediction for texts without a letter.
UNDETERMINED = "und"

_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def subwords(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all texts' subwords in order, and where each text's begin."""
    text = text.fill_null("") if text.null_count else text
    spaced = pc.binary_join_element_wise(pa.scalar(" "), text, pa.scalar(" "), pa.scalar(""))
    data, offsets = text_bytes(spaced)
    letters = _LETTER[data]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(len(text) + 1, np.int64)
    within = letters[1:-1] > 0  # the middle byte is a letter, so no subword crosses two texts
    grams = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    at = np.flatnonzero(within)
    buckets = (grams[at] * np.uint32(2654435761)) >> np.uint32(33 - BUCKETS.bit_length())
    return buckets.astype(np.int64), np.searchsorted(at, offsets)


@dataclass
class LanguageModel:
    """Scores of every bucket for every language, with the calibration of their softmax."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate((np.zeros((1, len(self.bias))), np.cumsum(self.table[buckets], axis=0, dtype=np.float64)))
        sizes = np.maximum(np.diff(first), 1)[:, None]
        return np.diff(sums[first], axis=0) / sizes + self.bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _descend(x: np.ndarray, y: np.ndarray, languages: int, epochs: int = 30, batch: int = 64) -> tuple[np.ndarray, ...]:
    """Embeddings, linear layer and bias after stochastic gradient descent with a falling rate."""
    rng = np.random.default_rng(7)
    embed = rng.normal(0, 0.1, (x.shape[1], DIMENSIONS)).astype(np.float32)
    linear = rng.normal(0, 0.1, (DIMENSIONS, languages)).astype(np.float32)
    bias = np.zeros(languages, np.float32)
    for epoch in range(epochs):
        order, rate = rng.permutation(len(x)), 0.5 * (1 - epoch / epochs)
        for i in range(0, len(x), batch):
            part = x[order[i:i + batch]]
            mean = part @ embed
            error = _softmax(mean @ linear + bias)
            error[np.arange(len(part)), y[order[i:i + batch]]] -= 1
            error /= len(part)
            slope = error @ linear.T
            linear -= rate * (mean.T @ error)
            bias -= rate * error.sum(axis=0)
            embed -= 50 * rate * (part.T @ slope)  # each embedding is a small share of its text
    return embed, linear, bias


def train(labelled: DataFrame, sample_rows: int = 3000, precision: float = 0.99) -> LanguageModel:
    """Learn from ``labelled`` (id, text, lang); rows without an id or a language are left out.

    Fits on the ``sample_rows`` ids that hash lowest, one whole text each.
    Scores below ``reject_below`` are those under which fewer than
    ``precision`` of the calibration texts are right.
    """
    sample = labelled_sample(labelled, "lang", sample_rows).orderBy(F.xxhash64("id"), "id")

    def counted(batches):
        for batch in batches:
            buckets, first = subwords(batch["text"])
            rows = [np.bincount(buckets[a:b], minlength=BUCKETS) / max(b - a, 1) for a, b in zip(first[:-1], first[1:])]
            yield pa.record_batch({"lang": batch["lang"], "shares": pa.array(
                [r.astype(np.float32).tobytes() for r in rows], pa.binary())})

    rows = sample.select("lang", "text").mapInArrow(counted, "lang string, shares binary").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    x = np.stack([np.frombuffer(v.as_buffer(), np.float32) for v in rows["shares"]])
    y = np.array([languages.index(v) for v in rows["lang"].to_pylist()])
    held = np.arange(len(x)) % 5 == 4
    embed, linear, bias = _descend(x[~held], y[~held], len(languages))
    model = LanguageModel(languages, embed @ linear, bias.astype(np.float64))
    if held.any():
        logits, truth = x[held] @ model.table + model.bias, y[held]
        loss = {t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
                for t in np.geomspace(0.1, 10, 41)}
        model.temperature = float(min(loss, key=loss.get))
        scores = _softmax(logits / model.temperature)
        order = np.argsort(-scores.max(axis=1))
        right = np.cumsum((scores.argmax(axis=1) == truth)[order]) / np.arange(1, len(truth) + 1)
        good = np.flatnonzero(right >= precision)
        model.reject_below = float(scores.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return model


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, its ``score`` and whether calibration rejects it.

    Null texts and texts without a letter are ``und`` with score 0, rejected.
    """
    kept = documents.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])

    def found(batches):
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for begin, end in slices(batch.column(batch.num_columns - 1)):
                part = batch.slice(begin, end - begin)
                texts = part.column(part.num_columns - 1)
                buckets, first = subwords(texts)
                scores = _softmax(model.logits(buckets, first) / model.temperature)
                best = scores.argmax(axis=1)
                lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
                score = np.where(lettered, scores.max(axis=1), 0.0)
                yield pa.record_batch(
                    [*part.columns[:-1], pa.array(names[np.where(lettered, best, -1)], pa.string()), pa.array(score),
                     pa.array((score < model.reject_below) | ~lettered)],
                    names=[*part.schema.names[:-1], "lang_pred", "score", "rejected"])

    return kept.mapInArrow(found, f"{schema}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those whose id's checksum modulo 3 isn't 1 (the held-out ones)."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = train(rows.filter(~F.col("held_out")).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify(rows, model, keep=("doc_id", "held_out"))
