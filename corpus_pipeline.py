"""From raw documents to token files of a training mix.

Each stage takes the documents that the one before kept and returns documents
of the same columns; the last writes token files and returns what they hold.
Documents with a null id are left out from the near-duplicate stage on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlens.llm import decontamination, source_mixing, token_files, toxicity_grammar, weighted_minhash
from cohortlens.llm.arrays import new_shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches the threshold."""
    scored = toxicity_grammar.score(docs, toxicity_grammar.learned_grammar(spark, sf_dir))
    return scored.filter(F.col("toxicity") < toxicity_grammar.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and one row of it if it is repeated.

    Rows with a null id are left out.
    """
    kept = weighted_minhash.duplicate_groups(docs).filter("doc_id = group_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.filter("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights, in pieces of documents."""
    return source_mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files; return each piece's place, length and checksum in them.

    Pieces are written in a pseudorandom order that reruns repeat, so every
    stretch of the files holds the sources in the mix's proportions.
    """
    return token_files.read_token_files(token_files.write_token_files(
        docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1, order=F.xxhash64("doc_id", "text")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored and read again."""
    folder = new_shared_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"file://{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
