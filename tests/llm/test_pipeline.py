"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

from .texts import SPACED, made_up

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_repeated_documents_count_once_in_the_mix(spark):
    texts = [(i, t) for i, t in made_up(60) if t and len(t.split()) >= 20]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in texts]
    docs = spark.createDataFrame(rows + rows[:10] * 3 + [(None, "no id", "en", "s0", 5)], COLUMNS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").checkpoint()
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and set(ids) <= {i for i, _ in texts}

    taken = Counter()
    for r in corpus_pipeline.mix_sources(spark, kept, "").collect():
        taken[r.doc_id] += len(SPACED.findall(r.text))
    sizes = {i: len(SPACED.findall(t)) for i, t in texts}
    assert taken and all(taken[i] <= 2 * sizes[i] for i in taken)


def test_every_stage_runs_and_tokens_come_back(spark, scratch):
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in made_up(60)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(rows[0][0], 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b", rows[30][1])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert found and {r.doc_id for r in found} <= {r[0] for r in rows}
    assert rows[30][0] not in {r.doc_id for r in found}
    ordered = sorted(found, key=lambda r: r.start)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(ordered, ordered[1:]))
