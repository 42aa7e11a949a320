"""Operators with exact results, against brute-force versions on small texts."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import decontamination, line_rules, range_coder, repeated_spans, source_mixing, token_files

from .texts import SPACED, frame, lower, made_up


def test_repeated_spans_match_brute_force(spark):
    texts = made_up()
    split = {i: SPACED.findall(t or "") for i, t in texts}
    first = {}
    for i in sorted(split):
        for a in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][a:a + 13]), i)
    found = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(frame(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, words in split.items():
        gone = {p for a in range(len(words) - 12) if first[tuple(words[a:a + 13])] < i for p in range(a, a + 13)}
        kept = " ".join(w for p, w in enumerate(words) if p not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(words), len(gone), kept)
    assert sum(r.n_removed for r in found.values()) > 100


def test_decontamination_matches_brute_force(spark):
    texts = made_up()
    long = [t for _, t in texts if t and len(t.split()) > 150]
    items = [("b", " ".join(long[0].split()[10:40])), ("a", " ".join(long[1].split()[:13])), ("c", "W1"), ("d", "w2 w3"),
             ("e", ""), ("f", None), (None, "w5"), ("g", "again and again again"), ("a", " ".join(long[1].split()[:13]))]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = pattern.findall(lower(text or ""))
        size = min(13, len(words))
        for a in range(len(words) - size + 1 if size and item else 0):
            windows.setdefault(tuple(words[a:a + size]), set()).add(item)
    found = decontamination.contamination(frame(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(texts)
    for i, text in texts:
        words, hit, names = pattern.findall(lower(text or "")), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if there := windows.get(tuple(words[a:a + size])):
                    hit.update(range(a, a + size))
                    names |= there
        row = found[i]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_line_rules_count_and_keep_prose(spark):
    prose = "\n".join(" ".join(f"word{i * j}" for j in range(3, 12)) + "." for i in range(20, 30))
    menu = "\n".join(f"Home {i} | News {i} | Contact {i} | More" for i in range(12))
    texts = [*made_up(), (1000, prose), (1001, menu), (1002, prose + "\nWe use cookies\n" + prose)]
    found = {r.doc_id: r for r in line_rules.clean_lines(frame(spark, texts)).collect()}
    for i, text in texts:
        words = SPACED.findall(text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        again = {p for a, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for p in (a, a + 1, a + 2)}
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    assert found[1000].kept and not found[1001].kept
    assert "cookies" not in found[1002].kept_text


def test_line_rules_know_cookies_to_eat_and_other_full_stops(spark):
    # Made-up texts: recipes about cookies, and Japanese lines.
    baked = "\n".join(f"The cookies of baker{i} need sugar{i} butter{i} spice{i} flour{i}." for i in range(12))
    japanese = "\n".join(f"これは{i}番目の 短い文です。" for i in range(40))
    notice = "\n".join(f"This website uses cookies for a{i} b{i} c{i} d{i} e{i} f{i} g{i}." for i in range(12))
    found = {r.doc_id: r.kept for r in line_rules.clean_lines(frame(spark, [(1, baked), (2, japanese), (3, notice)])).collect()}
    assert found == {1: True, 2: True, 3: False}


def test_long_texts_with_a_frequent_short_item(spark):
    words = 200_000
    found = decontamination.contamination(frame(spark, [(1, "the word " * (words // 2))]),
                                          spark.createDataFrame([("a", "word")], "item_id string, text string")).first()
    assert (found.n_words, found.n_hit, found["items"]) == (words, words // 2, ["a"])


def test_shards_beyond_the_generators_range_are_still_drawn():
    totals = np.array([3 * 10**9, 10**9, 0, 5])
    dealt = np.array([source_mixing._deal(np.random.default_rng(i), totals, 10**6) for i in range(200)])
    assert (dealt.sum(axis=1) == 10**6).all() and (dealt >= 0).all() and (dealt <= totals).all()
    assert abs(dealt[:, 0].mean() - 750_000) < 200 and 300 < dealt[:, 0].std() < 600


def test_repeated_ids_are_mixed_as_documents_of_their_own(spark, scratch):
    rows = [(7, "a b c " * 20, "s")] * 3 + [(None, "d e f", "s"), (8, None, "s"), (9, "g " * 50, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    found = source_mixing.document_mix(spark, scratch).collect()
    assert len(found) == len(rows) and all(r.taken <= 2 * r.size for r in found)
    assert sum(r.taken for r in found) == pytest.approx(1.5 * sum(r.size for r in found), abs=2)


def test_mix_reaches_targets_and_repeats_no_word_more_than_twice(spark):
    sized = spark.createDataFrame(
        [(i, None if i % 11 == 0 else f"s{i % 5}", 0 if i % 13 == 0 else i * i % 97) for i in range(300)],
        "id long, source string, size long")
    shares = source_mixing.plan_shares(sized)
    pieces = source_mixing.mix_pieces(sized, shares, block_words=16, shard_blocks=8).collect()
    assert sorted(pieces) == sorted(source_mixing.mix_pieces(sized.repartition(7), shares, block_words=16, shard_blocks=8).collect())
    taken, by_source = Counter(), Counter()
    for p in pieces:
        taken.update({(p.id, w) for w in range(p.first, p["last"])})
        by_source[p.source] += p["last"] - p.first
    assert max(taken.values()) <= 2
    assert sum(s.target for s in shares) == pytest.approx(1.5 * sum(s.size for s in shares))
    for s in shares:
        assert abs(by_source[s.source] - s.target) <= 1 and s.target <= 2 * s.size + 1e-6
    assert source_mixing.plan_shares(sized.limit(0)) == []


def test_mixed_texts_are_pieces_of_their_documents(spark):
    texts = made_up(40)
    by_id = dict(texts)
    for row in source_mixing.mix_documents(frame(spark, texts), block_words=32).collect():
        assert row.text in by_id[row.doc_id] and row.n_chars == len(row.text)


@pytest.mark.parametrize("ids", [
    np.zeros(0), np.zeros(1), np.full(140, 65535), np.random.default_rng(1).integers(0, 65536, 1200),
    np.random.default_rng(2).zipf(1.3, 4500) % 49408, np.tile(np.arange(700), 90)])
def test_coded_blocks_round_trip(ids):
    ids = ids.astype(np.uint16)
    coded = range_coder.encode_block(ids)
    assert (range_coder.decode_block(coded) == ids).all()


def test_coder_learns_from_all_three_orders():
    rng = np.random.default_rng(3)
    skewed = (rng.zipf(1.5, 50_000) % 5000).astype(np.uint16)
    phrases = np.tile(rng.integers(0, 50_000, 500), 100).astype(np.uint16)
    assert len(range_coder.encode_block(skewed)) < 0.6 * 2 * len(skewed)
    assert len(range_coder.encode_block(phrases)) < 0.2 * 2 * len(phrases)


def test_token_files_keep_a_given_order(spark, scratch):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = [(i, f"text {i}") for i in range(50)] + [(7, "text 7"), (7, "another text")]
    files = token_files.write_token_files(frame(spark, texts), path, 1, scratch, order=-F.col("doc_id") % 10)
    found = [k for r in files.orderBy("part").collect() for keys, _, _ in token_files.read_groups(r.path) for k in keys]
    assert found == sorted((i for i, _ in texts), key=lambda i: (-(i % 10), i))


def test_mix_leaves_out_rows_without_id(spark):
    known = frame(spark, made_up(12))
    both = known.union(known.withColumn("doc_id", F.lit(None).cast("long")))
    one, other = (sorted(map(str, source_mixing.mix_documents(x, block_words=32).collect())) for x in (known, both))
    assert one == other


def test_token_files_round_trip_and_notice_damage(spark, scratch):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    plain, texts, start = Tokenizer.from_file(path), sorted(made_up()), 0
    files = token_files.write_token_files(frame(spark, texts), path, 1, scratch)
    found = sorted(token_files.read_token_files(files).collect())
    for row, (i, text) in zip(found, texts, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    first = files.orderBy(F.desc("ids")).first().path
    data = bytearray(open(first, "rb").read())
    data[-20] ^= 1
    with open(first, "wb") as file:
        file.write(data)
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_groups(first))


def test_empty_tables(spark):
    none = frame(spark, made_up()).limit(0)
    assert repeated_spans.remove_repeated_spans(none).count() == 0
    assert line_rules.clean_lines(none).count() == 0
    assert source_mixing.mix_documents(none).count() == 0
    assert decontamination.contamination(none, spark.createDataFrame([], "item_id string, text string")).count() == 0


def test_mixed_texts_are_cut_without_python(spark):
    texts = [(1, " \n one two\t\tthree  four "), (2, "\u00a0a \U0001F600\U0001F600 c\x0bd\n"), (3, "x")] + made_up()[10:40]
    texts = [(i, t) for i, (_, t) in enumerate(texts)]
    mixed = source_mixing.mix_documents(frame(spark, texts), block_words=3)
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    pieces = {}
    for i, t in texts:
        begins = [m.start() for m in SPACED.finditer(t or "")]
        ends = [*begins[1:], len(t or "")]
        pieces[i] = {t} | {t[a:b] for k, a in enumerate(begins) for b in ends[k:k + 3]}
    rows = mixed.collect()
    assert len(rows) > 100 and all(r.text in pieces[r.doc_id] and r.n_chars == len(r.text) for r in rows)


def test_long_texts_are_tokenized_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.nbytes], pa.int64())})

    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    found = [r.size for r in token_files._run_in_small_batches(texts.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) >= 300 * 100_000 and max(found) < 10 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
