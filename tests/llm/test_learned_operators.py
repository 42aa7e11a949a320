"""Learned and hashed operators: exact counts, sums to one, brute-force groups and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import language_id, ngram_model, toxicity_grammar, weighted_minhash

from .texts import SPACED, frame, lower, made_up


def test_word_counts_and_probabilities(spark):
    texts = made_up()
    documents = frame(spark, texts)
    train = documents.filter("doc_id % 2 = 0")
    model = ngram_model.train(train)
    counts = Counter(w for i, t in texts if i % 2 == 0 for w in [*SPACED.findall(lower(t or "")), None])
    total, kinds = sum(counts.values()), len(counts)
    assert (model.train_tokens, model.vocabulary) == (total, kinds)
    found = {r.doc_id: r for r in ngram_model.score(documents, model).collect()}
    for i, text in texts:
        words = [*SPACED.findall(lower(text or "")), None]
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(w in counts for w in words))
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
        assert found[i].score < 0
    # After any context the known words, the end and one unknown word have probability 1 together.
    vocabulary = [w for w in counts if w] + ["unheard"]
    for context in ("the", "w1", "unheard"):
        values, _, first = ngram_model.log_probabilities(model, pa.array([f"{context} {w}" for w in vocabulary] + [context]))
        after = [10 ** values[a + 1] for a in first[:-1]]
        assert sum(after) == pytest.approx(1, abs=1e-9)


def test_empty_model_scores(spark):
    documents = frame(spark, made_up(12))
    rows = ngram_model.score(documents, ngram_model.train(documents.limit(0))).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in rows)


def _shingles(text):
    words = SPACED.findall(lower(text or ""))
    return Counter(tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))) if words else Counter()


def _edited_family(count=240, size=400, seed=5):
    """Made-up copies of one text, each edited so that two are similar at about 0.69; every sixth edits the one before, at 0.84."""
    rng = random.Random(seed)
    base, texts = [f"w{i}" for i in range(size)], []
    for i in range(count):
        words = list(texts[-1] if i % 6 == 5 else base)
        for at in rng.sample(range(size // 8), 7):
            words[at * 8 + 4] = f"edit{i}-{at}"
        texts.append(words)
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize("texts", [made_up(150), _edited_family()], ids=["mixed", "edited family"])
def test_groups_match_all_pairs(spark, texts):
    bags = {i: _shingles(t) for i, t in texts}
    group = {i: i for i in bags}
    for i in bags:
        for j in bags:
            if i < j and (bags[i] | bags[j]).total() and (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total():
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = {r.doc_id: r.group_id for r in weighted_minhash.duplicate_groups(frame(spark, texts)).collect()}
    assert found == group and len(set(group.values())) < len(group) - 10


def test_signatures_estimate_weighted_similarity():
    texts = pa.array(["a b c d e " * 4 + "f g h i j k l m", "a b c d e " * 6 + "f g h i j k x y z"])
    owner, hashes, counts, _ = weighted_minhash.shingles(texts)
    one, other = weighted_minhash.signatures(owner, hashes, counts, 2, 4000)
    bags = [_shingles(t.as_py()) for t in texts]
    assert (one == other).mean() == pytest.approx((bags[0] & bags[1]).total() / (bags[0] | bags[1]).total(), abs=0.04)


# Made-up languages and insults, so that nothing but the given labels can be learned.
_SYLLABLES = {"aa": ["ba", "lo", "ti", "ne"], "bb": ["gru", "och", "wek", "ta"], "cc": ["é", "ño", "pli", "su"]}


def _spoken(rng, lang, size):
    return " ".join("".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 3))) for _ in range(size))


def test_held_out_languages(spark):
    rng = random.Random(5)
    rows = [(i, lang, _spoken(rng, lang, rng.randint(5, 40))) for i, lang in enumerate(rng.choices(list(_SYLLABLES), k=400))]
    rows += [(900, None, None), (901, "aa", ""), (902, "bb", "12 !!")]
    data = spark.createDataFrame(rows, "id long, lang string, text string")
    model = language_id.train(data.filter("id % 3 <> 1"))
    found = {r.id: r for r in language_id.identify(data, model, keep=("id",)).collect()}
    assert np.mean([found[i].lang_pred == lang for i, lang, _ in rows[:400] if i % 3 == 1]) > 0.97
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())


def test_held_out_toxicity(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words, toxic = _spoken(rng, rng.choice(list(_SYLLABLES)), 40).split(), int(i % 6 == 0)
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zork", "murk" + rng.choice(["ba", "gru", "é"])]))
        rows.append((i, " ".join(words), toxic))
    rows += [(1000, None, None), (1001, "", 0)]
    data = spark.createDataFrame(rows, "id long, text string, toxic int")
    grammar = toxicity_grammar.train(data.filter("id % 3 <> 1"))
    found = {r.id: r.toxicity for r in toxicity_grammar.score(data, grammar).collect()}
    assert all((found[i] >= toxicity_grammar.THRESHOLD) == bool(toxic) for i, _, toxic in rows[:900])
    assert found[1000] < 0.5 and found[1001] < 0.5


@pytest.mark.parametrize("before, after, path", [
    ("", "", "plain"), ("you are such an ", "", "aimed"), ("he is not an ", "", "denied"),
    ("they said he is an ", "", "reported"), ("i will kill ", " and you", "threat"), ("not one of us is a ", "", "plain")])
def test_clause_paths(before, after, path):
    clause, filler = f"{before}zork{after}", "and then some more words " * 60
    assert toxicity_grammar.clause_paths(clause, [(len(before), len(before) + 4)]) == [path]
    # Words far from the match count as well; only negation wears off.
    far = f"{before}{filler}zork{after}"
    at = far.index("zork")
    assert toxicity_grammar.clause_paths(far, [(at, at + 4)]) == ["aimed" if path == "denied" else path]


def test_threats_count_without_an_entry_of_the_lexicon():
    grammar = toxicity_grammar.Grammar({})
    threat = 4
    assert grammar.features("Fine weather. I will kill you! Bye.")[threat] > 0
    for text in ("I will not kill you.", "He said I will kill you.", "They kill time. Thank you.", "", None):
        assert grammar.features(text)[threat] == 0
