"""Language-model scores against a plain version, on texts made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import language_model


def _texts(n: int) -> list[str]:
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(60)]
    follow = rng.dirichlet(np.full(60, 0.05), 60)
    texts = []
    for _ in range(n):
        at, text = int(rng.integers(60)), []
        for _ in range(int(rng.integers(0, 60))):
            at = int(rng.choice(60, p=follow[at]))
            text.append(words[at].upper() if rng.random() < 0.1 else words[at] if rng.random() < 0.9 else f"n{rng.integers(999)}")
        texts.append(" \t".join(text))
    return texts


def _plainly(texts: dict, learn, known: set, weights) -> dict:
    """Scores with the given known words (others are rare) and mixture weights."""
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "END"] for i, t in texts.items()}
    count = Counter(w for i, own in tokens.items() if learn(i) for w in own)
    total, types = sum(count.values()), len(count)
    place = {w: w if w in known else "RARE" for own in tokens.values() for w in own}
    single, pair = Counter(), Counter()
    for i, own in tokens.items():
        if learn(i):
            single.update(place[w] for w in own)
            pair.update((place[a], place[b]) for a, b in zip(["END", *own], own))
    rare_total, rare_types = single["RARE"], sum(w not in known for w in count)
    out = {}
    for i, own in tokens.items():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (types + 1))) for w in own)
        score = 0.0
        for a, b in zip(["END", *own], own):
            a, p = place[a], place[b]
            after, anywhere, equal = weights[single[a].bit_length()]
            score += math.log10(after * pair[a, p] / max(single[a], 1) + anywhere * single[p] / total + equal / (len(known) + 1))
            if p == "RARE":
                score += math.log10((count[b] + 0.5) / (rare_total + 0.5 * (rare_types + 1)))
        out[i] = len(own), sum(count[w] > 0 for w in own), total, base, score
    return out


def _compare(spark, monkeypatch, vocabulary: int, common: int, share: float):
    texts = dict(enumerate([*_texts(400), None, "", "never seen before", "w1 " * 3000]))
    learn = lambda i: i % 4 != 1 and i != 402
    used = []
    kept = language_model.learn_weights
    monkeypatch.setattr(language_model, "VOCABULARY", vocabulary)
    monkeypatch.setattr(language_model, "COMMON", common)
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(language_model, "learn_weights", lambda *a: used.append(kept(*a)) or used[-1])
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language_model.score_texts(rows, (F.col("doc_id") % 4 != 1) & (F.col("doc_id") != 402)).collect()}
    count = Counter(w for i, t in texts.items() if learn(i) for w in [*re.findall(r"\S+", (t or "").lower()), "END"])
    digits = next(d for d in range(1, 64) if sum(c.bit_length() >= d for c in count.values()) < vocabulary)
    want = _plainly(texts, learn, {w for w, c in count.items() if c.bit_length() >= digits}, used[0])
    assert found.keys() == want.keys()
    for i, (tokens, known, total, base, score) in want.items():
        r = found[i]
        assert (r.learnt, r.n_tokens, r.n_known, r.train_tokens) == (learn(i), tokens, known, total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-9)
    test = [r for i, r in found.items() if i % 4 == 1 and i < 400]
    assert sum(r.score for r in test) > share * sum(r.base_score for r in test)


def test_scores_match_the_plain_version(spark, monkeypatch):
    _compare(spark, monkeypatch, 1 << 20, 10, 0.8)


def test_scores_with_a_small_vocabulary(spark, monkeypatch):
    _compare(spark, monkeypatch, 50, 1 << 10, 0.95)


def test_weights_are_the_likeliest():
    rng = np.random.default_rng(1)
    after, anywhere, n = rng.exponential(3, 500), rng.exponential(1, 500), rng.integers(1, 9, 500)
    weights = language_model.learn_weights(np.full(500, 3), n, after, anywhere)
    def likelihood(w):
        return (n * np.log(w[0] * after + w[1] * anywhere + w[2])).sum()
    best = max(likelihood((a / 50, b / 50, 1 - (a + b) / 50)) for a in range(51) for b in range(51 - a))
    assert likelihood(weights[3]) >= best - 1e-6 and abs(weights[3].sum() - 1) < 1e-9
    assert (weights[4] == weights[3]).all() and (weights[0] == 1 / 3).all()


def test_probabilities_of_all_words_add_up_to_one():
    words = language_model.Words(np.zeros(0), np.zeros(0), np.array([3, 5, 2]), np.array([4, 6, 2]))
    pairs = np.array([[1, 2, 1], [2, 3, 1], [1, 1, 0]])
    keys = np.array([[a << 32 | b for b in range(3)] for a in range(3)])
    weights = np.tile([0.5, 0.3, 0.2], (65, 1))
    for first in range(3):
        assert abs((10 ** language_model.pair_logs(keys[first], pairs[first], words, weights)).sum() - 1) < 1e-9


def test_without_training_texts_and_without_rows(spark):
    rows = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    found = language_model.score_texts(rows, F.lit(False)).collect()
    assert sorted(r.n_tokens for r in found) == [1, 3] and all(r.n_known == 0 and r.score <= 0 for r in found)
    assert language_model.score_texts(rows.limit(0), F.lit(True)).isEmpty()
