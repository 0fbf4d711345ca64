"""Corpus operators on small documents, against plain Python and exact expectations.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import (components, language_id, minhash_dedup, mixing, packing, quality_rules, token_counts,
                            toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "stone river lamp green walk seven paper cloud music table north bread candle garden silver window".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(n))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 120)
    changed = base.split()
    changed[60] = "other"
    return {1: base, 2: base.upper(), 3: " ".join(changed), 4: prose(2, 120), 5: None, 6: "", 7: " \n\t",
            8: "one two", 9: "One  TWO", 10: prose(3, 12_000), 11: prose(4, 30) + "\n" + prose(4, 30) + "\nü\u00a0#|#"}


def frame(spark, texts, extra=()):
    rows = [(i, t, "en", f"s{i % 3}", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_match_brute_force(spark, texts):
    sets = {}
    for i, text in texts.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} if len(w) > 3 else ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: r for r in minhash_dedup.near_duplicates(frame(spark, texts)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert component[3] == 1 and component[9] == 8


def test_links_between_copies_that_are_unlike_their_hub(spark, monkeypatch):
    """Copies of one text with different edits, most pairs near the limit; also with buckets split into blocks."""
    rng = random.Random(5)
    base, copies = prose(9, 150).split(), {}
    for i in range(60):
        words_of_copy = list(base)
        for at in rng.sample(range(150), rng.randint(1, 6)):
            words_of_copy[at] = f"edit{i}x{at}"
        copies[i] = " ".join(words_of_copy)
    sets = {i: {tuple(t.split()[k:k + 4]) for k in range(147)} for i, t in copies.items()}
    component = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert len(set(component.values())) > 1
    for members in (2048, 40, 4):
        monkeypatch.setattr(components, "BLOCK_MEMBERS", members)
        found = minhash_dedup.near_duplicates(frame(spark, copies)).collect()
        assert {r.doc_id: r.component_id for r in found} == component


def test_pipeline_compares_runs_of_five_words(spark):
    """Six scattered edits in 250 words leave a similarity above 0.8 on four words and below it on five."""
    base = [f"w{i}" for i in range(250)]
    edited = [f"edit{i}" if i % 40 == 20 else w for i, w in enumerate(base)]
    documents = frame(spark, {1: " ".join(base), 2: " ".join(edited)})
    assert minhash_dedup.near_duplicates(documents).where("kept").count() == 1
    assert corpus_pipeline.drop_near_duplicates(spark, documents, "").count() == 2


def test_quality_counts_match_plain_python(spark, texts):
    found = {r.doc_id: r for r in quality_rules.judge_quality(frame(spark, texts)).collect()}
    for i, text in texts.items():
        w = words(text)
        runs = [tuple(w[k:k + 8]) for k in range(len(w) - 7)]
        often = collections.Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (r.base_failed and r.kept)


def test_quality_rejects_an_outlier_of_its_group_only(spark):
    rows = {i: prose(i, 80) for i in range(60)}
    rows[60] = " ".join(w + "%%%" for w in prose(60, 80).split())
    found = {r.doc_id: r.kept for r in quality_rules.judge_quality(frame(spark, rows)).collect()}
    assert [i for i, kept in found.items() if not kept] == [60]


def test_quality_rejects_words_said_again_at_once(spark):
    rows = {i: prose(i, 80) for i in range(60)}
    rows[60] = " ".join(" ".join([w] * 6) for w in prose(60, 20).split())
    found = {r.doc_id: r for r in quality_rules.judge_quality(frame(spark, rows)).collect()}
    assert not found[60].base_failed and [i for i, r in found.items() if not r.kept] == [60]


def test_quality_estimates_match_numpy(spark):
    """One refinement of a group's estimate: mean and covariance of the three quarters of its rows nearest to it."""
    rng = np.random.default_rng(6)
    names, size = quality_rules.VECTOR, len(quality_rules.VECTOR)
    rows = {g: rng.normal(size=(400, size)) @ rng.normal(size=(size, size)) + rng.normal(size=size) for g in "ab"}
    vectors = spark.createDataFrame([(g, *map(float, x)) for g, group in rows.items() for x in group], ["group", *names])
    start = spark.createDataFrame([(g, *[0.0] * size) for g in rows], ["group", *[f"m{i}" for i in range(size)]])
    plain = sum(((F.col(x) - F.col(f"m{i}")) ** 2 for i, x in enumerate(names)), F.lit(0.0))
    for r in quality_rules._refined(vectors, plain, start).collect():
        group = rows[r.group]
        near = group[np.argsort((group ** 2).sum(1))[:int(quality_rules.CORE * len(group))]]
        factor = np.linalg.cholesky(np.cov(near.T, bias=True) + quality_rules.FLOOR * np.eye(size))
        assert np.allclose([r[f"m{i}"] for i in range(size)], near.mean(0))
        assert np.allclose([r[f"l{i}{j}"] for i in range(size) for j in range(i + 1)], factor[np.tril_indices(size)])


def test_languages_of_held_out_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.document_languages(spark, sf001).join(documents.select("doc_id", "lang"), "doc_id")
    right, total = found.where("held_out and lang is not null").agg(
        F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total
    odd = spark.createDataFrame([(1, None, "en", "a", 0), (2, "12 ...", None, None, 0)], SCHEMA)
    rows = language_id.predict_languages(documents.union(odd), F.col("lang").isNotNull()).where(
        "doc_id in (1, 2) and lang_pred = 'und'").collect()
    assert len(rows) == 2 and all(r.score == 0 for r in rows)


def test_toxicity_of_held_out_texts(spark):
    """Insults are two made-up words, so the test needs no real ones."""
    rng = random.Random(5)
    rows, labels = {}, []
    for i in range(600):
        bad = i % 6 == 0
        text = prose(i, 40).split()
        for word in rng.sample(["zorgle", "fnuck", "brimpt"], 2) if bad else []:
            text.insert(rng.randrange(40), word)
        rows[i] = " ".join(text)
        if i % 2 == 0 or i % 3 == 0:
            labels.append((i, int(bad)))
    rows[600], rows[601] = None, ""
    found = {r.doc_id: r for r in toxicity.score_toxicity(
        frame(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert {i for i, r in found.items() if not r.kept} == {i for i in range(600) if i % 6 == 0}
    assert all(0 <= r.severity <= toxicity.GRADES for r in found.values())
    none = toxicity.score_toxicity(frame(spark, rows), spark.createDataFrame([], "doc_id long, toxic int"))
    assert none.where("not kept").isEmpty()


def test_schedule_stays_within_one_block_of_the_weights():
    weights = mixing.whole_weights({"a": 3, "b": 1.7, "c": 0.2, "d": 9})
    done = dict.fromkeys(weights, 0)
    order = mixing.one_period(weights)
    for slot, (source, block) in enumerate(order, 1):
        assert block == done[source]
        done[source] += 1
        assert all(abs(done[s] - slot * w / len(order)) < 1 for s, w in weights.items())
    assert done == weights


def test_mixing_places_every_document_once(spark, texts):
    rows = [(i % 50, prose(i, 40), None, None if i % 4 == 0 else f"s{i % 4}", 0) for i in range(200)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), {"s1": 2.0, None: 1.0}, block_bytes=500)
    found = mixed.collect()
    assert sorted(r.text for r in found) == sorted(r[1] for r in rows)
    sources = collections.defaultdict(set)
    for r in found:
        sources[r.slot].add(r.source)
    assert all(len(s) == 1 for s in sources.values())


def test_boundaries_pad_least():
    import itertools

    import numpy as np
    lengths, counts = np.array([1, 2, 5, 6, 11, 30]), np.array([5, 1, 4, 4, 2, 1])
    cost = {ends: sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths.tolist(), counts.tolist()))
            for ends in itertools.combinations(lengths.tolist(), 3) if ends[-1] == 30}
    assert cost[tuple(packing.best_boundaries(lengths, counts, 3))] == min(cost.values())


def test_batches_keep_the_budget(spark, texts):
    packed = packing.pack(frame(spark, texts), packing.word_count(F.col("text")), buckets=4, batch_tokens=300)
    rows = packed.collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(words(t)) for i, t in texts.items()}
    batches = collections.defaultdict(list)
    for r in rows:
        assert r.n_tokens <= r.padded_to
        batches[r.padded_to, r.batch].append(r.place)
    for (padded, _), places in batches.items():
        assert sorted(places) == list(range(len(places)))
        assert len(places) == 1 or len(places) * padded <= 300


def test_batches_are_measured_in_tokens(spark, tmp_path):
    """A long text without spaces is one word but many tokens."""
    texts = {1: "river" * 400, 2: prose(1, 30)}
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    count = token_counts._tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: count([t])[0] for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in packing.packed_documents(spark, str(tmp_path)).collect()} == want
    stored = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.n_tokens for r in corpus_pipeline.pack_batches(spark, stored, "").collect()} == want


def test_token_counts_reuse_the_cache(spark, texts, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    rows = texts | {12: "a <|endoftext|> b", 13: texts[1]}
    cache = f"{tmp_path}/cache"
    for _ in range(2):
        found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in
                 token_counts.count_tokens(frame(spark, rows), path, cache).collect()}
        assert found == {i: (len((t or "").encode()), len(model.encode(t or "", add_special_tokens=False).ids))
                         for i, t in rows.items()}
        assert spark.read.parquet(cache).count() == len({t or "" for t in rows.values()})


def test_token_counts_of_missing_and_repeated_ids(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(None, "one two three", "en", "a", 0), (1, "one", "en", "a", 0), (1, prose(1, 50), "en", "a", 0)]
    found = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), path, f"{tmp_path}/cache").collect()
    count = token_counts._tokenizer(path)
    assert sorted((r.n_bytes, r.n_tokens) for r in found) == sorted((len(r[1]), *count([r[1]])) for r in rows)


def test_empty_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert minhash_dedup.near_duplicates(empty).isEmpty()
    assert quality_rules.judge_quality(empty).isEmpty()
    assert language_id.predict_languages(empty, F.lit(True)).isEmpty()
    assert toxicity.score_toxicity(empty, labels).isEmpty()
    assert mixing.mix_sources(empty).isEmpty()
    assert packing.pack(empty, packing.word_count(F.col("text"))).isEmpty()


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path, texts):
    """The documents have extra columns named like those that the stages add."""
    rows = {i: prose(i, 60) for i in range(40)} | {100: prose(7, 60), 101: "too short", 102: None}
    documents = frame(spark, rows).withColumn("slot", F.lit("x")).withColumn("kept", F.lit(False)).withColumn("id", F.lit(1))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == documents.columns
    assert {r.doc_id for r in docs.collect()} == set(range(40))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 40


def test_few_labels_and_one_long_text(spark):
    """Too few labelled texts for evidence; a long text is cut in training only."""
    rows = [(i, f"text number {i} " + ("awful" if i % 2 else "fine")) for i in range(8)] + [(8, "awful " * 100_000), (9, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(documents, labels).collect()
    assert len(found) == 10 and all(r.kept for r in found)


@pytest.mark.parametrize("weights, whole", [
    ({"a": 2, "b": 1}, {"a": 2, "b": 1}), ({"a": 9999, "b": 1}, {"a": 9999, "b": 1}), ({"a": 0.3, "b": 0.25}, {"a": 6, "b": 5})])
def test_sources_keep_their_share_for_long(weights, whole):
    assert mixing.whole_weights(weights) == whole
    period = [source for source, _ in mixing.one_period(whole)]
    total, taken = sum(whole.values()), dict.fromkeys(whole, 0)
    for slot in range(1, 100_001):
        taken[period[(slot - 1) % total]] += 1
        assert all(abs(taken[s] * total - slot * w) < total for s, w in whole.items())


def test_mixing_replaces_columns_of_the_same_name(spark):
    rows = spark.createDataFrame([(i, "a", "x", 5, 6, 7) for i in range(4)],
                                 "doc_id long, source string, text string, block int, slot int, _mix int")
    found = mixing.mix_sources(rows).collect()
    assert len(found) == 4 and {r.block for r in found} == {0}


def test_null_lengths_count_as_none(spark):
    rows = spark.createDataFrame([(1, None), (2, 5), (None, 3)], "doc_id long, n long")
    assert sorted(r.n_tokens for r in packing.pack(rows, F.col("n")).collect()) == [0, 3, 5]


def test_pieces_add_up_to_whole_texts():
    """Texts made up of letters, odd white space, quotes and the tokenizer's own special string."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    rng = random.Random(3)
    parts = ["a", "The", "'s", "'", "12", "é", "漢字", "😀", " ", " ", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1c", "\x85",
             "<|endoftext|>", "<|", ".", "...", "word" * 30]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)]
    count = token_counts._tokenizer(path)
    assert isinstance(count, token_counts.PieceCounts)
    small = token_counts.PieceCounts(count.count, limit=20)
    want = [len(model.encode(t, add_special_tokens=False).ids) for t in texts]
    assert count(texts) == want
    assert [n for i in range(0, 3000, 100) for n in small(texts[i:i + 100])] == want


def test_new_words_are_counted_without_encoding_each():
    """Made-up words in common characters go straight to the tokenizer's model; only the others are encoded."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    encoded = []

    def encode(texts):
        encoded.extend(texts)
        return [len(model.encode(t, add_special_tokens=False).ids) for t in texts]

    rng = random.Random(5)
    parts = ["'s", "'re", "'x", "'", "ß", "Øre", "ñ", "×", "ω", "Жук", "かな", "漢字", "7", "42", "_", "$%", "\n", "\n\n", " ", "in", "The"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(2000)]
    texts += ["x<|endoftext|>", "नमस्ते", "½", "a\tb"]
    count = token_counts.PartCounts(model, ["<|endoftext|>"], encode, limit=50)
    want = [len(model.encode(t, add_special_tokens=False).ids) for t in texts]
    assert [n for i in range(0, len(texts), 100) for n in count(texts[i:i + 100])] == want
    assert set(encoded) == {t for t in texts if "×" in t} | set(texts[-4:])
