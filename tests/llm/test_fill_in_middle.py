"""Rearranged texts against a plain version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from ledgerflow.llm import fill_in_middle
from ledgerflow.llm.wordhash import text_blocks


def _plainly(doc_id, text) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_match_the_plain_version(spark):
    rng = random.Random(5)
    letters = "abcXYZ  \n.é漢😀<PSM>" + "k" * 8
    shared = "".join(rng.choices(letters, k=6000))
    texts = [None, "", " ", "word", "é", "<", "a <P> b", "<P", "S>", "x" * 5000, "😀" * 3000, shared, shared,
             "begin " + shared + " end", "ab cd " * 40_000]
    texts += ["".join(rng.choices(letters, k=rng.randrange(1500))) for _ in range(300)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id here", "x", 1), (11, shared, "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    out = fill_in_middle.rearrange(documents)
    found = out.withColumn("back", fill_in_middle.restored(out.output, out.form)).collect()
    want = sorted((str(i), *map(str, _plainly(i, t))) for i, t, *_ in rows)
    assert sorted((str(r.doc_id), *map(str, (r.n, r.form, r.prefix_chars, r.middle_chars, r.output))) for r in found) == want
    assert all(r.back == r.text for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearrange(documents.limit(0)).isEmpty()


def test_shared_passages_share_chunks():
    rng = np.random.default_rng(2)
    passage = "".join(map(chr, rng.integers(97, 123, 20_000)))
    texts = [passage, "some other words " + passage]
    (_, data, offsets), = text_blocks(texts)
    starts = fill_in_middle.chunk_starts(data, offsets)
    ends = np.append(starts[1:], len(data))
    raw = data.tobytes()
    own = [{raw[a:b] for a, b in zip(starts, ends) if lo <= a < hi} for lo, hi in zip(offsets[:-1], offsets[1:])]
    assert len(own[0]) > 20 and len(own[0] & own[1]) >= len(own[0]) - 1


def test_a_full_cache_starts_over():
    small = fill_in_middle.Summaries(limit=10)
    chunks = [b"one two", b"three", b" four", b"one two"]
    assert fill_in_middle.cut(chunks, (3, 6), small) == (7, len("one twothree"), len("one twothree fourone "))
    assert small.size <= 10 + max(map(len, chunks))
