"""Near-duplicate documents by one-permutation hashing.

A text is the set of its distinct runs of a few words (words are runs of
characters other than white space; A-Z count as a-z). Two documents are linked
if their sets have a Jaccard similarity of 0.8 or more.

1. Documents with equal sets form a class at once, so copies never meet in pairs.
2. One hash per run deals a set into bins; the smallest hash of each bin is the
   signature. An empty bin borrows from a bin that a second hash picks for it.
3. Five bins make a band, equal bands a bucket. Each bucket compares its members
   with its smallest id (a star), so candidates grow with the documents.
4. Candidates whose signatures differ far more than chance allows are dropped; the
   others are confirmed on their full sets.
5. A star misses links between members that are unlike its hub. So a bucket that
   still holds several components compares them inside one task, which returns at
   most one link for each member. Very large buckets are dealt to blocks of bounded
   size, and blocks are compared with each other.

With 24 bands of 5 bins, two documents at similarity 0.8 miss every shared
bucket with a chance of 7 in 100,000. Null ids are not allowed; a null or
wordless text has an empty set and links with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import link_members, shared_buckets
from ledgerflow.llm.tables import broadcast_if_small, written
from ledgerflow.llm.wordhash import SHINGLE_WORDS, mixed, shingle_sets
from ledgerflow.sources.tables import read_table, spread

BANDS, ROWS = 24, 5
MIN_PERCENT = 80
#: A hub's candidates are dealt to groups of about so many, each compared in one task.
GROUP_SIZE = 64
#: Standard deviations by which the share of equal bins may fall short of the similarity.
SIGMAS = 5.5

_BINS = BANDS * ROWS
_BOUNDS = (np.arange(_BINS, dtype=np.float64) / _BINS * 2.0**64).astype(np.uint64)
_random = np.random.default_rng(7)
#: For every bin, the bins that it borrows from in turn while it is empty.
_LENDERS = _random.integers(0, _BINS, (4096, _BINS))
_ROW = _random.integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)
_BAND = _random.integers(1, 2**63, BANDS, dtype=np.uint64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a non-empty sorted set; empty bins borrow."""
    at = np.searchsorted(hashes, _BOUNDS)
    full = np.append(at[1:], len(hashes)) > at
    lender = np.arange(_BINS)
    empty = np.flatnonzero(~full)
    for start, stop in ((0, 16), (16, 256), (256, len(_LENDERS))):
        if not len(empty):
            break
        tries = _LENDERS[start:stop, empty]
        found = full[tries]
        hit = found.any(0)
        lender[empty[hit]] = tries[found.argmax(0), np.arange(len(empty))][hit]
        empty = empty[~hit]
    lender[empty] = np.flatnonzero(full)[0]
    return hashes[at[lender]]


def bands(signatures: np.ndarray) -> np.ndarray:
    """One bucket number for each band of each signature."""
    rows = signatures.reshape(len(signatures), BANDS, ROWS)
    return mixed((rows * _ROW).sum(-1, dtype=np.uint64) + _BAND).view(np.int64)


def _sketches(shingle_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, keys, signatures = [], [], []
        for s in shingle_sets(batch.column("text"), shingle_words):
            counts.append(len(s))
            keys.append((s.sum(dtype=np.uint64), mixed(s + np.uint64(1)).sum(dtype=np.uint64)))
            signatures.append(signature(s) if len(s) else np.zeros(_BINS, np.uint64))
        if not counts:
            continue
        keys = np.array(keys, np.uint64).view(np.int64)
        signatures = np.array(signatures)
        buckets = bands(signatures)
        marks = mixed(signatures).astype(np.uint8)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * BANDS),
                                         pa.array(buckets.ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), lists,
             pa.array([m.tobytes() for m in marks], pa.binary())],
            ["id", "n_shingles", "key1", "key2", "buckets", "marks"])


def _alike(marks: np.ndarray, other_marks: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Whether sizes and marks (one byte for each bin) allow the similarity asked for.

    Sets smaller than the number of bins fill fewer bins, so their share of equal bins varies more.
    """
    low, high = np.minimum(sizes, other_sizes), np.maximum(sizes, other_sizes)
    least = MIN_PERCENT / 100
    spread_of_share = np.sqrt(least * (1 - least) / np.minimum(low, _BINS))
    share = (marks == other_marks).sum(-1, dtype=np.int16) / _BINS
    return (100 * low >= MIN_PERCENT * high) & (share >= least - SIGMAS * spread_of_share)


def _mark_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, _BINS)


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that sizes and marks allow."""
    for batch in batches:
        if batch.num_rows:
            sizes = (np.asarray(batch.column(c)) for c in ("n_shingles", "hub_shingles"))
            kept = _alike(_mark_rows(batch.column("marks")), _mark_rows(batch.column("hub_marks")), *sizes)
            yield batch.select(["hub", "id"]).filter(pa.array(kept))


def _perhaps_similar(block: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether sizes and marks allow the similarity asked for."""
    sizes, marks = block.column("size").to_numpy(), _mark_rows(block.column("marks"))
    return lambda rows, others: _alike(marks[rows, None], marks[others], sizes[rows, None], sizes[others])


def common_shingles(sets: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets at ``rows`` with all sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = counts[at] > 1
    owner, column = owner[repeated], (np.cumsum(counts > 1) - 1)[at[repeated]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rows), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        has = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - start)), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has[rows] @ has.T
    return common


def _similar(shingle_words: int, block: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether full sets are similar enough."""
    sets = list(shingle_sets(block.column("text").combine_chunks(), shingle_words))
    sizes = np.array([len(s) for s in sets])

    def similar(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        common = common_shingles(sets, rows)[:, others].astype(np.int64)
        return 100 * common >= MIN_PERCENT * (sizes[rows, None] + sizes[others] - common)
    return similar


def _confirmed(shingle_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (hub, part, role): the hub's own row (role 0) comes before its candidates."""
    held, own = None, None
    for batch in batches:
        hubs, ids = [], []
        rows = zip(batch.column("hub").to_pylist(), batch.column("id").to_pylist(),
                   batch.column("role").to_pylist(), shingle_sets(batch.column("text"), shingle_words))
        for hub, i, role, s in rows:
            if role == 0:
                held, own = hub, s
                continue
            assert held == hub, "a candidate came before its hub"
            at = np.minimum(np.searchsorted(own, s), len(own) - 1)
            both = int((own[at] == s).sum())
            if 100 * both >= MIN_PERCENT * (len(own) + len(s) - both):
                hubs.append(hub)
                ids.append(i)
        yield pa.RecordBatch.from_arrays([pa.array(hubs, pa.int64()), pa.array(ids, pa.int64())], ["hub", "id"])


def confirm_texts(pairs: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """The (hub, id) pairs whose full sets are similar enough; ``texts`` has (id, text).

    A hub's text travels once to each group of its candidates, and a task holds one hub at a time.
    """
    groups = pairs.groupBy("hub").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("groups"))
    part = F.pmod(F.xxhash64("id"), "groups").alias("part")
    pairs = written(pairs.join(groups, "hub").select("hub", part, "id"), "candidates")
    wanted = (pairs.withColumn("role", F.lit(1))
              .union(pairs.select("hub", "part", F.col("hub").alias("id"), F.lit(0)).distinct()))
    rows = wanted.join(texts, "id").select("hub", "part", "role", "id", "text")
    return (rows.repartition("hub", "part").sortWithinPartitions("hub", "part", "role")
            .mapInArrow(partial(_confirmed, shingle_words), "hub long, id long"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document, compared by runs of ``shingle_words`` words.

    ``component_id`` is the smallest id that links reach and ``kept`` marks that
    document. Repeated ids give repeated rows.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = written(spread(texts).mapInArrow(
        partial(_sketches, shingle_words), "id long, n_shingles long, key1 long, key2 long, buckets array<long>, marks binary"),
        "sketches")
    same = ["n_shingles", "key1", "key2"]
    classes = written(sketches.where("n_shingles > 0").groupBy(*same)
                      .agg(F.min("id").alias("id"), F.first("buckets").alias("buckets"),
                           F.first("marks").alias("marks")), "classes")
    shared = shared_buckets(classes.select(F.explode("buckets").alias("bucket"), "id"))
    wanted = written(shared.select("id").distinct(), "candidate-ids")
    marked = written(classes.join(wanted, "id", "left_semi").select("id", "n_shingles", "marks"), "marks")
    held = written(texts.join(broadcast_if_small(wanted), "id", "left_semi"), "candidate-texts")
    pairs = written(shared.where("id != hub").select("hub", "id").distinct(), "pairs")
    both = pairs.join(marked, "id").join(marked.toDF("hub", "hub_shingles", "hub_marks"), "hub")
    plausible = written(both.mapInArrow(_plausible, "hub long, id long"), "plausible")
    links = written(confirm_texts(plausible, held, shingle_words), "confirmed")
    linked = link_members(shared, links, marked.withColumnRenamed("n_shingles", "size"), held,
                          _perhaps_similar, partial(_similar, shingle_words))
    named = written(classes.drop("buckets", "marks").join(linked, "id", "left")
                    .select(*same, F.coalesce("component", "id").alias("component_id")), "classes")
    found = sketches.select("id", *same).join(named, same, "left")
    return found.select(F.col("id").alias(id_column), "n_shingles",
                        F.coalesce("component_id", "id").alias("component_id"),
                        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))


def minhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)
