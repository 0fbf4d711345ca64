"""Batches of documents of similar length, with the least padding.

Documents are counted by length over the whole corpus. Dynamic programming over
that histogram picks the bucket boundaries that minimise padding when every
document is padded to its bucket's longest. Inside a bucket, documents fill
batches up to a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import running_total, written
from ledgerflow.llm.token_counts import new_counts
from ledgerflow.sources.tables import read_table

BUCKETS = 16
BATCH_TOKENS = 1 << 16
#: Lengths above this keep so many leading steps for each doubling, which bounds the histogram.
STEPS = 128
SLICES = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; null counts as empty."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""))


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The ends of at most ``buckets`` buckets that pad the given lengths least.

    ``lengths`` rise; every document of a bucket is padded to its end.
    """
    n = len(lengths)
    total = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    best = np.append(0.0, np.full(n, np.inf))
    choice = []
    for _ in range(min(buckets, n)):
        nearer, cut = np.empty(n + 1), np.zeros(n + 1, int)
        nearer[0] = 0.0
        for end in range(1, n + 1):
            # Padded tokens if the last bucket holds lengths[start:end].
            cost = best[:end] + lengths[end - 1] * (total[end] - total[:end])
            cut[end] = cost.argmin()
            nearer[end] = cost[cut[end]]
        best = nearer
        choice.append(cut)
    ends, end = [], n
    for cut in reversed(choice):
        if end == 0:
            break
        ends.append(int(lengths[end - 1]))
        end = cut[end]
    return sorted(ends)


def pack(documents: DataFrame, lengths: Column, order: list[str] | None = None, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """(doc_id, n_tokens, padded_to, batch, place) for every document.

    ``padded_to`` names the bucket, ``batch`` is unique within it and ``place`` counts
    from 0 inside the batch. Batches follow the columns ``order``, of which the first
    splits the corpus into parts that sort on their own; without it, a hash of the id
    deals the documents. A document longer than the budget is a batch of its own. A null
    length counts as 0; rows that repeat an id are packed each.
    """
    if order is None:
        documents = documents.withColumn("_draw", F.xxhash64("doc_id")).withColumn(
            "_slice", F.pmod("_draw", F.lit(SLICES)))
        order = ["_slice", "_draw"]
    measured = written(documents.select("doc_id", *order, F.coalesce(lengths.cast("long"), F.lit(0)).alias("n_tokens")), "lengths")
    # Lengths with the same leading bits share a row, padded to the longest of them.
    step = F.greatest(F.lit(1), F.pow(2.0, F.floor(F.log2(F.greatest("n_tokens", F.lit(1)) / STEPS)))).cast("long")
    histogram = (measured.groupBy(F.floor(F.col("n_tokens") / step).alias("steps"), step.alias("step"))
                 .agg(F.max("n_tokens").alias("longest"), F.count("*").alias("n")).toPandas().sort_values("longest"))
    ends = best_boundaries(histogram["longest"].to_numpy(), histogram["n"].to_numpy(), buckets) or [0]
    padded_to = F.element_at(F.filter(F.array(*map(F.lit, ends)), lambda e: e >= F.col("n_tokens")), 1)
    bucketed = measured.withColumn("padded_to", padded_to.cast("long"))
    ranked = running_total(bucketed, ["padded_to"], order[:1], [*order[1:], "doc_id"], F.lit(1), "rank")
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("padded_to", F.lit(1))))
    return ranked.select("doc_id", "n_tokens", "padded_to", F.floor(F.col("rank") / room).alias("batch"),
                         (F.col("rank") % room).alias("place"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length buckets and batches of the ``documents`` table."""
    return pack(new_counts(read_table(spark, folder, "documents")), F.col("n_tokens"))
