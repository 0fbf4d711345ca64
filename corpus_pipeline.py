"""From raw documents to training batches in five stages.

Every stage takes (spark, docs, folder), works on all documents that the stage
before it kept, and returns them with their columns unchanged; the last returns the
batches. Each result is written as Parquet and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.minhash_dedup import near_duplicates
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.packing import pack
from ledgerflow.llm.quality_rules import judge_quality
from ledgerflow.llm.tables import written
from ledgerflow.llm.token_counts import new_counts
from ledgerflow.llm.toxicity import score_toxicity
from ledgerflow.sources.tables import read_table


def _without_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose id has no verdict with ``kept`` false; rows that repeat an id share its fate."""
    rejected = written(verdicts.where("not kept").select(F.col("doc_id").alias("_rejected")).distinct(), "rejected")
    return docs.join(rejected, docs["doc_id"].eqNullSafe(F.col("_rejected")), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _without_rejected(docs, judge_quality(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier clean than toxic, by a model of the folder's ``labels`` table.

    The model learns from labelled texts that came this far.
    """
    return _without_rejected(docs, score_toxicity(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates by runs of five words, that with the smallest id."""
    return _without_rejected(docs, near_duplicates(docs, shingle_words=5))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in an order that mixes the sources evenly."""
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "doc_id", "source", "text")
    return mix_sources(whole).orderBy("slot", "position", "doc_id").select("doc.*")


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Batches of documents of similar length, filled in the order in which the files hold the documents."""
    stored = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"),
                         F.col("_metadata.row_index").alias("row"))
    return pack(new_counts(stored, ("doc_id", "file", "row")), F.col("n_tokens"), order=["file", "row"])


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table; returns the batches."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
