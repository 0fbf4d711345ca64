"""Groups that links form, and the search for all links between the members of buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written

#: Members of a bucket that one task compares at once, and the sum of their sizes.
BLOCK_MEMBERS, BLOCK_SIZE = 2048, 4_000_000

#: Given a block of members, a function that says which of some rows are alike which others.
Comparison = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_BLOCK = ["bucket", "first", "second"]


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of the links (a, b); component is the smallest id reachable.

    Every round gives a node the smallest label among its neighbours and then its
    label's own label, which halves the way to the smallest id. It ends when no
    label changes. Rounds are written tables, so a lost executor repeats one step.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("id"))
                     .agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.id)
                .groupBy("a").agg(F.min("component").alias("near")))
        nearer = written(labels.join(near, labels.id == near.a)
                         .select("id", "component", F.least("component", "near").alias("near")), "labels")
        parent = labels.select(F.col("id").alias("near"), F.col("component").alias("further"))
        jumped = written(nearer.join(parent, "near", "left")
                         .select("id", F.least("near", F.coalesce("further", "near")).alias("component"),
                                 F.col("component").alias("was")), "labels")
        labels = jumped.select("id", "component")
        if jumped.where("component < was").isEmpty():
            return labels


def shared_buckets(members: DataFrame) -> DataFrame:
    """(bucket, id, hub) of the members (bucket, id) of buckets with two or more; the hub is the smallest id."""
    hubs = written(members.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "hubs")
    return written(members.join(hubs, "bucket"), "shared")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (bucket, first, second), which follow one another."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([np.asarray(batch.column(c)) for c in _BLOCK], 1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if held and last != tuple(keys[start]):
                yield pa.Table.from_batches(held)
                held = []
            last = tuple(keys[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _sides(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(component of each row, rows of the first side, rows of the second) of a block.

    A side that meets itself leaves out its largest component on one hand: each pair
    across components has a member outside it.
    """
    component, side = (block.column(c).to_numpy() for c in ("component", "side"))
    first, second = (block.column(c)[0].as_py() for c in ("first", "second"))
    if first != second:
        return component, np.flatnonzero(side == first), np.flatnonzero(side == second)
    _, at, counts = np.unique(component, return_inverse=True, return_counts=True)
    return component, np.flatnonzero(at != counts.argmax()), np.arange(len(component))


def _undecided(alike: Comparison) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Members of a block that may be similar to a member of another component."""
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            component, rows, others = _sides(block)
            near_rows = alike(block)
            kept = np.zeros(len(component), bool)
            for part in np.array_split(rows, len(rows) * len(others) // 2**17 + 1):
                near = near_rows(part, others) & (component[part, None] != component[others])
                kept[others] |= near.any(0)
                kept[part] |= near.any(1)
            if kept.any():
                yield from block.select([*_BLOCK, "side", "id", "component"]).filter(pa.array(kept)).to_batches()
    return members


def _links(similar: Comparison) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links (hub, id) that join the components of a block, none of them superfluous."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            component, rows, others = _sides(block)
            ids = block.column("id").to_numpy()
            joined, links = component.copy(), []
            for row, near in zip(rows, similar(block)(rows, others)):
                linked = others[near]
                for other in linked[np.unique(joined[linked], return_index=True)[1]]:
                    if joined[row] != joined[other]:
                        joined[joined == joined[other]] = joined[row]
                        links.append(sorted((int(ids[row]), int(ids[other]))))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["hub", "id"])
    return found


def link_members(shared: DataFrame, links: DataFrame, marked: DataFrame, whole: DataFrame,
                 alike: Comparison, similar: Comparison) -> DataFrame:
    """(id, component) after linking all components that meet in a bucket and have similar members.

    ``shared`` comes from ``shared_buckets`` and ``links`` has the pairs (hub, id) of
    its hubs that are similar. ``marked`` (id, size, ..) holds what ``alike`` needs to
    rule pairs out, ``whole`` (id, ..) what ``similar`` needs to decide on the rest.

    First, the members of each bucket that holds several components are dealt to
    blocks, and each block is compared inside one task. Buckets of more than one block
    that still hold several components are then dealt to sides, and every side with
    members outside the largest component meets every side. So any two members of a
    bucket have been compared in the end, unless links join them already.
    """
    members = written(shared.where("id != hub").select("bucket", "id").join(marked.select("id", "size"), "id"),
                      "members")

    def blocks(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_MEMBERS, size / BLOCK_SIZE))

    def linked(dealt: DataFrame) -> DataFrame:
        def sorted_blocks(rows: DataFrame) -> DataFrame:
            return rows.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK)

        undecided = written(sorted_blocks(dealt.join(marked, "id")).mapInArrow(
            _undecided(alike), "bucket long, first long, second long, side long, id long, component long"), "undecided")
        return written(sorted_blocks(undecided.join(whole, "id")).mapInArrow(_links(similar), "hub long, id long"),
                       "block-links")

    def split_buckets() -> tuple[DataFrame, DataFrame, DataFrame]:
        labels = components(links.toDF("a", "b"))
        held = written(members.join(labels, "id", "left")
                       .select("bucket", "id", "size", F.coalesce("component", "id").alias("component")), "held")
        parts = held.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
        split = (parts.groupBy("bucket")
                 .agg(F.count("*").alias("parts"), F.sum("n").alias("n"), F.sum("size").alias("size"),
                      F.max(F.struct("n", "size", "component")).alias("main")).where("parts > 1")
                 .withColumn("blocks", blocks(F.col("n"), F.col("size"))))
        return labels, held.drop("size"), written(split, "split")

    draw = F.xxhash64("id", "bucket")
    labels, held, split = split_buckets()
    if split.isEmpty():
        return labels
    side = F.pmod(draw, "blocks")
    links = links.union(linked(held.join(split.select("bucket", "blocks"), "bucket").select(
        "bucket", side.alias("first"), side.alias("second"), side.alias("side"), "id", "component")))
    if split.where("blocks > 1").isEmpty():
        return components(links.toDF("a", "b"))

    labels, held, split = split_buckets()
    # Two sides meet in a task, so each is half a block.
    sides = split.where("blocks > 1").select(
        "bucket", F.col("main.component").alias("main"),
        blocks(2 * (F.col("n") - F.col("main.n")), 2 * (F.col("size") - F.col("main.size"))).alias("outer"),
        blocks(2 * F.col("main.n"), 2 * F.col("main.size")).alias("inner"))
    inside = F.col("component") == F.col("main")
    dealt = (held.join(sides, "bucket")
             .withColumn("side", F.when(inside, F.col("outer") + F.pmod(draw, "inner")).otherwise(F.pmod(draw, "outer")))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.when(inside, F.col("outer") - 1).otherwise(
                 F.col("outer") + F.col("inner") - 1))))
             .select("bucket", F.least("side", "with").alias("first"), F.greatest("side", "with").alias("second"),
                     "side", "id", "component"))
    return components(links.union(linked(dealt)).toDF("a", "b"))
