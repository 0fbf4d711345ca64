"""Order documents so that every stretch mixes the sources at their target weights.

Each source is cut into blocks of about equal size. With weight w out of W, block
j of a source is released at slot j*W/w and due by slot (j+1)*W/w. Slots go to the
released block that is due first (Pfair scheduling). Every source then stays less
than one block from its share at every slot.

Weights are brought to the smallest whole numbers in the same proportion, so the
schedule repeats after W slots and one period is all that is ever planned. A source's blocks last for some periods; when one runs
out, a new phase starts with the remaining sources. No document is dropped.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import running_total, written
from ledgerflow.sources.tables import read_table

#: Slots of the longest period that is planned; proportions that need a longer one are rounded to it.
LONGEST_PERIOD = 1_000_000
BLOCK_BYTES = 1 << 16
#: Parts of a source that are ordered on their own, so that a large source is spread over tasks.
SLICES = 1024


def whole_weights(weights: Mapping[str, float], longest: int = LONGEST_PERIOD) -> dict[str, int]:
    """The smallest whole numbers in the proportion of the weights, which count as written in decimals.

    Should they add up to more than ``longest``, they are rounded to about that sum and are 1
    at least; a source then drifts from its share by a block in ``longest`` slots at most.
    """
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    if any(w <= 0 for w in exact.values()):
        raise ValueError("weights must be greater than zero")
    scale = math.lcm(*(w.denominator for w in exact.values()))
    whole = {s: int(w * scale) for s, w in exact.items()}
    shared = math.gcd(*whole.values())
    total = sum(whole.values())
    if total // shared <= longest:
        return {s: w // shared for s, w in whole.items()}
    return {s: max(1, round(Fraction(w * longest, total))) for s, w in whole.items()}


def one_period(weights: Mapping[str, int]) -> list[tuple[str, int]]:
    """(source, block within the period) for each of the sum(weights) slots."""
    slots = sum(weights.values())
    waiting = [(0, -(-slots // w), s, 0) for s, w in sorted(weights.items())]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    order = []
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, due, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (due, source, block))
        _, source, block = heapq.heappop(ready)
        order.append((source, block))
        w = weights[source]
        if block + 1 < w:
            heapq.heappush(waiting, ((block + 1) * slots // w, -(-(block + 2) * slots // w), source, block + 1))
    return order


def phases(weights: Mapping[str, int], blocks: Mapping[str, int]) -> list[dict]:
    """Runs of whole periods with the same sources, until every source has run out.

    Each has its sources' first block, its number of periods and its first slot. In a
    phase's last period the source that runs out leaves its last slots empty.
    """
    left = {s: n for s, n in blocks.items() if n > 0}
    done = dict.fromkeys(left, 0)
    slot, out = 0, []
    while left:
        active = {s: weights[s] for s in left}
        periods = min(-(-n // active[s]) for s, n in left.items())
        out.append({"weights": active, "first": {s: done[s] for s in left}, "periods": periods, "slot": slot})
        slot += periods * sum(active.values())
        for s in list(left):
            done[s] += periods * active[s]
            left[s] -= periods * active[s]
            if left[s] <= 0:
                del left[s]
    return out


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with ``block`` (of their source), ``slot`` and ``position`` (within the slot).

    Ordering by slot and position gives the mix. ``weights`` maps sources to target
    weights; sources without one, and all sources if it is left out, weigh 1. A null
    source is a source of its own, and a null text counts as empty. Columns of the input
    that have the name of a new one are replaced. The plan has a few rows for each source and slot
    of a period, so sources should be a configured set, not an open-ended key.
    """
    spark = documents.sparkSession
    documents = documents.drop("block", "slot", "position", "_mix", "_id", "_name")
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit("null"))
    draw = F.xxhash64("doc_id")
    key = F.struct(named.alias("name"), F.pmod(draw, F.lit(SLICES)).alias("slice"), draw.alias("draw"))
    keyed = documents.select(*documents.columns, key.alias("_mix"))
    sizes = keyed.select("doc_id", "_mix.*", F.octet_length(F.coalesce("text", F.lit(""))).alias("bytes"))
    # Rows of a source that repeat an id share one place.
    sizes = sizes.groupBy("name", "slice", "draw", "doc_id").agg(F.sum("bytes").alias("bytes"))
    placed = running_total(sizes, ["name"], ["slice"], ["draw", "doc_id"], F.col("bytes") + 1, "start")
    placed = written(placed.withColumn("block", F.floor(F.col("start") / block_bytes)), "mix-blocks")

    counts = {r["name"]: r["n"] for r in
              placed.groupBy("name").agg((F.max("block") + 1).alias("n")).toLocalIterator()}
    given = {f"={s}" if s is not None else "null": w for s, w in (weights or {}).items()}
    whole = whole_weights({s: given.get(s, 1.0) for s in counts}) if counts else {}
    plan, slots = [], []
    for number, phase in enumerate(phases(whole, counts)):
        for s, w in phase["weights"].items():
            first = phase["first"][s]
            plan.append((s, number, first, first + phase["periods"] * w, w, phase["slot"],
                         sum(phase["weights"].values())))
        slots += [(number, s, block, slot) for slot, (s, block) in enumerate(one_period(phase["weights"]))]
    plan = spark.createDataFrame(
        plan, "name string, phase int, first long, stop long, weight long, base long, period long")
    slots = spark.createDataFrame(slots, "phase int, name string, within long, at long")

    blocks = placed.select("name", "block").distinct()
    timed = (blocks.join(plan, "name").where("block >= first and block < stop")
             .withColumn("within", (F.col("block") - F.col("first")) % F.col("weight"))
             .join(slots, ["phase", "name", "within"])
             .select("name", "block", (F.col("base") + F.floor((F.col("block") - F.col("first")) / F.col("weight"))
                                       * F.col("period") + F.col("at")).alias("slot")))
    timed = written(timed, "mix-slots")
    found = placed.join(timed, ["name", "block"]).select(
        F.col("doc_id").alias("_id"), F.col("name").alias("_name"),
        "block", "slot", (F.col("start") - F.col("block") * block_bytes).alias("position"))
    same = (F.col("_mix.name") == F.col("_name")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return keyed.join(found, same).drop("_mix", "_id", "_name")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document of the ``documents`` table in an even mix of its sources."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "block", "slot", "position")
