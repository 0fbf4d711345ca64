"""Near-duplicate embeddings by lattice hashing.

Vectors are linked if their cosine is 0.95 or more, in double precision.

1. Equal vectors form a class, so copies never meet in pairs.
2. Each table projects the unit vectors at random onto three blocks of eight
   dimensions and decodes each block to its nearest point of the E8 lattice; the
   three points name a cell. A vector also enters three neighbouring cells, in
   which one block takes the nearest point of the lattice's other half instead.
3. Each cell compares its members with one hub; links give components. Members of a
   cell that still lie in different components are all compared with each other,
   first on vectors rounded to one byte for each number, within that error.
4. All links lie inside components, so exact link counts come from comparing the
   members of each component, in blocks that bound what a task holds.

At a cosine of 0.95 two vectors share a cell of one table with a chance of about
0.4, so twelve tables miss a pair about twice in a thousand times. Vectors that
are null or zero, or hold null or non-finite components, link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import link_members, shared_buckets
from ledgerflow.llm.tables import written
from ledgerflow.llm.wordhash import mixed
from ledgerflow.sources.tables import read_table, spread

MIN_COSINE = 0.95
TABLES, BLOCKS, SCALE = 12, 3, 0.4
#: Members of one side of a comparison; a task holds two sides.
SIDE = 512


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of an even sum."""
    point = np.rint(x)
    error = x - point
    worst = np.abs(error).argmax(-1)[..., None]
    step = np.where(np.take_along_axis(error, worst, -1) >= 0, 1.0, -1.0)
    odd = point.sum(-1, keepdims=True) % 2 != 0
    np.put_along_axis(point, worst, np.take_along_axis(point, worst, -1) + odd * step, -1)
    return point


def nearest_lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 points of vectors of eight, and the nearest points of the other half of the lattice.

    E8 holds the whole-number points with an even sum and the same points moved by one half.
    """
    whole = _nearest_even(x)
    half = _nearest_even(x - 0.5) + 0.5
    first = ((x - whole) ** 2).sum(-1, keepdims=True) <= ((x - half) ** 2).sum(-1, keepdims=True)
    return np.where(first, whole, half), np.where(first, half, whole)


def cells(vectors: np.ndarray) -> np.ndarray:
    """The cells that each unit vector enters, over all tables."""
    size = vectors.shape[1]
    random = np.random.default_rng(size)
    place = random.integers(1, 2**63, (BLOCKS, 8), dtype=np.uint64) | np.uint64(1)
    out = []
    for table in range(TABLES):
        projected = vectors @ random.normal(size=(size, 8 * BLOCKS)) * SCALE + random.random(8 * BLOCKS)
        near, other = (mixed(((2 * p).astype(np.int64).view(np.uint64) * place).sum(-1, dtype=np.uint64))
                       * np.arange(1, 2 * BLOCKS, 2, dtype=np.uint64)
                       for p in nearest_lattice_points(projected.reshape(-1, BLOCKS, 8)))
        home = near.sum(-1, dtype=np.uint64, keepdims=True)
        out.append(mixed(np.hstack([home, home - near + other]) + np.uint64(table * 1_000_003 + size)))
    return np.hstack(out).view(np.int64)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit = batch.column("unit")
        lengths = np.diff(np.asarray(unit.offsets))
        ids = np.asarray(batch.column("id"))
        values = np.asarray(unit.flatten())
        starts = np.cumsum(lengths) - lengths
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            for part in np.array_split(rows, len(rows) // 4096 + 1):
                found = cells(values[starts[part][:, None] + np.arange(size)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.ravel()), pa.array(np.repeat(ids[part], found.shape[1]))], ["bucket", "id"])


def _link_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Linked vectors of each row of a block; blocks are runs of rows with one (component, first, second)."""
    def counted(block: list[tuple]) -> pa.RecordBatch:
        first, second = block[0][0][1:]
        side = np.array([b[1] for b in block])
        ids = np.array([b[2] for b in block])
        weight = np.array([b[3] for b in block])
        unit = [b[4] for b in block]
        size = max(map(len, unit))
        unit = np.array([np.pad(u, (0, size - len(u))) for u in unit])
        a, b = (np.flatnonzero(side == s) for s in (first, second))
        near = unit[a] @ unit[b].T >= MIN_COSINE
        if first == second:
            np.fill_diagonal(near, False)
            ids, links = ids[a], near @ weight[b]
        else:
            ids, links = np.concatenate([ids[a], ids[b]]), np.concatenate([near @ weight[b], weight[a] @ near])
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(links, pa.int64())], ["id", "links"])

    block: list[tuple] = []
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in ("component", "first", "second")))
        unit = batch.column("unit")
        offsets, values = np.asarray(unit.offsets), np.asarray(unit.values)
        for i, row in enumerate(zip(keys, *(batch.column(c).to_pylist() for c in ("side", "id", "n")))):
            if block and block[0][0] != row[0]:
                yield counted(block)
                block = []
            block.append((*row, values[offsets[i]:offsets[i + 1]]))
    if block:
        yield counted(block)


def _rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as whole numbers up to 127, one byte each."""
    for batch in batches:
        marks = [np.rint(u * (127 / np.abs(u).max())).astype(np.int8).tobytes()
                 for u in map(np.asarray, (row.values for row in batch.column("unit")))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(map(len, marks), pa.int64()), pa.array(marks, pa.binary())],
            ["id", "size", "marks"])


def _perhaps_near(block: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether the rounded vectors allow the cosine asked for."""
    sizes = block.column("size").to_numpy()
    width = int(sizes.max())
    marks = b"".join(m.ljust(width, b"\0") for m in block.column("marks").to_pylist())
    vectors = np.frombuffer(marks, np.int8).reshape(-1, width).astype(np.float32)
    length = np.linalg.norm(vectors, axis=1)
    vectors /= length[:, None]
    # Rounding moves each number by one half at most, which turns a vector by no more than this angle.
    turned = np.arcsin(np.minimum(1, np.sqrt(sizes) / 2 / length))

    def near(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        widest = np.minimum(np.pi, np.arccos(MIN_COSINE) + turned[rows, None] + turned[others])
        return (vectors[rows] @ vectors[others].T >= np.cos(widest) - 1e-5) & (sizes[rows, None] == sizes[others])
    return near


def _near(block: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether vectors have the cosine asked for."""
    unit = block.column("unit").combine_chunks()
    sizes = np.diff(np.asarray(unit.offsets))
    vectors = np.zeros((len(sizes), sizes.max()))
    vectors[np.arange(sizes.max()) < sizes[:, None]] = np.asarray(unit.flatten())
    return lambda rows, others: ((vectors[rows] @ vectors[others].T >= MIN_COSINE)
                                 & (sizes[rows, None] == sizes[others]))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every vector.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id that links reach and ``kept`` marks that vector.
    """
    raw = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    wide = F.transform("vector", lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = sound & F.exists("vector", lambda x: x != 0)
    classes = (raw.where(sound).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("n"))
               .withColumn("wide", wide).withColumn("norm", F.sqrt(_dot(F.col("wide"), F.col("wide")))))
    classes = written(classes.select("vector", "id", "n", F.transform(
        "wide", lambda x: x / F.col("norm")).alias("unit")), "vector-classes")
    units = classes.select("id", "unit")

    members = spread(units).mapInArrow(_members, "bucket long, id long").distinct()
    shared = shared_buckets(members)
    hubs = units.select(F.col("id").alias("hub"), F.col("unit").alias("hub_unit"))
    links = written(shared.where("id != hub").select("hub", "id").distinct().join(hubs, "hub").join(units, "id")
                    .where((F.size("unit") == F.size("hub_unit"))
                           & (_dot(F.col("unit"), F.col("hub_unit")) >= MIN_COSINE)).select("hub", "id"), "confirmed")
    marked = written(units.mapInArrow(_rounded, "id long, size long, marks binary"), "marks")
    linked = link_members(shared, links, marked, units, _perhaps_near, _near)
    sides = written(linked.groupBy("component").agg(F.ceil(F.count("*") / SIDE).cast("int").alias("sides")), "sides")
    blocks = (linked.join(sides, "component")
              .withColumn("side", F.pmod(F.xxhash64("id"), "sides").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
              .select("component", F.least("side", "with").alias("first"), F.greatest("side", "with").alias("second"),
                      "side", "id")
              .join(classes.select("id", "n", "unit"), "id"))
    counts = (blocks.repartition("component", "first", "second").sortWithinPartitions("component", "first", "second")
              .mapInArrow(_link_counts, "id long, links long").groupBy("id").agg(F.sum("links").alias("links")))
    found = written(classes.select("vector", "id", "n").join(counts, "id", "left").join(linked, "id", "left")
                    .select("vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                            F.coalesce("component", "id").alias("component_id")), "vector-links")
    component = F.coalesce("component_id", "id")
    return raw.join(found, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_vectors(read_table(spark, folder, "embeddings"))
