"""Vectors turned to their leading principal axes and scaled to variance one.

Entries count in steps of 1/1024, so sums and distances are exact whole numbers. The
covariance of all vectors is added up on the executors and has one row for each
dimension. Its leading eigenvalues are found by slicing the spectrum: the signs of the
pivots in a factorisation L D L' of the covariance less a number tell how many
eigenvalues lie above that number. Bisection with those counts fences each eigenvalue
in by itself, Rayleigh quotient iteration then closes in on it, and the fence proves
that the one found has the number sought.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import written
from ledgerflow.sources.tables import read_table

COMPONENTS = 8
STEPS, SHIFT = 1024, 100_000
#: Larger entries count as this, so that sums stay exact.
LARGEST = 2.0**40

_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``bound``.

    By Sylvester's law they are as many as the positive eigenvalues of D, whose blocks
    have one or two rows. The largest entries serve as pivots, which keeps errors small.
    """
    rest = matrix - bound * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        diagonal = int(size.diagonal().argmax())
        np.fill_diagonal(size, 0)
        row, column = np.unravel_index(size.argmax(), size.shape)
        if abs(rest[diagonal, diagonal]) >= _PIVOT * size[row, column]:
            chosen = [diagonal]
            above += rest[diagonal, diagonal] > 0
            if rest[diagonal, diagonal] == 0:
                break
        else:
            # Such a block has one eigenvalue of each sign.
            chosen = [row, column]
            above += 1
        others = np.setdiff1d(np.arange(len(rest)), chosen)
        edge = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - edge @ np.linalg.solve(rest[np.ix_(chosen, chosen)], edge.T)
        rest = (rest + rest.T) / 2
    return int(above)


def _refined(matrix: np.ndarray, guess: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near the guess and its unit vector, by Rayleigh quotient iteration beside the vectors found."""
    scale = np.linalg.norm(matrix)

    def beside(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
        return vector / np.linalg.norm(vector)

    vector, value, best = beside(start), guess, np.inf
    for step in range(50):
        try:
            vector = beside(np.linalg.solve(matrix - value * np.eye(len(matrix)), vector))
        except np.linalg.LinAlgError:
            value += 1e-15 * scale
            continue
        if step:  # The first step only turns the start towards the guess.
            value = vector @ matrix @ vector
        error = np.linalg.norm(matrix @ vector - (vector @ matrix @ vector) * vector)
        if step > 1 and error >= best / 2 and best < 1e-14 * scale:
            break
        best = min(best, error)
    return float(vector @ matrix @ vector), vector


def leading_axes(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of a covariance: the greatest first, ``most`` at most.

    Eigenvalues that rounding can't tell from zero are left out: there is nothing to scale.
    Equal ones get vectors at right angles to each other.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    least = 1e-12 * top
    values, vectors = [], np.zeros((size, 0))
    rng = np.random.default_rng(20240701)
    bounds = {least: count_above(matrix, least) if top else 0, 2 * top: 0}
    for number in range(1, min(most, bounds[least]) + 1):
        while True:
            low = max(b for b, n in bounds.items() if n >= number)
            high = min(b for b, n in bounds.items() if n < number)
            narrow = high - low <= 4e-15 * top
            alone = bounds[low] == number and bounds[high] == number - 1 and high - low < 0.5 * high
            if alone or narrow:
                value, vector = _refined(matrix, (low + high) / 2, vectors, rng.normal(size=size))
                if narrow or low < value <= high:
                    break
            middle = (low + high) / 2
            bounds[middle] = count_above(matrix, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _steps(column: pa.Array) -> np.ndarray:
    """Vectors of one length as whole numbers, one row each."""
    flat = np.asarray(column.flatten()).astype(float)
    flat = np.clip(np.floor(STEPS * flat), -LARGEST, LARGEST).astype(np.int64) + SHIFT
    return flat.reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            total = _steps(batch.column("vector")).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             ["dimension", "total"])


def _products(n: int, sums: np.ndarray):
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if batch.num_rows:
                centred = _steps(batch.column("vector")) - sums / n
                added += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(added.size, dtype=np.int32)), pa.array(added.ravel())],
                                         ["cell", "total"])
    return products


def _projected(n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                steps = _steps(batch.column("vector"))
                whitened = (steps - sums / n) @ vectors / np.sqrt(values)
                # Whole numbers wrap around on the way, but a result below 2^63 is exact.
                apart = n * steps - sums
                square = (apart * apart).sum(axis=1)
                fits = ((n * (steps - sums / n)) ** 2).sum(axis=1) < 2.0**63
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(square, mask=~fits),
                     pa.ListArray.from_arrays(np.arange(len(steps) + 1, dtype=np.int32) * len(values), whitened.ravel())],
                    ["vec_id", "deviation", "whitened"])
    return projected


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every vector and component.

    ``deviation`` is the squared distance from the mean, times the squared number of vectors
    ``n`` (null beyond the range of a long); ``explained`` is the component's share of the
    variance; ``identity_error`` tells how far the covariance of the results is from the
    identity. Vectors that are null, empty or hold a null or non-finite entry are dropped, as
    are those of another length than most. There are fewer components than asked for if the
    vectors span fewer directions, and no rows if all are alike. Repeated rows all count and
    all return; other columns are dropped.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where((F.size("embedding") > 0) & finite).select("vec_id", F.col("embedding").alias("vector"))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length, n = lengths or (1, 0)
    usable = usable.where(F.size("vector") == length)
    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    only = usable.select("vector")
    rows = only.mapInArrow(_sums, "dimension int, total long").groupBy("dimension").agg(
        F.sum("total").alias("total")).orderBy("dimension").toArrow()
    sums = np.asarray(rows["total"]).astype(np.int64) if n else np.zeros(length, np.int64)
    cells = only.mapInArrow(_products(max(n, 1), sums), "cell int, total double").groupBy("cell").agg(
        F.sum("total").alias("total")).orderBy("cell").toArrow()
    covariance = np.asarray(cells["total"], float).reshape(length, -1) / n if n else np.zeros((length, length))
    values, axes = leading_axes((covariance + covariance.T) / 2, components)
    found = written(usable.mapInArrow(_projected(n, sums, values, axes),
                                      f"vec_id {vec_id}, deviation long, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    spread = found.agg(F.lit(0.0), *[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j)))
                                     for i, j in pairs]).first()[1:]
    error = max((abs(c - (i == j)) for c, (i, j) in zip(spread, pairs)), default=0.0)
    explained = (values / np.trace(covariance)).tolist() if len(values) else [0.0]
    return (found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(F.array(*map(F.lit, explained)), F.col("place")).alias("explained"),
                    F.lit(float(error)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table along its leading eight axes."""
    return whiten(read_table(spark, folder, "embeddings"))
