"""Table writers: create-if-absent, rerun-safe appends and keyed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import new_run_dir, path_exists

# Above this many new keys, the rerun guard shuffles both sides instead of
# broadcasting the new keys into a scan of the target.
BROADCAST_KEY_LIMIT = 2_000_000


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Create an empty table with ``schema`` at ``path`` unless one is there."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.format(fmt).mode("ignore").save(path)


def write_counted(df: DataFrame, path: str | None, mode: str = "append", fmt: str = "parquet",
                  partition_by: list[str] | None = None, **options: str) -> int:
    """Write ``df`` and return how many rows were written, counted during the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is None:
        writer.save()
    else:
        writer.save(path)
    return int(obs.get.get("rows", 0) or 0)


def staged(df: DataFrame, name: str) -> DataFrame:
    """The rows, written under the shared folder and read back: later steps neither repeat nor lose the work."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def absent_rows(spark: SparkSession, rows: DataFrame, target: DataFrame, key: list[str],
                n_rows: int | None = None) -> DataFrame:
    """Rows whose key is not yet in ``target``: the rerun guard of every append.

    When the new rows are few (counted, not assumed), their keys are broadcast
    into a scan of the target's key columns, so the large target is never
    shuffled; the few keys found are then removed with a small anti-join.
    Otherwise both sides are shuffled on the key.
    """
    n = rows.count() if n_rows is None else n_rows
    existing = target.select(*key)
    if n <= BROADCAST_KEY_LIMIT:
        found = existing.join(F.broadcast(rows.select(*key).distinct()), key, "left_semi")
        return rows.join(found, key, "left_anti")
    return rows.join(existing, key, "left_anti")


def append_absent(spark: SparkSession, rows: DataFrame, path: str, key: list[str],
                  schema: T.StructType | None = None, fmt: str = "parquet",
                  n_rows: int | None = None) -> int:
    """Append the rows whose key the table at ``path`` lacks; returns rows written.

    A table that does not exist yet is created by this first write (with
    ``schema``'s column order when given), even when there are no rows.
    """
    if not path_exists(spark, path):
        return write_counted(shaped(rows, schema or rows.schema), path, "append", fmt)
    target = spark.read.format(fmt).load(path)
    fresh = absent_rows(spark, rows, target, key, n_rows)
    return write_counted(shaped(fresh, target.schema), path, "append", fmt)


def shaped(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``rows`` with exactly the columns of ``schema``, in its order; columns it lacks are null."""
    have = set(rows.columns)
    return rows.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in schema.fields])


@dataclass(frozen=True)
class KeyedTable:
    """A table of one row for each key, kept as the writes made to it.

    Each batch of writes is a folder ``batch=<id>`` of an ordinary Parquet table, cut down to
    one write for each key. A batch that is written again replaces its folder, so a replayed
    micro-batch or a rerun changes nothing. Reading brings the writes of a key together: the
    one with the greatest ``order`` counts, or without ``order`` the sum of the values.
    """

    root: str
    key: list[str]
    order: str | None
    values: list[str]

    def current(self, writes: DataFrame) -> DataFrame:
        """One row per key."""
        if self.order:
            return latest_per_key(writes, self.key, self.order, self.values)
        return writes.groupBy(*self.key).agg(*[F.sum(v).alias(v) for v in self.values])

    def add(self, writes: DataFrame, batch: int | str) -> None:
        """Add a batch of writes, or replace the one with the same id."""
        self.current(writes).write.mode("overwrite").parquet(f"{self.root}/batch={batch}")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The table's rows, or None before the first batch."""
        if not path_exists(spark, self.root):
            return None
        return self.current(spark.read.parquet(self.root).drop("batch"))


def latest_per_key(writes: DataFrame, key: list[str], order: str, values: list[str]) -> DataFrame:
    """One row per key: the values of the write with the largest ``order``.

    ``max_by`` aggregates partially before the shuffle, so a key written very
    often (a hot key) costs one partial row per task, not all of its writes.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in values + [order]]), F.col(order)).alias("_w")
    return (writes.groupBy(*key).agg(latest)
            .select(*key, *[F.col(f"_w.{c}").alias(c) for c in values + [order]]))


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   namespace: str = "bank", fmt: str = "parquet") -> str:
    """Create the namespace and a catalog table over ``path`` if absent; returns its name.

    The table then answers SQL (``SELECT ... FROM bank.transactions``,
    ``INSERT INTO bank.transactions VALUES ...``) while its files stay where
    the jobs write them.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    full = f"`{namespace}`.`{name}`"
    if not spark.catalog.tableExists(f"{namespace}.{name}"):
        ensure_table(spark, path, schema, fmt)
        spark.catalog.createTable(f"{namespace}.{name}", path=path, source=fmt, schema=schema)
    return full
