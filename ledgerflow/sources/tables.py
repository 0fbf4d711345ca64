"""Readers for tables stored as Parquet (or any Spark format) under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.schemas import CATALOG_TYPES
from ledgerflow.session import is_folder


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.{fmt}``."""
    return spark.read.format(fmt).load(f"{base_dir.rstrip('/')}/{name}.{fmt}")


def stream_location(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> tuple[str, str | None]:
    """The folder to watch for the files of table ``name``, and the pattern of their names if others lie there.

    A table stored as a folder of files is watched itself. A stream can't watch a
    single file, so one is picked out of the folder that holds it.
    """
    base_dir = base_dir.rstrip("/")
    path = f"{base_dir}/{name}.{fmt}"
    return (path, None) if is_folder(spark, path) else (base_dir, f"{name}.{fmt}")


def read_connector_table(spark: SparkSession, fmt: str, **options: str) -> DataFrame:
    """Full scan of a table behind a connector (for example a Cassandra keyspace and table)."""
    return spark.read.format(fmt).options(**options).load()


def target_columns(catalog: DataFrame, table_name: str) -> list[tuple[str, str, bool]]:
    """(column, Spark type, nullable) of one target table, in ordinal order.

    The catalog holds one row per column, so this is a small metadata lookup.
    """
    rows = (catalog.where(catalog.table_name == table_name)
            .select("column_name", "data_type", "is_nullable", "ordinal_position")
            .collect())
    if not rows:
        raise ValueError(f"target table {table_name!r} is not in the catalog")
    unique = {r.column_name: r for r in rows}.values()
    return [(r.column_name, CATALOG_TYPES.get(r.data_type.lower(), "string"),
             r.is_nullable.upper() != "NO") for r in sorted(unique, key=lambda r: r.ordinal_position)]


def target_schema(catalog: DataFrame, table_name: str) -> T.StructType:
    return T.StructType([T.StructField(n, T._parse_datatype_string(t), nullable)
                         for n, t, nullable in target_columns(catalog, table_name)])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A small file with one row group is one task; row-wise work on it (parsing,
    normalising) would then run on one core. Inputs that already have enough
    splits, as any large table does, are left as they are.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def register_views(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Expose stored tables as temporary views so they can be queried with SQL by name."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
