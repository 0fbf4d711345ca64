"""Relational targets over JDBC: DDL from a frame's schema and rerun-safe appends.

Spark's JDBC writer cannot declare a primary key, so the table is created
first with DDL derived from the schema, then rows whose key the table lacks
are appended in parallel from the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.sinks.tables import absent_rows

# Spark type name -> column type of the relational target; anything else is TEXT.
SQL_TYPES = {
    "string": "TEXT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "float": "REAL",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP",
}


def column_definitions(schema: T.StructType, key: str = "transaction_id") -> list[tuple[str, int, str, bool]]:
    """(column_name, ordinal_position, sql_type, is_key) per column, in schema order."""
    return [(f.name, i + 1, SQL_TYPES.get(f.dataType.simpleString(), "TEXT"), f.name == key)
            for i, f in enumerate(schema.fields)]


def create_table_sql(table: str, schema: T.StructType, key: str = "transaction_id") -> str:
    cols = ", ".join(f"{name} {sql_type}" for name, _, sql_type, _ in column_definitions(schema, key))
    return f"CREATE TABLE IF NOT EXISTS {table} ({cols}, PRIMARY KEY ({key}))"


def create_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                      key: str = "transaction_id", properties: dict[str, str] | None = None) -> None:
    """Run the CREATE TABLE IF NOT EXISTS statement once, from the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(create_table_sql(table, schema, key))
        stmt.close()
    finally:
        conn.close()


def append_new_rows_jdbc(spark: SparkSession, rows: DataFrame, url: str, table: str,
                         key: str = "transaction_id", properties: dict[str, str] | None = None,
                         batch_size: int = 1000, num_partitions: int = 8) -> int:
    """Create the table if needed, then append only rows whose key it lacks."""
    props = dict(properties or {})
    create_jdbc_table(spark, url, table, rows.schema, key, props)
    target = spark.read.jdbc(url, table, properties=props)
    fresh = absent_rows(spark, rows, target, [key]).cache()
    n = fresh.count()
    (fresh.coalesce(num_partitions).write.mode("append")
     .option("batchsize", str(batch_size))
     .jdbc(url, table, properties=props))
    fresh.unpersist()
    return n
