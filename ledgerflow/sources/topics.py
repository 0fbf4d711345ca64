"""Topic readers: a folder of message files, or Kafka, as batch or stream.

Both give the same four columns: topic_partition, msg_offset, publish_ts and
value (UTF-8 text), so every decoder works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import TOPIC_SCHEMA


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("publish_ts"),
        F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, path: str, glob: str | None = None,
               fmt: str = "parquet", **options: str) -> DataFrame:
    """The retained topic as a finished table."""
    if fmt == "kafka":
        return _from_kafka(spark.read.format("kafka").options(
            startingOffsets="earliest", **options).load())
    reader = spark.read.format(fmt).schema(TOPIC_SCHEMA).options(**options)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_topic_stream(spark: SparkSession, path: str, glob: str | None = None,
                      fmt: str = "parquet", max_files_per_trigger: int | None = 1000,
                      **options: str) -> DataFrame:
    """The topic as an unbounded stream, starting from the oldest message.

    A file topic reads the files already in the folder first, then new ones;
    Kafka starts at the earliest offset. Progress lives in the checkpoint.
    """
    if fmt == "kafka":
        return _from_kafka(spark.readStream.format("kafka").options(
            startingOffsets="earliest", failOnDataLoss="true", **options).load())
    reader = spark.readStream.format(fmt).schema(TOPIC_SCHEMA).options(**options)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
