"""JSON record files in a landing folder, one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.workbooks import BINARY_FILE_SCHEMA


def _file_rows(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("modified_ts"),
        F.decode(F.col("content"), "UTF-8").alias("content"))


def read_record_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Every matching file under the folder as (file_path, modified_ts, content).

    A JSON array file is not splittable, so each file is one row read by one
    task; parallelism comes from the number of files.
    """
    return _file_rows(spark.read.format("binaryFile")
                      .option("pathGlobFilter", glob)
                      .option("recursiveFileLookup", "true")
                      .load(folder))


def read_record_files_stream(spark: SparkSession, folder: str, glob: str = "*.json",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """New files in the landing folder as a stream, oldest modification first."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _file_rows(reader.load(folder))
