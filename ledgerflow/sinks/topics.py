"""Publishing messages to a topic: a folder of message files, or Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.sinks.tables import write_counted


def publish(messages: DataFrame, target: str, fmt: str = "parquet", mode: str = "append",
            **options: str) -> int:
    """Publish the ``value`` column (UTF-8 JSON text) of every row; returns messages sent.

    ``fmt='kafka'`` sends keyless messages to the topic named in ``options``;
    ``fmt='text'`` writes JSON lines; other formats keep the given columns.
    """
    if fmt == "kafka":
        return write_counted(messages.select("value"), None, "append", "kafka", **options)
    if fmt == "text":
        return write_counted(messages.select("value"), target, mode, "text")
    return write_counted(messages, target, mode, fmt)
