"""The command line runs a batch load and a bounded stream."""

from __future__ import annotations

import tempfile

from ledgerflow.__main__ import main


def test_cli_batch_and_stream(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ledgerflow-cli-")
    counts = main(["batch", "--tables", sf0001, "--out", out])
    assert counts["rows_read"] == spark.read.parquet(f"{sf0001}/statement_sheet.parquet").count()
    assert spark.read.parquet(f"{out}/clean").count() == counts["clean_rows_written"]
    stream_out = tempfile.mkdtemp(prefix="ledgerflow-cli-")
    main(["stream-events", "--topic", sf0001, "--topic-glob", "event_messages.parquet", "--out", stream_out,
          "--once"])
    assert spark.read.parquet(f"{stream_out}/table").count() > 0
