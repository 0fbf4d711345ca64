"""Command line: run a ledgerflow job with ``spark-submit -m ledgerflow`` or ``python -m ledgerflow``.

    python -m ledgerflow batch --tables DIR --out ROOT
    python -m ledgerflow workbooks --folder INBOX --tables DIR --out ROOT
    python -m ledgerflow clean --tables DIR --out ROOT [--unsigned]
    python -m ledgerflow publish-records --folder LANDING --out ROOT
    python -m ledgerflow stream-transactions --topic DIR [--topic-glob PATTERN] --out ROOT [--once]
    python -m ledgerflow stream-events --topic DIR [--topic-glob PATTERN] --out ROOT [--once]

``workbooks`` loads the raw table and cleans it into the clean table. With
``--kafka SERVERS`` the stream jobs read the Kafka topic that ``--topic`` names.
``--tables`` is a folder of ``{table}.parquet`` inputs (statement_sheet,
target_catalog, raw_transactions); ``--out`` is where tables, rejects and
checkpoints go. Counts are printed as one JSON line.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from ledgerflow.operators.clean import SIGNED, UNSIGNED
from ledgerflow.plans import jobs
from ledgerflow.session import apply_session_rules
from ledgerflow.sources.record_files import read_record_files
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.topics import read_topic_stream
from ledgerflow.sources.workbooks import workbook_files
from ledgerflow.streaming import jobs as stream_jobs


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("batch", "workbooks", "clean", "publish-records", "stream-transactions", "stream-events"):
        p = sub.add_parser(name)
        p.add_argument("--out", required=True)
        p.add_argument("--tables")
        p.add_argument("--folder")
        p.add_argument("--topic")
        p.add_argument("--topic-glob", help="only files of the topic folder matching this name pattern")
        p.add_argument("--kafka", help="Kafka servers (host:port,...); --topic then names a Kafka topic")
        p.add_argument("--max-messages", type=int, default=5_000_000, help="Kafka messages per micro-batch")
        p.add_argument("--unsigned", action="store_true")
        p.add_argument("--once", action="store_true", help="process what is there now, then stop")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    apply_session_rules(spark)
    out = args.out.rstrip("/")
    trigger = stream_jobs.AVAILABLE_NOW if args.once else stream_jobs.CONTINUOUS
    if args.job == "batch":
        counts = jobs.statement_batch_run(spark, read_table(spark, args.tables, "statement_sheet"),
                                          read_table(spark, args.tables, "target_catalog"), out).counts
    elif args.job == "workbooks":
        counts = jobs.workbooks_to_clean_table(spark, workbook_files(spark, args.folder),
                                               read_table(spark, args.tables, "target_catalog"), out).counts
    elif args.job == "clean":
        counts = jobs.clean_transactions(spark, read_table(spark, args.tables, "raw_transactions"),
                                         f"{out}/clean", UNSIGNED if args.unsigned else SIGNED).counts
    elif args.job == "publish-records":
        report = jobs.publish_records(spark, read_record_files(spark, args.folder), f"{out}/topic",
                                      f"{out}/rejects", f"{out}/staging/records")
        report.details.write.mode("append").parquet(f"{out}/published-per-file")
        counts = report.counts
    else:
        start = (stream_jobs.start_transaction_stream if args.job == "stream-transactions"
                 else stream_jobs.start_event_stream)
        if args.kafka:
            topic = read_topic_stream(spark, args.topic, fmt="kafka", subscribe=args.topic, **{
                "kafka.bootstrap.servers": args.kafka, "maxOffsetsPerTrigger": str(args.max_messages)})
        else:
            topic = read_topic_stream(spark, args.topic, glob=args.topic_glob)
        query = start(topic, f"{out}/table", f"{out}/_checkpoint", trigger)
        stream_jobs.run_to_end(query)
        counts = {"batches": len(query.recentProgress)}
    print(json.dumps({"job": args.job, **counts}, default=str))
    return counts


if __name__ == "__main__":
    main()
