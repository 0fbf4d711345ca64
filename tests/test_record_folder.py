"""Record files read from a landing folder the test fills (records made up)."""

from __future__ import annotations

import json
import os
import tempfile

from ledgerflow.plans import jobs
from ledgerflow.sources.record_files import read_record_files


def _land(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_folder_publish_and_rejects(spark):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(landing, "000/a.json", json.dumps([{"account_no": "1", "deposit_amt": 2.5}, 7, {"chq_no": None}], indent=1))
    _land(landing, "000/b.json", '{"account_no": "1"}')
    _land(landing, "001/c.json", " \n")
    _land(landing, "001/skip.txt", "[]")
    report = jobs.publish_records(spark, read_record_files(spark, landing), f"{out}/topic", f"{out}/rej",
                                  f"{out}/staging")
    msgs = sorted((os.path.basename(r.file_path), r.element_index, json.loads(r.value)["CHQ.NO."])
                  for r in spark.read.parquet(f"{out}/topic").collect())
    assert msgs == [("a.json", 0, ""), ("a.json", 2, None)]
    rejects = sorted((os.path.basename(r.file_path), r.element_index, r.reason)
                     for r in spark.read.parquet(f"{out}/rej").collect())
    assert rejects == [("a.json", 1, "not_object"), ("b.json", None, "not_array"), ("c.json", None, "not_json")]
    assert report.counts == {"messages_published": 2, "rejects_written": 3}
    per_file = {os.path.basename(r.file_path): r.messages_published for r in report.details.collect()}
    assert per_file == {"a.json": 2, "b.json": 0, "c.json": 0}
