"""Topic and record-file decoding on messages built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from ledgerflow.operators import messages, records
from ledgerflow.schemas import TOPIC_SCHEMA

NOW = dt.datetime(2024, 1, 1)


def _topic(spark, values):
    return spark.createDataFrame([(0, i, NOW, v) for i, v in enumerate(values)], TOPIC_SCHEMA)


def test_lenient_decoding(spark):
    values = ["{bad", "", None, "[1, 2]", "null", '"text"', "{}",
              '{"DEPOSIT AMT":"12.5"}', '{"DEPOSIT AMT":"x"}',
              '{"Account No":" a\\t ", "DATE": 1498694400123.9, "CHQ.NO.": 873, "x": 1, ".": "-"}',
              '{"DATE": 253402300800000}']
    rows = messages.decode_transactions(_topic(spark, values), ("msg_offset",)).orderBy("msg_offset").collect()
    assert [r.msg_offset for r in rows] == [6, 7, 8, 9, 10]
    empty = rows[0]
    assert (empty.account_no, empty.transaction_date, empty.transaction_details, empty.chq_no) == (None,) * 4
    assert (empty.withdrawal_amt, empty.deposit_amt, empty.balance_amt) == (0.0, 0.0, 0.0)
    assert rows[1].deposit_amt == 12.5 and rows[2].deposit_amt == 0.0
    assert rows[3].account_no == "a\t"
    assert rows[3].transaction_date == dt.datetime(2017, 6, 29, 0, 0, 0, 123000)
    assert rows[3].chq_no == "873"
    assert rows[4].transaction_date is None


def test_dead_letters_reasons(spark):
    values = ["{bad", "", None, "[1, 2]", "null", "5", "{}"]
    rows = messages.dead_letters(_topic(spark, values)).orderBy("msg_offset").collect()
    assert [(r.msg_offset, r.reason) for r in rows] == [
        (0, "not_json"), (1, "not_json"), (2, "not_json"), (3, "not_object"), (4, "not_object"), (5, "not_object")]


def test_identical_messages_give_two_rows(spark):
    msg = '{"Account No": "1", "DATE": 1}'
    assert messages.decode_transactions(_topic(spark, [msg, msg])).count() == 2


def test_strict_event_decoding(spark):
    ok = _topic(spark, ['{"test_data":10,"event_timestamp":1700000000000.75}',
                        '{"test_data":null,"event_timestamp":null}'])
    rows = messages.decode_events_strict(ok).collect()
    assert rows[0].test_data == 10 and rows[0].event_timestamp == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert rows[1].test_data is None and rows[1].event_timestamp is None
    for bad in ["{bad", '{"test_data":"ten","event_timestamp":1}', '{"test_data":1,"event_timestamp":"x"}']:
        with pytest.raises((PySparkException, Py4JJavaError)):
            messages.decode_events_strict(_topic(spark, [bad])).collect()


def test_wide_strict_decoding(spark):
    good = _topic(spark, ['{"Account No":"a","DATE":5,".":"-","BALANCE AMT":1.5}'])
    row = messages.decode_wide_strict(good).first()
    assert row["."] == "-" and row["DATE"] == 5 and row["BALANCE AMT"] == 1.5
    with pytest.raises((PySparkException, Py4JJavaError)):
        messages.decode_wide_strict(_topic(spark, ['{"DATE":"soon"}'])).collect()


def _files(spark, contents):
    return spark.createDataFrame([(f"f{i}.json", c) for i, c in enumerate(contents)],
                                 "file_path string, content string")


def test_record_files(spark):
    contents = ['{"a":1}', "[{", "[]", "", '[{}, 5, null, {"chq_no": null, "transaction_date": "2024-01-01",'
                ' "withdrawal_amt": "1,234.50", "deposit_amt": "12.5", "value_date": 17.9, "k": 1}]']
    elements = records.explode_record_files(_files(spark, contents))
    rejects = sorted((r.file_path, r.element_index, r.reason) for r in records.record_rejects(elements).collect())
    assert rejects == [("f0.json", None, "not_array"), ("f1.json", None, "not_json"), ("f3.json", None, "not_json"),
                       ("f4.json", 1, "not_object"), ("f4.json", 2, "not_object")]
    msgs = {r.element_index: json.loads(r.value) for r in records.record_messages(elements).collect()}
    assert msgs[0] == {"Account No": "", "DATE": 0, "TRANSACTION DETAILS": "", "CHQ.NO.": "", "VALUE DATE": 0,
                       "WITHDRAWAL AMT": 0.0, "DEPOSIT AMT": 0.0, "BALANCE AMT": 0.0}
    assert msgs[3] == {"Account No": "", "DATE": None, "TRANSACTION DETAILS": "", "CHQ.NO.": None,
                       "VALUE DATE": 17, "WITHDRAWAL AMT": None, "DEPOSIT AMT": 12.5, "BALANCE AMT": 0.0}


def test_record_round_trip_through_decoder(spark):
    elements = records.explode_record_files(_files(spark, ['[{"account_no": " 0042 ", "deposit_amt": 3}]']))
    row = messages.decode_transactions(records.record_messages(elements)).first()
    assert row.account_no == "0042" and row.deposit_amt == 3.0
    assert row.transaction_date == dt.datetime(1970, 1, 1) and row.chq_no == ""


def test_json_lines_keep_nulls(spark):
    from ledgerflow.functions.json import to_json_object
    df = spark.createDataFrame([("x", None)], "a string, b double")
    assert json.loads(df.select(to_json_object(F.struct("a", "b")).alias("j")).first().j) == {"a": "x", "b": None}


def test_repeated_key_keeps_the_last_value(spark):
    from ledgerflow.session import apply_session_rules
    apply_session_rules(spark)
    rows = messages.decode_transactions(_topic(spark, ['{"DEPOSIT AMT": 1, "DEPOSIT AMT": 2}'])).collect()
    assert len(rows) == 1 and rows[0].deposit_amt == 2.0


def test_text_after_the_first_value_is_malformed(spark):
    tails = ["{} trash", "{}}", "{}{}", "{},{}", '{}, "a": {}', "{}]", "[{}][{}]", "{'a': 1}"]
    assert messages.decode_transactions(_topic(spark, tails)).isEmpty()
    assert {r.reason for r in messages.dead_letters(_topic(spark, tails)).collect()} == {"not_json"}
    files = spark.createDataFrame([(str(i), t) for i, t in enumerate(tails)], "file_path string, content string")
    assert {r.reason for r in records.explode_record_files(files).collect()} == {"not_json"}


def test_other_values_keep_their_text_and_fractions_are_dropped(spark):
    value = '{"CHQ.NO.": 873.0, "TRANSACTION DETAILS": {"a": 1.0}, "DATE": 1498694400123.9999999}'
    row = messages.decode_transactions(_topic(spark, [value])).first()
    assert (row.chq_no, row.transaction_details) == ("873.0", '{"a":1.0}')
    assert row.transaction_date == dt.datetime(2017, 6, 29, 0, 0, 0, 123000)


@pytest.mark.parametrize("value", ['{"test_data":"10","event_timestamp":1}', '{"test_data":9999999999}',
                                   '{"test_data":10,"event_timestamp":"1"}', '{"test_data":10}} x'])
def test_strict_events_refuse_wrong_kinds(spark, value):
    with pytest.raises((PySparkException, Py4JJavaError)):
        messages.decode_events_strict(_topic(spark, [value])).collect()
