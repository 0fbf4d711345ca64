"""Column names and types of every table and wire format the jobs touch."""

from __future__ import annotations

from pyspark.sql import types as T

# A topic as read: one row per message (Kafka's partition, offset, timestamp, value).
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Decoded statement-workbook cells: lineage, then the sheet's columns in order, all text.
STATEMENT_CELL_COLUMNS = [
    "account_no", "txn_date", "transaction_details", "chq_no", "value_date",
    "withdrawal_amt", "deposit_amt", "balance_amt", "trailing_mark",
]
STATEMENT_SHEET_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("sheet_row", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in STATEMENT_CELL_COLUMNS])

# Sheet headers of a statement workbook, in sheet order, and the cell column each fills.
SHEET_HEADERS = {
    "Account No": "account_no",
    "DATE": "txn_date",
    "TRANSACTION DETAILS": "transaction_details",
    "CHQ.NO.": "chq_no",
    "VALUE DATE": "value_date",
    "WITHDRAWAL AMT": "withdrawal_amt",
    "DEPOSIT AMT": "deposit_amt",
    "BALANCE AMT": "balance_amt",
    ".": "trailing_mark",
}

# The three money cells of a sheet row, in the order rejects list them.
AMOUNT_CELLS = ["withdrawal_amt", "deposit_amt", "balance_amt"]
AMOUNT_COLUMNS = ["withdrawal_amount", "deposit_amount", "balance_amount"]

# The raw and clean transactions tables.
TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType(), False),
    T.StructField("account_number", T.StringType()),
    T.StructField("transaction_date", T.TimestampType()),
    T.StructField("transaction_details", T.StringType()),
    T.StructField("cheque_number", T.StringType()),
    T.StructField("withdrawal_amount", T.DoubleType()),
    T.StructField("deposit_amount", T.DoubleType()),
    T.StructField("balance_amount", T.DoubleType()),
])
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS_SCHEMA.fields]
LINEAGE_COLUMNS = ["source_file", "sheet_row"]

# Wire keys of a transaction-topic message and the type each carries.
WIRE_KEYS = [
    ("Account No", "string"),
    ("DATE", "bigint"),
    ("TRANSACTION DETAILS", "string"),
    ("CHQ.NO.", "string"),
    ("VALUE DATE", "bigint"),
    ("WITHDRAWAL AMT", "double"),
    ("DEPOSIT AMT", "double"),
    ("BALANCE AMT", "double"),
]
WIDE_WIRE_KEYS = WIRE_KEYS + [(".", "string")]

# Record-file keys, in wire order: record key -> wire key.
RECORD_TO_WIRE = {
    "account_no": "Account No",
    "transaction_date": "DATE",
    "transaction_details": "TRANSACTION DETAILS",
    "chq_no": "CHQ.NO.",
    "value_date": "VALUE DATE",
    "withdrawal_amt": "WITHDRAWAL AMT",
    "deposit_amt": "DEPOSIT AMT",
    "balance_amt": "BALANCE AMT",
}

# The streamed transactions table (transactions_event).
TRANSACTION_EVENT_SCHEMA = T.StructType([
    T.StructField("account_no", T.StringType()),
    T.StructField("transaction_date", T.TimestampType()),
    T.StructField("transaction_details", T.StringType()),
    T.StructField("chq_no", T.StringType()),
    T.StructField("value_date", T.TimestampType()),
    T.StructField("withdrawal_amt", T.DoubleType()),
    T.StructField("deposit_amt", T.DoubleType()),
    T.StructField("balance_amt", T.DoubleType()),
])
TRANSACTION_EVENT_COLUMNS = [f.name for f in TRANSACTION_EVENT_SCHEMA.fields]

# The processed test-event table.
PROCESSED_EVENTS_SCHEMA = T.StructType([
    T.StructField("test_data", T.IntegerType()),
    T.StructField("event_timestamp", T.TimestampType()),
])

# Write feeds of the two keyed tables.
LEDGER_KEY = ["transaction_date", "account_number"]
LEDGER_VALUES = ["transaction_details", "cheque_number", "withdrawal_amount",
                 "deposit_amount", "balance_amount"]
AMOUNT_KEY = ["id"]
AMOUNT_VALUES = ["amount"]

# Target type names found in a database catalog -> Spark type names.
CATALOG_TYPES = {
    "uuid": "string", "text": "string", "varchar": "string", "character varying": "string",
    "char": "string", "string": "string",
    "integer": "int", "int": "int", "int4": "int", "smallint": "int",
    "bigint": "bigint", "int8": "bigint",
    "double": "double", "double precision": "double", "float8": "double",
    "real": "float", "float": "float", "float4": "float",
    "boolean": "boolean", "bool": "boolean",
    "timestamp": "timestamp", "timestamptz": "timestamp",
    "timestamp without time zone": "timestamp", "timestamp with time zone": "timestamp",
    "date": "date",
}
