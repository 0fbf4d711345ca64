"""DuckDB SQL stating what each query returns, over the input tables registered as
views under their own names. The tests run these next to the Spark queries and
compare results; nothing in the library executes them.

The SQL is written independently of the Spark code from the same rules
(NA markers, number shape, date formats), so a mistake in one shows up as a
difference against the other.
"""

from __future__ import annotations

from ledgerflow.functions.cells import NA_MARKERS

_NA = "(" + ", ".join("'" + m + "'" for m in NA_MARKERS) + ")"
_DEC = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_NUM = "-?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '' OR trim({c}) IN {_NA})"


def _is_dec(c: str) -> str:
    return f"coalesce(regexp_full_match(trim({c}), '{_DEC}'), false)"


def _bad(c: str) -> str:
    return f"(NOT {_blank(c)} AND NOT {_is_dec(c)})"


def _amount(c: str) -> str:
    return f"(CASE WHEN {_blank(c)} THEN 0.0 WHEN {_is_dec(c)} THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def _dec_or_null(c: str) -> str:
    return f"(CASE WHEN {_is_dec(c)} THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def _date(c: str) -> str:
    t = f"trim({c})"
    return (f"coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), try_strptime({t}, '%Y-%m-%d %H:%M:%S.%g'), "
            f"try_strptime({t}, '%Y-%m-%d'), try_strptime({t}, '%d-%b-%Y'))")


def _uuid(h: str) -> str:
    return (f"substr({h},1,8) || '-' || substr({h},9,4) || '-3' || substr({h},14,3) || '-' || "
            f"substr('89ab', ((instr('0123456789abcdef', substr({h},17,1)) - 1) % 4) + 1, 1) || "
            f"substr({h},18,3) || '-' || substr({h},21,12)")


def _num_text(t: str) -> str:
    return f"coalesce(regexp_full_match(trim({t}), '{_NUM}'), false)"


def _millis(t: str) -> str:
    return f"(CASE WHEN {_num_text(t)} THEN CAST(trunc(TRY_CAST(trim({t}) AS DOUBLE)) AS BIGINT) END)"


def _ts_from_millis(ms: str) -> str:
    return f"(CASE WHEN {ms} BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms({ms}) END)"


def _num_double(t: str) -> str:
    return f"(CASE WHEN {_num_text(t)} THEN TRY_CAST(trim({t}) AS DOUBLE) END)"


def _field(j: str, key: str) -> str:
    return f"json_extract_string({j}, '$.\"{key}\"')"


# Every statement row with its raw-table values and its bad-amount flags.
NORMALISED_STATEMENTS = f"""
normalised AS (
  SELECT source_file, sheet_row,
    {_uuid("md5(source_file || chr(31) || CAST(sheet_row AS VARCHAR))")} AS transaction_id,
    CASE WHEN {_blank("account_no")} THEN NULL ELSE account_no END AS account_number,
    coalesce(date_trunc('second', {_date("txn_date")}), TIMESTAMP '1970-01-01 00:00:00') AS transaction_date,
    CASE WHEN {_blank("transaction_details")} THEN 'nan' ELSE transaction_details END AS transaction_details,
    CASE WHEN {_blank("chq_no")} THEN 'N/A' ELSE chq_no END AS cheque_number,
    {_amount("withdrawal_amt")} AS withdrawal_amount,
    {_amount("deposit_amt")} AS deposit_amount,
    {_amount("balance_amt")} AS balance_amount,
    {_bad("withdrawal_amt")} AS bad_w, {_bad("deposit_amt")} AS bad_d, {_bad("balance_amt")} AS bad_b,
    withdrawal_amt, deposit_amt, balance_amt, account_no,
    {_is_dec("balance_amt")} AS balance_is_number
  FROM statement_sheet
),
loaded AS (SELECT * FROM normalised WHERE NOT (bad_w OR bad_d OR bad_b))
"""

_TXN = ("transaction_id, account_number, transaction_date, transaction_details, cheque_number, "
        "withdrawal_amount, deposit_amount, balance_amount")

INGEST_STATEMENTS = f"WITH {NORMALISED_STATEMENTS} SELECT source_file, sheet_row, {_TXN} FROM loaded"

INGEST_STATEMENTS_LEGACY_TARGET = f"""WITH {NORMALISED_STATEMENTS}
SELECT source_file, sheet_row, transaction_id, account_number, transaction_date, transaction_details,
  withdrawal_amount, deposit_amount, balance_amount FROM loaded"""

SPLIT_REJECTED_STATEMENT_ROWS = f"""WITH {NORMALISED_STATEMENTS}
SELECT source_file, sheet_row,
  list_filter([CASE WHEN bad_w THEN 'withdrawal_amt' END, CASE WHEN bad_d THEN 'deposit_amt' END,
               CASE WHEN bad_b THEN 'balance_amt' END], lambda x: x IS NOT NULL) AS bad_columns,
  withdrawal_amt AS withdrawal_cell, deposit_amt AS deposit_cell, balance_amt AS balance_cell
FROM normalised WHERE bad_w OR bad_d OR bad_b"""

LOAD_ROW_COUNTS = f"""WITH {NORMALISED_STATEMENTS}
SELECT source_file, count(*) AS rows_read,
  count(*) FILTER (WHERE NOT (bad_w OR bad_d OR bad_b)) AS rows_loaded,
  count(*) FILTER (WHERE bad_w OR bad_d OR bad_b) AS rows_rejected,
  count(*) FILTER (WHERE NOT (bad_w OR bad_d OR bad_b) AND transaction_date = TIMESTAMP '1970-01-01') AS epoch_dates
FROM normalised GROUP BY source_file"""

# The clean table the daily batch writes, with lineage.
BATCH_CLEAN = f"""{NORMALISED_STATEMENTS},
batch_clean AS (
  SELECT source_file, sheet_row, transaction_id, regexp_replace(account_number, '[^0-9]', '', 'g') AS account_number,
    transaction_date, transaction_details, cheque_number, withdrawal_amount, deposit_amount, balance_amount
  FROM loaded)
"""

STATEMENT_BATCH_RUN = f"WITH {BATCH_CLEAN} SELECT * FROM batch_clean"

RAW_CLEAN = """
raw_clean AS (
  SELECT transaction_id, regexp_replace(account_number, '[^0-9]', '', 'g') AS account_number,
    transaction_date, transaction_details, cheque_number, withdrawal_amount, deposit_amount, balance_amount
  FROM raw_transactions)
"""

CLEAN_RAW_TRANSACTIONS = f"WITH {RAW_CLEAN} SELECT * FROM raw_clean"

PREVIEW_CLEAN_ROWS = f"WITH {RAW_CLEAN} SELECT * FROM raw_clean ORDER BY transaction_id LIMIT 20"

ACCOUNT_MONTHLY_SUMMARY = f"""WITH {BATCH_CLEAN}
SELECT account_number, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS n_rows,
  sum(withdrawal_amount) AS total_withdrawal, sum(deposit_amount) AS total_deposit,
  min(balance_amount) AS min_balance, max(balance_amount) AS max_balance
FROM batch_clean GROUP BY ALL"""

TOP_ACCOUNTS_BY_WITHDRAWALS = f"""WITH {BATCH_CLEAN},
totals AS (SELECT account_number, sum(withdrawal_amount) AS total_withdrawal, count(*) AS n_rows
  FROM batch_clean WHERE account_number IS NOT NULL AND account_number <> '' GROUP BY account_number)
SELECT CAST(row_number() OVER (ORDER BY total_withdrawal DESC, account_number) AS INTEGER) AS rank,
  account_number, total_withdrawal, n_rows
FROM totals ORDER BY total_withdrawal DESC, account_number LIMIT 10"""

BALANCE_CONTINUITY_BREAKS = f"""WITH {NORMALISED_STATEMENTS},
prev AS (
  SELECT *, lag(account_no) OVER w AS p_account, lag(balance_is_number) OVER w AS p_is_number,
    lag(balance_amount) OVER w AS previous_balance
  FROM loaded WINDOW w AS (PARTITION BY source_file ORDER BY sheet_row))
SELECT source_file, sheet_row, account_number, previous_balance,
  previous_balance + deposit_amount - withdrawal_amount AS expected_balance, balance_amount
FROM prev
WHERE p_account = account_no AND p_is_number AND balance_is_number
  AND abs(previous_balance + deposit_amount - withdrawal_amount - balance_amount) > 0.005"""

STATEMENT_ROWS_OUT_OF_ORDER = f"""WITH {NORMALISED_STATEMENTS},
considered AS (SELECT * FROM loaded WHERE account_no IS NOT NULL AND transaction_date <> TIMESTAMP '1970-01-01'),
prior AS (
  SELECT source_file, sheet_row, account_number, transaction_date,
    max(transaction_date) OVER (PARTITION BY source_file, account_no ORDER BY sheet_row
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_date
  FROM considered)
SELECT * FROM prior WHERE latest_earlier_date > transaction_date"""

COPIED_STATEMENT_FILES = """
WITH sizes AS (SELECT source_file, count(*) AS n_rows FROM statement_sheet GROUP BY source_file),
pairs AS (SELECT a.source_file, b.source_file AS copy_of, a.n_rows FROM sizes a JOIN sizes b
  ON a.n_rows = b.n_rows AND b.source_file < a.source_file),
matched AS (
  SELECT p.source_file, p.copy_of, p.n_rows, count(*) AS n_matched
  FROM pairs p JOIN statement_sheet l ON l.source_file = p.source_file
  JOIN statement_sheet r ON r.source_file = p.copy_of AND r.sheet_row = l.sheet_row
  WHERE l.account_no IS NOT DISTINCT FROM r.account_no AND l.txn_date IS NOT DISTINCT FROM r.txn_date
    AND l.transaction_details IS NOT DISTINCT FROM r.transaction_details AND l.chq_no IS NOT DISTINCT FROM r.chq_no
    AND l.value_date IS NOT DISTINCT FROM r.value_date AND l.withdrawal_amt IS NOT DISTINCT FROM r.withdrawal_amt
    AND l.deposit_amt IS NOT DISTINCT FROM r.deposit_amt AND l.balance_amt IS NOT DISTINCT FROM r.balance_amt
    AND l.trailing_mark IS NOT DISTINCT FROM r.trailing_mark
  GROUP BY ALL)
SELECT source_file, copy_of, n_rows FROM matched WHERE n_matched = n_rows"""

ACCOUNT_FORMAT_VARIANTS = """
WITH s AS (SELECT account_no AS account_text, count(*) AS n FROM statement_sheet WHERE account_no IS NOT NULL GROUP BY 1),
r AS (SELECT account_number AS account_text, count(*) AS n FROM raw_transactions WHERE account_number IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(s.account_text, r.account_text) AS account_text, coalesce(s.n, 0) AS n_sheet_rows,
  coalesce(r.n, 0) AS n_raw_rows FROM s FULL OUTER JOIN r ON s.account_text = r.account_text)
SELECT account_text, regexp_replace(account_text, '[^0-9]', '', 'g') AS digits, n_sheet_rows, n_raw_rows,
  count(*) OVER (PARTITION BY regexp_replace(account_text, '[^0-9]', '', 'g')) AS n_variants
FROM j"""

_CONTENT = ("account_number, transaction_date, transaction_details, cheque_number, "
            "withdrawal_amount, deposit_amount, balance_amount")

DUPLICATE_RAW_TRANSACTIONS = f"""
SELECT min(transaction_id) AS first_id, account_number, transaction_date, count(*) AS n_rows,
  list_sort(list(transaction_id)) AS ids
FROM raw_transactions GROUP BY {_CONTENT} HAVING count(*) >= 2"""

DEDUPED_RAW = f"""
deduped AS (SELECT min(transaction_id) AS transaction_id, {_CONTENT} FROM raw_transactions GROUP BY {_CONTENT})
"""

DEDUPE_RAW_TRANSACTIONS = f"WITH {DEDUPED_RAW} SELECT {_TXN} FROM deduped"

CHEQUE_NUMBER_REUSE = f"""WITH {DEDUPED_RAW}
SELECT regexp_replace(account_number, '[^0-9]', '', 'g') AS account_number, cheque_number, count(*) AS n_rows,
  list_sort(list(transaction_id)) AS ids
FROM deduped WHERE cheque_number IS NOT NULL AND cheque_number <> 'N/A'
GROUP BY 1, 2 HAVING count(*) >= 2"""

STATEMENT_ROWS_THROUGH_TOPIC = f"""
SELECT trim(account_no, ' ') AS account_no,
  {_ts_from_millis("epoch_ms(" + _date("txn_date") + ")")} AS transaction_date,
  transaction_details, chq_no,
  {_ts_from_millis("epoch_ms(" + _date("value_date") + ")")} AS value_date,
  coalesce({_dec_or_null("withdrawal_amt")}, 0.0) AS withdrawal_amt,
  coalesce({_dec_or_null("deposit_amt")}, 0.0) AS deposit_amt,
  coalesce({_dec_or_null("balance_amt")}, 0.0) AS balance_amt
FROM statement_sheet"""


def _decoded_columns(j: str) -> str:
    def ts(key):
        return _ts_from_millis(_millis(_field(j, key)))

    def amt(key):
        return f"coalesce({_num_double(_field(j, key))}, 0.0)"

    return f"""trim({_field(j, "Account No")}, ' ') AS account_no,
    {ts("DATE")} AS transaction_date,
    {_field(j, "TRANSACTION DETAILS")} AS transaction_details,
    {_field(j, "CHQ.NO.")} AS chq_no,
    {ts("VALUE DATE")} AS value_date,
    {amt("WITHDRAWAL AMT")} AS withdrawal_amt,
    {amt("DEPOSIT AMT")} AS deposit_amt,
    {amt("BALANCE AMT")} AS balance_amt"""


# Messages with their validity, and the rows the transaction stream writes (with position).
DECODED_MESSAGES = f"""
checked AS (
  SELECT topic_partition, msg_offset, publish_ts, value,
    CASE WHEN value IS NOT NULL AND json_valid(value) THEN value END AS j
  FROM transaction_messages),
classified AS (
  SELECT *, CASE WHEN j IS NULL THEN 'not_json' WHEN json_type(j) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM checked),
decoded AS (
  SELECT topic_partition, msg_offset, publish_ts, {_decoded_columns("j")}
  FROM classified WHERE reason IS NULL)
"""

_EVENT_COLS = ("account_no, transaction_date, transaction_details, chq_no, value_date, "
               "withdrawal_amt, deposit_amt, balance_amt")

STREAM_TRANSACTIONS = f"WITH {DECODED_MESSAGES} SELECT {_EVENT_COLS} FROM decoded"

BACKFILL_TRANSACTIONS_FROM_TOPIC = f"WITH {DECODED_MESSAGES} SELECT topic_partition, msg_offset, {_EVENT_COLS} FROM decoded"

DEAD_LETTER_MESSAGES = f"""WITH {DECODED_MESSAGES}
SELECT topic_partition, msg_offset, publish_ts, reason, value FROM classified WHERE reason IS NOT NULL"""

MESSAGE_DECODE_SUMMARY = f"""WITH {DECODED_MESSAGES}
SELECT topic_partition, count(*) AS n_messages, count(*) FILTER (WHERE reason IS NULL) AS n_decoded,
  count(*) FILTER (WHERE reason IS NOT NULL) AS n_skipped, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM classified GROUP BY topic_partition"""

REDELIVERED_MESSAGES = """
SELECT arg_min(topic_partition, (publish_ts, topic_partition, msg_offset)) AS first_partition,
  arg_min(msg_offset, (publish_ts, topic_partition, msg_offset)) AS first_offset,
  count(*) AS n_copies, max(publish_ts) AS last_publish_ts, value
FROM transaction_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""

LATE_TRANSACTION_MESSAGES = f"""WITH {DECODED_MESSAGES},
dated AS (SELECT * FROM decoded WHERE transaction_date IS NOT NULL),
prior AS (
  SELECT topic_partition, msg_offset, transaction_date,
    max(transaction_date) OVER (ORDER BY publish_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
      AS max_prior
  FROM dated)
SELECT topic_partition, msg_offset, transaction_date, max_prior,
  epoch_ms(max_prior) - epoch_ms(transaction_date) AS behind_ms
FROM prior WHERE max_prior IS NOT NULL AND transaction_date < max_prior - INTERVAL 15 SECOND"""

LATEST_BALANCE_PER_ACCOUNT = f"""WITH {DECODED_MESSAGES}
SELECT account_no, transaction_date, balance_amt, topic_partition, msg_offset FROM decoded
WHERE account_no IS NOT NULL AND transaction_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_no
  ORDER BY transaction_date DESC, publish_ts DESC, topic_partition DESC, msg_offset DESC) = 1"""

ACCOUNT_DAILY_TOTALS = f"""WITH {DECODED_MESSAGES}
SELECT account_no, CAST(transaction_date AS DATE) AS day, count(*) AS n_rows, sum(withdrawal_amt) AS total_withdrawal,
  sum(deposit_amt) AS total_deposit, sum(deposit_amt - withdrawal_amt) AS total_net
FROM decoded GROUP BY ALL"""

BATCH_STREAM_ACCOUNT_RECONCILIATION = f"""WITH {BATCH_CLEAN}, {DECODED_MESSAGES},
b AS (SELECT account_number AS account, count(*) AS n, sum(deposit_amount) - sum(withdrawal_amount) AS net
  FROM batch_clean WHERE account_number IS NOT NULL AND account_number <> '' GROUP BY 1),
s AS (SELECT regexp_replace(account_no, '[^0-9]', '', 'g') AS account, count(*) AS n,
  sum(deposit_amt) - sum(withdrawal_amt) AS net FROM decoded
  WHERE account_no IS NOT NULL AND regexp_replace(account_no, '[^0-9]', '', 'g') <> '' GROUP BY 1)
SELECT coalesce(b.account, s.account) AS account, coalesce(b.n, 0) AS batch_rows, coalesce(s.n, 0) AS stream_rows,
  coalesce(b.net, 0.0) AS batch_net, coalesce(s.net, 0.0) AS stream_net,
  coalesce(b.net, 0.0) - coalesce(s.net, 0.0) AS net_difference
FROM b FULL OUTER JOIN s ON b.account = s.account"""

# The rows the test-event stream writes.
DECODED_EVENTS = """
events AS (
  SELECT TRY_CAST(json_extract_string(value, '$.test_data') AS INTEGER) AS test_data,
    epoch_ms(CAST(trunc(TRY_CAST(json_extract_string(value, '$.event_timestamp') AS DOUBLE)) AS BIGINT)) AS event_timestamp
  FROM event_messages WHERE value IS NOT NULL)
"""

STREAM_EVENTS = f"WITH {DECODED_EVENTS} SELECT test_data, event_timestamp FROM events"

EVENT_DELIVERY_CHECK = f"""WITH {DECODED_EVENTS}
SELECT test_data, count(*) AS n_rows, count(DISTINCT event_timestamp) AS n_distinct_timestamps,
  min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM events GROUP BY test_data"""

STREAM_EVENT_COUNTS_PER_MINUTE = f"""WITH {DECODED_EVENTS}
SELECT date_trunc('minute', event_timestamp) AS window_start,
  date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS window_end,
  count(*) AS n_events, count(DISTINCT test_data) AS n_distinct_test_data
FROM events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2"""


# Record files: file rejects, element rejects and object elements.
RECORD_ELEMENTS = """
files AS (SELECT file_path, CASE WHEN content IS NOT NULL AND json_valid(content) THEN content END AS j FROM record_files),
arrays AS (SELECT file_path, json_extract(j, '$[*]') AS arr FROM files WHERE j IS NOT NULL AND json_type(j) = 'ARRAY'),
elements AS (
  SELECT file_path, CAST(i - 1 AS INTEGER) AS element_index, arr[i] AS e
  FROM arrays, range(1, len(arr) + 1) AS r(i)),
objects AS (SELECT * FROM elements WHERE json_type(e) = 'OBJECT')
"""

RECORD_FILE_REJECTS = f"""WITH {RECORD_ELEMENTS}
SELECT file_path, CAST(NULL AS INTEGER) AS element_index,
  CASE WHEN j IS NULL THEN 'not_json' ELSE 'not_array' END AS reason
FROM files WHERE j IS NULL OR json_type(j) <> 'ARRAY'
UNION ALL
SELECT file_path, element_index, 'not_object' FROM elements WHERE json_type(e) <> 'OBJECT'"""


def _present(key: str) -> str:
    return f"(json_extract(e, '$.\"{key}\"') IS NOT NULL)"


def _rec_text(key: str) -> str:
    return f"CASE WHEN {_present(key)} THEN {_field('e', key)} ELSE '' END"


def _rec_date_ts(key: str) -> str:
    ms = f"CASE WHEN {_present(key)} THEN {_millis(_field('e', key))} ELSE 0 END"
    return _ts_from_millis(f"({ms})")


def _rec_amount(key: str) -> str:
    return f"coalesce(CASE WHEN {_present(key)} THEN {_num_double(_field('e', key))} ELSE 0.0 END, 0.0)"


RECORD_FILES_TO_TRANSACTIONS = f"""WITH {RECORD_ELEMENTS}
SELECT trim({_rec_text("account_no")}, ' ') AS account_no,
  {_rec_date_ts("transaction_date")} AS transaction_date,
  {_rec_text("transaction_details")} AS transaction_details,
  {_rec_text("chq_no")} AS chq_no,
  {_rec_date_ts("value_date")} AS value_date,
  {_rec_amount("withdrawal_amt")} AS withdrawal_amt,
  {_rec_amount("deposit_amt")} AS deposit_amt,
  {_rec_amount("balance_amt")} AS balance_amt
FROM objects"""

_LEDGER_COLS = ("transaction_date, account_number, transaction_details, cheque_number, "
                "withdrawal_amount, deposit_amount, balance_amount, write_seq")

UPSERT_LEDGER_BY_KEY = f"""
SELECT {_LEDGER_COLS} FROM ledger_upserts
WHERE transaction_date IS NOT NULL AND account_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_date, account_number ORDER BY write_seq DESC) = 1"""

UPSERT_AMOUNTS_BY_ID = """
SELECT id, amount, write_seq FROM amount_upserts WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_seq DESC) = 1"""

INSERT_LITERAL_VALUES = f"""
WITH latest AS ({UPSERT_AMOUNTS_BY_ID})
SELECT id, CASE WHEN id = 'id1' THEN 123.45 ELSE amount END AS amount FROM latest
UNION ALL SELECT 'id1', 123.45 WHERE NOT EXISTS (SELECT 1 FROM latest WHERE id = 'id1')"""

LEDGER_KEY_HISTORY = """
SELECT transaction_date, account_number, count(*) AS n_writes, min(write_seq) AS first_write_seq,
  max(write_seq) AS last_write_seq, min(written_at) AS first_written_at, max(written_at) AS last_written_at,
  count(DISTINCT balance_amount) AS n_distinct_balances
FROM ledger_upserts WHERE transaction_date IS NOT NULL AND account_number IS NOT NULL GROUP BY 1, 2"""

REJECTED_CELL_SHAPES = f"""WITH {NORMALISED_STATEMENTS},
bad AS (
  SELECT 'withdrawal_amt' AS column_name, withdrawal_amt AS cell FROM normalised WHERE bad_w
  UNION ALL SELECT 'deposit_amt', deposit_amt FROM normalised WHERE bad_d
  UNION ALL SELECT 'balance_amt', balance_amt FROM normalised WHERE bad_b)
SELECT column_name, regexp_replace(regexp_replace(trim(cell), '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS cell_shape,
  count(*) AS n_cells, min(cell) AS example_cell
FROM bad GROUP BY 1, 2"""

# Query name -> SQL stating its result.
LEDGER_VERSION_HISTORY = """
SELECT transaction_date, account_number, transaction_details, cheque_number, withdrawal_amount, deposit_amount,
  balance_amount, write_seq AS from_seq,
  lead(write_seq) OVER (PARTITION BY transaction_date, account_number ORDER BY write_seq) AS to_seq
FROM ledger_upserts WHERE transaction_date IS NOT NULL AND account_number IS NOT NULL"""

ACCOUNT_DAILY_BALANCES = f"""WITH {DECODED_MESSAGES},
dated AS (SELECT *, CAST(transaction_date AS DATE) AS d FROM decoded
  WHERE account_no IS NOT NULL AND epoch_ms(transaction_date) <> 0),
days AS (SELECT account_no, CAST(unnest(range(min(d), max(d) + 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM dated GROUP BY account_no),
closing AS (SELECT account_no, d, balance_amt, count(*) OVER (PARTITION BY account_no, d) AS n FROM dated
  QUALIFY row_number() OVER (PARTITION BY account_no, d
    ORDER BY transaction_date DESC, publish_ts DESC, topic_partition DESC, msg_offset DESC) = 1)
SELECT days.account_no, day, balance_amt AS closing_balance, CASE WHEN d = day THEN n ELSE 0 END AS n_rows
FROM days ASOF JOIN closing ON days.account_no = closing.account_no AND day >= d"""

DATA_AVAILABILITY_BY_DAY = f"""WITH {BATCH_CLEAN}, {DECODED_MESSAGES},
seen AS (SELECT CAST(transaction_date AS DATE) AS d, 1 AS b, 0 AS s FROM batch_clean
    WHERE epoch_ms(transaction_date) <> 0
  UNION ALL SELECT CAST(transaction_date AS DATE), 0, 1 FROM decoded WHERE epoch_ms(transaction_date) <> 0),
days AS (SELECT CAST(unnest(range(min(d), max(d) + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM seen)
SELECT day, CAST(coalesce(sum(b), 0) AS BIGINT) AS batch_rows, CAST(coalesce(sum(s), 0) AS BIGINT) AS stream_rows
FROM days LEFT JOIN seen ON d = day GROUP BY day"""

STREAM_BALANCE_GAPS = f"""WITH {NORMALISED_STATEMENTS},
kept AS (SELECT source_file, sheet_row, regexp_replace(account_number, '[^0-9]', '', 'g') AS account_number,
    withdrawal_amount, deposit_amount, balance_amount FROM loaded
  WHERE {_is_dec('balance_amt')} AND regexp_replace(account_number, '[^0-9]', '', 'g') <> ''),
followed AS (SELECT *, lag(source_file) OVER w AS previous_file, lag(sheet_row) OVER w AS previous_row,
    lag(balance_amount) OVER w + deposit_amount - withdrawal_amount AS expected_balance
  FROM kept WINDOW w AS (PARTITION BY account_number ORDER BY source_file, sheet_row))
SELECT source_file, sheet_row, account_number, previous_file, previous_row, expected_balance, balance_amount
FROM followed WHERE abs(balance_amount - expected_balance) > 0.005"""

FIRST_DELIVERIES = f"""{DECODED_MESSAGES},
repeated AS (SELECT topic_partition, msg_offset, publish_ts - lag(publish_ts) OVER (PARTITION BY value
    ORDER BY publish_ts, topic_partition, msg_offset) <= INTERVAL 1 HOUR AS again FROM transaction_messages),
delivered AS (SELECT decoded.* FROM decoded JOIN repeated USING (topic_partition, msg_offset)
  WHERE again IS NOT TRUE)"""

STREAM_FIRST_DELIVERIES = f"WITH {FIRST_DELIVERIES} SELECT topic_partition, msg_offset, {_EVENT_COLS} FROM delivered"

RECURRING_PAYMENTS = f"""WITH {FIRST_DELIVERIES},
days AS (SELECT DISTINCT account_no, withdrawal_amt AS amount, CAST(transaction_date AS DATE) AS day FROM delivered
  WHERE account_no <> '' AND withdrawal_amt > 0 AND epoch_us(transaction_date) <> 0),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY account_no, amount ORDER BY day) AS gap FROM days)
SELECT account_no, amount, count(*) AS n_days, CAST(median(gap) AS DOUBLE) AS interval_days, min(day) AS first_day,
  max(day) AS last_day
FROM gaps GROUP BY account_no, amount
HAVING count(*) >= 3 AND median(gap) >= 7 AND max(gap) - median(gap) <= 3 AND median(gap) - min(gap) <= 3"""

TRANSACTION_DETAIL_TEMPLATES = f"""WITH {DECODED_MESSAGES},
texts AS (SELECT row_number() OVER () AS id, withdrawal_amt, deposit_amt,
    list_filter(regexp_split_to_array(lower(transaction_details), '[ \\t\\r\\n/-]+'), lambda w: w <> '') AS words
  FROM decoded WHERE transaction_details IS NOT NULL),
fixed AS (SELECT word FROM (SELECT DISTINCT id, unnest(words) AS word FROM texts) GROUP BY word
  HAVING count(*) >= 0.01 * (SELECT count(*) FROM texts)),
placed AS (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
marked AS (SELECT id, place, CASE WHEN word IN (SELECT word FROM fixed) THEN word ELSE '*' END AS mark FROM placed),
merged AS (SELECT *, mark = '*' AND lag(mark) OVER (PARTITION BY id ORDER BY place) = '*' AS again FROM marked),
named AS (SELECT id, string_agg(mark, ' ' ORDER BY place) AS template FROM merged WHERE again IS NOT TRUE GROUP BY id)
SELECT coalesce(template, '') AS template, count(*) AS n_rows, sum(withdrawal_amt) AS total_withdrawal,
  sum(deposit_amt) AS total_deposit
FROM texts LEFT JOIN named USING (id) GROUP BY 1"""

ACCOUNT_ACTIVITY_SESSIONS = f"""WITH {DECODED_MESSAGES},
dated AS (SELECT *, coalesce(transaction_date - lag(transaction_date) OVER (PARTITION BY account_no ORDER BY transaction_date)
    >= INTERVAL 24 HOURS, true) AS begins FROM decoded WHERE account_no IS NOT NULL AND epoch_us(transaction_date) <> 0),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY account_no ORDER BY transaction_date
    ROWS UNBOUNDED PRECEDING) AS session FROM dated)
SELECT account_no, min(transaction_date) AS first_at, max(transaction_date) AS last_at, count(*) AS n_rows,
  sum(withdrawal_amt) AS total_withdrawal, sum(deposit_amt) AS total_deposit
FROM numbered GROUP BY account_no, session"""

#: Exact numbers, of which the query gives estimates.
ACCOUNTS_BY_TWO_MONTHS = f"""WITH {DECODED_MESSAGES},
active AS (SELECT DISTINCT account_no, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM decoded
  WHERE account_no IS NOT NULL AND epoch_us(transaction_date) <> 0),
sizes AS (SELECT month, count(*) AS n FROM active GROUP BY month),
common AS (SELECT a.month AS month, b.month AS later_month, count(*) AS n FROM active a JOIN active b USING (account_no)
  WHERE a.month < b.month GROUP BY 1, 2)
SELECT a.month, b.month AS later_month, coalesce(common.n, 0) AS both, a.n + b.n - coalesce(common.n, 0) AS either
FROM sizes a JOIN sizes b ON a.month < b.month LEFT JOIN common ON common.month = a.month AND later_month = b.month"""

BY_QUERY = {
    "stream_balance_gaps": STREAM_BALANCE_GAPS,
    "stream_first_deliveries": STREAM_FIRST_DELIVERIES,
    "recurring_payments": RECURRING_PAYMENTS,
    "transaction_detail_templates": TRANSACTION_DETAIL_TEMPLATES,
    "account_activity_sessions": ACCOUNT_ACTIVITY_SESSIONS,
    "ingest_statements": INGEST_STATEMENTS,
    "ingest_statements_legacy_target": INGEST_STATEMENTS_LEGACY_TARGET,
    "split_rejected_statement_rows": SPLIT_REJECTED_STATEMENT_ROWS,
    "load_row_counts": LOAD_ROW_COUNTS,
    "statement_batch_run": STATEMENT_BATCH_RUN,
    "clean_raw_transactions": CLEAN_RAW_TRANSACTIONS,
    "preview_clean_rows": PREVIEW_CLEAN_ROWS,
    "account_monthly_summary": ACCOUNT_MONTHLY_SUMMARY,
    "top_accounts_by_withdrawals": TOP_ACCOUNTS_BY_WITHDRAWALS,
    "balance_continuity_breaks": BALANCE_CONTINUITY_BREAKS,
    "statement_rows_out_of_order": STATEMENT_ROWS_OUT_OF_ORDER,
    "copied_statement_files": COPIED_STATEMENT_FILES,
    "account_format_variants": ACCOUNT_FORMAT_VARIANTS,
    "duplicate_raw_transactions": DUPLICATE_RAW_TRANSACTIONS,
    "dedupe_raw_transactions": DEDUPE_RAW_TRANSACTIONS,
    "cheque_number_reuse": CHEQUE_NUMBER_REUSE,
    "statement_rows_through_topic": STATEMENT_ROWS_THROUGH_TOPIC,
    "stream_transactions": STREAM_TRANSACTIONS,
    "backfill_transactions_from_topic": BACKFILL_TRANSACTIONS_FROM_TOPIC,
    "dead_letter_messages": DEAD_LETTER_MESSAGES,
    "message_decode_summary": MESSAGE_DECODE_SUMMARY,
    "redelivered_messages": REDELIVERED_MESSAGES,
    "late_transaction_messages": LATE_TRANSACTION_MESSAGES,
    "latest_balance_per_account": LATEST_BALANCE_PER_ACCOUNT,
    "account_daily_totals": ACCOUNT_DAILY_TOTALS,
    "batch_stream_account_reconciliation": BATCH_STREAM_ACCOUNT_RECONCILIATION,
    "stream_events": STREAM_EVENTS,
    "event_delivery_check": EVENT_DELIVERY_CHECK,
    "stream_event_counts_per_minute": STREAM_EVENT_COUNTS_PER_MINUTE,
    "record_file_rejects": RECORD_FILE_REJECTS,
    "record_files_to_transactions": RECORD_FILES_TO_TRANSACTIONS,
    "upsert_ledger_by_key": UPSERT_LEDGER_BY_KEY,
    "upsert_amounts_by_id": UPSERT_AMOUNTS_BY_ID,
    "stream_upsert_ledger": UPSERT_LEDGER_BY_KEY,
    "stream_upsert_amounts": UPSERT_AMOUNTS_BY_ID,
    "insert_literal_values": INSERT_LITERAL_VALUES,
    "ledger_key_history": LEDGER_KEY_HISTORY,
    "ledger_version_history": LEDGER_VERSION_HISTORY,
    "account_daily_balances": ACCOUNT_DAILY_BALANCES,
    "data_availability_by_day": DATA_AVAILABILITY_BY_DAY,
    "rejected_cell_shapes": REJECTED_CELL_SHAPES,
}
