"""Statement workbooks (.xlsx) as decoded sheet rows.

Files are listed and read by Spark's ``binaryFile`` source; each executor
decodes whole files (an .xlsx is a zip archive and cannot be split), so
parallelism comes from the number of workbooks. Only the first sheet is
read; row 1 holds the headers, and each header found in ``headers`` names
the output column its cells fill. Every cell becomes text, as exported:
numbers without a fraction lose the '.0', date-styled numbers become
``yyyy-MM-dd[ HH:mm:ss[.SSS]]``.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.schemas import SHEET_HEADERS, STATEMENT_SHEET_SCHEMA

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_R_ID = "{%s}id" % _NS["r"]

# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_DATE_TOKENS = re.compile(r"[dmyhs]", re.IGNORECASE)
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
_ROW_TAG = "{%s}row" % _NS["m"]
UNREADABLE_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()),
                                  T.StructField("reason", T.StringType())])
# Rows per Arrow batch handed back to Spark.
BATCH_ROWS = 10_000

# The fixed columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter("{%s}t" % _NS["m"]))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.iterfind("m:numFmts/m:numFmt", _NS)}
    dated = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fid, ""))
        if fid in _DATE_FORMAT_IDS or (fid in custom and _DATE_TOKENS.search(code)):
            dated.add(i)
    return dated


def _serial_to_text(serial: float, date1904: bool) -> str:
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    moment = base + dt.timedelta(milliseconds=round(serial * 86400000))
    if moment.time() == dt.time(0):
        return moment.strftime("%Y-%m-%d")
    if moment.microsecond:
        return moment.strftime("%Y-%m-%d %H:%M:%S.") + f"{moment.microsecond // 1000:03d}"
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _number_text(raw: str) -> str:
    """A whole number as its digits, even if it is stored with an exponent; others as stored."""
    try:
        x = Decimal(raw)
    except InvalidOperation:
        return raw
    return str(int(x)) if x.is_finite() and x.adjusted() < 309 and x == x.to_integral_value() else raw


def _cell_text(c, shared: list[str], dated: set[int], date1904: bool) -> str | None:
    kind = c.get("t", "n")
    v = c.find("m:v", _NS)
    if kind == "inlineStr":
        node = c.find("m:is", _NS)
        return _text(node) if node is not None else None
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    if kind in ("str", "e"):
        return v.text
    if kind == "d":
        return dt.datetime.fromisoformat(v.text.strip()).strftime("%Y-%m-%d %H:%M:%S")
    if int(c.get("s", "0")) in dated:
        return _serial_to_text(float(v.text), date1904)
    return _number_text(v.text)


def decode_first_sheet(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column index: cell text}) for every non-empty row of the first sheet.

    The sheet is read as a stream of row elements, each dropped once decoded,
    so a sheet of a million rows never sits in memory as one tree.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        pr = book.find("m:workbookPr", _NS)
        date1904 = pr is not None and pr.get("date1904", "0") in ("1", "true")
        first = book.find("m:sheets/m:sheet", _NS)
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iterfind("rel:Relationship", _NS)
                      if r.get("Id") == first.get(_R_ID))
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iterfind("m:si", _NS)]
        dated = _date_styles(zf)
        number = 0
        with zf.open(sheet_path) as sheet:
            for _, row in ElementTree.iterparse(sheet, events=("end",)):
                if row.tag != _ROW_TAG:
                    continue
                cells: dict[int, str] = {}
                next_col = 0
                for c in row.iterfind("m:c", _NS):
                    ref = _CELL_REF.match(c.get("r", ""))
                    col = _column_index(ref.group(1)) if ref else next_col
                    next_col = col + 1
                    text = _cell_text(c, shared, dated, date1904)
                    if text is not None:
                        cells[col] = text
                number = int(row.get("r", number + 1))
                row.clear()
                if cells:
                    yield number, cells


def workbook_rows(path: str, content: bytes, headers: dict[str, str]) -> Iterator[dict]:
    """One dict per data row: source_file, sheet_row and the cells under known headers."""
    rows = decode_first_sheet(content)
    header_row = next(rows, None)
    if header_row is None:
        return
    columns = {i: headers[h.strip()] for i, h in header_row[1].items() if h.strip() in headers}
    for number, cells in rows:
        out = {"source_file": path, "sheet_row": number}
        for i, name in columns.items():
            out[name] = cells.get(i)
        yield out


def reading_error(content: bytes) -> str | None:
    """Why a file cannot be read as a workbook to its end; None if it can."""
    try:
        for _ in decode_first_sheet(content):
            pass
    except Exception as error:  # damaged archives and sheets fail in many ways
        return f"{type(error).__name__}: {error}"
    return None


def _decoder(headers: dict[str, str], schema_names: list[str], batch_rows: int):
    arrow_schema = pa.schema([("source_file", pa.string()), ("sheet_row", pa.int64())]
                             + [(n, pa.string()) for n in schema_names[2:]])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                # A file damaged further on gives no rows, so they wait until it is read to its end.
                done, chunk = [], []
                try:
                    for r in workbook_rows(path, content, headers):
                        chunk.append({n: r.get(n) for n in schema_names})
                        if len(chunk) == batch_rows:
                            done.append(pa.RecordBatch.from_pylist(chunk, schema=arrow_schema))
                            chunk = []
                except Exception:  # as in reading_error, which tells the reason
                    continue
                yield from done
                if chunk:
                    yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)
    return decode


def _reading_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors = [reading_error(content) for content in batch.column("content").to_pylist()]
        found = pa.RecordBatch.from_arrays([batch.column("path"), pa.array(errors, pa.string())],
                                           ["source_file", "reason"])
        yield found.filter(found.column("reason").is_valid())


def unreadable_workbooks(files: DataFrame) -> DataFrame:
    """(source_file, reason) of the files (path, content) that cannot be read as workbooks."""
    return files.select("path", "content").mapInArrow(_reading_errors, UNREADABLE_SCHEMA)


def decode_workbooks(files: DataFrame, headers: dict[str, str] = SHEET_HEADERS,
                     batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Statement rows of the workbooks given as (path, content)."""
    names = STATEMENT_SHEET_SCHEMA.fieldNames()
    return files.select("path", "content").mapInArrow(_decoder(headers, names, batch_rows),
                                                      STATEMENT_SHEET_SCHEMA)


def workbook_files(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Path and content of every workbook under ``folder``; a folder without one is an error."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    if files.select("path").limit(1).count() == 0:
        raise FileNotFoundError(f"no workbook matching {glob!r} under {folder}")
    return files


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx",
                   headers: dict[str, str] = SHEET_HEADERS, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Every workbook under ``folder`` as statement rows; unreadable files give none."""
    return decode_workbooks(workbook_files(spark, folder, glob), headers, batch_rows)


def read_workbooks_stream(spark: SparkSession, folder: str, glob: str = "*.xlsx",
                          headers: dict[str, str] = SHEET_HEADERS,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Workbooks arriving in ``folder`` as a stream of statement rows, each file whole."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return decode_workbooks(reader.load(folder), headers)
