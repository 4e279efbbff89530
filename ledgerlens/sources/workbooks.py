"""Spreadsheet sources and sinks as Spark jobs.

* :func:`ingest_workbooks` reads a folder of uploaded workbooks into upload
  rows (cells as text, with file and sheet row number) and one header record
  per file, even for files without rows.  Files are read with the
  ``binaryFile`` source.  Tasks stream the cells out of them, one file per call;
  headers, null words, numbers, dates and rows are worked out by Spark.
* :func:`precheck_workbooks` checks such a folder and writes the issue reports.
* :func:`load_whitelist` reads the account-category whitelist from CSV or a
  workbook, as text.
* :func:`write_workbooks` and :func:`export_issue_reports` write one workbook
  per uploaded file from executor tasks, split into parts of at most one
  sheet's worth of rows, and return a manifest.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import ledgerlens
from ledgerlens.operators.distributed import join_small
from ledgerlens.operators.precheck import precheck
from ledgerlens.schemas import CELL_COLUMNS, COLUMN_HEADERS, HEADER_COLUMNS, ISSUE_COLUMNS, REQUIRED_HEADERS
from ledgerlens.session import new_run_dir, read_table, stored
from ledgerlens.sources import xlsx

# Functions run in Python workers carry this package's code with them, so the
# executors need no installed copy.
cloudpickle.register_pickle_by_value(ledgerlens)

# Cell texts that spreadsheet readers treat as empty by default.
DEFAULT_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Data rows per written sheet (one header row on top).
SHEET_DATA_ROWS = xlsx.MAX_SHEET_ROWS - 1

# Header places of at most so many workbooks are broadcast to their rows.
BROADCAST_MAX_FILES = 500_000

_ROWS = "path string, row int, again boolean, cells array<struct<col: int, kind: string, value: string>>"


def _decode_files(batches: Iterator) -> Iterator:
    """Rows of (path, content) workbooks with their cells, and for each readable one a row 0.

    Blank rows between others are given too.  ``again`` marks a row that does
    not come after all earlier ones and may continue one of them, and the row 0
    of a file with such rows.
    """
    cell = pa.struct([("col", pa.int32()), ("kind", pa.string()), ("value", pa.string())])
    schema = pa.schema([("path", pa.string()), ("row", pa.int32()), ("again", pa.bool_()), ("cells", pa.list_(cell))])

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows, last, split = [], 0, False
            try:
                for number, cells in groupby(xlsx.first_sheet_cells(content.as_buffer()), itemgetter(0)):
                    for at in range(last + 1, number):
                        rows.append((path, at, False, []))
                        if len(rows) == 1_000:
                            yield table(rows)
                            rows = []
                    rows.append((path, number, number <= last, [found[1:] for found in cells]))
                    last, split = max(last, number), split or number <= last
                    if len(rows) >= 1_000:
                        yield table(rows)
                        rows = []
                rows.append((path, 0, split, []))
            except xlsx.WorkbookError:
                pass
            if rows:
                yield table(rows)


def cell_text(kind: Column, value: Column) -> Column:
    """A cell's value as text: numbers in plain digits, dates in ISO form, with the time if there is one."""
    number = value.try_cast("double")
    # Through the shortest text of the double, which hides what binary fractions add.
    plain = F.regexp_replace(number.cast("string").try_cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
    first_day = F.when(kind == xlsx.DATE_1904, F.lit("1904-01-01")).otherwise(F.lit("1899-12-30")).cast("timestamp_ntz")
    seconds = F.round(number * 86400).cast("long")
    moment = F.timestamp_add("SECOND", seconds, first_day)
    iso = F.regexp_replace(F.date_format(moment, "yyyy-MM-dd HH:mm:ss"), " 00:00:00$", "")
    return F.when(kind == xlsx.TEXT, value).when(kind == xlsx.NUMBER, F.coalesce(plain, value)).otherwise(F.coalesce(iso, value))


def read_workbooks(files: DataFrame, null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Ledger rows and header lists of workbooks, from their ``path`` and binary ``content``.

    Tasks only take the rows of cells out of the files.  Rows have path, source_row_num
    and the fourteen cells as text, null where a cell is empty or a null token;
    blank rows between others are kept.  Of repeated headers the first counts.
    There is one header record per file: path, ``readable`` and sheet_headers,
    where a blank header is called ``Unnamed`` and its place, and an unreadable
    file has none.
    """
    texts = F.transform("cells", lambda c: F.struct(c["col"].alias("col"), cell_text(c["kind"], c["value"]).alias("value")))
    decoded = files.select("path", "content").mapInArrow(_decode_files, _ROWS).withColumn("cells", texts)
    # Spark reads the largest files first and together, so without dealing rows out anew few tasks would get most of them.
    decoded = stored(decoded.hint("rebalance", "path"), "workbook_rows_read")
    first = decoded.where("row < 2").groupBy("path").agg(
        F.flatten(F.collect_list(F.when(F.col("row") == 1, F.col("cells")))).alias("cells"),
        F.bool_or(F.col("row") == 0).alias("readable"),
        F.bool_or((F.col("row") == 0) & F.col("again")).alias("split"),
    )
    listed = F.transform(
        F.sequence(F.lit(0), F.array_max("cells.col")),
        lambda at: F.coalesce(F.map_from_entries("cells")[at], F.concat(F.lit("Unnamed: "), at.cast("string"))),
    )
    # A damaged file may have given some rows before it broke off.
    named = first.where("readable").select("path", "readable", "split", F.coalesce(listed, F.array().cast("array<string>")).alias("sheet_headers"))
    named = stored(named, "workbook_headers_read")
    headers = files.select("path").join(named, "path", "left").select(
        "path", F.coalesce("readable", F.lit(False)).alias("readable"), F.coalesce("sheet_headers", F.array().cast("array<string>")).alias("sheet_headers")
    )

    # Where each column's header comes first in the file, or -1.
    places = F.array(*[(F.array_position("sheet_headers", header) - 1).cast("int") for header in HEADER_COLUMNS])
    read = join_small(decoded.where("row > 1"), named.select("path", "split", places.alias("places")), ["path"], "inner", max_rows=BROADCAST_MAX_FILES)
    joined = read.where("split").groupBy("path", "row").agg(F.flatten(F.collect_list("cells")).alias("cells"), F.first("places").alias("places"))
    read = read.where("not split").select("path", "row", "cells", "places").unionByName(joined)
    filled = F.filter("cells", lambda c: ~c["value"].isin(*null_tokens))

    def cell(at: int) -> Column:
        return F.array_max(F.transform(F.filter("cells", lambda c: c["col"] == F.col("places")[at]), lambda c: c["value"]))

    rows = read.withColumn("cells", filled).select(
        "path", F.col("row").alias("source_row_num"), *[cell(at).alias(column) for at, column in enumerate(HEADER_COLUMNS.values())]
    )
    return rows.select("path", "source_row_num", *CELL_COLUMNS), headers


def ingest_workbooks(
    spark: SparkSession, path: str, null_tokens: Iterable[str] = DEFAULT_NULL_TOKENS
) -> tuple[DataFrame, DataFrame]:
    """Read every ``*.xlsx`` under ``path``, laid out flat or as ``batch_id=<id>/<file>``.

    Returns (rows, headers): rows carry batch_id, source_file, sheet row
    number and the fourteen cells as text; headers carry each file's header row
    as read and whether it was ``readable``.  In a flat folder each file is a batch
    of its own.  An unreadable file gets an empty header list, so the precheck
    reports it at row 0.  Files of zero bytes are not listed by Spark and so left out.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    rows, headers = read_workbooks(files, null_tokens)
    name = F.element_at(F.split("path", "/"), -1)
    batch = F.regexp_extract("path", "/batch_id=([^/]*)/[^/]*$", 1) if "batch_id" in files.columns else name
    keys = [batch.alias("batch_id"), name.alias("source_file")]
    return rows.select(*keys, "source_row_num", *CELL_COLUMNS), headers.select(*keys, "sheet_headers", "readable")


def load_whitelist(spark: SparkSession, path: str) -> DataFrame:
    """The account-category whitelist as text: bank_account, inout_type_name,
    category_l1_name, category_l2_name.  A ``.csv`` suffix (any case) is read
    as CSV with a header row; anything else as a workbook."""
    wanted = ["bank_account", "inout_type_name", "category_l1_name", "category_l2_name"]
    if path.lower().endswith(".csv"):
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        renamed = raw.select(*[F.col(f"`{c}`").alias(HEADER_COLUMNS.get(c, c)) for c in raw.columns])
        cells = [F.col(c).cast("string") if c in renamed.columns else F.lit(None).cast("string").alias(c) for c in wanted]
        return renamed.select(*[F.when(~cell.isin(*DEFAULT_NULL_TOKENS), cell).alias(c) for c, cell in zip(wanted, cells)])
    return read_workbooks(spark.read.format("binaryFile").load(path))[0].select(*wanted)


def precheck_workbooks(spark: SparkSession, path: str, whitelist: DataFrame | None, out_dir: str) -> DataFrame:
    """Check a folder of workbooks, each on its own, and write an issue report for every readable one.

    Returns one row per file: whether it was readable, its data rows, missing
    required headers, issues and errors, and whether it passed.  An unreadable
    file has nulls instead and does not pass.
    """
    rows, headers = ingest_workbooks(spark, path)
    rows, headers = stored(rows, "workbook_rows"), stored(headers, "workbook_headers")
    readable = headers.where("readable").drop("readable")
    issues = stored(precheck(rows, readable, whitelist), "workbook_issues")
    export_issue_reports(issues, readable.select("batch_id", "source_file"), out_dir).write.parquet(os.path.join(out_dir, "_manifest"))

    file = ["batch_id", "source_file"]
    counted = issues.groupBy(file).agg(F.count("*").alias("issue_count"), F.count_if(F.col("level") == "ERROR").alias("error_count"))
    sizes = rows.groupBy(file).agg(F.count("*").alias("data_rows"))

    def known(value: Column | str) -> Column:
        return F.when(F.col("readable"), F.coalesce(value, F.lit(0)))

    missing = F.array_except(F.array(*map(F.lit, REQUIRED_HEADERS)), F.col("sheet_headers"))
    return headers.join(sizes, file, "left").join(counted, file, "left").select(
        "source_file",
        "readable",
        known("data_rows").alias("data_rows"),
        F.when(F.col("readable"), missing).alias("missing_headers"),
        known("issue_count").alias("issue_count"),
        known("error_count").alias("error_count"),
        (F.col("readable") & (F.coalesce("error_count", F.lit(0)) == 0)).alias("passed"),
    )


# ---------------------------------------------------------------- sinks


def write_bytes(path: str, data: bytes) -> None:
    """Write a file from within a task, to a local folder or an object store."""
    from urllib.parse import urlsplit

    from pyarrow import fs

    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        filesystem, p = fs.LocalFileSystem(), os.path.abspath(parts.path)
    else:
        # The library knows s3a, the name that Spark uses, as s3.
        filesystem, _ = fs.FileSystem.from_uri(f"{parts.scheme.replace('s3a', 's3')}://{parts.netloc}/")
        p = parts.netloc + parts.path if parts.scheme in ("s3", "s3a", "gs") else parts.path
    filesystem.create_dir(os.path.dirname(p), recursive=True)
    with filesystem.open_output_stream(p) as out:
        out.write(data)


def _part_name(source_file: str, part: int) -> str:
    if part == 0:
        return source_file
    stem, ext = os.path.splitext(source_file)
    return f"{stem}.part{part}{ext or '.xlsx'}"


_MANIFEST = "batch_id string, source_file string, part int, path string, rows long"


def write_workbooks(rows: DataFrame, headers: DataFrame, out_dir: str) -> DataFrame:
    """Write each file's upload rows back as a workbook under
    ``out_dir/batch_id=<id>/<source_file>`` with the file's own header row.

    Sheet row numbers are kept (gaps become empty rows), so of rows with one
    number the first is written, and the manifest counts written rows.  A file is written by
    one task per part of at most one sheet of rows.  Returns the manifest.
    """
    keyed = rows.withColumn("_part", F.floor((F.col("source_row_num") - 2) / SHEET_DATA_ROWS).cast("int"))
    files = headers.select("batch_id", "source_file", "sheet_headers").withColumn("_part", F.lit(0))
    parts = keyed.select("batch_id", "source_file", "_part").distinct().unionByName(files.select("batch_id", "source_file", "_part")).distinct()
    parts = parts.join(headers.select("batch_id", "source_file", "sheet_headers"), ["batch_id", "source_file"], "left")
    data = parts.join(keyed, ["batch_id", "source_file", "_part"], "left")

    def write(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        batch_id, source_file, part = key
        sheet_headers = list(pdf["sheet_headers"].iloc[0]) if pdf["sheet_headers"].iloc[0] is not None else [
            COLUMN_HEADERS[c] for c in CELL_COLUMNS
        ]
        pdf = pdf[pdf["source_row_num"].notna()].sort_values("source_row_num")
        first_row = 2 + part * SHEET_DATA_ROWS
        seen = set()
        cols = []
        for h in sheet_headers:
            col = HEADER_COLUMNS.get(h) if h not in seen else None
            seen.add(h)
            cols.append(col)
        out_rows = []
        written = 0
        next_row = first_row
        for rec in pdf.itertuples(index=False):
            r = int(rec.source_row_num)
            if r < next_row:
                continue
            out_rows.extend([[None] * len(cols)] * (r - next_row))
            out_rows.append([getattr(rec, c) if c else None for c in cols])
            next_row = r + 1
            written += 1
        path = os.path.join(out_dir, f"batch_id={batch_id}", _part_name(source_file, int(part)))
        write_bytes(path, xlsx.write_sheet(sheet_headers, out_rows))
        return pd.DataFrame([{"batch_id": batch_id, "source_file": source_file, "part": int(part), "path": path, "rows": written}])

    return data.groupBy("batch_id", "source_file", "_part").applyInPandas(write, _MANIFEST)


# Columns of an issue report, in the order the report shows them.
REPORT_COLUMNS = ("row_num", "level", "rule_id", "field_name", "message", "suggestion")


def export_issue_reports(issues: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """Write each file's issues as a workbook, also when it has none.

    ``files`` lists (batch_id, source_file); reports go to
    ``out_dir/batch_id=<id>/<source_file>``, issues in report order, split
    into parts of at most one sheet.  Returns the manifest with the number of
    issues per part.
    """
    keyed = issues.withColumn("_part", F.floor((F.col("issue_seq") - 1) / SHEET_DATA_ROWS).cast("int"))
    # Every file comes with one row of nulls, so that it gets a report without issues as well.
    listed = files.select("batch_id", "source_file", F.lit(0).alias("_part"))
    data = keyed.unionByName(listed, allowMissingColumns=True)

    def write(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        batch_id, source_file, part = (k.as_py() for k in key)
        found = table.select(["issue_seq", *REPORT_COLUMNS]).sort_by("issue_seq")
        rows = [list(row) for seq, *row in zip(*(column.to_pylist() for column in found.columns)) if seq is not None]
        path = os.path.join(out_dir, f"batch_id={batch_id}", _part_name(source_file, part))
        write_bytes(path, xlsx.write_sheet(list(REPORT_COLUMNS), rows))
        return pa.table({"batch_id": [batch_id], "source_file": [source_file], "part": pa.array([part], pa.int32()), "path": [path], "rows": [len(rows)]})

    key = ["batch_id", "source_file", "_part"]
    data = data.select(*key, *[c for c in ISSUE_COLUMNS if c not in key])
    # Writing a file takes much longer than reading its issues, so few bytes must not mean few tasks.
    tasks = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return data.repartition(tasks, *key).groupBy(*key).applyInArrow(write, _MANIFEST)


def export_issue_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precheck every uploaded file and write its issue report; returns the
    manifest read back from the written reports' folder listing."""
    headers = read_table(spark, data_dir, "upload_headers")
    issues = precheck(read_table(spark, data_dir, "upload_rows"), headers, read_table(spark, data_dir, "account_whitelist"))
    out = new_run_dir(spark, "issue_reports")
    manifest = export_issue_reports(issues, headers.select("batch_id", "source_file"), out)
    manifest.write.parquet(os.path.join(out, "_manifest"))
    return spark.read.parquet(os.path.join(out, "_manifest"))
