"""Workbooks as different programs write them, read as upload rows.

All ledgers are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from ledgerlens.schemas import REQUIRED_HEADERS
from ledgerlens.session import new_run_dir
from ledgerlens.sources import workbooks, xlsx

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows, shared=(), epoch_1904=False, prefix=""):
    """A workbook whose first tab is stored second, with ``rows`` as cell markup."""
    x = f"{prefix}:" if prefix else ""
    named = f"xmlns:{prefix}" if prefix else "xmlns"
    date = ' date1904="1"' if epoch_1904 else ""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><workbookPr{date}/><sheets><sheet name="A" r:id="r2"/><sheet name="B" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="yyyy&quot;年&quot;m"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{"".join(f"<si>{s}</si>" for s in shared)}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row><c t="str"><v>notes</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<{x}worksheet {named}="{MAIN}"><{x}sheetData>{rows}</{x}sheetData></{x}worksheet>',
    }
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return file.getvalue()


def header_row(headers):
    return "<row>" + "".join(f'<c t="str"><v>{h}</v></c>' if h else "<c/>" for h in headers) + "</row>"


def read(spark, files):
    folder = new_run_dir(spark, "dialects")
    for name, content in files.items():
        workbooks.write_bytes(f"{folder}/{name}", content)
    rows, headers = workbooks.ingest_workbooks(spark, folder)
    found = {}
    for r in rows.orderBy("source_row_num").collect():
        assert r.batch_id == r.source_file
        found.setdefault(r.source_file, []).append(
            (r.source_row_num, {k: v for k, v in r.asDict().items() if v is not None and k not in ("batch_id", "source_file", "source_row_num")})
        )
    return folder, found, {r.source_file: (r.readable, r.sheet_headers) for r in headers.collect()}


def test_each_dialect_gives_the_same_texts(spark):
    headers = ["日期", "支出金额", "银行账号", "", "备注", "备注", "币种 "]
    dates = (
        '<row r="2"><c r="A2" s="1"><v>45000</v></c><c r="B2"><v>1234.5599999999999</v></c><c r="C2"><v>6.222000012345678E+15</v></c>'
        '<c r="E2" t="s"><v>0</v></c><c r="F2" t="str"><v>second</v></c></row>'
        '<row r="5"><c r="A5" s="2"><v>45000.5</v></c><c r="B5" t="e"><v>#N/A</v></c><c r="C5" t="b"><v>1</v></c><c r="E5" t="str"><v>NULL</v></c></row>'
        '<row r="9"><c r="A9" s="1"/></row>'
    )
    files = {
        "a.xlsx": workbook(header_row(headers) + dates, ["<r><t>rich </t></r><r><t>text</t></r>"]),
        "b.xlsx": workbook(header_row(["日期"]) + '<row><c s="1"><v>43538</v></c></row>', epoch_1904=True),
        "c.xlsx": workbook('<x:row><x:c t="inlineStr"><x:is><x:t>日期</x:t></x:is></x:c></x:row><x:row><x:c><x:f>1+1</x:f><x:v>100000000</x:v></x:c></x:row>', prefix="x"),
        "d.xlsx": workbook(header_row(["日期"])),
        "e.xlsx": workbook(""),
        "f.xlsx": workbook(header_row(headers) + dates, ["<t>cut off</t>"])[:-300],
        "g.xlsx": b"no workbook",
        "h.xlsx": workbook(header_row(["日期"]) + '<row><c t="s"><v>7</v></c></row>'),
    }
    _, rows, found = read(spark, files)
    assert rows == {
        "a.xlsx": [
            (2, {"biz_date": "2023-03-15", "expense_amt": "1234.56", "bank_account": "6222000012345678", "remark": "rich text"}),
            (3, {}),
            (4, {}),
            (5, {"biz_date": "2023-03-15 12:00:00", "bank_account": "1"}),
        ],
        "b.xlsx": [(2, {"biz_date": "2023-03-15"})],
        "c.xlsx": [(2, {"biz_date": "100000000"})],
    }
    assert found == {
        "a.xlsx": (True, ["日期", "支出金额", "银行账号", "Unnamed: 3", "备注", "备注", "币种 "]),
        "b.xlsx": (True, ["日期"]), "c.xlsx": (True, ["日期"]), "d.xlsx": (True, ["日期"]), "e.xlsx": (True, []),
        "f.xlsx": (False, []), "g.xlsx": (False, []), "h.xlsx": (False, []),
    }


def test_folder_is_checked_file_by_file(spark):
    good = ["C", "CNY", "2024-01-02", "B", "62220000", "支出", "经营", "手续费", "5", ""]

    def sheet(*rows, headers=REQUIRED_HEADERS):
        return workbook(header_row(headers) + "".join(map(header_row, rows)))

    files = {
        "good.xlsx": sheet(good), "empty.xlsx": sheet(), "bad.xlsx": sheet(good, [*good[:1], "EUR", "", *good[3:]]),
        "short.xlsx": sheet(good, headers=("公司名称 ", *REQUIRED_HEADERS[1:])), "broken.xlsx": b"none",
    }
    folder, _, _ = read(spark, files)
    out = new_run_dir(spark, "reports")
    found = {r.source_file: tuple(r)[1:] for r in workbooks.precheck_workbooks(spark, folder, None, out).collect()}
    assert found == {
        "good.xlsx": (True, 1, [], 0, 0, True),
        "empty.xlsx": (True, 0, [], 0, 0, True),
        "bad.xlsx": (True, 2, [], 2, 2, False),
        "short.xlsx": (True, 1, ["公司名称"], 1, 1, False),
        "broken.xlsx": (False, None, None, None, None, False),
    }
    reports = {r.source_file: r.path for r in spark.read.parquet(f"{out}/_manifest").collect()}
    assert set(reports) == set(files) - {"broken.xlsx"}
    with open(reports["bad.xlsx"], "rb") as file:
        cells = [value for row, column, _, value in xlsx.first_sheet_cells(file.read()) if column == 2 and row > 1]
    assert cells == ["DATE_REQUIRED", "CURRENCY_ENUM"]


def test_rows_stay_whole_and_split_rows_are_joined(spark):
    wide = workbook(header_row(["日期", "备注"]) + '<row r="4"><c r="A4" t="str"><v>x</v></c><c r="B4" t="str"><v>y</v></c></row>'
                    '<row r="3"><c r="A3" t="str"><v>z</v></c></row><row r="4"><c r="B4" t="str"><v>a</v></c></row>')
    files = spark.createDataFrame([("wide.xlsx", wide)], "path string, content binary")
    # One record for each row of cells, blank ones included, and one for the end.
    assert files.mapInArrow(workbooks._decode_files, workbooks._ROWS).count() == 7
    _, rows, _ = read(spark, {"wide.xlsx": wide})
    assert rows == {"wide.xlsx": [(2, {}), (3, {"biz_date": "z"}), (4, {"biz_date": "x", "remark": "y"})]}


def test_large_workbooks_are_dealt_out_evenly(spark):
    def lines(many):
        return "".join(f'<row r="{at}"><c r="A{at}"><v>{at}</v></c></row>' for at in range(2, many + 2))

    large, small = (workbook(header_row(["支出金额"]) + lines(many)) for many in (400, 1))
    # The source reads large files first, so they come out of one task.
    names = [(f"{at:02}.xlsx", large if at < 16 else small) for at in range(64)]
    files = spark.createDataFrame(spark.sparkContext.parallelize(names, 4), "path string, content binary")
    # One task for every stored file, however small.
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.files.openCostInBytes": "1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows, _ = workbooks.read_workbooks(files)
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(sizes) == 16 * 400 + 48
    assert max(sizes) < sum(sizes) * 0.6


def test_reports_of_few_issues_are_written_by_many_tasks(spark):
    files = spark.range(64).select(F.lit("b").alias("batch_id"), F.concat("id", F.lit(".xlsx")).alias("source_file"))
    issues = spark.createDataFrame([], "batch_id string, source_file string, issue_seq int, row_num int, level string, rule_id string, field_name string, message string, suggestion string")
    written = workbooks.export_issue_reports(issues, files, new_run_dir(spark, "reports")).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.source_file for r in written) == sorted(f"{at}.xlsx" for at in range(64))
    assert {r.rows for r in written} == {0} and len({r.task for r in written}) > 1
