"""The warehouse bootstrap and the issue reports.  All rows are made up for the tests."""

from __future__ import annotations

import os

from ledgerlens.operators.distributed import number_within
from ledgerlens.session import new_run_dir, removing_stored, stored
from ledgerlens.sources import workbooks, xlsx


def test_issue_reports_list_the_issues_in_order(spark):
    issues = spark.createDataFrame(
        [("B", "a.xlsx", 2, 9, "ERROR", "R2", "f", "m2", "s"), ("B", "a.xlsx", 1, 4, "WARN", "R1", "f", "m1", "s")],
        "batch_id string, source_file string, issue_seq int, row_num int, level string, rule_id string, field_name string, message string, suggestion string",
    )
    files = spark.createDataFrame([("B", "a.xlsx"), ("B", "clean.xlsx")], "batch_id string, source_file string")
    manifest = {r.source_file: r for r in workbooks.export_issue_reports(issues, files, new_run_dir(spark, "report_test")).collect()}
    assert {name: r.rows for name, r in manifest.items()} == {"a.xlsx": 2, "clean.xlsx": 0}
    with open(manifest["a.xlsx"].path, "rb") as file:
        cells = [value for _, _, _, value in xlsx.first_sheet_cells(file.read())]
    assert cells == [*workbooks.REPORT_COLUMNS, "4", "WARN", "R1", "f", "m1", "s", "9", "ERROR", "R2", "f", "m2", "s"]
    with open(manifest["clean.xlsx"].path, "rb") as file:
        assert [value for *_, value in xlsx.first_sheet_cells(file.read())] == list(workbooks.REPORT_COLUMNS)


def test_a_million_rows_of_one_group_are_numbered(spark):
    rows = spark.range(1_000_000).selectExpr("id % 1000 = 0 as rare", "(id * 7919) % 1000003 as place")
    numbered = number_within(rows, ["rare"], ["place"], "at")
    wrong = numbered.selectExpr("rare", "at", "lead(at) over (partition by rare order by place) as next").where("next != at + 1")
    assert wrong.isEmpty() and numbered.groupBy("rare").agg({"at": "max"}).count() == 2


def test_intermediate_tables_are_removed_after_the_block(spark):
    kept = stored(spark.range(5), "kept")
    with removing_stored(spark):
        saved = stored(spark.range(3), "removed")
        folder = os.path.dirname(saved.inputFiles()[0]).removeprefix("file:")
        assert saved.count() == 3 and os.path.isdir(folder)
    assert not os.path.exists(folder) and kept.count() == 5
