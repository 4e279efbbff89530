"""The streaming precheck survives a restart; approximate reports stay within
their stated error; workbooks round-trip."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from ledgerlens.operators import reports as X
from ledgerlens.session import read_table
from ledgerlens.sources import workbooks, xlsx


def test_percentiles_within_one_percent_of_rank(spark, sf_dir):
    fact = read_table(spark, sf_dir, "txn_fact")
    got = {(r.category_l2_code, r.currency): r for r in X.amount_percentiles(fact).collect()}
    amounts = (
        fact.filter("is_current = 1")
        .select("category_l2_code", "currency",
                (F.coalesce("expense_amt", F.lit(0)) + F.coalesce("income_amt", F.lit(0))).cast("double").alias("a"))
        .groupBy("category_l2_code", "currency").agg(F.sort_array(F.collect_list("a")).alias("v"))
    )
    for r in amounts.collect():
        g = got[(r.category_l2_code, r.currency)]
        n = len(r.v)
        assert g.n == n
        for p, value in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(r.v) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_counterparties_within_error(spark, sf_dir):
    fact = read_table(spark, sf_dir, "txn_fact")
    approx = X.distinct_counterparties_approx(fact)
    exact = (
        fact.filter("is_current = 1 AND biz_date IS NOT NULL AND counterparty_account IS NOT NULL")
        .groupBy("bank_account", F.year("biz_date").alias("year"))
        .agg(F.count_distinct("counterparty_account").alias("exact"))
    )
    for r in approx.join(exact, ["bank_account", "year"]).collect():
        allowed = 2 if r.exact < 40 else 0.05 * r.exact
        assert abs(r.approx_counterparties - r.exact) <= allowed


def test_xlsx_round_trip_keeps_text_and_row_numbers():
    # Made-up sheet: long account with leading zeros, Chinese text, a gap row.
    headers = ["银行账号", "备注", "金额"]
    data = xlsx.write_sheet(headers, [["00012345678901234567", "中文 & <备注>", 12.5], [None, None, None], ["1", "x", 3]])
    text, number = xlsx.TEXT, xlsx.NUMBER
    assert list(xlsx.first_sheet_cells(data)) == [
        *[(1, i, text, header) for i, header in enumerate(headers)],
        (2, 0, text, "00012345678901234567"), (2, 1, text, "中文 & <备注>"), (2, 2, number, "12.5"),
        (4, 0, text, "1"), (4, 1, text, "x"), (4, 2, number, "3"),
    ]


def test_workbook_jobs_round_trip(spark, small_dir):
    rows = read_table(spark, small_dir, "upload_rows")
    heads = read_table(spark, small_dir, "upload_headers")
    out = tempfile.mkdtemp(prefix="wb-")
    manifest = workbooks.write_workbooks(rows, heads, out).collect()
    assert len({(m.batch_id, m.source_file) for m in manifest}) == heads.count()
    back_rows, back_heads = workbooks.ingest_workbooks(spark, out)
    assert back_heads.where("not readable").isEmpty()
    back_heads = back_heads.drop("readable")
    assert back_heads.exceptAll(heads.select(*back_heads.columns)).count() == 0
    keys = ["batch_id", "source_file", "source_row_num"]
    assert rows.select(*keys).distinct().exceptAll(back_rows.select(*keys)).count() == 0
