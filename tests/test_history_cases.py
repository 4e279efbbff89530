"""Hand-written cases of the versioned merge, the period checks and the rule
catalog.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import analytics as A
from ledgerlens.operators import warehouse as W
from ledgerlens.schemas import FACT_BUSINESS_COLUMNS, FACT_COLUMNS, OPEN_END

T0 = dt.datetime(2024, 1, 10, 9, 0)
T1 = dt.datetime(2024, 2, 10, 9, 0)
T2 = dt.datetime(2024, 3, 10, 9, 0)
END = dt.datetime(9999, 12, 31)
FACT_DDL = ", ".join(f"{n} {t}" for n, t in FACT_COLUMNS)


def business(row, remark=None, amount="10.00"):
    return dict(
        company_name="测试公司", currency="CNY", biz_date=dt.date(2024, 1, 3), bank_name="测试银行",
        bank_account="6200000000000001", inout_type_code="OUT", category_l1_code="OPS",
        category_l2_code="PURCH", counterparty_bank=None, counterparty_account=None, remark=remark,
        expense_amt=Decimal(amount), income_amt=None, allocation_match=None,
    )


def fact_row(row, valid_from, valid_to, current, remark=None, created=None, txn=None):
    b = business(row, remark)
    return dict(
        txn_id=txn or f"t{row}", batch_id="B0", source_file="f.xlsx", source_row_num=row, **b,
        created_at=created or valid_from, updated_at=valid_from, is_current=current,
        valid_from=valid_from, valid_to=valid_to,
    )


def make_fact(spark, rows):
    return spark.createDataFrame([tuple(r[n] for n, _ in FACT_COLUMNS) for r in rows], FACT_DDL)


def incoming(spark, batch, rows):
    cols = ["batch_id", "source_file", "source_row_num", *FACT_BUSINESS_COLUMNS]
    ddl = dict(FACT_COLUMNS)
    schema = ", ".join(f"{c} {ddl.get(c, 'string')}" for c in cols)
    recs = [(batch, "f.xlsx", r, *business(r, remark).values()) for r, remark in rows]
    return spark.createDataFrame(recs, schema)


def uploads(spark, items):
    return spark.createDataFrame(items, "batch_id string, source_file string, at timestamp")


def versions(df):
    return sorted(
        (r.source_row_num, r.valid_from, r.valid_to, r.is_current, r.remark, r.txn_id, r.created_at)
        for r in df.collect()
    )


def base_fact(spark):
    return make_fact(spark, [
        fact_row(2, T0, END, 1),
        fact_row(3, T0, END, 1),
        fact_row(4, T0, END, 1),
    ])


def test_snapshot_at_the_instant_of_a_change(spark):
    fact = make_fact(spark, [fact_row(2, T0, T1, 0), fact_row(2, T1, END, 1, remark="新")])
    at_change = W.snapshot_as_of(fact, T1.isoformat(sep=" "))
    assert [r.remark for r in at_change.collect()] == ["新"]


def metrics_of(spark, series):
    """Monthly metrics of one group from (month, n, amt) triples."""
    rows = [("a", "OUT", "OPS", "PURCH", "CNY", dt.date(2024, m, 1), Decimal(amt), n, 0.0) for m, n, amt in series]
    return spark.createDataFrame(
        rows,
        "bank_account string, inout_type_code string, category_l1_code string, category_l2_code string, "
        "currency string, month date, amt decimal(30,2), n bigint, mean double",
    )


def test_count_spike_boundaries(spark):
    fires = [(1, 10, "1"), (2, 21, "1")]
    assert A.check_count_spike(A.compare_periods(metrics_of(spark, fires))).count() == 1
    quiet = [(1, 11, "1"), (2, 22, "1"), (3, 5, "1"), (4, 15, "1")]
    assert A.check_count_spike(A.compare_periods(metrics_of(spark, quiet))).count() == 0
    from_zero = [(1, 1, "1"), (3, 11, "1")]
    months = [r.month.month for r in A.check_count_spike(A.compare_periods(metrics_of(spark, from_zero))).collect()]
    assert months == [3]


def test_amount_swing_boundaries(spark):
    def swings(a, b):
        cmp = A.compare_periods(metrics_of(spark, [(1, 1, a), (2, 1, b)]))
        return A.check_amount_swing(cmp).filter(F.month("month") == 2).count()

    assert swings("100", "150.01") == 1 and swings("100", "49.99") == 1
    assert swings("100", "150") == 0 and swings("100", "50") == 0


def test_gap_month_is_compared_with_empty_month(spark):
    cmp = A.compare_periods(metrics_of(spark, [(1, 2, "100"), (3, 2, "100")]))
    got = sorted((r.month.month, r.n, r.prev_n) for r in cmp.collect())
    assert got == [(2, 0, 2), (3, 2, 0)]


def test_abnormal_growth_needs_three_months(spark):
    m = metrics_of(spark, [(1, 1, "10"), (2, 1, "10"), (3, 1, "10"), (4, 1, "20.01"), (5, 1, "100")])
    assert sorted(r.month.month for r in A.check_abnormal_growth(m).collect()) == [4, 5]
    short = metrics_of(spark, [(1, 1, "10"), (2, 1, "10"), (3, 1, "100")])
    assert A.check_abnormal_growth(short).count() == 0


def test_trend_needs_adjacent_months(spark):
    up = metrics_of(spark, [(1, 1, "1"), (2, 1, "2"), (3, 1, "3"), (4, 1, "4")])
    assert [r.direction for r in A.check_trend(up).collect()] == ["UP"]
    gap = metrics_of(spark, [(1, 1, "1"), (2, 1, "2"), (3, 1, "3"), (5, 1, "4")])
    assert A.check_trend(gap).count() == 0


def test_history_baseline_excludes_the_start_day(spark):
    on_start = fact_row(2, T0, END, 1)
    on_start["biz_date"] = dt.date(2024, 9, 1)
    before = fact_row(3, T0, END, 1)
    before["biz_date"] = dt.date(2024, 8, 31)
    base = A.history_baseline(make_fact(spark, [on_start, before]), "2024-09-01")
    assert [r.n for r in base.collect()] == [1]


def test_transfer_pairs(spark):
    def leg(row, marker, e=None, i=None):
        r = fact_row(row, T0, END, 1)
        r.update(allocation_match=marker, expense_amt=e and Decimal(e), income_amt=i and Decimal(i))
        return r

    fact = make_fact(spark, [
        leg(2, "P1", e="5"), leg(3, "P1", i="5"),
        leg(4, "P2", e="5"),
        leg(5, "P3", e="5"), leg(6, "P3", e="5"),
        leg(7, "P4", e="5"), leg(8, "P4", i="6"),
    ])
    got = {r.allocation_match: r.status for r in A.check_transfer_pairs(fact).collect()}
    assert got == {"P2": "UNPAIRED", "P3": "UNPAIRED", "P4": "AMOUNT_MISMATCH"}


def catalog(spark):
    rows = [
        ("AMOUNT_TYPE", "PROGRAM", "ERROR", 1, dt.date(2002, 1, 5), None, None),
        ("DATE_REQUIRED", "PROGRAM", "ERROR", 1, None, None, None),
        ("OFF", "PROGRAM", "ERROR", 0, None, None, None),
        ("ENDED", "PROGRAM", "ERROR", 1, None, dt.date(2001, 12, 31), None),
        ("LATER", "PROGRAM", "ERROR", 1, dt.date(2002, 2, 1), None, None),
        ("S_OK", "SQL", "WARN", 1, None, None, "SELECT updated_at FROM dwd_txn_fact"),
        ("S_CHAIN", "SQL", "WARN", 1, None, None, "SELECT 1; SELECT 2"),
        ("S_WRITE", "SQL", "WARN", 1, None, None, "WITH t AS (SELECT 1) INSERT INTO x SELECT * FROM t"),
        ("S_TRAIL", "SQL", "WARN", 1, None, None, "  select txn_id from dwd_txn_fact ;  "),
    ]
    return spark.createDataFrame(
        rows,
        "rule_id string, engine_type string, severity string, enabled smallint, effective_from date, "
        "effective_to date, sql_template string",
    )


def test_open_end_constant():
    assert OPEN_END.startswith("9999-12-31")
