"""The catalog decides which rules a validation run and an upload face.

All ledger rows and rules are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from ledgerlens.plans import validation
from ledgerlens.schemas import FACT_BUSINESS_COLUMNS, FACT_COLUMNS
from ledgerlens.session import new_run_dir

RULES = (
    "rule_id string, rule_name string, rule_type string, engine_type string, severity string, enabled smallint, "
    "rule_version string, owner string, effective_from date, effective_to date, sql_template string"
)
START, END = "2024-01-01", "2024-06-30"


def rule(rule_id, severity="ERROR", enabled=1, since=None, until=None, sql=None, version="v1"):
    return (rule_id, rule_id, "", "SQL" if sql else "PROGRAM", severity, enabled, version, None, since, until, sql)


def transaction(number, **changed):
    values = dict.fromkeys(FACT_BUSINESS_COLUMNS) | {
        "company_name": "C", "currency": "CNY", "bank_name": "B", "bank_account": "6200000000000001", "inout_type_code": "OUT",
        "category_l1_code": "OPS", "category_l2_code": "FEES", "expense_amt": Decimal("5.00"), "biz_date": dt.date(2024, 2, 3),
    } | changed
    loaded = dt.datetime(2024, 3, 1)
    version = {"txn_id": f"t{number}", "batch_id": "B1", "source_file": "f.xlsx", "source_row_num": number, "created_at": loaded,
               "updated_at": loaded, "is_current": 1, "valid_from": loaded, "valid_to": dt.datetime(9999, 12, 31)}
    return tuple((version | values)[name] for name, _ in FACT_COLUMNS)


def run(spark, rules, transactions):
    fact = spark.createDataFrame(transactions, ", ".join(f"{n} {t}" for n, t in FACT_COLUMNS))
    allowed = spark.createDataFrame([("6200000000000001", "OUT", "OPS", "FEES", 1)],
                                    "bank_account string, inout_type_code string, category_l1_code string, category_l2_code string, enabled smallint")
    root = new_run_dir(spark, "validation_test")
    run_id = validation.validate_fact(spark, fact, spark.createDataFrame(rules, RULES), allowed, START, END, root)
    results = {r.rule_id: r for r in validation.read_results(spark, root, run_id).collect()}
    findings = validation.read_findings(spark, root, run_id).collect()
    recorded = spark.read.parquet(f"{root}/check_run").collect()
    assert [r.run_id for r in recorded] == [run_id]
    for rule_id, result in results.items():
        n = sum(f.rule_id == rule_id for f in findings)
        assert result.anomaly_count == (n if result.status == "OK" else None)
        assert result.passed == (None if result.status != "OK" else n == 0) or not result.passed
    return results, findings, recorded[0]


def test_catalog_drives_the_run(spark):
    named = "SELECT txn_id FROM dwd_txn_fact WHERE is_current = 1 AND remark = 'odd' AND biz_date BETWEEN :period_start AND :period_end"
    rules = [
        rule("CURRENCY_ENUM", version="v7"),
        rule("AMOUNT_SIGN", enabled=0),
        rule("AMOUNT_MUTEX", until=dt.date(2024, 6, 29)),
        rule("ACCOUNT_CATEGORY_MAP", since=dt.date(2024, 6, 20)),
        rule("SCHEMA_REQUIRED_COL"),
        rule("NO_SUCH_RULE"),
        rule("ODD_REMARK", "WARN", sql=named),
        rule("GROUPED", "WARN", sql="SELECT currency, count(*) AS n FROM dwd_txn_fact GROUP BY currency"),
        rule("CLEANUP", sql="WITH d AS (SELECT 1) DELETE FROM dwd_txn_fact"),
        rule("BROKEN", "WARN", sql="SELECT no_such_column FROM dwd_txn_fact"),
    ]
    transactions = [
        transaction(2),
        transaction(3, currency="EUR", expense_amt=Decimal("-1.00")),
        transaction(4, category_l2_code="OTHER", remark="odd"),
        transaction(5, currency="EUR", biz_date=dt.date(2024, 7, 1)),
        transaction(6, biz_date=None, currency="EUR"),
    ]
    results, findings, recorded = run(spark, rules, transactions)
    traced = {(f.rule_id, f.txn_id, f.batch_id, f.source_row_num) for f in findings}
    assert ("CURRENCY_ENUM", "t3", "B1", 3) in traced and ("ODD_REMARK", "t4", "B1", 4) in traced
    assert ("GROUPED", None, None, None) in traced and ("DATE_REQUIRED", "t6", "B1", 6) in traced
    assert {f.rule_id for f in findings if f.txn_id == "t5"} == set()
    assert not {"AMOUNT_SIGN", "AMOUNT_MUTEX"} & set(results)
    assert {f.rule_version for f in findings if f.rule_id == "CURRENCY_ENUM"} == {"v7"}
    statuses = {rule_id: results[rule_id].status for rule_id in ("SCHEMA_REQUIRED_COL", "NO_SUCH_RULE", "CLEANUP", "BROKEN")}
    assert statuses == {"SCHEMA_REQUIRED_COL": "UPLOAD_ONLY", "NO_SUCH_RULE": "UNKNOWN", "CLEANUP": "REJECTED", "BROKEN": "ERROR"}
    # A rule that is new only warns.
    assert (results["ACCOUNT_CATEGORY_MAP"].severity, results["ACCOUNT_CATEGORY_MAP"].level) == ("ERROR", "WARN")
    assert recorded.status == "FAILED"


def test_run_without_findings_passes(spark):
    rules = [rule("CURRENCY_ENUM")] + [rule(rule_id, enabled=0) for rule_id in ("MOM_AMOUNT_SWING", "YOY_AMOUNT_SWING")]
    results, findings, recorded = run(spark, rules, [transaction(2)])
    assert findings == [] and recorded.status == "PASSED" and results["CURRENCY_ENUM"].passed
