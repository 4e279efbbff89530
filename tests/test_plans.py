"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F
from ledgerlens.operators import warehouse as W
from ledgerlens.plans import jobs
from ledgerlens.session import new_run_dir, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_prunes_fact_layout(spark, sf_dir):
    root = new_run_dir(spark, "layout-test")
    W.write_fact(spark, read_table(spark, sf_dir, "txn_fact"), root)
    fact = W.read_fact_layout(spark, root)
    one = fact.filter(F.col("biz_month") == F.lit("2023-06-01").cast("date"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(biz_month" in plan
    paths = {r[0] for r in one.select(F.col("_metadata.file_path")).distinct().collect()}
    assert paths and all("biz_month=2023-06-01" in p for p in paths)


def test_period_filter_reaches_the_scan(spark, sf_dir):
    plan = plan_of(jobs.counterparty_first_seen(spark, sf_dir))
    assert "PushedFilters" in plan and "biz_date" in plan.split("PushedFilters")[1][:400]


def test_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_of(jobs.check_threshold(spark, sf_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "remark" not in schema and "counterparty_bank" not in schema
