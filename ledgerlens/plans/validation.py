"""Validation of a business period: the rules of the catalog over the stored fact.

The catalog decides what runs.  Every rule that is enabled and in effect at the
end of the period is executed: PROGRAM rules by the check registered here under
their id, SQL rules as stored.  Checks that the catalog does not mention count as
:data:`STANDARD_RULE`; listing one there as disabled turns it off.

A run writes its findings, one result per rule and the run itself.  It needs no
new upload and can be repeated for any period.
"""

from __future__ import annotations

import datetime
import os
import uuid
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import analytics as A
from ledgerlens.operators import governance as G
from ledgerlens.operators.distributed import join_small
from ledgerlens.operators.program_rules import broken_rules, fact_row_rules
from ledgerlens.plans.jobs import PERIOD
from ledgerlens.schemas import DIMS, KEY4_CODES
from ledgerlens.session import cut_lineage, new_run_dir, read_table

# Longest look back of the period checks: the same month a year earlier.
LOOKBACK_MONTHS = 12
LINEAGE = ["txn_id", "batch_id", "source_file", "source_row_num"]
# Catalog entry of a check that the catalog does not list.
STANDARD_RULE = {"severity": "WARN", "rule_version": "standard"}
# Rules on what only an upload has: its headers and the text of its cells.
UPLOAD_ONLY = ("SCHEMA_REQUIRED_COL", "DATE_FORMAT", "AMOUNT_TYPE")
LARGE_AMOUNT = "490000.00"


class Period:
    """The fact in one business period, with what several checks share computed once, when first needed."""

    def __init__(self, fact: DataFrame, rule_map: DataFrame, start: str, end: str):
        self.fact, self.rule_map = fact, rule_map
        self.start, self.end = (F.lit(day).cast("date") for day in (start, end))

    @cached_property
    def rows(self) -> DataFrame:
        return A.current_rows(self.fact).where(F.col("biz_date").between(self.start, self.end))

    @cached_property
    def bounds(self) -> tuple[Column, Column]:
        # The table's first and last months bound the comparisons; they come from one narrow pass.
        return A.month_bounds(self.fact)

    @cached_property
    def metrics(self) -> DataFrame:
        # Only the period and the months that the checks look back on are grouped.
        since = F.add_months(F.trunc(self.start, "month"), -LOOKBACK_MONTHS)
        return cut_lineage(A.period_metrics(self.fact.where((F.col("biz_date") >= since) & (F.col("biz_date") <= self.end))))

    @cached_property
    def months(self) -> DataFrame:
        return A.compare_periods(self.metrics, bounds=self.bounds)


def _groups(found: DataFrame, period: Period, detail: Column) -> DataFrame:
    """Findings on groups and months: no single row is at fault, so the message names the group."""
    in_period = (F.col("month") >= F.trunc(period.start, "month")) & (F.col("month") <= period.end)
    named = [F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in (*DIMS, "month")]
    return found.where(in_period).select(F.concat_ws(" ", *named, detail).alias("issue_msg"))


def _change(before: str, after: str) -> Column:
    return F.concat_ws(" -> ", F.col(before).cast("string"), F.col(after).cast("string"))


def _unmapped(period: Period) -> DataFrame:
    enabled = period.rule_map.where("enabled = 1").select(*KEY4_CODES).distinct()
    unmapped = join_small(period.rows.select(*LINEAGE, *KEY4_CODES), enabled, list(KEY4_CODES), "left_anti")
    return unmapped.select(*LINEAGE, F.lit("no enabled mapping").alias("issue_msg"))


def _large(period: Period) -> DataFrame:
    amount = F.greatest(F.coalesce("expense_amt", F.lit(0)), F.coalesce("income_amt", F.lit(0)))
    large = period.rows.where(amount > F.lit(LARGE_AMOUNT).cast("decimal(20,2)"))
    return large.select(*LINEAGE, F.lit(f"single amount above {LARGE_AMOUNT}").alias("issue_msg"))


def _transfers(period: Period) -> DataFrame:
    marker = F.concat_ws(" ", "allocation_match", F.coalesce("currency", F.lit("-")), "status")
    return A.check_transfer_pairs(period.rows).select(marker.alias("issue_msg"))


# Checks over several rows or tables by rule id; the rules on single rows are those of fact_row_rules().
CHECKS: dict[str, Callable[[Period], DataFrame]] = {
    "MOM_COUNT_SPIKE_CHECK": lambda p: _groups(A.check_count_spike(p.months), p, F.format_string("n %d -> %d", "prev_n", "n")),
    "MOM_AMOUNT_SWING": lambda p: _groups(A.check_amount_swing(p.months), p, _change("prev_amt", "amt")),
    "YOY_AMOUNT_SWING": lambda p: _groups(A.check_year_over_year(p.metrics, bounds=p.bounds), p, _change("prev_amt", "amt")),
    "ABNORMAL_GROWTH": lambda p: _groups(A.check_abnormal_growth(p.metrics), p, F.format_string("mean %.2f", "base_mean")),
    "VOLATILITY": lambda p: _groups(A.check_volatility(p.metrics), p, F.format_string("mean %.2f sd %.2f", "base_mean", "base_sd")),
    "TREND": lambda p: _groups(A.check_trend(p.metrics), p, F.col("direction")),
    "LARGE_AMOUNT": _large,
    "ACCOUNT_CATEGORY_MAP": _unmapped,
    "TRANSFER_PAIRS": _transfers,
}


def program_findings(period: Period, rule_ids: set[str]) -> list[DataFrame]:
    """Findings of the named PROGRAM rules, with rule_id, lineage (as far as a row is at fault) and issue_msg."""
    found = [check(period).withColumn("rule_id", F.lit(rule_id)) for rule_id, check in CHECKS.items() if rule_id in rule_ids]
    rules = [rule for rule in fact_row_rules() if rule.rule_id in rule_ids]
    if rules:
        # A row without a date belongs to no period, so each run reports it.
        rows = A.current_rows(period.fact).where(F.col("biz_date").isNull() | F.col("biz_date").between(period.start, period.end))
        broken = broken_rules(rows, rules, [*LINEAGE, "biz_date"]).where("biz_date is not null or rule_id = 'DATE_REQUIRED'")
        found.append(broken.select(*LINEAGE, F.col("field_name").alias("issue_msg"), "rule_id"))
    return found


def sql_findings(spark: SparkSession, fact: DataFrame, details: str) -> DataFrame:
    """Rows that stored SQL rules returned, traced to the current version of the transaction that they name."""
    stored = spark.read.schema("detail string, rule_id string").parquet(details)
    named = stored.select("rule_id", F.col("detail").alias("issue_msg"), F.get_json_object("detail", "$.txn_id").alias("txn_id"))
    latest = F.max_by(F.struct(*LINEAGE[1:]), F.col("valid_from")).alias("_version")
    versions = A.current_rows(fact).join(named.select("txn_id").distinct(), "txn_id", "left_semi").groupBy("txn_id").agg(latest)
    return named.join(versions, "txn_id", "left").select("rule_id", "txn_id", "_version.*", "issue_msg")


def catalog_rules(rules: DataFrame, on: str) -> dict[str, dict]:
    """The rules to run on a date by id: engine, level (a rule on trial only warns) and version.

    The catalog is a small table, so it is read on the driver.
    """
    dated = rules.select("*", F.lit("-").alias("batch_id"), F.lit("").alias("level"))
    levels = G.apply_severity(dated.select("batch_id", "rule_id", "level"), rules, rules.sparkSession.range(1).select(
        F.lit("-").alias("batch_id"), F.lit(on).cast("date").alias("on")))
    level_of = {row.rule_id: row.level for row in levels.collect()}
    active = {
        row.rule_id: {"engine": row.engine_type, "level": level_of[row.rule_id], "severity": row.severity, "rule_version": row.rule_version}
        for row in G.active_rules(rules, on).collect()
    }
    known = {*CHECKS, *(rule.rule_id for rule in fact_row_rules())}
    standard = {"engine": "PROGRAM", "level": STANDARD_RULE["severity"], **STANDARD_RULE}
    return active | {rule_id: standard for rule_id in sorted(known - set(level_of))}


def validate_fact(
    spark: SparkSession,
    fact: DataFrame,
    rules: DataFrame,
    rule_map: DataFrame,
    start: str,
    end: str,
    root: str,
    run_id: str | None = None,
    executed_by: str = "ledgerlens",
) -> str:
    """Run every active rule over [start, end], record the run under ``root`` and return its id.

    ``check_detail`` gets a row per finding, with the rule's version and level,
    ``check_result`` a row per rule and ``check_run``, written last, one for the
    run.  A rule's status is OK if it ran, ERROR if it failed, REJECTED if the
    read-only screen refused it, and UPLOAD_ONLY or UNKNOWN if there is no check
    on the fact for it; only rules that ran can pass.
    """
    run_id = run_id or uuid.uuid4().hex
    started = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    chosen = catalog_rules(rules, end)
    period = Period(fact, rule_map, start, end)
    program = {rule_id for rule_id, rule in chosen.items() if rule["engine"] == "PROGRAM"}
    runnable = program & {*CHECKS, *(rule.rule_id for rule in fact_row_rules())}
    status = {rule_id: "OK" if rule_id in runnable else "UPLOAD_ONLY" if rule_id in UPLOAD_ONLY else "UNKNOWN" for rule_id in program}
    status |= {rule_id: "REJECTED" for rule_id, rule in chosen.items() if rule["engine"] == "SQL"}

    details = os.path.join(root, "sql_detail", f"run_id={run_id}")
    ran = G.run_sql_rules(spark, rules, fact, start, end, end, details).collect()
    status |= {row.rule_id: row.status for row in ran}
    found = program_findings(period, runnable)
    if any(row.status == "OK" for row in ran):
        found.append(sql_findings(spark, fact, details))

    entries = [(rule_id, rule["rule_version"], rule["level"]) for rule_id, rule in chosen.items()]
    versions = spark.createDataFrame(entries, "rule_id string, rule_version string, issue_level string")
    columns = "rule_id string, txn_id string, batch_id string, source_file string, source_row_num int, issue_msg string"
    findings = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found, spark.createDataFrame([], columns))
    detail = os.path.join(root, "check_detail", f"run_id={run_id}")
    findings.join(versions, "rule_id").write.partitionBy("rule_id").parquet(detail)

    counts = {row.rule_id: row["count"] for row in spark.read.schema("rule_id string").parquet(detail).groupBy("rule_id").count().collect()}
    results = []
    for rule_id, rule in sorted(chosen.items()):
        n = counts.get(rule_id, 0) if status[rule_id] == "OK" else None
        results.append((run_id, rule_id, rule["rule_version"], rule["severity"], rule["level"], status[rule_id], n, n == 0))
    schema = (
        "run_id string, rule_id string, rule_version string, severity string, level string, status string, "
        "anomaly_count bigint, passed boolean"
    )
    spark.createDataFrame(results, schema).write.mode("append").parquet(os.path.join(root, "check_result"))

    failed = {level for *_, level, state, _, passed in results if not passed and state in ("OK", "ERROR", "REJECTED")}
    broken = "ERROR" in status.values()
    outcome = "FAILED" if "ERROR" in failed or broken else "WARNED" if failed else "PASSED"
    finished = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    first, last = datetime.date.fromisoformat(start), datetime.date.fromisoformat(end)
    spark.createDataFrame(
        [(run_id, "validate_period", None, first, last, outcome, started, finished, executed_by)],
        "run_id string, run_name string, batch_id string, period_start date, period_end date, status string, "
        "started_at timestamp, finished_at timestamp, executed_by string",
    ).write.mode("append").parquet(os.path.join(root, "check_run"))
    return run_id


def read_results(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """One row per rule of a run."""
    return spark.read.parquet(os.path.join(root, "check_result")).where(F.col("run_id") == run_id)


def read_findings(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """One row per finding of a run, with the version and level of its rule."""
    schema = (
        "txn_id string, batch_id string, source_file string, source_row_num int, issue_msg string, "
        "rule_version string, issue_level string, rule_id string"
    )
    return spark.read.schema(schema).parquet(os.path.join(root, "check_detail", f"run_id={run_id}"))


def _validate(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    root = new_run_dir(spark, "validation")
    tables = [read_table(spark, data_dir, name) for name in ("txn_fact", "rule_catalog", "account_rules")]
    return root, validate_fact(spark, *tables, *PERIOD, root)


def validate_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation job over the first half of 2024; returns the result of every rule."""
    return read_results(spark, *_validate(spark, data_dir))


def period_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The findings behind :func:`validate_period`, traced to transaction, upload batch, sheet row and rule version."""
    found = read_findings(spark, *_validate(spark, data_dir))
    return found.select("rule_id", "rule_version", F.col("issue_level").alias("level"), *LINEAGE)
