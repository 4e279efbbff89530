"""Reports over issues, uploads and the fact.

Issue reports join issues back to their sheet rows by lineage; fact reports
aggregate the current snapshot.  Aggregations run with map-side partial
aggregation; windows only ever run over already aggregated series (days,
months, counterparties of one account split into hash buckets), never over raw
rows of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cells import (
    finite_or_zero,
    lenient_amount,
    mask_account,
    month_no,
    month_start,
    parse_biz_date,
    strip_unicode,
)
from ledgerlens.operators.analytics import AMT, current_rows, row_amount
from ledgerlens.operators.distributed import first_per_key, join_small
from ledgerlens.schemas import CELL_COLUMNS, KEY4_NAMES

ROW_KEY = ["batch_id", "source_file", "source_row_num"]


def _distinct_rows(rows: DataFrame, *cols: str) -> DataFrame:
    """The first copy of each sheet row (by stored position when known)."""
    order = ["_row_order"] if "_row_order" in rows.columns else []
    return first_per_key(rows.select(*ROW_KEY, *cols, *order), ROW_KEY)


def issue_details(issues: DataFrame) -> DataFrame:
    """Issues as a report with the masked account, date and type of the row
    that raised each one, as uploaded.  ``issues`` comes from the precheck
    carrying bank_account, biz_date and inout_type_name; header issues at
    row 0 have null row fields."""
    return issues.select(
        "batch_id",
        "source_file",
        "issue_seq",
        "row_num",
        mask_account("bank_account").alias("account_masked"),
        "biz_date",
        "inout_type_name",
        "rule_id",
        "message",
        "suggestion",
    )


def suggest_categories(issues: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Repair hints for whitelist failures: the account's allowed entries as
    ``type/category/subcategory`` sorted and joined with ``;``.  ``issues``
    carries each issue's bank_account."""
    failed = issues.filter(F.col("rule_id") == "ACCOUNT_CATEGORY_MAP").select(
        "batch_id", "source_file", "row_num", "bank_account"
    )
    allowed = whitelist.groupBy("bank_account").agg(
        F.array_join(
            F.array_sort(
                F.collect_set(F.concat_ws("/", "inout_type_name", "category_l1_name", "category_l2_name"))
            ),
            ";",
        ).alias("allowed")
    )
    out = join_small(failed, allowed, ["bank_account"], "left")
    hint = F.when(
        F.col("allowed").isNull(),
        F.format_string("第%d行: 账号未在白名单中, 请先维护该账号的收支分类", F.col("row_num")),
    ).otherwise(F.format_string("第%d行: 该账号允许的收支分类为 %s", F.col("row_num"), F.col("allowed")))
    return out.select("batch_id", "source_file", "row_num", "bank_account", "allowed", hint.alias("hint"))


def rule_summary(issues: DataFrame) -> DataFrame:
    """Per rule and currency: issue count, amount of the affected rows (each
    issue once, lenient amounts with unreadable or negative parts as zero) and
    the issues' level.  ``issues`` carries each row's currency and amounts."""

    def part(c):
        v = finite_or_zero(lenient_amount(c))
        return F.when(F.col("row_num") > 0, F.greatest(v, F.lit(0.0))).otherwise(F.lit(0.0))

    return (
        issues.withColumn("currency", F.upper(strip_unicode("currency")))
        .groupBy("rule_id", "currency")
        .agg(
            F.count(F.lit(1)).alias("anomalies"),
            F.sum(part("expense_amt") + part("income_amt")).alias("affected_amt"),
            F.max("level").alias("severity"),
        )
    )


def batch_quality_scorecard(issues: DataFrame, rows: DataFrame) -> DataFrame:
    """Per batch and rule, the share of the batch's uploaded rows with an issue."""
    per_rule = issues.filter(F.col("row_num") > 0).groupBy("batch_id", "rule_id").agg(F.count(F.lit(1)).alias("issues"))
    per_batch = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_rule.join(per_batch, "batch_id", "left").select(
        "batch_id", "rule_id", "issues", "rows", (F.col("issues") / F.col("rows")).alias("issue_rate")
    )


def whitelist_coverage(rows: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Per whitelisted account, entries never used (UNUSED) and used
    combinations that are not listed (UNLISTED), exact text, null equal null."""
    listed = whitelist.select(*KEY4_NAMES).distinct()
    accounts = listed.select("bank_account").distinct()
    used = join_small(rows, accounts, ["bank_account"], "left_semi").groupBy(*KEY4_NAMES).agg(
        F.count(F.lit(1)).alias("uses")
    )
    l2 = listed.select(*[F.col(c).alias(f"_l_{c}") for c in KEY4_NAMES], F.lit(True).alias("_listed"))
    cond = [used[c].eqNullSafe(l2[f"_l_{c}"]) for c in KEY4_NAMES]
    j = used.join(l2, cond, "full")
    out = j.select(
        *[F.coalesce(F.col(c), F.col(f"_l_{c}")).alias(c) for c in KEY4_NAMES],
        F.when(F.col("uses").isNull(), "UNUSED").when(F.col("_listed").isNull(), "UNLISTED").alias("status"),
        F.coalesce("uses", F.lit(0)).cast("bigint").alias("uses"),
    )
    return out.filter(F.col("status").isNotNull())


def dormant_accounts(rule_map: DataFrame, fact: DataFrame, months: int = 6) -> DataFrame:
    """Mapped accounts with no current transaction in the last ``months``
    months of the fact (ending with the latest month of any current row)."""
    cur = current_rows(fact).filter(F.col("biz_date").isNotNull())
    latest = cur.agg(F.max("biz_date")).scalar()
    window_start = F.add_months(F.trunc(latest, "month"), -(months - 1))
    per_acct = cur.groupBy("bank_account").agg(
        F.max("biz_date").alias("last_date"),
        F.count_if(F.col("biz_date") >= window_start).alias("_recent"),
    )
    accounts = rule_map.select("bank_account").distinct()
    j = accounts.join(per_acct, "bank_account", "left")
    return j.filter(F.coalesce("_recent", F.lit(0)) == 0).select("bank_account", "last_date")


def _exact_median(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of an integer column per group, from a value histogram:
    the work per group is bounded by its number of distinct values."""
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "_total", F.sum("_c").over(Window.partitionBy(group))
    )
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    return cum.groupBy(group).agg(
        (
            (
                F.min(F.when(F.col("_cum") >= lo, F.col(value)))
                + F.min(F.when(F.col("_cum") >= hi, F.col(value)))
            )
            / 2.0
        ).alias("median")
    )


def upload_lag_stats(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Days from the end of a file's month to its first upload, per company.

    A file's month is the most frequent month of its readable dates (ties go to
    the later month) in its first upload; files without a readable date are
    skipped.
    """
    b = batches.select("batch_id", "uploaded_at", "company_name")
    uploads = join_small(rows.select("batch_id", "source_file").distinct(), b, ["batch_id"], "inner")
    first = uploads.groupBy("source_file").agg(
        F.min_by(F.struct("batch_id", "uploaded_at", "company_name"), F.struct("uploaded_at", "batch_id")).alias("f")
    ).select("source_file", "f.*")
    dated = rows.select("batch_id", "source_file", month_start(parse_biz_date("biz_date")).alias("m")).filter(
        F.col("m").isNotNull()
    )
    months = dated.join(first.select("batch_id", "source_file"), ["batch_id", "source_file"], "left_semi").groupBy(
        "source_file", "m"
    ).agg(F.count(F.lit(1)).alias("c"))
    mode = months.groupBy("source_file").agg(F.max(F.struct("c", "m")).alias("x")).select(
        "source_file", F.col("x.m").alias("file_month")
    )
    lags = first.join(mode, "source_file").select(
        "company_name",
        F.date_diff(F.to_date("uploaded_at"), F.add_months("file_month", 1)).cast("int").alias("lag_days"),
    )
    stats = lags.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("lag_days").alias("min_lag"),
        F.max("lag_days").alias("max_lag"),
    )
    med = _exact_median(lags, "company_name", "lag_days").withColumnRenamed("median", "median_lag")
    return stats.join(med, "company_name").select("company_name", "files", "min_lag", "median_lag", "max_lag")


def missing_monthly_files(fact: DataFrame) -> DataFrame:
    """Months strictly between a company's first and last month with rows in
    which it has none."""
    cur = current_rows(fact).filter(F.col("biz_date").isNotNull() & F.col("company_name").isNotNull())
    have = cur.select("company_name", month_start("biz_date").alias("month")).distinct()
    span = have.groupBy("company_name").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    every = span.select(
        "company_name", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    return every.join(have, ["company_name", "month"], "left_anti")


def amount_percentiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th amount percentiles per subcategory and
    currency (rank error about 1/accuracy of the group)."""
    amount = row_amount().cast("double")
    return (
        current_rows(fact)
        .groupBy("category_l2_code", "currency")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy).alias("p"),
        )
        .select(
            "category_l2_code",
            "currency",
            "n",
            F.col("p")[0].alias("p50"),
            F.col("p")[1].alias("p90"),
            F.col("p")[2].alias("p99"),
        )
    )


def distinct_counterparties_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct counterparties per account and year."""
    cur = current_rows(fact).filter(F.col("biz_date").isNotNull() & F.col("counterparty_account").isNotNull())
    return cur.groupBy("bank_account", F.year("biz_date").alias("year")).agg(
        F.approx_count_distinct("counterparty_account", rsd).alias("approx_counterparties")
    )


def counterparty_first_seen(fact: DataFrame, start: str, end: str) -> DataFrame:
    """Counterparties an account deals with in [start, end] and never before."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    cur = current_rows(fact).filter(
        F.col("biz_date").isNotNull() & F.col("counterparty_account").isNotNull() & (F.col("biz_date") <= e)
    )
    in_period = F.col("biz_date") >= s
    g = cur.groupBy("bank_account", "counterparty_account").agg(
        F.min("biz_date").alias("_first_ever"),
        F.min(F.when(in_period, F.col("biz_date"))).alias("first_date"),
        F.sum(F.when(in_period, row_amount())).cast(AMT).alias("amt"),
    )
    return g.filter((F.col("_first_ever") >= s) & F.col("first_date").isNotNull()).select(
        "bank_account", "counterparty_account", "first_date", "amt"
    )


def currency_mix(fact: DataFrame) -> DataFrame:
    """Share of each currency in each company's yearly row count."""
    cur = current_rows(fact).filter(F.col("biz_date").isNotNull())
    g = cur.groupBy("company_name", F.year("biz_date").alias("year"), "currency").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("company_name", "year"))
    return g.withColumn("row_share", F.col("rows") / total)


def monthly_cash_flow(fact: DataFrame) -> DataFrame:
    """Income, expense, net and row count per company, currency and month."""
    cur = current_rows(fact).filter(F.col("biz_date").isNotNull())
    g = cur.groupBy("company_name", "currency", month_start("biz_date").alias("month")).agg(
        F.sum(F.coalesce("income_amt", F.lit(0))).cast(AMT).alias("income"),
        F.sum(F.coalesce("expense_amt", F.lit(0))).cast(AMT).alias("expense"),
        F.count(F.lit(1)).alias("txns"),
    )
    return g.select(
        "company_name", "currency", "month", "income", "expense",
        (F.col("income") - F.col("expense")).cast("decimal(31,2)").alias("net"), "txns",
    )


def account_running_balance(fact: DataFrame) -> DataFrame:
    """Daily net flow and its running total per account and currency."""
    cur = current_rows(fact).filter(F.col("biz_date").isNotNull())
    daily = cur.groupBy("bank_account", "currency", "biz_date").agg(
        (F.sum(F.coalesce("income_amt", F.lit(0))) - F.sum(F.coalesce("expense_amt", F.lit(0))))
        .cast("decimal(31,2)")
        .alias("day_net")
    )
    w = Window.partitionBy("bank_account", "currency").orderBy("biz_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_net", F.sum("day_net").over(w).cast("decimal(38,2)"))


def top_counterparties(fact: DataFrame, k: int = 5, buckets: int = 16) -> DataFrame:
    """The ``k`` largest counterparties per account and currency by total.

    Totals are exact sums first.  Ranking then runs in two steps: the top
    ``k`` within hash buckets of counterparties, and the top ``k`` of those
    candidates, so an account with very many counterparties is ranked by many
    tasks.  The overall top ``k`` is always among the bucket winners.
    """
    cur = current_rows(fact).filter(F.col("counterparty_account").isNotNull())
    totals = cur.groupBy("bank_account", "currency", "counterparty_account").agg(
        F.sum(row_amount()).cast(AMT).alias("total"), F.count(F.lit(1)).alias("txns")
    )
    order = [F.col("total").desc(), F.col("counterparty_account").asc()]
    bucket = F.pmod(F.xxhash64("counterparty_account"), F.lit(buckets))
    local = totals.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("bank_account", "currency", "_b").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn(
        "rank", F.row_number().over(Window.partitionBy("bank_account", "currency").orderBy(*order))
    ).filter(F.col("rank") <= k)
    return ranked.select("bank_account", "currency", F.col("rank").cast("int"), "counterparty_account", "total", "txns")


def duplicate_entries(fact: DataFrame) -> DataFrame:
    """Current rows identical in account, date, currency, amounts and
    counterparty across more than one txn_id (null equal to null)."""
    keys = ["bank_account", "biz_date", "currency", "expense_amt", "income_amt", "counterparty_account"]
    g = current_rows(fact).groupBy(*keys).agg(
        F.count_distinct("txn_id").alias("copies"), F.count_distinct("source_file").alias("files")
    )
    return g.filter(F.col("copies") > 1)


def reupload_diff(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Sheet rows added, removed or changed by each re-upload of a file
    against the upload before it (first copy of repeated rows)."""
    uploads = join_small(
        rows.select("source_file", "batch_id").distinct(),
        batches.select("batch_id", "uploaded_at"),
        ["batch_id"],
        "left",
    )
    w = Window.partitionBy("source_file").orderBy(F.col("uploaded_at").asc_nulls_first(), "batch_id")
    pairs = uploads.withColumn("prev_batch_id", F.lag("batch_id").over(w)).filter(
        F.col("prev_batch_id").isNotNull()
    ).select("source_file", "batch_id", "prev_batch_id")
    one = _distinct_rows(rows, *CELL_COLUMNS)
    new = one.join(pairs, ["source_file", "batch_id"])
    old = one.withColumnRenamed("batch_id", "prev_batch_id").join(pairs, ["source_file", "prev_batch_id"])
    o = old.select(
        "source_file", "batch_id", "prev_batch_id", "source_row_num",
        *[F.col(c).alias(f"_o_{c}") for c in CELL_COLUMNS], F.lit(True).alias("_in_old"),
    )
    n = new.select("source_file", "batch_id", "prev_batch_id", "source_row_num", *CELL_COLUMNS, F.lit(True).alias("_in_new"))
    j = n.join(o, ["source_file", "batch_id", "prev_batch_id", "source_row_num"], "full")
    same = F.lit(True)
    for c in CELL_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    change = (
        F.when(F.col("_in_old").isNull(), "ADDED").when(F.col("_in_new").isNull(), "REMOVED").when(~same, "CHANGED")
    )
    return j.select("source_file", "batch_id", "prev_batch_id", "source_row_num", change.alias("change")).filter(
        F.col("change").isNotNull()
    )


def late_rows(rows: DataFrame, batches: DataFrame, min_months: int = 1) -> DataFrame:
    """Rows dated more than ``min_months`` months before their upload month."""
    parsed = rows.select("batch_id", "source_file", "source_row_num", parse_biz_date("biz_date").alias("biz_date"))
    j = join_small(parsed.filter(F.col("biz_date").isNotNull()), batches.select("batch_id", "uploaded_at"), ["batch_id"], "inner")
    return j.withColumn("months_late", (month_no("uploaded_at") - month_no("biz_date")).cast("int")).filter(
        F.col("months_late") > min_months
    )


# ---------------------------------------------------------------- DuckDB statements
# Reference statements of the reports over tables named as the inputs, used by
# the tests to check the Spark jobs.

_AMT_SQL = "coalesce(expense_amt, 0) + coalesce(income_amt, 0)"


def _issues_sql() -> str:
    from ledgerlens.operators.precheck import PRECHECK_WITH_ROWS_SQL

    return PRECHECK_WITH_ROWS_SQL


_ONE_ROW_SQL = "(SELECT DISTINCT ON (batch_id, source_file, source_row_num) * FROM upload_rows)"

ISSUE_DETAILS_SQL = f"""
SELECT i.batch_id, i.source_file, i.issue_seq, i.row_num,
  CASE WHEN length(i.c_bank_account) > 4 THEN repeat('*', length(i.c_bank_account) - 4) || right(i.c_bank_account, 4)
       ELSE repeat('*', length(i.c_bank_account)) END AS account_masked,
  i.c_biz_date AS biz_date, i.c_inout_type_name AS inout_type_name, i.rule_id, i.message, i.suggestion
FROM ({_issues_sql()}) i
"""

SUGGEST_CATEGORIES_SQL = f"""
SELECT i.batch_id, i.source_file, i.row_num, i.c_bank_account AS bank_account, a.allowed
FROM ({_issues_sql()}) i
LEFT JOIN (
  SELECT bank_account, array_to_string(list_sort(list(DISTINCT concat_ws('/', inout_type_name, category_l1_name, category_l2_name))), ';') AS allowed
  FROM account_whitelist GROUP BY bank_account
) a ON a.bank_account = i.c_bank_account
WHERE i.rule_id = 'ACCOUNT_CATEGORY_MAP'
"""


def _duck_part(c: str) -> str:
    from ledgerlens.operators.precheck import _duckdb_lenient_amount

    v = _duckdb_lenient_amount(c)
    return f"(CASE WHEN isinf({v}) OR {v} < 0 THEN 0.0 ELSE {v} END)"


def _rule_summary_sql() -> str:
    from ledgerlens.operators.field_rules import _trim

    return f"""
SELECT i.rule_id, upper({_trim('i.c_currency')}) AS currency, count(*)::BIGINT AS anomalies,
  sum(CASE WHEN i.row_num > 0 THEN {_duck_part('i.c_expense_amt')} + {_duck_part('i.c_income_amt')} ELSE 0.0 END) AS affected_amt,
  max(i.level) AS severity
FROM ({_issues_sql()}) i
GROUP BY ALL
"""


RULE_SUMMARY_SQL = _rule_summary_sql()

BATCH_QUALITY_SCORECARD_SQL = f"""
SELECT i.batch_id, i.rule_id, count(*)::BIGINT AS issues, r.rows, count(*) / r.rows AS issue_rate
FROM ({_issues_sql()}) i LEFT JOIN (SELECT batch_id, count(*)::BIGINT AS rows FROM upload_rows GROUP BY batch_id) r
  USING (batch_id)
WHERE i.row_num > 0 GROUP BY i.batch_id, i.rule_id, r.rows
"""

WHITELIST_COVERAGE_SQL = """
WITH listed AS (SELECT DISTINCT bank_account, inout_type_name, category_l1_name, category_l2_name FROM account_whitelist),
used AS (
  SELECT bank_account, inout_type_name, category_l1_name, category_l2_name, count(*)::BIGINT AS uses
  FROM upload_rows WHERE bank_account IN (SELECT bank_account FROM listed) GROUP BY ALL
)
SELECT coalesce(u.bank_account, l.bank_account) AS bank_account,
  coalesce(u.inout_type_name, l.inout_type_name) AS inout_type_name,
  coalesce(u.category_l1_name, l.category_l1_name) AS category_l1_name,
  coalesce(u.category_l2_name, l.category_l2_name) AS category_l2_name,
  CASE WHEN u.uses IS NULL THEN 'UNUSED' ELSE 'UNLISTED' END AS status, coalesce(u.uses, 0)::BIGINT AS uses
FROM used u FULL OUTER JOIN listed l
  ON u.bank_account IS NOT DISTINCT FROM l.bank_account AND u.inout_type_name IS NOT DISTINCT FROM l.inout_type_name
  AND u.category_l1_name IS NOT DISTINCT FROM l.category_l1_name AND u.category_l2_name IS NOT DISTINCT FROM l.category_l2_name
WHERE u.uses IS NULL OR l.bank_account IS NULL
"""

DORMANT_ACCOUNTS_SQL = """
WITH cur AS (SELECT * FROM txn_fact WHERE is_current = 1 AND biz_date IS NOT NULL),
lim AS (SELECT (date_trunc('month', max(biz_date)) - INTERVAL 5 MONTH)::DATE AS lo FROM cur)
SELECT a.bank_account, (SELECT max(biz_date) FROM cur WHERE cur.bank_account = a.bank_account) AS last_date
FROM (SELECT DISTINCT bank_account FROM account_rules) a
WHERE NOT EXISTS (SELECT 1 FROM cur, lim WHERE cur.bank_account = a.bank_account AND cur.biz_date >= lim.lo)
"""


def _upload_lag_sql() -> str:
    from ledgerlens.operators.field_rules import duckdb_parse_date

    return f"""
WITH up AS (SELECT DISTINCT u.source_file, u.batch_id, b.uploaded_at, b.company_name
            FROM upload_rows u JOIN upload_batches b USING (batch_id)),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY uploaded_at, batch_id) AS k FROM up) WHERE k = 1),
m AS (
  SELECT f.source_file, date_trunc('month', {duckdb_parse_date('r.biz_date')})::DATE AS m, count(*) AS c
  FROM upload_rows r JOIN first f ON r.batch_id = f.batch_id AND r.source_file = f.source_file
  WHERE {duckdb_parse_date('r.biz_date')} IS NOT NULL GROUP BY ALL
),
mode AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY c DESC, m DESC) AS k FROM m) WHERE k = 1),
lags AS (
  SELECT f.company_name, (CAST(f.uploaded_at AS DATE) - (mode.m + INTERVAL 1 MONTH)::DATE)::INTEGER AS lag_days
  FROM first f JOIN mode USING (source_file)
)
SELECT company_name, count(*)::BIGINT AS files, min(lag_days) AS min_lag,
       CAST(quantile_cont(lag_days, 0.5) AS DOUBLE) AS median_lag, max(lag_days) AS max_lag
FROM lags GROUP BY company_name
"""


UPLOAD_LAG_STATS_SQL = _upload_lag_sql()

MISSING_MONTHLY_FILES_SQL = """
WITH have AS (SELECT DISTINCT company_name, date_trunc('month', biz_date)::DATE AS month FROM txn_fact
              WHERE is_current = 1 AND biz_date IS NOT NULL AND company_name IS NOT NULL),
span AS (SELECT company_name, min(month) AS lo, max(month) AS hi FROM have GROUP BY company_name),
every AS (SELECT company_name, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM span)
SELECT * FROM every EXCEPT SELECT * FROM have
"""

DISTINCT_COUNTERPARTIES_SQL = """
SELECT bank_account, year(biz_date)::INTEGER AS year, count(DISTINCT counterparty_account)::BIGINT AS approx_counterparties
FROM txn_fact WHERE is_current = 1 AND biz_date IS NOT NULL AND counterparty_account IS NOT NULL GROUP BY ALL
"""

COUNTERPARTY_FIRST_SEEN_SQL = f"""
SELECT bank_account, counterparty_account,
  min(biz_date) FILTER (WHERE biz_date >= DATE '2024-01-01') AS first_date,
  CAST(sum({_AMT_SQL}) FILTER (WHERE biz_date >= DATE '2024-01-01') AS DECIMAL(30,2)) AS amt
FROM txn_fact WHERE is_current = 1 AND counterparty_account IS NOT NULL AND biz_date IS NOT NULL
  AND biz_date <= DATE '2024-06-30'
GROUP BY ALL HAVING min(biz_date) >= DATE '2024-01-01'
"""

CURRENCY_MIX_SQL = """
SELECT company_name, year, currency, rows, rows / sum(rows) OVER (PARTITION BY company_name, year) AS row_share
FROM (
  SELECT company_name, year(biz_date)::INTEGER AS year, currency, count(*)::BIGINT AS rows
  FROM txn_fact WHERE is_current = 1 AND biz_date IS NOT NULL GROUP BY ALL
)
"""

MONTHLY_CASH_FLOW_SQL = """
SELECT company_name, currency, date_trunc('month', biz_date)::DATE AS month,
  CAST(sum(coalesce(income_amt, 0)) AS DECIMAL(30,2)) AS income,
  CAST(sum(coalesce(expense_amt, 0)) AS DECIMAL(30,2)) AS expense,
  CAST(sum(coalesce(income_amt, 0)) - sum(coalesce(expense_amt, 0)) AS DECIMAL(31,2)) AS net,
  count(*)::BIGINT AS txns
FROM txn_fact WHERE is_current = 1 AND biz_date IS NOT NULL GROUP BY ALL
"""

ACCOUNT_RUNNING_BALANCE_SQL = """
WITH d AS (
  SELECT bank_account, currency, biz_date,
    CAST(sum(coalesce(income_amt, 0)) - sum(coalesce(expense_amt, 0)) AS DECIMAL(31,2)) AS day_net
  FROM txn_fact WHERE is_current = 1 AND biz_date IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(day_net) OVER (PARTITION BY bank_account, currency ORDER BY biz_date
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_net FROM d
"""

TOP_COUNTERPARTIES_SQL = f"""
WITH t AS (
  SELECT bank_account, currency, counterparty_account, CAST(sum({_AMT_SQL}) AS DECIMAL(30,2)) AS total, count(*)::BIGINT AS txns
  FROM txn_fact WHERE is_current = 1 AND counterparty_account IS NOT NULL GROUP BY ALL
)
SELECT bank_account, currency, rank, counterparty_account, total, txns FROM (
  SELECT *, row_number() OVER (PARTITION BY bank_account, currency ORDER BY total DESC, counterparty_account)::INTEGER AS rank FROM t
) WHERE rank <= 5
"""

DUPLICATE_ENTRIES_SQL = """
SELECT bank_account, biz_date, currency, expense_amt, income_amt, counterparty_account,
  count(DISTINCT txn_id)::BIGINT AS copies, count(DISTINCT source_file)::BIGINT AS files
FROM txn_fact WHERE is_current = 1 GROUP BY ALL HAVING count(DISTINCT txn_id) > 1
"""


def _reupload_sql() -> str:
    from ledgerlens.schemas import CELL_COLUMNS

    same = " AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in CELL_COLUMNS)
    return f"""
WITH up AS (SELECT DISTINCT u.source_file, u.batch_id, b.uploaded_at FROM upload_rows u LEFT JOIN upload_batches b USING (batch_id)),
pairs AS (SELECT * FROM (SELECT source_file, batch_id,
            lag(batch_id) OVER (PARTITION BY source_file ORDER BY uploaded_at NULLS FIRST, batch_id) AS prev_batch_id FROM up)
          WHERE prev_batch_id IS NOT NULL),
one AS {_ONE_ROW_SQL},
n AS (SELECT p.prev_batch_id, r.* FROM one r JOIN pairs p USING (source_file, batch_id)),
o AS (SELECT p.batch_id AS new_batch_id, r.* FROM one r JOIN pairs p ON r.source_file = p.source_file AND r.batch_id = p.prev_batch_id)
SELECT coalesce(n.source_file, o.source_file) AS source_file, coalesce(n.batch_id, o.new_batch_id) AS batch_id,
  coalesce(n.prev_batch_id, o.batch_id) AS prev_batch_id, coalesce(n.source_row_num, o.source_row_num) AS source_row_num,
  CASE WHEN o.batch_id IS NULL THEN 'ADDED' WHEN n.batch_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change
FROM n FULL OUTER JOIN o ON n.source_file = o.source_file AND n.batch_id = o.new_batch_id
  AND n.prev_batch_id = o.batch_id AND n.source_row_num = o.source_row_num
WHERE o.batch_id IS NULL OR n.batch_id IS NULL OR NOT ({same})
"""


REUPLOAD_DIFF_SQL = _reupload_sql()


def _late_rows_sql() -> str:
    from ledgerlens.operators.field_rules import duckdb_parse_date

    d = duckdb_parse_date("u.biz_date")
    return f"""
SELECT * FROM (
  SELECT u.batch_id, u.source_file, u.source_row_num, {d} AS biz_date, b.uploaded_at,
    ((year(b.uploaded_at) * 12 + month(b.uploaded_at)) - (year({d}) * 12 + month({d})))::INTEGER AS months_late
  FROM upload_rows u JOIN upload_batches b USING (batch_id)
) WHERE biz_date IS NOT NULL AND months_late > 1
"""


LATE_ROWS_SQL = _late_rows_sql()
