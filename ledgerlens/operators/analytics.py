"""Period-over-period and history checks over the current fact.

All checks read the current snapshot (``is_current = 1``) so corrected rows
count once.  Groups are account, type, category, subcategory and currency;
amounts are never added across currencies.  The fact is first reduced to one
row per group and month (map-side partial aggregation, so a hot account costs
no more than any other), and all windows run over those monthly series,
which hold at most one row per month.  Comparisons of amounts are exact
decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cells import month_no, month_start
from ledgerlens.operators.distributed import join_small
from ledgerlens.schemas import DIMS

AMT = "decimal(30,2)"


def row_amount(e: str = "expense_amt", i: str = "income_amt"):
    """Amount of a fact row: expense plus income, nulls as zero."""
    return F.coalesce(F.col(e), F.lit(0)) + F.coalesce(F.col(i), F.lit(0))


def current_rows(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("is_current") == 1)


def period_metrics(fact: DataFrame, dims=DIMS) -> DataFrame:
    """Amount, count and mean per group and calendar month (first day)."""
    rows = current_rows(fact).filter(F.col("biz_date").isNotNull())
    return (
        rows.groupBy(*dims, month_start("biz_date").alias("month"))
        .agg(F.sum(row_amount()).cast(AMT).alias("amt"), F.count(F.lit(1)).alias("n"))
        .withColumn("mean", (F.col("amt") / F.col("n")).cast("double"))
    )


def month_bounds(fact: DataFrame) -> tuple[Column, Column]:
    """First and last month with current rows, as scalar subqueries over two
    columns of the fact."""
    months = current_rows(fact).select(month_start("biz_date").alias("month"))
    return months.agg(F.min("month")).scalar(), months.agg(F.max("month")).scalar()


def compare_periods(metrics: DataFrame, offset: int = 1, dims=DIMS, bounds: tuple | None = None) -> DataFrame:
    """Each group-month beside the month ``offset`` months earlier.

    A group appears for month m when it has rows in m or in m - offset; an
    absent side counts n 0 and amt 0.  Months run from the first month of the
    whole table plus ``offset`` to its last month, so a gap month is compared
    with its empty neighbour and vanishing groups show up.  ``bounds`` gives
    those first and last months when ``metrics`` covers only part of the table.
    """
    if bounds is None:
        first = metrics.agg(F.min("month")).scalar()
        last = metrics.agg(F.max("month")).scalar()
    else:
        first, last = bounds
    # Each group-month is stated twice: as itself and, moved ``offset``
    # months on, as the previous side of a later month.  One aggregation over
    # both (a null dimension is its own group) pairs them without a join.
    zero_n, zero_amt = F.lit(0).cast("bigint"), F.lit(0).cast(AMT)
    cur = metrics.select(*dims, "month", F.col("n").cast("bigint").alias("n"), F.col("amt").cast(AMT).alias("amt"),
                         zero_n.alias("prev_n"), zero_amt.alias("prev_amt"))
    prev = metrics.select(*dims, F.add_months("month", offset).alias("month"), zero_n.alias("n"), zero_amt.alias("amt"),
                          F.col("n").cast("bigint").alias("prev_n"), F.col("amt").cast(AMT).alias("prev_amt"))
    out = cur.unionByName(prev).groupBy(*dims, "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (("n", "bigint"), ("prev_n", "bigint"), ("amt", AMT), ("prev_amt", AMT))]
    )
    out = out.filter((F.col("month") >= F.add_months(first, offset)) & (F.col("month") <= last))
    return out.select(
        "*",
        (F.col("n") - F.col("prev_n")).alias("n_diff"),
        (F.col("amt") - F.col("prev_amt")).cast("decimal(31,2)").alias("amt_diff"),
        F.when(
            F.col("prev_amt") != 0, F.col("amt").cast("double") / F.col("prev_amt").cast("double")
        ).alias("amt_ratio"),
    )


def check_count_spike(cmp: DataFrame, factor: int = 2, min_increase: int = 10) -> DataFrame:
    """Count above ``factor`` times the previous and up by more than ``min_increase``."""
    return cmp.filter(
        (F.col("n") > factor * F.col("prev_n")) & (F.col("n") - F.col("prev_n") > min_increase)
    )


def swing_filter(cmp: DataFrame, pct: str = "0.5") -> DataFrame:
    """Rows whose amount moved by more than ``pct`` of the previous, either way,
    in exact decimal arithmetic (no division)."""
    return cmp.filter(
        F.abs(F.col("amt") - F.col("prev_amt")) > F.lit(pct).cast("decimal(4,3)") * F.abs(F.col("prev_amt"))
    )


def check_amount_swing(cmp: DataFrame, pct: str = "0.5") -> DataFrame:
    """Month-over-month amount swings above ``pct``."""
    return swing_filter(cmp, pct)


def check_year_over_year(metrics: DataFrame, pct: str = "0.5", dims=DIMS, bounds: tuple | None = None) -> DataFrame:
    """Amount against the same month a year earlier, absent months as zero."""
    return swing_filter(compare_periods(metrics, 12, dims, bounds), pct)


def _trailing(metrics: DataFrame, months: int, dims):
    w = Window.partitionBy(*dims).orderBy(month_no("month")).rangeBetween(-months, -1)
    return metrics.select(
        "*",
        F.count(F.lit(1)).over(w).alias("base_months"),
        F.sum("amt").over(w).alias("_base_sum"),
        F.avg(F.col("amt").cast("double")).over(w).alias("_avg"),
        F.stddev_samp(F.col("amt").cast("double")).over(w).alias("base_sd"),
    )


def check_abnormal_growth(metrics: DataFrame, months: int = 6, factor: int = 2, min_months: int = 3, dims=DIMS) -> DataFrame:
    """Months whose amount exceeds ``factor`` times the mean of the group's
    months with rows among the previous ``months``; needs ``min_months``."""
    t = _trailing(metrics, months, dims)
    return t.filter(
        (F.col("base_months") >= min_months)
        & (F.col("amt") * F.col("base_months") > factor * F.col("_base_sum"))
    ).select(
        *dims,
        "month",
        "amt",
        "base_months",
        (F.col("_base_sum") / F.col("base_months")).cast("double").alias("base_mean"),
    )


def check_volatility(metrics: DataFrame, months: int = 6, z: float = 3.0, min_months: int = 3, dims=DIMS) -> DataFrame:
    """Months more than ``z`` sample standard deviations from the mean of the
    group's months with rows among the previous ``months``."""
    t = _trailing(metrics, months, dims).withColumn(
        "base_mean", (F.col("_base_sum") / F.col("base_months")).cast("double")
    )
    return t.filter(
        (F.col("base_months") >= min_months)
        & (F.col("base_sd") != 0)
        & (F.abs(F.col("amt").cast("double") - F.col("base_mean")) > z * F.col("base_sd"))
    ).select(*dims, "month", "amt", "base_mean", "base_sd")


def check_trend(metrics: DataFrame, steps: int = 3, dims=DIMS) -> DataFrame:
    """Months ending ``steps`` strict rises (UP) or falls (DOWN) in a row over
    adjacent calendar months."""
    w = Window.partitionBy(*dims).orderBy("month")
    lagged = metrics.select(
        *dims,
        "month",
        "amt",
        F.lag(month_no("month"), steps).over(w).alias("_m0"),
        *[F.lag("amt", k).over(w).alias(f"_a{k}") for k in range(1, steps + 1)],
    )
    seq = ["amt"] + [f"_a{k}" for k in range(1, steps + 1)]
    up = F.lit(True)
    down = F.lit(True)
    for later, earlier in zip(seq, seq[1:]):
        up = up & (F.col(later) > F.col(earlier))
        down = down & (F.col(later) < F.col(earlier))
    adjacent = F.col("_m0") == month_no("month") - steps
    return lagged.filter(adjacent & (up | down)).select(
        *dims, "month", F.when(up, "UP").otherwise("DOWN").alias("direction")
    )


def check_threshold(fact: DataFrame, bound: str = "490000.00") -> DataFrame:
    """Current rows whose larger single amount is above ``bound`` (exclusive)."""
    amount = F.greatest(F.coalesce("expense_amt", F.lit(0)), F.coalesce("income_amt", F.lit(0)))
    return (
        current_rows(fact)
        .select("txn_id", "bank_account", "currency", "biz_date", amount.cast("decimal(20,2)").alias("amount"))
        .filter(F.col("amount") > F.lit(bound).cast("decimal(20,2)"))
    )


def check_transfer_pairs(fact: DataFrame) -> DataFrame:
    """Transfer markers that are not one expense and one income leg of equal
    amount: ``UNPAIRED`` or ``AMOUNT_MISMATCH`` per marker and currency."""
    rows = current_rows(fact).filter(F.col("allocation_match").isNotNull())
    e = F.coalesce("expense_amt", F.lit(0))
    i = F.coalesce("income_amt", F.lit(0))
    g = rows.groupBy("allocation_match", "currency").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if((e > 0) & ~(i > 0)).alias("_exp_legs"),
        F.count_if((i > 0) & ~(e > 0)).alias("_inc_legs"),
        F.sum(e).cast(AMT).alias("expense_total"),
        F.sum(i).cast(AMT).alias("income_total"),
    )
    paired = (F.col("legs") == 2) & (F.col("_exp_legs") == 1) & (F.col("_inc_legs") == 1)
    status = F.when(~paired, "UNPAIRED").when(F.col("expense_total") != F.col("income_total"), "AMOUNT_MISMATCH")
    return g.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "allocation_match", "currency", "status", "legs", "expense_total", "income_total"
    )


def history_baseline(fact: DataFrame, period_start: str, dims=DIMS) -> DataFrame:
    """Per group, history strictly before ``period_start``: total amount, rows
    and number of distinct months with rows."""
    rows = current_rows(fact).filter(F.col("biz_date") < F.lit(period_start).cast("date"))
    return rows.groupBy(*dims).agg(
        F.sum(row_amount()).cast(AMT).alias("total_amt"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(month_start("biz_date")).alias("active_months"),
    )


def current_groups(current: DataFrame, dims=DIMS) -> DataFrame:
    """Rows and amount per group of standardized, coded upload rows."""
    rows = current.dropna(subset=list(dims))
    return rows.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n"), F.sum(row_amount()).cast(AMT).alias("amt")
    )


def diff_new_groups(current: DataFrame, baseline: DataFrame, dims=DIMS) -> DataFrame:
    """Groups of the current rows that the history has never seen."""
    return join_small(current_groups(current, dims), baseline.select(*dims), list(dims), "left_anti", null_safe=True)


def diff_amounts(current: DataFrame, baseline: DataFrame, pct: str = "0.5", dims=DIMS) -> DataFrame:
    """Groups whose current amount deviates more than ``pct`` from their
    historical monthly mean (total / active months), exactly."""
    joined = current_groups(current, dims).join(baseline.select(*dims, "total_amt", "active_months"), list(dims))
    return joined.filter(
        F.abs(F.col("amt") * F.col("active_months") - F.col("total_amt"))
        > F.lit(pct).cast("decimal(4,3)") * F.abs(F.col("total_amt"))
    ).select(*dims, "amt", "total_amt", "active_months")


def diff_type_mix(current: DataFrame, history: DataFrame, shift: float = 0.2) -> DataFrame:
    """Per account, classification keys whose share of the account's rows moved
    by more than ``shift`` between history and the current rows.

    Both sides are counted in one aggregation (a null key is its own group),
    so the raw rows are scanned once and shuffled once after map-side
    combining.  Account totals come from a window over the aggregated counts,
    which hold at most one row per account and classification, so even an
    account with a third of all rows is a handful of rows there.  Accounts
    missing from either side, and a null account, are left out.
    """
    keys = ["inout_type_code", "category_l1_code", "category_l2_code"]
    cols = ["bank_account", *keys]
    tagged = current.select(*cols, F.lit(1).alias("_cur")).unionByName(history.select(*cols, F.lit(0).alias("_cur")))
    counts = tagged.filter(F.col("bank_account").isNotNull()).groupBy(*cols).agg(
        F.sum("_cur").alias("_ck"), F.sum(1 - F.col("_cur")).alias("_hk")
    )
    acct = Window.partitionBy("bank_account")
    return (
        counts.withColumn("_ct", F.sum("_ck").over(acct)).withColumn("_ht", F.sum("_hk").over(acct))
        .filter((F.col("_ct") > 0) & (F.col("_ht") > 0))
        .select(*cols, (F.col("_ck") / F.col("_ct")).alias("cur_share"), (F.col("_hk") / F.col("_ht")).alias("hist_share"))
        .filter(F.abs(F.col("cur_share") - F.col("hist_share")) > shift)
    )


def check_authorized_types(fact: DataFrame, rule_map: DataFrame) -> DataFrame:
    """Current fact rows whose coded account and classification have no
    enabled mapping; a null key field never matches."""
    keys = ["bank_account", "inout_type_code", "category_l1_code", "category_l2_code"]
    enabled = rule_map.filter(F.col("enabled") == 1).select(*keys).distinct()
    return join_small(current_rows(fact).select("txn_id", *keys), enabled, keys, "left_anti")


# ---------------------------------------------------------------- DuckDB statements
# Reference statements of the checks above over a table named txn_fact (and
# account_rules), used by the tests to check the Spark plans.

_G = ("bank_account", "inout_type_code", "category_l1_code", "category_l2_code", "currency")
_GS = ", ".join(_G)
_AMT_SQL = "coalesce(expense_amt, 0) + coalesce(income_amt, 0)"


def _same_groups(a: str, b: str, cols=_G) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


PERIOD_METRICS_SQL = f"""
SELECT {_GS}, date_trunc('month', biz_date)::DATE AS month,
       CAST(sum({_AMT_SQL}) AS DECIMAL(30,2)) AS amt, count(*)::BIGINT AS n,
       CAST(sum({_AMT_SQL}) AS DOUBLE) / count(*) AS mean
FROM txn_fact WHERE is_current = 1 AND biz_date IS NOT NULL
GROUP BY {_GS}, date_trunc('month', biz_date)::DATE
"""


def _compare_sql(offset: int) -> str:
    coalesced = ", ".join(f"coalesce(c.{g}, p.{g}) AS {g}" for g in _G)
    return f"""
WITH m AS ({PERIOD_METRICS_SQL}),
p AS (SELECT {_GS}, (month + INTERVAL {offset} MONTH)::DATE AS month, n AS prev_n, amt AS prev_amt FROM m),
j AS (
  SELECT {coalesced}, coalesce(c.month, p.month) AS month,
         coalesce(c.n, 0)::BIGINT AS n, coalesce(p.prev_n, 0)::BIGINT AS prev_n,
         CAST(coalesce(c.amt, 0) AS DECIMAL(30,2)) AS amt, CAST(coalesce(p.prev_amt, 0) AS DECIMAL(30,2)) AS prev_amt
  FROM m c FULL OUTER JOIN p ON {_same_groups('c', 'p')} AND c.month = p.month
)
SELECT *, n - prev_n AS n_diff, CAST(amt - prev_amt AS DECIMAL(31,2)) AS amt_diff,
       CASE WHEN prev_amt <> 0 THEN CAST(amt AS DOUBLE) / CAST(prev_amt AS DOUBLE) END AS amt_ratio
FROM j
WHERE month >= (SELECT (min(month) + INTERVAL {offset} MONTH)::DATE FROM m)
  AND month <= (SELECT max(month) FROM m)
"""


COMPARE_PERIODS_SQL = _compare_sql(1)
CHECK_COUNT_SPIKE_SQL = (
    f"SELECT {_GS}, month, n, prev_n FROM ({COMPARE_PERIODS_SQL}) WHERE n > 2 * prev_n AND n - prev_n > 10"
)
CHECK_AMOUNT_SWING_SQL = (
    f"SELECT {_GS}, month, amt, prev_amt FROM ({COMPARE_PERIODS_SQL}) WHERE abs(amt - prev_amt) * 2 > abs(prev_amt)"
)
CHECK_YEAR_OVER_YEAR_SQL = (
    f"SELECT {_GS}, month, amt, prev_amt FROM ({_compare_sql(12)}) WHERE abs(amt - prev_amt) * 2 > abs(prev_amt)"
)

_TRAILING_SQL = f"""
WITH m AS ({PERIOD_METRICS_SQL})
SELECT c.{', c.'.join(_G)}, c.month, c.amt,
       count(p.amt)::BIGINT AS base_months, sum(p.amt) AS base_sum,
       CAST(sum(p.amt) AS DOUBLE) / count(p.amt) AS base_mean, stddev_samp(CAST(p.amt AS DOUBLE)) AS base_sd
FROM m c LEFT JOIN m p ON {_same_groups('c', 'p')}
  AND p.month >= (c.month - INTERVAL 6 MONTH)::DATE AND p.month < c.month
GROUP BY ALL
"""

CHECK_ABNORMAL_GROWTH_SQL = f"""
SELECT {_GS}, month, amt, base_months, base_mean FROM ({_TRAILING_SQL})
WHERE base_months >= 3 AND amt * base_months > 2 * base_sum
"""

CHECK_VOLATILITY_SQL = f"""
SELECT {_GS}, month, amt, base_mean, base_sd FROM ({_TRAILING_SQL})
WHERE base_months >= 3 AND base_sd <> 0 AND abs(CAST(amt AS DOUBLE) - base_mean) > 3 * base_sd
"""

CHECK_TREND_SQL = f"""
WITH m AS ({PERIOD_METRICS_SQL}),
s AS (
  SELECT c.{', c.'.join(_G)}, c.month, c.amt, p1.amt AS a1, p2.amt AS a2, p3.amt AS a3
  FROM m c
  JOIN m p1 ON {_same_groups('c', 'p1')} AND p1.month = (c.month - INTERVAL 1 MONTH)::DATE
  JOIN m p2 ON {_same_groups('c', 'p2')} AND p2.month = (c.month - INTERVAL 2 MONTH)::DATE
  JOIN m p3 ON {_same_groups('c', 'p3')} AND p3.month = (c.month - INTERVAL 3 MONTH)::DATE
)
SELECT {_GS}, month, CASE WHEN amt > a1 THEN 'UP' ELSE 'DOWN' END AS direction FROM s
WHERE (amt > a1 AND a1 > a2 AND a2 > a3) OR (amt < a1 AND a1 < a2 AND a2 < a3)
"""

CHECK_THRESHOLD_SQL = """
SELECT txn_id, bank_account, currency, biz_date,
       CAST(greatest(coalesce(expense_amt, 0), coalesce(income_amt, 0)) AS DECIMAL(20,2)) AS amount
FROM txn_fact WHERE is_current = 1 AND greatest(coalesce(expense_amt, 0), coalesce(income_amt, 0)) > 490000.00
"""

CHECK_TRANSFER_PAIRS_SQL = """
WITH g AS (
  SELECT allocation_match, currency, count(*)::BIGINT AS legs,
    count(*) FILTER (WHERE coalesce(expense_amt, 0) > 0 AND NOT coalesce(income_amt, 0) > 0) AS e_legs,
    count(*) FILTER (WHERE coalesce(income_amt, 0) > 0 AND NOT coalesce(expense_amt, 0) > 0) AS i_legs,
    CAST(sum(coalesce(expense_amt, 0)) AS DECIMAL(30,2)) AS expense_total,
    CAST(sum(coalesce(income_amt, 0)) AS DECIMAL(30,2)) AS income_total
  FROM txn_fact WHERE is_current = 1 AND allocation_match IS NOT NULL GROUP BY allocation_match, currency
)
SELECT allocation_match, currency,
  CASE WHEN NOT (legs = 2 AND e_legs = 1 AND i_legs = 1) THEN 'UNPAIRED' ELSE 'AMOUNT_MISMATCH' END AS status,
  legs, expense_total, income_total
FROM g WHERE NOT (legs = 2 AND e_legs = 1 AND i_legs = 1) OR expense_total <> income_total
"""

CHECK_AUTHORIZED_TYPES_SQL = """
SELECT txn_id, bank_account, inout_type_code, category_l1_code, category_l2_code FROM txn_fact f
WHERE is_current = 1 AND NOT EXISTS (
  SELECT 1 FROM account_rules r WHERE r.enabled = 1 AND r.bank_account = f.bank_account
    AND r.inout_type_code = f.inout_type_code AND r.category_l1_code = f.category_l1_code
    AND r.category_l2_code = f.category_l2_code)
"""

HISTORY_BASELINE_SQL = f"""
SELECT {_GS}, CAST(sum({_AMT_SQL}) AS DECIMAL(30,2)) AS total_amt, count(*)::BIGINT AS n,
       count(DISTINCT date_trunc('month', biz_date))::BIGINT AS active_months
FROM txn_fact WHERE is_current = 1 AND biz_date < DATE '2024-09-01' GROUP BY {_GS}
"""


def _current_month_sql() -> str:
    from ledgerlens.operators.warehouse import INCOMING_ROWS_SQL

    nonnull = " AND ".join(f"{g} IS NOT NULL" for g in _G)
    return (
        f"SELECT * FROM ({INCOMING_ROWS_SQL}) WHERE biz_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30' AND {nonnull}"
    )


_CURRENT_GROUPS_SQL = f"""
SELECT {_GS}, count(*)::BIGINT AS n, CAST(sum({_AMT_SQL}) AS DECIMAL(30,2)) AS amt
FROM ({_current_month_sql()}) GROUP BY {_GS}
"""

DIFF_NEW_GROUPS_SQL = f"""
SELECT c.* FROM ({_CURRENT_GROUPS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({HISTORY_BASELINE_SQL}) b WHERE {_same_groups('b', 'c')})
"""

DIFF_AMOUNTS_SQL = f"""
SELECT c.{', c.'.join(_G)}, c.amt, b.total_amt, b.active_months
FROM ({_CURRENT_GROUPS_SQL}) c JOIN ({HISTORY_BASELINE_SQL}) b ON {' AND '.join(f'b.{g} = c.{g}' for g in _G)}
WHERE abs(c.amt * b.active_months - b.total_amt) * 2 > abs(b.total_amt)
"""

_K3 = ("inout_type_code", "category_l1_code", "category_l2_code")
_K3S = ", ".join(_K3)

DIFF_TYPE_MIX_SQL = f"""
WITH cur_rows AS ({_current_month_sql()}),
hist_rows AS (SELECT * FROM txn_fact WHERE is_current = 1 AND biz_date < DATE '2024-09-01'),
cur AS (SELECT bank_account, {_K3S}, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY bank_account) AS cur_share
        FROM cur_rows GROUP BY bank_account, {_K3S}),
hist AS (SELECT bank_account, {_K3S}, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY bank_account) AS hist_share
         FROM hist_rows GROUP BY bank_account, {_K3S}),
accts AS (SELECT bank_account FROM cur INTERSECT SELECT bank_account FROM hist),
j AS (
  SELECT coalesce(c.bank_account, h.bank_account) AS bank_account,
         {', '.join(f'coalesce(c.{k}, h.{k}) AS {k}' for k in _K3)},
         CAST(coalesce(c.cur_share, 0) AS DOUBLE) AS cur_share, CAST(coalesce(h.hist_share, 0) AS DOUBLE) AS hist_share
  FROM (SELECT * FROM cur WHERE bank_account IN (SELECT bank_account FROM accts)) c
  FULL OUTER JOIN (SELECT * FROM hist WHERE bank_account IN (SELECT bank_account FROM accts)) h
  ON c.bank_account IS NOT DISTINCT FROM h.bank_account AND {' AND '.join(f'c.{k} IS NOT DISTINCT FROM h.{k}' for k in _K3)}
)
SELECT * FROM j WHERE abs(cur_share - hist_share) > 0.2
"""
