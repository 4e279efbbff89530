"""Does the warehouse agree with its sources, with itself, and with what was reported?

* :func:`reconcile_uploads` compares the current fact with the last upload of every file.
* :func:`match_open_transfers` finds the missing halves of internal transfers.
* :func:`period_restatements` shows what changed after a month was closed.
* :func:`track_corrections` tells what sending a file in again did to its issues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cells import month_start
from ledgerlens.operators.analytics import AMT, check_transfer_pairs, current_rows
from ledgerlens.operators.distributed import first_per_key
from ledgerlens.operators.precheck import PRECHECK_UPLOADS_SQL
from ledgerlens.operators.warehouse import INCOMING_ROWS_SQL
from ledgerlens.schemas import FACT_BUSINESS_COLUMNS
from ledgerlens.session import stored

TRANSFER_CATEGORY = "TRF"
MAX_DAYS_APART = 3


def reconcile_uploads(incoming: DataFrame, uploads: DataFrame, fact: DataFrame) -> DataFrame:
    """Per file, how the current fact differs from the file's last upload.

    ``uploads`` lists (batch_id, source_file, at), including uploads without
    rows; of equally late ones the larger batch_id counts.  ``incoming`` has
    their standardized, coded rows, of which the first copy counts.  ``missing``
    rows are in the upload only, ``surplus`` ones in the fact only; the others
    are ``differing`` or ``agreeing``, so the last three add up to the file's
    current fact rows.  Fact rows without a file are surplus.
    """
    last = uploads.groupBy("source_file").agg(F.max(F.struct("at", "batch_id")).alias("_last"))
    last = last.select("source_file", F.col("_last.batch_id").alias("batch_id"))
    key = ["source_file", "source_row_num"]
    sent = first_per_key(incoming.join(last, ["source_file", "batch_id"], "left_semi"), ["batch_id", *key])
    sent = stored(sent.select(*key, F.struct(*FACT_BUSINESS_COLUMNS).alias("sent")), "last_uploads")
    held = current_rows(fact).select(*key, F.struct(*FACT_BUSINESS_COLUMNS).alias("held"))

    matched = held.join(sent, key, "left")
    same = F.col("held").eqNullSafe(F.col("sent"))
    kept = matched.groupBy("source_file").agg(
        F.count_if(F.col("sent").isNull()).alias("surplus"),
        F.count_if(F.col("sent").isNotNull() & ~same).alias("differing"),
        F.count_if(F.col("sent").isNotNull() & same).alias("agreeing"),
    )
    missing = sent.join(held.select(*key), key, "left_anti").groupBy("source_file").agg(F.count("*").alias("missing"))
    # One row per file and side; a null file name is a file of its own here, as it would not be in a join.
    sides = last.unionByName(kept, allowMissingColumns=True).unionByName(missing, allowMissingColumns=True)
    counts = ("missing", "surplus", "differing", "agreeing")
    return sides.groupBy("source_file").agg(
        F.max("batch_id").alias("batch_id"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]
    )


def open_transfer_legs(fact: DataFrame) -> DataFrame:
    """Dated transfers with one amount above zero that have no marker, or one that pairs nothing."""
    expense, income = (F.coalesce(c, F.lit(0)) > 0 for c in ("expense_amt", "income_amt"))
    unpaired = check_transfer_pairs(fact).where("status = 'UNPAIRED'").select(
        F.col("allocation_match").alias("_marker"), F.col("currency").alias("_currency"), F.lit(True).alias("_unpaired")
    )
    legs = current_rows(fact).where((F.col("category_l1_code") == TRANSFER_CATEGORY) & F.col("biz_date").isNotNull() & (expense != income))
    marked = legs.join(unpaired, (F.col("allocation_match") == F.col("_marker")) & F.col("currency").eqNullSafe(F.col("_currency")), "left")
    return marked.where("allocation_match is null or _unpaired").select(
        "txn_id", "currency", "bank_account", "biz_date", expense.alias("pays"), F.when(expense, F.col("expense_amt")).otherwise(F.col("income_amt")).alias("amount")
    )


def match_open_transfers(fact: DataFrame, days: int = MAX_DAYS_APART) -> DataFrame:
    """Expense and income legs that fit each other and no other open leg.

    Legs fit if currency and amount are equal, the accounts are known and
    differ, and the dates lie at most ``days`` apart.  Fitting legs are counted,
    never listed: with the number of legs of a day's neighbourhood goes the
    exclusive or of their numbers, and once all but one leg is taken out, what
    remains is the number of that leg.  So an amount that very many transfers
    share needs no pairs, and every sum is combined before it is shuffled.
    """
    known = open_transfer_legs(fact).where("currency is not null and bank_account is not null")
    legs = stored(known.withColumn("leg", F.monotonically_increasing_id()), "open_legs")
    place = ["currency", "amount", "day", "pays"]
    near = F.explode(F.sequence(F.date_sub("biz_date", days), F.date_add("biz_date", days))).alias("day")
    around = legs.select("currency", "amount", near, "pays", "bank_account", "leg")
    sums = [F.count("leg").alias("n"), F.bit_xor("leg").alias("legs")]
    own = stored(around.groupBy(*place, "bank_account").agg(*sums), "legs_by_account")
    every = own.groupBy(*place).agg(F.sum("n").alias("all_n"), F.bit_xor("legs").alias("all_legs"))

    wanted = legs.select("leg", "txn_id", "currency", "amount", F.col("biz_date").alias("day"), (~F.col("pays")).alias("pays"), "bank_account")
    fits = wanted.join(every, place).join(own, [*place, "bank_account"], "left")
    only = fits.where(F.col("all_n") - F.coalesce("n", F.lit(0)) == 1).select(
        "leg", "txn_id", "currency", "amount", "day", "pays", F.col("all_legs").bitwiseXOR(F.coalesce("legs", F.lit(0))).alias("partner")
    )
    only = stored(only, "single_fits")
    # ``pays`` tells of the side looked for, so an income leg looks for one that pays.
    incomes = only.where("pays").select(F.col("leg").alias("partner"), F.col("partner").alias("leg"), F.col("txn_id").alias("income_txn_id"), F.col("day").alias("_income_day"))
    return only.where("not pays").join(incomes, ["leg", "partner"]).select(
        F.col("txn_id").alias("expense_txn_id"), "income_txn_id", "currency", "amount", F.date_diff("_income_day", "day").alias("days")
    )


def period_restatements(fact: DataFrame) -> DataFrame:
    """Net cash flow of every month as known when it was closed, beside today's.

    A month closes with the month after it.  Groups are company, currency and
    month, null being a value of its own.  ``added`` and ``removed`` count the
    transactions that only one of the states has, and ``changed`` those that have
    another version now.  One that moved to another group counts in both.
    """
    month = month_start("biz_date")
    close = F.add_months(month, 2).cast("timestamp")
    was, now = (F.col("valid_from") <= close) & (close < F.col("valid_to")), F.col("is_current") == 1
    net = F.coalesce("income_amt", F.lit(0)) - F.coalesce("expense_amt", F.lit(0))
    group = ["company_name", "currency", "month"]
    versions = fact.where(F.col("biz_date").isNotNull() & (was | now)).select(
        "company_name", "currency", month.alias("month"), "txn_id", "valid_from", net.alias("net"), was.alias("was"), now.alias("now")
    )

    def total(state: str):
        return F.sum(F.when(F.col(state), F.col("net")).otherwise(0))

    def since(state: str):
        return F.max(F.when(F.col(state), F.col("valid_from")))

    txns = versions.groupBy(*group, "txn_id").agg(
        total("was").alias("was_net"), total("now").alias("now_net"), since("was").alias("was"), since("now").alias("now")
    )
    return txns.groupBy(*group).agg(
        F.sum("was_net").cast(AMT).alias("closed_net"),
        F.sum("now_net").cast(AMT).alias("current_net"),
        F.count_if(F.col("was").isNull()).alias("added"),
        F.count_if(F.col("now").isNull()).alias("removed"),
        F.count_if(F.col("was") != F.col("now")).alias("changed"),
    )


def track_corrections(uploads: DataFrame, issues: DataFrame) -> DataFrame:
    """For every upload of a file but its first, what became of the previous upload's issues.

    ``uploads`` lists (batch_id, source_file, at).  An issue is a row number, rule
    and field; repeated rows count once.  ``resolved`` and ``remaining`` add up to
    the previous upload's issues, ``remaining`` and ``added`` to this one's.
    """
    by_file = Window.partitionBy("source_file").orderBy("at", "batch_id")
    order = stored(
        uploads.select(
            "source_file", "batch_id", F.lag("batch_id").over(by_file).alias("prev_batch_id"), F.lead("batch_id").over(by_file).alias("next_batch_id")
        ),
        "upload_order",
    )
    issue = ["source_file", "batch_id", "row_num", "rule_id", "field_name"]
    found = issues.select(issue).distinct().join(order, ["source_file", "batch_id"])
    # Each issue is stated for its own upload and for the one after it.
    sides = F.array(F.struct("batch_id", F.lit(1).alias("here"), F.lit(0).alias("before")),
                    F.struct(F.col("next_batch_id").alias("batch_id"), F.lit(0).alias("here"), F.lit(1).alias("before")))
    stated = found.select("source_file", "row_num", "rule_id", "field_name", F.inline(sides)).where("batch_id is not null")
    merged = stated.groupBy(issue).agg(F.max("here").alias("here"), F.max("before").alias("before"))
    counts = merged.groupBy("source_file", "batch_id").agg(
        F.count_if(F.col("here") == 0).alias("resolved"),
        F.count_if((F.col("here") == 1) & (F.col("before") == 1)).alias("remaining"),
        F.count_if(F.col("before") == 0).alias("added"),
    )
    again = order.where("prev_batch_id is not null").join(counts, ["source_file", "batch_id"], "left")
    return again.select(
        "source_file", "batch_id", "prev_batch_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("resolved", "remaining", "added")]
    )


# ---------------------------------------------------------------- DuckDB statements
# The same results by plain joins over the tables, used by the tests.

_SAME = " AND ".join(f"f.{c} IS NOT DISTINCT FROM u.{c}" for c in FACT_BUSINESS_COLUMNS)
_FIRST_COPIES_SQL = INCOMING_ROWS_SQL.replace(
    "FROM upload_rows", "FROM (SELECT DISTINCT ON (batch_id, source_file, source_row_num) * FROM upload_rows)"
)
RECONCILE_UPLOADS_SQL = f"""
WITH last AS (
  SELECT source_file, arg_max(batch_id, (uploaded_at, batch_id)) AS batch_id
  FROM upload_headers JOIN upload_batches USING (batch_id) WHERE uploaded_at < TIMESTAMP '2024-07-01' GROUP BY source_file
),
u AS (SELECT r.* FROM ({_FIRST_COPIES_SQL}) r JOIN last USING (batch_id, source_file)),
f AS (SELECT * FROM txn_fact WHERE is_current = 1),
sides AS (
  SELECT f.source_file, NULL AS batch_id, 0 AS missing, (u.source_file IS NULL)::INT AS surplus,
    (u.source_file IS NOT NULL AND NOT ({_SAME}))::INT AS differing, (u.source_file IS NOT NULL AND {_SAME})::INT AS agreeing
  FROM f LEFT JOIN u ON f.source_file = u.source_file AND f.source_row_num = u.source_row_num
  UNION ALL
  SELECT source_file, batch_id, 1, 0, 0, 0 FROM u WHERE NOT EXISTS (
    SELECT 1 FROM f WHERE f.source_file = u.source_file AND f.source_row_num = u.source_row_num)
  UNION ALL SELECT source_file, batch_id, 0, 0, 0, 0 FROM last
)
SELECT source_file, max(batch_id) AS batch_id, sum(missing)::BIGINT AS missing, sum(surplus)::BIGINT AS surplus,
  sum(differing)::BIGINT AS differing, sum(agreeing)::BIGINT AS agreeing
FROM sides GROUP BY source_file
"""

MATCH_OPEN_TRANSFERS_SQL = """
WITH marked AS (
  SELECT *, count(*) OVER g AS legs,
    count(*) FILTER (WHERE coalesce(expense_amt, 0) > 0 AND NOT coalesce(income_amt, 0) > 0) OVER g AS expenses,
    count(*) FILTER (WHERE coalesce(income_amt, 0) > 0 AND NOT coalesce(expense_amt, 0) > 0) OVER g AS incomes
  FROM txn_fact WHERE is_current = 1 WINDOW g AS (PARTITION BY allocation_match, currency)
),
legs AS (
  SELECT row_number() OVER () AS leg, txn_id, currency, bank_account, biz_date, coalesce(expense_amt, 0) > 0 AS pays,
    CASE WHEN coalesce(expense_amt, 0) > 0 THEN expense_amt ELSE income_amt END AS amount
  FROM marked WHERE category_l1_code = 'TRF' AND biz_date IS NOT NULL
    AND (coalesce(expense_amt, 0) > 0) <> (coalesce(income_amt, 0) > 0)
    AND (allocation_match IS NULL OR NOT (legs = 2 AND expenses = 1 AND incomes = 1))
),
pairs AS (
  SELECT e.leg AS e_leg, i.leg AS i_leg, e.txn_id AS expense_txn_id, i.txn_id AS income_txn_id, e.currency, e.amount,
    (i.biz_date - e.biz_date)::INTEGER AS days
  FROM legs e JOIN legs i ON e.pays AND NOT i.pays AND e.currency = i.currency AND e.amount = i.amount
    AND e.bank_account <> i.bank_account AND abs(i.biz_date - e.biz_date) <= 3
)
SELECT expense_txn_id, income_txn_id, currency, amount, days FROM (
  SELECT *, count(*) OVER (PARTITION BY e_leg) AS e_fits, count(*) OVER (PARTITION BY i_leg) AS i_fits FROM pairs
) WHERE e_fits = 1 AND i_fits = 1
"""

PERIOD_RESTATEMENTS_SQL = """
WITH v AS (
  SELECT company_name, currency, date_trunc('month', biz_date)::DATE AS month, txn_id, valid_from, valid_to, is_current,
    coalesce(income_amt, 0) - coalesce(expense_amt, 0) AS net, date_trunc('month', biz_date) + INTERVAL 2 MONTH AS close
  FROM txn_fact WHERE biz_date IS NOT NULL
),
t AS (
  SELECT company_name, currency, month, txn_id,
    sum(net) FILTER (WHERE valid_from <= close AND close < valid_to) AS was_net, sum(net) FILTER (WHERE is_current = 1) AS now_net,
    max(valid_from) FILTER (WHERE valid_from <= close AND close < valid_to) AS was, max(valid_from) FILTER (WHERE is_current = 1) AS now
  FROM v GROUP BY ALL
)
SELECT company_name, currency, month, CAST(coalesce(sum(was_net), 0) AS DECIMAL(30,2)) AS closed_net,
  CAST(coalesce(sum(now_net), 0) AS DECIMAL(30,2)) AS current_net, count(*) FILTER (WHERE was IS NULL) AS added,
  count(*) FILTER (WHERE now IS NULL) AS removed, count(*) FILTER (WHERE was <> now) AS changed
FROM t WHERE was IS NOT NULL OR now IS NOT NULL GROUP BY ALL
"""

_ALL_UPLOADS = ", ".join(
    f"upload_{kind} AS (SELECT * FROM main.upload_{kind} UNION ALL BY NAME SELECT * FROM corrected_{kind})" for kind in ("rows", "headers", "batches")
)
TRACK_CORRECTIONS_SQL = f"""
WITH {_ALL_UPLOADS},
uploads AS (
  SELECT source_file, batch_id, lag(batch_id) OVER (PARTITION BY source_file ORDER BY uploaded_at, batch_id) AS prev_batch_id
  FROM (SELECT DISTINCT batch_id, source_file FROM upload_headers) JOIN upload_batches USING (batch_id) WHERE uploaded_at IS NOT NULL
),
issues AS (SELECT DISTINCT source_file, batch_id, row_num, rule_id, field_name FROM ({PRECHECK_UPLOADS_SQL})),
here AS (SELECT u.*, i.* EXCLUDE (source_file, batch_id) FROM uploads u JOIN issues i USING (source_file, batch_id)),
before AS (
  SELECT u.*, i.* EXCLUDE (source_file, batch_id) FROM uploads u JOIN issues i ON i.source_file = u.source_file AND i.batch_id = u.prev_batch_id
),
merged AS (
  SELECT source_file, batch_id, max(h) AS h, max(b) AS b FROM (
    SELECT *, 1 AS h, 0 AS b FROM here UNION ALL SELECT *, 0, 1 FROM before
  ) GROUP BY source_file, batch_id, row_num, rule_id, field_name
)
SELECT source_file, u.batch_id, prev_batch_id, count(*) FILTER (WHERE h = 0) AS resolved,
  count(*) FILTER (WHERE h = 1 AND b = 1) AS remaining, count(*) FILTER (WHERE b = 0) AS added
FROM uploads u LEFT JOIN merged m USING (source_file, batch_id) WHERE prev_batch_id IS NOT NULL GROUP BY ALL
"""
