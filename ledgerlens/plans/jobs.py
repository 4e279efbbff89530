"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds one Parquet table per name: upload_rows, upload_headers,
upload_batches, account_whitelist, account_rules, category_codes,
rule_catalog and txn_fact.  Jobs that write tables put them in a fresh folder
under the session's shared folder (``spark.checkpoint.dir``) and return what
they read back.  Dates and periods that a job fixes are its defaults; the
operator functions take them as parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.cells import month_start
from ledgerlens.operators import admission as AD
from ledgerlens.operators import analytics as A
from ledgerlens.operators import fact_store as FS
from ledgerlens.operators import field_rules as R
from ledgerlens.operators import governance as G
from ledgerlens.operators import precheck as P
from ledgerlens.operators import program_rules as PR
from ledgerlens.operators import reconciliation as C
from ledgerlens.operators import reports as X
from ledgerlens.operators import scd2 as S
from ledgerlens.operators import warehouse as W
from ledgerlens.schemas import DIMS, FACT_BUSINESS_COLUMNS, UPLOAD_COLUMNS
from ledgerlens.session import new_run_dir, read_table

# Business period of the validation jobs.
PERIOD = ("2024-01-01", "2024-06-30")
# Start of the month whose uploads are compared with history.
CURRENT_MONTH = ("2024-09-01", "2024-09-30")
# Batches uploaded from this time on are merged into the fact.
MERGE_FROM = "2024-07-01 00:00:00"
# System time of the point-in-time snapshot job.
AS_OF = "2023-06-30 12:00:00"
# Date on which the catalog's active rules are listed.
RULES_ON = "2024-10-01"
# Calendar year whose batches the replay job rebuilds.
REPLAY_YEAR = 2023


def _t(spark, d, name):
    return read_table(spark, d, name)


def _issues(spark, d, carry=()) -> DataFrame:
    return P.precheck(
        _t(spark, d, "upload_rows"), _t(spark, d, "upload_headers"), _t(spark, d, "account_whitelist"), carry=carry
    )


def _verdicts(spark, d) -> DataFrame:
    # Verdicts count issues per batch, so the issues need no numbering.
    found = P.find_issues(_t(spark, d, "upload_rows"), _t(spark, d, "upload_headers"), _t(spark, d, "account_whitelist"))
    return P.batch_verdicts(_t(spark, d, "upload_batches"), found)


# ------------------------------------------------------------------ admission


def precheck_uploads(spark: SparkSession, d: str) -> DataFrame:
    """Admission precheck of every uploaded file, in report order."""
    return _issues(spark, d)


def batch_verdicts(spark: SparkSession, d: str) -> DataFrame:
    """Pass or block each upload batch."""
    return _verdicts(spark, d)


def admit_batches(spark: SparkSession, d: str) -> DataFrame:
    """Rows of passed batches; the verdicts of all batches are recorded."""
    verdicts = _verdicts(spark, d)
    out = new_run_dir(spark, "admit_batches")
    verdicts.write.parquet(os.path.join(out, "batch_verdicts"))
    recorded = spark.read.parquet(os.path.join(out, "batch_verdicts"))
    return P.admit_batches(_t(spark, d, "upload_rows"), recorded)


def apply_severity(spark: SparkSession, d: str) -> DataFrame:
    """Precheck issues with catalog severities, trial rules warning."""
    on = _t(spark, d, "upload_batches").select("batch_id", F.to_date("uploaded_at").alias("on"))
    out = G.apply_severity(_issues(spark, d), _t(spark, d, "rule_catalog"), on)
    return out.select("batch_id", "source_file", "issue_seq", "rule_id", "level")


# ------------------------------------------------------------------ field rules


def check_required_fields(spark, d):
    return R.check_not_null(_t(spark, d, "upload_rows"))


def check_field_lengths(spark, d):
    return R.check_length(_t(spark, d, "upload_rows"))


def check_date_format(spark, d):
    return R.check_date_format(_t(spark, d, "upload_rows"))


def check_date_range(spark, d):
    return R.check_date_range(_t(spark, d, "upload_rows"))


def check_account_format(spark, d):
    return R.check_account_format(_t(spark, d, "upload_rows"))


def check_amount_type(spark, d):
    return R.check_amount_type(_t(spark, d, "upload_rows"))


def check_allocation_enum(spark, d):
    return R.check_enum(_t(spark, d, "upload_rows"))


def check_dictionary_names(spark, d):
    return R.check_dictionary(_t(spark, d, "upload_rows"), _t(spark, d, "category_codes"))


def check_category_parent(spark, d):
    return R.check_category_parent(_t(spark, d, "upload_rows"), _t(spark, d, "category_codes"))


# ------------------------------------------------------------------ warehouse


def standardize_rows(spark, d):
    cols = [
        "batch_id", "source_file", "source_row_num", "company_name", "currency", "biz_date", "bank_name",
        "bank_account", "inout_type_name", "category_l1_name", "category_l2_name", "remark", "expense_amt",
        "income_amt", "allocation_match",
    ]
    return W.standardize(_t(spark, d, "upload_rows")).select(*cols)


def encode_categories(spark, d):
    rows = _t(spark, d, "upload_rows").select("batch_id", "source_file", "source_row_num", "inout_type_name", "category_l1_name", "category_l2_name")
    return W.encode_categories(rows, _t(spark, d, "category_codes"))


def decode_categories(spark, d):
    fact = W.current_snapshot(_t(spark, d, "txn_fact"))
    out = W.decode_categories(fact, _t(spark, d, "category_codes"))
    return out.select("txn_id", "inout_type_name", "category_l1_name", "category_l2_name")


def encode_whitelist(spark, d):
    return W.encode_whitelist(_t(spark, d, "account_whitelist"), _t(spark, d, "category_codes"))


def load_dimensions(spark, d):
    dims = W.load_dimensions(_t(spark, d, "category_codes"))
    out = new_run_dir(spark, "load_dimensions")
    W.write_dimensions(dims, out)
    return dims


def stage_batches(spark, d):
    staged = W.stage_batches(_t(spark, d, "upload_rows"), _t(spark, d, "upload_batches"))
    out = new_run_dir(spark, "stage_batches")
    W.write_staging(staged, out)
    back = W.read_partitioned(spark, out)
    return back.select(
        "stg_id", "batch_id", "source_file", "source_row_num", "company_name", "currency", "biz_date",
        "bank_account", "category_l2_name", "expense_amt", "income_amt", "uploaded_at",
    )


def _land(spark, d) -> str:
    rows, heads, batches = (_t(spark, d, n) for n in ("upload_rows", "upload_headers", "upload_batches"))
    root = new_run_dir(spark, "raw")
    W.write_raw(W.land_raw(rows, heads, batches), heads, root)
    return root


def land_raw_rows(spark, d):
    root = _land(spark, d)
    return W.read_partitioned(spark, os.path.join(root, "raw_rows")).select(
        "raw_id", "batch_id", "source_file", "source_row_num", "raw_payload", "ingested_at"
    )


def replay_raw_batches(spark, d):
    root = _land(spark, d)
    chosen = _t(spark, d, "upload_batches").filter(F.year("uploaded_at") == REPLAY_YEAR).select("batch_id")
    out = W.replay_raw(spark, root, chosen)
    return out.select(
        "batch_id", "source_file", "source_row_num", "sheet_headers", "currency", "biz_date", "bank_account",
        "expense_amt", "income_amt",
    )


def current_snapshot(spark, d):
    return W.current_snapshot(_t(spark, d, "txn_fact")).select(
        "txn_id", "source_file", "source_row_num", "bank_account", "currency", "biz_date", "category_l2_code",
        "expense_amt", "income_amt", "remark", "valid_from",
    )


def snapshot_as_of(spark, d):
    return W.snapshot_as_of(_t(spark, d, "txn_fact"), AS_OF).select(
        "txn_id", "bank_account", "biz_date", "expense_amt", "income_amt", "remark", "valid_from", "valid_to"
    )


def write_fact_layout(spark, d):
    root = new_run_dir(spark, "fact_layout")
    W.write_fact(spark, _t(spark, d, "txn_fact"), root)
    back = W.read_fact_layout(spark, root)
    return back.select(
        "txn_id", "biz_month", "biz_date", "bank_account", "is_current", "valid_from", "expense_amt", "income_amt"
    )


def audit_fact_constraints(spark, d):
    return W.check_constraints(_t(spark, d, "txn_fact"))


def incoming_rows(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Upload rows standardized and coded for the fact."""
    return W.encode_categories(W.standardize(rows), codes)


def merge_fact_versions(spark, d):
    """Merge every batch uploaded from ``MERGE_FROM`` on into the stored fact."""
    batches = _t(spark, d, "upload_batches").filter(F.col("uploaded_at") >= F.lit(MERGE_FROM).cast("timestamp"))
    rows = read_table(spark, d, "upload_rows", keep_order=True).join(batches.select("batch_id"), "batch_id", "left_semi")
    heads = _t(spark, d, "upload_headers").join(batches.select("batch_id"), "batch_id", "left_semi")
    files = heads.select("batch_id", "source_file").unionByName(rows.select("batch_id", "source_file")).distinct()
    uploads = files.join(batches.select("batch_id", F.col("uploaded_at").alias("at")), "batch_id")
    root = new_run_dir(spark, "merged_fact")
    FS.apply_uploads(spark, root, incoming_rows(rows, _t(spark, d, "category_codes")), uploads, _t(spark, d, "txn_fact"))
    return FS.read_fact(spark, root).select(
        "source_file", "source_row_num", "valid_from", "valid_to", "is_current", "created_at", "updated_at",
        "batch_id", "currency", "biz_date", "bank_account", "category_l2_code", "expense_amt", "income_amt",
        "remark", "txn_id",
    )


def fact_change_log(spark, d):
    return S.change_log(_t(spark, d, "txn_fact"))


# ------------------------------------------------------------------ analytics


def _metrics(spark, d):
    return A.period_metrics(_t(spark, d, "txn_fact"))


def period_metrics(spark, d):
    return _metrics(spark, d)


def compare_periods(spark, d):
    return A.compare_periods(_metrics(spark, d))


def check_count_spike(spark, d):
    return A.check_count_spike(A.compare_periods(_metrics(spark, d))).select(*DIMS, "month", "n", "prev_n")


def check_amount_swing(spark, d):
    return A.check_amount_swing(A.compare_periods(_metrics(spark, d))).select(*DIMS, "month", "amt", "prev_amt")


def check_year_over_year(spark, d):
    return A.check_year_over_year(_metrics(spark, d)).select(*DIMS, "month", "amt", "prev_amt")


def check_abnormal_growth(spark, d):
    return A.check_abnormal_growth(_metrics(spark, d))


def check_volatility(spark, d):
    return A.check_volatility(_metrics(spark, d))


def check_trend(spark, d):
    return A.check_trend(_metrics(spark, d))


def check_threshold(spark, d):
    return A.check_threshold(_t(spark, d, "txn_fact"))


def check_transfer_pairs(spark, d):
    return A.check_transfer_pairs(_t(spark, d, "txn_fact"))


def check_authorized_types(spark, d):
    return A.check_authorized_types(_t(spark, d, "txn_fact"), _t(spark, d, "account_rules"))


def history_baseline(spark, d):
    return A.history_baseline(_t(spark, d, "txn_fact"), CURRENT_MONTH[0])


def current_month_rows(spark, d) -> DataFrame:
    """Standardized, coded upload rows dated in the current month."""
    rows = incoming_rows(_t(spark, d, "upload_rows"), _t(spark, d, "category_codes"))
    lo, hi = (F.lit(x).cast("date") for x in CURRENT_MONTH)
    return rows.filter(F.col("biz_date").between(lo, hi)).dropna(subset=list(DIMS))


def diff_new_groups(spark, d):
    base = A.history_baseline(_t(spark, d, "txn_fact"), CURRENT_MONTH[0])
    return A.diff_new_groups(current_month_rows(spark, d), base)


def diff_amounts(spark, d):
    base = A.history_baseline(_t(spark, d, "txn_fact"), CURRENT_MONTH[0])
    return A.diff_amounts(current_month_rows(spark, d), base)


def diff_type_mix(spark, d):
    hist = A.current_rows(_t(spark, d, "txn_fact")).filter(F.col("biz_date") < F.lit(CURRENT_MONTH[0]).cast("date"))
    return A.diff_type_mix(current_month_rows(spark, d), hist)


# ------------------------------------------------------------------ reports


def issue_details(spark, d):
    return X.issue_details(_issues(spark, d, ("bank_account", "biz_date", "inout_type_name")))


def suggest_categories(spark, d):
    return X.suggest_categories(_issues(spark, d, ("bank_account",)), _t(spark, d, "account_whitelist"))


def rule_summary(spark, d):
    return X.rule_summary(_issues(spark, d, ("currency", "expense_amt", "income_amt")))


def batch_quality_scorecard(spark, d):
    return X.batch_quality_scorecard(_issues(spark, d), _t(spark, d, "upload_rows"))


def whitelist_coverage(spark, d):
    return X.whitelist_coverage(_t(spark, d, "upload_rows"), _t(spark, d, "account_whitelist"))


def dormant_accounts(spark, d):
    return X.dormant_accounts(_t(spark, d, "account_rules"), _t(spark, d, "txn_fact"))


def upload_lag_stats(spark, d):
    return X.upload_lag_stats(_t(spark, d, "upload_rows"), _t(spark, d, "upload_batches"))


def missing_monthly_files(spark, d):
    return X.missing_monthly_files(_t(spark, d, "txn_fact"))


def amount_percentiles(spark, d):
    return X.amount_percentiles(_t(spark, d, "txn_fact"))


def distinct_counterparties_approx(spark, d):
    return X.distinct_counterparties_approx(_t(spark, d, "txn_fact"))


def counterparty_first_seen(spark, d):
    return X.counterparty_first_seen(_t(spark, d, "txn_fact"), *PERIOD)


def currency_mix(spark, d):
    return X.currency_mix(_t(spark, d, "txn_fact"))


def monthly_cash_flow(spark, d):
    return X.monthly_cash_flow(_t(spark, d, "txn_fact"))


def account_running_balance(spark, d):
    return X.account_running_balance(_t(spark, d, "txn_fact"))


def top_counterparties(spark, d):
    return X.top_counterparties(_t(spark, d, "txn_fact"))


def duplicate_entries(spark, d):
    return X.duplicate_entries(_t(spark, d, "txn_fact"))


def reupload_diff(spark, d):
    return X.reupload_diff(read_table(spark, d, "upload_rows", keep_order=True), _t(spark, d, "upload_batches"))


def late_rows(spark, d):
    return X.late_rows(_t(spark, d, "upload_rows"), _t(spark, d, "upload_batches")).select(
        "batch_id", "source_file", "source_row_num", "biz_date", "uploaded_at", "months_late"
    )


# ------------------------------------------------------------------ reconciliation


def _file_uploads(spark, d, headers="upload_headers", batches="upload_batches") -> DataFrame:
    """File uploads (batch_id, source_file, at) whose batch has an upload time."""
    times = _t(spark, d, batches).select("batch_id", F.col("uploaded_at").alias("at"))
    return _t(spark, d, headers).select("batch_id", "source_file").distinct().join(times, "batch_id")


def reconcile_fact_uploads(spark, d):
    """Compare the fact with the last upload of every file before ``MERGE_FROM``."""
    uploads = _file_uploads(spark, d).where(F.col("at") < F.lit(MERGE_FROM).cast("timestamp"))
    incoming = incoming_rows(read_table(spark, d, "upload_rows", keep_order=True), _t(spark, d, "category_codes"))
    return C.reconcile_uploads(incoming, uploads, _t(spark, d, "txn_fact"))


def match_open_transfers(spark, d):
    return C.match_open_transfers(_t(spark, d, "txn_fact"))


def period_restatements(spark, d):
    return C.period_restatements(_t(spark, d, "txn_fact"))


def track_corrections(spark, d):
    """What became of the issues of files that were sent in again after a rejection."""
    kinds = ("rows", "headers", "batches")
    first, again = ([f"{prefix}_{kind}" for kind in kinds] for prefix in ("upload", "corrected"))
    rows, headers = (_t(spark, d, a).unionByName(_t(spark, d, b)) for a, b in list(zip(first, again))[:2])
    uploads = _file_uploads(spark, d, *first[1:]).unionByName(_file_uploads(spark, d, *again[1:]))
    return C.track_corrections(uploads, P.find_issues(rows, headers, _t(spark, d, "account_whitelist")))


# ------------------------------------------------------------------ governance


def run_program_rules(spark, d):
    """Check uploads against the rules of a treasury department."""
    return PR.run_program_rules(_t(spark, d, "upload_rows"), PR.treasury_rules())


def preview_rule_promotion(spark, d):
    return AD.preview_rule_promotion(_t(spark, d, "upload_rows"), _t(spark, d, "category_codes"), _verdicts(spark, d))


def active_rules(spark, d):
    return G.active_rules(_t(spark, d, "rule_catalog"), RULES_ON).select(
        "rule_id", "engine_type", "severity", "rule_version", "effective_from", "effective_to"
    )


def audit_sql_rules(spark, d):
    return G.audit_sql_rules(_t(spark, d, "rule_catalog"))


def run_sql_rules(spark, d):
    details = new_run_dir(spark, "sql_rule_details")
    return G.run_sql_rules(
        spark, _t(spark, d, "rule_catalog"), _t(spark, d, "txn_fact"), PERIOD[0], PERIOD[1], PERIOD[1], details
    )
