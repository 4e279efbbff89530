"""Staging, raw landing and replay keep every uploaded row exactly."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import warehouse as W
from ledgerlens.plans import jobs
from ledgerlens.schemas import CELL_COLUMNS, COLUMN_HEADERS, HEADER_SCHEMA, UPLOAD_ROW_SCHEMA
from ledgerlens.session import new_run_dir, read_table

CELLS = ["currency", "biz_date", "bank_account", "expense_amt", "income_amt"]


def test_replay_rebuilds_the_chosen_batches(spark, sf_dir):
    got = jobs.replay_raw_batches(spark, sf_dir)
    rows = read_table(spark, sf_dir, "upload_rows")
    heads = read_table(spark, sf_dir, "upload_headers")
    chosen = read_table(spark, sf_dir, "upload_batches").filter(F.year("uploaded_at") == 2023).select("batch_id")
    want = (
        rows.join(chosen, "batch_id", "left_semi")
        .join(heads, ["batch_id", "source_file"], "left")
        .select(*got.columns)
    )
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_raw_payload_holds_every_header_and_cell(spark, small_dir):
    raw = jobs.land_raw_rows(spark, small_dir)
    rows = read_table(spark, small_dir, "upload_rows")
    heads = read_table(spark, small_dir, "upload_headers")
    assert raw.count() == rows.count()
    joined = raw.join(rows, ["batch_id", "source_file", "source_row_num"]).join(heads, ["batch_id", "source_file"])
    for r in joined.limit(300).collect():
        payload = json.loads(r.raw_payload)
        assert len(payload) == len(r.sheet_headers)
        for c in CELL_COLUMNS:
            h = COLUMN_HEADERS[c]
            if h in r.sheet_headers:
                assert payload[h] == r[c]


def test_header_lists_take_few_files_and_the_last_landing_counts(spark):
    # Rows and headers made up for the test.
    names = [f"B{i:03}" for i in range(200)]
    rows = spark.createDataFrame([(n, "a.xlsx", 2, *"x" * len(CELL_COLUMNS)) for n in names[:3]], UPLOAD_ROW_SCHEMA)
    batches = spark.createDataFrame([(n, None) for n in names], "batch_id string, uploaded_at timestamp")

    def headers(ids, *extra):
        return spark.createDataFrame([(n, "a.xlsx", ["日期", "日期", *extra]) for n in ids], HEADER_SCHEMA)

    root = new_run_dir(spark, "landings")
    for heads in (headers(names), headers(names[:1], "币种")):
        landed = rows.join(heads.select("batch_id"), "batch_id", "left_semi")
        W.write_raw(W.land_raw(landed, heads, batches), heads, root)
    assert len(spark.read.parquet(f"{root}/raw_headers").inputFiles()) < 50
    assert W.read_raw_headers(spark, root).count() == len(names)
    replayed = {r.batch_id: (r.sheet_headers, r.biz_date, r.currency) for r in W.replay_raw(spark, root, batches).collect()}
    assert replayed == {
        "B000": (["日期", "日期", "币种"], "x", "x"), "B001": (["日期", "日期"], "x", None), "B002": (["日期", "日期"], "x", None),
    }


@pytest.mark.parametrize("small", [True, False])
def test_payloads_are_made_after_rows_are_dealt_out_by_batch(spark, small_dir, monkeypatch, small):
    monkeypatch.setattr(W, "fits_broadcast", lambda df: small)
    rows, heads, batches = (read_table(spark, small_dir, n) for n in ("upload_rows", "upload_headers", "upload_batches"))
    raw = W.land_raw(rows, heads, batches)
    # The plan lists the last step first.
    plan = raw._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("AS raw_payload") < plan.index("RepartitionByExpression")
    assert (plan.index("Join") < plan.index("RepartitionByExpression")) == small

    root = new_run_dir(spark, "landings")
    W.write_raw(raw, heads, root)
    landed = spark.read.parquet(f"{root}/raw_rows")
    assert landed.count() == rows.count()
    # A batch lies in one file, or in two where a range ends within it.
    assert len(landed.inputFiles()) < rows.select("batch_id").distinct().count() + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_staging_is_repeatable(spark, small_dir):
    first = jobs.stage_batches(spark, small_dir)
    second = jobs.stage_batches(spark, small_dir)
    assert first.count() == read_table(spark, small_dir, "upload_rows").count()
    assert first.exceptAll(second).count() == 0
    assert first.filter(F.col("uploaded_at").isNull()).count() == read_table(spark, small_dir, "upload_rows").join(
        read_table(spark, small_dir, "upload_batches"), "batch_id", "left_anti").count()


def test_many_staged_batches_are_listed_in_few_tasks(spark, tmp_path):
    # Rows made up for the test.
    names = [f"B{i:03}" for i in range(200)]
    rows = spark.createDataFrame([(n, "a.xlsx", 2, *"x" * len(CELL_COLUMNS)) for n in names], UPLOAD_ROW_SCHEMA)
    rows.write.parquet(f"{tmp_path}/upload_rows.parquet")
    batches = spark.createDataFrame([(n, None) for n in names], "batch_id string, uploaded_at timestamp")
    batches.write.parquet(f"{tmp_path}/upload_batches.parquet")
    setting = spark.conf.get(W.LISTING_TASKS)

    context = spark.sparkContext
    context.setJobGroup("staging", "stage many batches")
    try:
        staged = jobs.stage_batches(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("staging") for s in tracker.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) < len(names)
    assert sorted(r.batch_id for r in staged.select("batch_id").collect()) == names
    assert spark.conf.get(W.LISTING_TASKS) == setting
