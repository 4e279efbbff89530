"""The admission precheck as a Structured Streaming job.

Upload rows and header records arrive as two file streams.  A file's issue
numbering depends on all of its rows, so each micro-batch

1. saves its rows and headers in a state table partitioned by micro-batch id
   (a replayed micro-batch overwrites its own partition, so a restart never
   duplicates state), with a list of the upload batches they belong to;
2. recomputes the precheck for those upload batches, reading only the
   partitions that hold rows of them; files whose header record has not
   arrived yet produce no issues until it does;
3. saves their issues, and then that these upload batches were checked.  The
   issue table has each upload batch's issues as last checked.

All writes are idempotent per micro-batch, and the checkpoint records which
micro-batches are done, so stopping and restarting at any point neither loses
nor repeats an issue.  After all input is processed the issue table equals
the batch precheck over the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.operators.precheck import precheck
from ledgerlens.schemas import CELL_COLUMNS, HEADER_SCHEMA, ISSUE_SCHEMA, UPLOAD_ROW_SCHEMA
from ledgerlens.session import new_run_dir, read_if_written, read_table

_ROW_COLS = ["batch_id", "source_file", "source_row_num", *CELL_COLUMNS]


def _save(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write ``df`` as the partition of a micro-batch, in place of what the same one wrote before."""
    (
        df.withColumn("epoch", F.lit(epoch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def precheck_micro_batch(spark: SparkSession, whitelist: DataFrame | None, root: str):
    """The foreachBatch function of the streaming precheck writing under ``root``."""
    state_rows, state_heads, state_batches = (os.path.join(root, "state", n) for n in ("rows", "headers", "batches"))

    def run(batch: DataFrame, epoch_id: int) -> None:
        _save(batch.filter(F.col("kind") == "row").select(*_ROW_COLS), state_rows, epoch_id)
        _save(batch.filter(F.col("kind") == "header").select("batch_id", "source_file", "sheet_headers"), state_heads, epoch_id)
        _save(batch.select("batch_id").distinct(), state_batches, epoch_id)
        arrived = read_if_written(spark, state_batches)
        all_rows = read_if_written(spark, state_rows)
        all_heads = read_if_written(spark, state_heads)
        if arrived is None or all_heads is None:
            return
        touched = arrived.filter(F.col("epoch") == epoch_id).select("batch_id")
        epochs = [r[0] for r in arrived.join(touched, "batch_id", "left_semi").select("epoch").distinct().collect()]

        def of_touched(state: DataFrame) -> DataFrame:
            return state.filter(F.col("epoch").isin(epochs)).join(touched, "batch_id", "left_semi")

        heads_now = of_touched(all_heads).dropDuplicates(["batch_id", "source_file"])
        rows_now = (
            of_touched(all_rows).select(*_ROW_COLS) if all_rows is not None else spark.createDataFrame([], UPLOAD_ROW_SCHEMA)
        )
        issues = precheck(rows_now, heads_now.select("batch_id", "source_file", "sheet_headers"), whitelist)
        _save(issues, os.path.join(root, "issues"), epoch_id)
        _save(touched, os.path.join(root, "checked"), epoch_id)

    return run


def start_precheck_stream(
    spark: SparkSession,
    rows_path: str,
    headers_path: str,
    whitelist: DataFrame | None,
    root: str,
    files_per_trigger: int | None = None,
):
    """Start the streaming precheck over Parquet files arriving in the folders
    ``rows_path`` and ``headers_path``, which may be patterns; state, issues and
    the checkpoint live under ``root``.  Runs until the input present now is
    processed."""

    def reader():
        return spark.readStream.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else spark.readStream

    rows = reader().schema(UPLOAD_ROW_SCHEMA).parquet(rows_path).withColumn("kind", F.lit("row"))
    heads = reader().schema(HEADER_SCHEMA).parquet(headers_path).withColumn("kind", F.lit("header"))
    both = rows.unionByName(heads, allowMissingColumns=True)
    return (
        both.writeStream.foreachBatch(precheck_micro_batch(spark, whitelist, root))
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def read_stream_issues(spark: SparkSession, root: str) -> DataFrame:
    """The issue table maintained by the streaming precheck under ``root``."""
    checked = spark.read.schema("batch_id string, epoch long").parquet(os.path.join(root, "checked"))
    last = checked.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))
    schema = StructType([*ISSUE_SCHEMA.fields, StructField("epoch", LongType())])
    return spark.read.schema(schema).parquet(os.path.join(root, "issues")).join(last, ["batch_id", "epoch"], "left_semi").drop("epoch")


def stream_upload_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming precheck over the upload tables to completion and
    return its issue table."""
    root = new_run_dir(spark, "stream_precheck")
    query = start_precheck_stream(
        spark,
        # A table is one file or a folder of files; as a pattern, a stream reads either.
        os.path.join(data_dir, "{upload_rows.parquet}"),
        os.path.join(data_dir, "{upload_headers.parquet}"),
        read_table(spark, data_dir, "account_whitelist"),
        root,
    )
    query.awaitTermination()
    return read_stream_issues(spark, root).select(
        "batch_id", "source_file", "issue_seq", "row_num", "level", "rule_id"
    )
