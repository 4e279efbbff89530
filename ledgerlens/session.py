"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "upload_rows",
    "upload_headers",
    "upload_batches",
    "account_whitelist",
    "account_rules",
    "category_codes",
    "rule_catalog",
    "txn_fact",
    "corrected_rows",
    "corrected_headers",
    "corrected_batches",
)


def read_table(spark: SparkSession, data_dir: str, name: str, keep_order: bool = False) -> DataFrame:
    """Read one Parquet table ``name`` from the folder ``data_dir``.

    With ``keep_order`` a ``_row_order`` column records each row's position
    (file, row index) as stored, so "the first copy" of repeated rows is well
    defined.

    A table stored as fewer splits than the cluster has cores (one file with
    one row group, say) would run every per-row check in that many tasks, so
    it is spread round-robin over the default parallelism if its files hold
    more than ``SPREAD_MIN_BYTES``.  Large tables arrive in many splits and
    are read as they are; filters and column pruning still reach the scan
    either way.
    """
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    if keep_order:
        df = df.withColumn("_row_order", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    target = spark.sparkContext.defaultParallelism
    if planned_bytes(df) > SPREAD_MIN_BYTES and df.rdd.getNumPartitions() < target:
        df = df.repartition(target)
    return df


# Smaller tables (code lists, catalogs, whitelists) are read as they are:
# spreading them costs a shuffle and gains nothing.
SPREAD_MIN_BYTES = 256 * 1024


def planned_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``; for a table, its file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


# What Spark says of a path that is missing or holds no data file.
NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors for checkpoints and job output.

    It is the session's ``spark.checkpoint.dir``.  A session that runs inside
    one process may leave the setting out and gets a fresh local folder; on a
    cluster its absence is an error, because executors could not see that folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not context.getCheckpointDir():
            context.setCheckpointDir(path)
        return path
    if not context.getCheckpointDir():
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save ``df`` under the shared checkpoint folder and continue from the
    saved copy, so a result used several times is computed once and a lost
    executor does not replay the plan that built it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there.

    Any other failure to read is an error, not an empty table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOT_WRITTEN:
            return None
        raise


# Folders that the open removing_stored() blocks will delete, innermost last.
_TO_REMOVE: list[list[str]] = []


@contextmanager
def removing_stored(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` saves within the block when it ends.

    Results read those tables, so write a result before leaving the block::

        with removing_stored(spark):
            job(spark, folder).write.parquet(target)
    """
    _TO_REMOVE.append([])
    try:
        yield
    finally:
        for folder in _TO_REMOVE.pop():
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Like :func:`cut_lineage`, but columnar and compressed more: later reads
    fetch only the columns they use.  The schema is passed on, so an empty result reads back as well.
    """
    path = new_run_dir(df.sparkSession, job)
    if _TO_REMOVE:
        _TO_REMOVE[-1].append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(app: str = "ledgerlens", cores: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (tests, benches)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
