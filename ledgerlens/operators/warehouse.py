"""Staging, raw landing, standardization, dictionary coding and fact reads.

Layers: uploads are staged per batch awaiting their verdict, every uploaded
row is landed in the raw layer with a JSON copy of the whole sheet row, and
admitted rows are standardized and coded before the versioned fact merge.
Tables are Parquet, partitioned by batch (staging, raw) or business month
(fact), and written with dynamic partition overwrite so a retried batch
replaces only its own partition.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cells import (
    clean_text,
    lineage_id,
    money_amount,
    month_start,
    parse_biz_date,
    strip_unicode,
)
from ledgerlens.operators.distributed import fits_broadcast, join_small
from ledgerlens.schemas import CELL_COLUMNS, FACT_COLUMNS, HEADER_COLUMNS, LINEAGE
from ledgerlens.session import NOT_WRITTEN

FILE_KEY = ["batch_id", "source_file"]

# Dictionary dimensions: the upload name column, its code column, the
# dimension tag in the code list and the dimension table it loads.
DIMENSIONS = (
    ("inout_type_name", "inout_type_code", "type", "dim_inout_type"),
    ("category_l1_name", "category_l1_code", "l1", "dim_category_l1"),
    ("category_l2_name", "category_l2_code", "l2", "dim_category_l2"),
)


# ---------------------------------------------------------------- publishing


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing only the partitions it contains.

    With ``cluster_by`` the rows are first range partitioned on
    (partition columns, cluster columns), so each task writes one contiguous
    run of a partition: few files per partition, and a large partition is
    still split over many tasks.
    """
    if cluster_by:
        df = df.repartitionByRange(*partition_by, *cluster_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# Setting for the number of tasks in which Spark lists the folders of a table, and how many each core gets here.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that :func:`write_partitioned` wrote in many partitions.

    By default Spark lists every folder in a task of its own, up to 10,000
    tasks, and starting them takes far longer than listing.  Here each core
    gets a few tasks that list many folders.  The session's setting is put back.
    """
    before = spark.conf.get(LISTING_TASKS)
    tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(LISTING_TASKS, min(int(before), tasks))
    try:
        return spark.read.parquet(path)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def publish_snapshot(spark: SparkSession, root: str, df: DataFrame, **write_opts) -> str:
    """Write ``df`` to a new folder under ``root`` and then mark it current.

    Readers follow the newest marker whose write finished, so a failed job
    leaves the previous snapshot in force.  Returns the snapshot folder.
    """
    folder = os.path.join(root, "snapshots", uuid.uuid4().hex)
    writer = df.write.mode("errorifexists")
    if write_opts.get("partition_by"):
        writer = writer.partitionBy(*write_opts["partition_by"])
    writer.parquet(folder)
    marker = os.path.join(root, "published", f"{_now_key(spark)}-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame([(folder,)], "path string").coalesce(1).write.mode("errorifexists").text(marker)
    return folder


def current_snapshot_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published snapshot under ``root``, or None."""
    published = os.path.join(root, "published")
    try:
        markers = spark.read.text(os.path.join(published, "*")).select(
            "value", F.input_file_name().alias("marker")
        )
        newest = markers.orderBy(F.col("marker").desc()).first()
    except AnalysisException as error:
        if error.getCondition() in NOT_WRITTEN:
            return None
        raise
    return None if newest is None else newest["value"]


def _now_key(spark: SparkSession) -> str:
    return spark.range(1).select(F.date_format(F.current_timestamp(), "yyyyMMddHHmmssSSS")).first()[0]


# ---------------------------------------------------------------- staging and raw


def stage_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Upload rows with a 64-bit surrogate ``stg_id`` and their batch's upload
    time, cells unchanged, awaiting the batch's verdict."""
    times = batches.select("batch_id", "uploaded_at")
    staged = join_small(rows, times, ["batch_id"], "left")
    return staged.select(
        lineage_id("batch_id", "source_file", "source_row_num").alias("stg_id"),
        *[c for c in rows.columns],
        "uploaded_at",
    )


def write_staging(staged: DataFrame, path: str) -> None:
    """Stage into ``path`` partitioned by batch; a retried batch replaces its
    partition and leaves other batches untouched."""
    write_partitioned(staged, path, ["batch_id"], ["source_file", "source_row_num"])


def sheet_keys(headers: Column) -> Column:
    """JSON keys for a header list: a repeated header gets ``.1``, ``.2``, ...
    in order, as spreadsheet readers name duplicate columns."""
    return F.transform(
        headers,
        lambda h, i: F.when(
            F.size(F.filter(F.slice(headers, 1, i), lambda x: x == h)) > 0,
            F.concat(h, F.lit("."), F.size(F.filter(F.slice(headers, 1, i), lambda x: x == h)).cast("string")),
        ).otherwise(h),
    )


def _cell_for_header(h: Column) -> Column:
    expr = None
    for header, col in HEADER_COLUMNS.items():
        expr = (F.when(h == header, F.col(col)) if expr is None else expr.when(h == header, F.col(col)))
    return expr


def raw_payload(keys: Column) -> Column:
    """JSON object of a sheet row from the file's :func:`sheet_keys`: one key per
    header in sheet order, the cell text as value, JSON null for empty cells and
    for headers that have no column (extras such as a running number).  Only the
    first of repeated headers carries the cell."""
    values = F.transform(keys, lambda k: _cell_for_header(k))
    return F.to_json(F.map_from_arrays(keys, values))


def land_raw(rows: DataFrame, headers: DataFrame, batches: DataFrame) -> DataFrame:
    """Raw-layer rows: lineage, JSON payload of the whole sheet row and the
    batch's upload time.  Every row lands, blocked batches included.

    The rows are range partitioned on their lineage, ready to be written by batch.
    """
    # Keys are worked out once for a file, not for each of its rows.
    keys = headers.select(*FILE_KEY, sheet_keys(F.col("sheet_headers")).alias("_keys"))
    times = batches.select("batch_id", F.col("uploaded_at").alias("ingested_at"))
    # Range partitioning runs all steps before it twice, first for a sample.  So it comes before
    # the payloads are made, and before the joins unless those shuffle the rows again.
    rows_stay = fits_broadcast(keys) and fits_broadcast(times)
    placed = rows.repartitionByRange(*LINEAGE) if rows_stay else rows
    joined = join_small(join_small(placed, keys, FILE_KEY, "left"), times, ["batch_id"], "left")
    if not rows_stay:
        joined = joined.repartitionByRange(*LINEAGE)
    return joined.select(
        lineage_id(*LINEAGE).alias("raw_id"),
        *LINEAGE,
        # A row whose file sent no header record keeps all template headers.
        raw_payload(
            F.coalesce(F.col("_keys"), F.array(*[F.lit(h) for h in HEADER_COLUMNS]))
        ).alias("raw_payload"),
        "ingested_at",
    )


def write_raw(raw: DataFrame, headers: DataFrame, root: str) -> None:
    """Land the rows of :func:`land_raw` by batch, and the header list of every file.

    Header lists are few and small, so each landing adds them as a whole; those
    of a batch's last landing count.
    """
    write_partitioned(raw, os.path.join(root, "raw_rows"), ["batch_id"])
    landed = headers.select(*FILE_KEY, "sheet_headers", F.current_timestamp().alias("landed_at"))
    landed.write.mode("append").parquet(os.path.join(root, "raw_headers"))


def read_raw_headers(spark: SparkSession, root: str) -> DataFrame:
    """The header list of every file as its batch was last landed."""
    landed = spark.read.parquet(os.path.join(root, "raw_headers"))
    last = landed.groupBy("batch_id").agg(F.max("landed_at").alias("landed_at"))
    return landed.join(last, ["batch_id", "landed_at"], "left_semi").drop("landed_at")


def replay_raw(spark: SparkSession, root: str, batch_ids: DataFrame) -> DataFrame:
    """Rebuild the upload rows of the batches in ``batch_ids`` from the raw
    layer under ``root``, with each file's header list.

    Only the chosen batch partitions are read.  Cells come back from the
    payload under their header; a header the file lacked gives null.
    """
    wanted = batch_ids.select("batch_id").distinct()
    raw = read_partitioned(spark, os.path.join(root, "raw_rows")).join(wanted, "batch_id", "left_semi")
    heads = read_raw_headers(spark, root).join(wanted, "batch_id", "left_semi")
    payload = F.from_json("raw_payload", "map<string,string>")
    rebuilt = raw.select(
        *LINEAGE,
        payload.alias("_p"),
    ).select(
        *LINEAGE,
        *[F.col("_p").getItem(header).alias(col) for header, col in HEADER_COLUMNS.items()],
    )
    return join_small(rebuilt, heads, FILE_KEY, "left")


# ---------------------------------------------------------------- standardize and code


def standardize(rows: DataFrame) -> DataFrame:
    """Clean cells and convert them to warehouse types.

    Text loses surrounding Unicode white space and empty text becomes null;
    currency is upper-cased; the date is read in an accepted layout; amounts
    are decimal(20,2) when they are plain numbers with at most two decimals.
    Accounts stay text so leading zeros survive.  Rows that fail are kept with
    nulls: the raw layer still holds their text.
    """
    out = []
    for c in rows.columns:
        if c == "currency":
            out.append(F.upper(clean_text(c)).alias(c))
        elif c == "biz_date":
            out.append(parse_biz_date(c).alias(c))
        elif c in ("expense_amt", "income_amt"):
            out.append(money_amount(c).alias(c))
        elif c in CELL_COLUMNS:
            out.append(clean_text(c).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def dimension(codes: DataFrame, dim: str, name_col: str, code_col: str) -> DataFrame:
    """Name-to-code lookup of one dimension, one code per name."""
    return (
        codes.filter(F.col("dim") == dim)
        .groupBy(F.col("name").alias(name_col))
        .agg(F.min("code").alias(code_col))
    )


def encode_categories(rows: DataFrame, codes: DataFrame, keep_names: bool = False) -> DataFrame:
    """Replace type, category and subcategory names by their codes.

    Names are trimmed and looked up exactly in their own dimension; an unknown
    or null name gives a null code.  The code list is broadcast after a size
    check, so the rows are never shuffled.
    """
    out = rows
    for name_col, code_col, dim, _ in DIMENSIONS:
        key = f"_{name_col}"
        lookup = dimension(codes, dim, key, code_col)
        out = join_small(out.withColumn(key, strip_unicode(name_col)), lookup, [key], "left").drop(key)
    if not keep_names:
        out = out.drop(*[d[0] for d in DIMENSIONS])
    return out


def decode_categories(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """Fact rows with the Chinese names restored from the codes."""
    out = fact
    for name_col, code_col, dim, _ in DIMENSIONS:
        lookup = (
            codes.filter(F.col("dim") == dim)
            .groupBy(F.col("code").alias(code_col))
            .agg(F.min("name").alias(name_col))
        )
        out = join_small(out, lookup, [code_col], "left")
    return out


def encode_whitelist(whitelist: DataFrame, codes: DataFrame) -> DataFrame:
    """The name whitelist as the coded account rule map, enabled, one row per
    distinct combination; rows with an unknown name or a null are left out."""
    coded = encode_categories(whitelist.select(*whitelist.columns), codes)
    key = ["bank_account", "inout_type_code", "category_l1_code", "category_l2_code"]
    return (
        coded.dropna(subset=key)
        .select(*key)
        .distinct()
        .withColumn("enabled", F.lit(1).cast("smallint"))
    )


def load_dimensions(codes: DataFrame) -> DataFrame:
    """Code list rows tagged with their dimension table and a key audit.

    ``valid`` is false when the code or the name repeats within the table, a
    code or name is null, or a subcategory's parent is not a category code.
    """
    table = F.when(F.col("dim") == "type", "dim_inout_type").when(F.col("dim") == "l1", "dim_category_l1").when(
        F.col("dim") == "l2", "dim_category_l2"
    )
    tagged = codes.withColumn("target_table", table).filter(F.col("target_table").isNotNull())
    by_code = Window.partitionBy("target_table", "code")
    by_name = Window.partitionBy("target_table", "name")
    l1_codes = codes.filter(F.col("dim") == "l1").select(F.col("code").alias("_parent")).distinct()
    audited = (
        tagged.withColumn("_code_n", F.count(F.lit(1)).over(by_code))
        .withColumn("_name_n", F.count(F.lit(1)).over(by_name))
        .join(l1_codes.withColumn("_known", F.lit(True)), F.col("parent_code") == F.col("_parent"), "left")
    )
    valid = (
        (F.col("_code_n") == 1)
        & (F.col("_name_n") == 1)
        & F.col("code").isNotNull()
        & F.col("name").isNotNull()
        & ((F.col("target_table") != "dim_category_l2") | F.coalesce(F.col("_known"), F.lit(False)))
    )
    return audited.select(
        "target_table",
        "code",
        "name",
        F.when(F.col("target_table") == "dim_category_l2", F.col("parent_code")).alias("parent_code"),
        valid.alias("valid"),
    )


def write_dimensions(dims: DataFrame, root: str) -> None:
    """Write the three dimension tables from :func:`load_dimensions`."""
    for _, _, _, table in DIMENSIONS:
        part = dims.filter(F.col("target_table") == table).drop("target_table")
        if table != "dim_category_l2":
            part = part.drop("parent_code")
        part.write.mode("overwrite").parquet(os.path.join(root, table))


# ---------------------------------------------------------------- fact reads


def current_snapshot(fact: DataFrame) -> DataFrame:
    """The version of each transaction now in force."""
    return fact.filter(F.col("is_current") == 1)


def snapshot_as_of(fact: DataFrame, ts: str) -> DataFrame:
    """Versions in force at system time ``ts``: valid_from <= ts < valid_to."""
    t = F.lit(ts).cast("timestamp")
    return fact.filter((F.col("valid_from") <= t) & (t < F.col("valid_to")))


def with_biz_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("biz_month", month_start("biz_date"))


def write_fact(spark: SparkSession, fact: DataFrame, root: str) -> str:
    """Lay the fact out by business month for date and account lookups.

    Files are partitioned by ``biz_month`` and sorted by date and account
    within each partition, so a month filter prunes folders and an account
    filter skips row groups.  The layout is written to a new folder and
    switched to on success.  Returns the folder.
    """
    # Range partitioning on (month, date, account) splits a large month over
    # many tasks, each writing one sorted run, instead of one task per month.
    laid = (
        with_biz_month(fact)
        .repartitionByRange("biz_month", "biz_date", "bank_account", "txn_id")
        .sortWithinPartitions("biz_month", "biz_date", "bank_account")
    )
    return publish_snapshot(spark, root, laid, partition_by=["biz_month"])


def read_fact_layout(spark: SparkSession, root: str) -> DataFrame:
    """The fact as last published by :func:`write_fact`."""
    path = current_snapshot_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no fact layout published under {root}")
    return spark.read.parquet(path)


def check_constraints(fact: DataFrame) -> DataFrame:
    """Violations of the keys and not-null columns the fact declares.

    ``DUPLICATE_KEY``: a (txn_id, valid_from) held by several rows;
    ``MULTI_CURRENT``: several current rows for a txn_id; ``NULL_VALUE``: nulls
    in a not-null column; ``OVERLAP``: two versions of a txn_id whose half-open
    intervals intersect, one row per pair.
    """
    dup = (
        fact.groupBy("txn_id", "valid_from")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit("DUPLICATE_KEY").alias("check"), "txn_id", F.lit(None).cast("string").alias("column_name"), "rows")
    )
    multi = (
        fact.filter(F.col("is_current") == 1)
        .groupBy("txn_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit("MULTI_CURRENT").alias("check"), "txn_id", F.lit(None).cast("string").alias("column_name"), "rows")
    )
    not_null = ("txn_id", "created_at", "updated_at", "is_current", "valid_from", "valid_to")
    nulls = fact.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("rows")) for c in not_null])
        ).alias("n")
    ).select(
        F.lit("NULL_VALUE").alias("check"),
        F.lit(None).cast("string").alias("txn_id"),
        "n.column_name",
        "n.rows",
    ).filter(F.col("rows") > 0)
    return dup.unionByName(multi).unionByName(nulls).unionByName(overlapping_versions(fact))


def overlapping_versions(fact: DataFrame) -> DataFrame:
    """One ``OVERLAP`` row per pair of intersecting versions of a txn_id.

    A running maximum of earlier end times finds the txn_ids that overlap at
    all; only their versions are paired, so healthy history is never
    self-joined.
    """
    v = fact.filter(F.col("txn_id").isNotNull()).select("txn_id", "valid_from", "valid_to")
    earlier = Window.partitionBy("txn_id").orderBy("valid_from", "valid_to").rowsBetween(Window.unboundedPreceding, -1)
    flagged = v.withColumn("_max_end", F.max("valid_to").over(earlier))
    bad_ids = flagged.filter(F.col("_max_end") > F.col("valid_from")).select("txn_id").distinct()
    cand = (
        v.join(bad_ids, "txn_id", "left_semi")
        .withColumn("_ord", F.row_number().over(Window.partitionBy("txn_id").orderBy("valid_from", "valid_to")))
    )
    a = cand.select("txn_id", F.col("_ord").alias("a_ord"), F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to"))
    b = cand.select("txn_id", F.col("_ord").alias("b_ord"), F.col("valid_from").alias("b_from"), F.col("valid_to").alias("b_to"))
    pairs = a.join(b, "txn_id").filter(
        (F.col("a_ord") < F.col("b_ord")) & (F.col("a_from") < F.col("b_to")) & (F.col("b_from") < F.col("a_to"))
    )
    return pairs.select(
        F.lit("OVERLAP").alias("check"),
        "txn_id",
        F.lit(None).cast("string").alias("column_name"),
        F.lit(2).cast("bigint").alias("rows"),
    )


def empty_fact(spark: SparkSession) -> DataFrame:
    """An empty fact table with the warehouse schema."""
    return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in FACT_COLUMNS))


# ---------------------------------------------------------------- DuckDB statements
# Reference statements over tables named as the inputs, used by the tests to
# check the Spark jobs.


def _duck_trim(c: str) -> str:
    from ledgerlens.functions.cells import WHITESPACE_CLASS

    return f"regexp_replace({c}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _duck_money(c: str) -> str:
    from ledgerlens.functions.cells import MONEY_NUMBER

    t = _duck_trim(c)
    return f"(CASE WHEN regexp_full_match({t}, '{MONEY_NUMBER}') THEN try_cast({t} AS DECIMAL(20,2)) END)"


def _duck_standardized() -> str:
    from ledgerlens.operators.field_rules import duckdb_parse_date

    text = [c for c in CELL_COLUMNS if c not in ("currency", "biz_date", "expense_amt", "income_amt")]
    cols = [f"nullif({_duck_trim(c)}, '') AS {c}" for c in text]
    cols += [
        f"upper(nullif({_duck_trim('currency')}, '')) AS currency",
        f"{duckdb_parse_date('biz_date')} AS biz_date",
        f"{_duck_money('expense_amt')} AS expense_amt",
        f"{_duck_money('income_amt')} AS income_amt",
    ]
    return f"SELECT batch_id, source_file, source_row_num, {', '.join(cols)} FROM upload_rows"


# Upload rows with all cells cleaned and converted.
STANDARDIZED_SQL = _duck_standardized()

STANDARDIZE_ROWS_SQL = f"""
SELECT batch_id, source_file, source_row_num, company_name, currency, biz_date, bank_name, bank_account,
       inout_type_name, category_l1_name, category_l2_name, remark, expense_amt, income_amt, allocation_match
FROM ({_duck_standardized()})
"""


def _duck_encoded(source: str) -> str:
    joins = []
    codes = []
    for name_col, code_col, dim, _ in DIMENSIONS:
        alias = f"d_{dim}"
        joins.append(
            f"LEFT JOIN (SELECT name, min(code) AS code FROM category_codes WHERE dim = '{dim}' GROUP BY name) {alias} "
            f"ON {alias}.name = {_duck_trim('s.' + name_col)}"
        )
        codes.append(f"{alias}.code AS {code_col}")
    return f"SELECT s.*, {', '.join(codes)} FROM ({source}) s {' '.join(joins)}"


ENCODE_CATEGORIES_SQL = (
    "SELECT batch_id, source_file, source_row_num, inout_type_code, category_l1_code, category_l2_code FROM ("
    + _duck_encoded("SELECT * FROM upload_rows")
    + ")"
)

# Upload rows standardized and coded, as the fact receives them.
INCOMING_ROWS_SQL = _duck_encoded(_duck_standardized())

ENCODE_WHITELIST_SQL = (
    "SELECT DISTINCT bank_account, inout_type_code, category_l1_code, category_l2_code, 1::SMALLINT AS enabled FROM ("
    + _duck_encoded("SELECT * FROM account_whitelist")
    + ") WHERE bank_account IS NOT NULL AND inout_type_code IS NOT NULL AND category_l1_code IS NOT NULL "
    "AND category_l2_code IS NOT NULL"
)

DECODE_CATEGORIES_SQL = """
SELECT f.txn_id, t.name AS inout_type_name, c1.name AS category_l1_name, c2.name AS category_l2_name
FROM txn_fact f
LEFT JOIN (SELECT code, min(name) AS name FROM category_codes WHERE dim = 'type' GROUP BY code) t ON t.code = f.inout_type_code
LEFT JOIN (SELECT code, min(name) AS name FROM category_codes WHERE dim = 'l1' GROUP BY code) c1 ON c1.code = f.category_l1_code
LEFT JOIN (SELECT code, min(name) AS name FROM category_codes WHERE dim = 'l2' GROUP BY code) c2 ON c2.code = f.category_l2_code
WHERE f.is_current = 1
"""

LOAD_DIMENSIONS_SQL = """
WITH t AS (
  SELECT CASE dim WHEN 'type' THEN 'dim_inout_type' WHEN 'l1' THEN 'dim_category_l1' WHEN 'l2' THEN 'dim_category_l2' END
         AS target_table, code, name, parent_code, dim FROM category_codes
)
SELECT target_table, code, name, CASE WHEN dim = 'l2' THEN parent_code END AS parent_code,
  (count(*) OVER (PARTITION BY target_table, code) = 1 AND count(*) OVER (PARTITION BY target_table, name) = 1
   AND code IS NOT NULL AND name IS NOT NULL
   AND (dim <> 'l2' OR coalesce(parent_code IN (SELECT code FROM category_codes WHERE dim = 'l1'), false))) AS valid
FROM t WHERE target_table IS NOT NULL
"""

CURRENT_SNAPSHOT_SQL = """
SELECT txn_id, source_file, source_row_num, bank_account, currency, biz_date, category_l2_code,
       expense_amt, income_amt, remark, valid_from
FROM txn_fact WHERE is_current = 1
"""

SNAPSHOT_AS_OF_SQL = """
SELECT txn_id, bank_account, biz_date, expense_amt, income_amt, remark, valid_from, valid_to
FROM txn_fact WHERE valid_from <= TIMESTAMP '2023-06-30 12:00:00' AND TIMESTAMP '2023-06-30 12:00:00' < valid_to
"""

WRITE_FACT_LAYOUT_SQL = """
SELECT txn_id, date_trunc('month', biz_date)::DATE AS biz_month, biz_date, bank_account, is_current,
       valid_from, expense_amt, income_amt
FROM txn_fact
"""

AUDIT_FACT_CONSTRAINTS_SQL = """
SELECT 'DUPLICATE_KEY' AS "check", txn_id, NULL::VARCHAR AS column_name, count(*)::BIGINT AS rows
FROM txn_fact GROUP BY txn_id, valid_from HAVING count(*) > 1
UNION ALL
SELECT 'MULTI_CURRENT', txn_id, NULL, count(*)::BIGINT FROM txn_fact WHERE is_current = 1
GROUP BY txn_id HAVING count(*) > 1
UNION ALL
SELECT 'NULL_VALUE', NULL, column_name, rows FROM (
  SELECT 'txn_id' AS column_name, count(*) FILTER (WHERE txn_id IS NULL)::BIGINT AS rows FROM txn_fact
  UNION ALL SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM txn_fact
  UNION ALL SELECT 'updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM txn_fact
  UNION ALL SELECT 'is_current', count(*) FILTER (WHERE is_current IS NULL) FROM txn_fact
  UNION ALL SELECT 'valid_from', count(*) FILTER (WHERE valid_from IS NULL) FROM txn_fact
  UNION ALL SELECT 'valid_to', count(*) FILTER (WHERE valid_to IS NULL) FROM txn_fact
) WHERE rows > 0
UNION ALL
SELECT 'OVERLAP', a.txn_id, NULL, 2::BIGINT FROM
  (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY valid_from, valid_to) AS o FROM txn_fact WHERE txn_id IS NOT NULL) a
  JOIN (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY valid_from, valid_to) AS o FROM txn_fact WHERE txn_id IS NOT NULL) b
  ON a.txn_id = b.txn_id AND a.o < b.o AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to
"""
