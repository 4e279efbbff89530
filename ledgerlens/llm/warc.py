"""A content-addressed web archive.

Payload bytes are stored once per SHA-256 digest in one table, the exact
headers of every WARC record in another.  Joining them on the digest gives
each original record back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_run_dir, stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads below this many bytes are cheaper to repeat than to refer to.
MIN_SHARED_BYTES = 100


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) in ``folder``.

    Of the records with one payload of at least ``MIN_SHARED_BYTES`` bytes, that
    with the smallest ``page_id`` is a response and the others revisit it; each
    smaller payload is a response of its own.  ``captured_at`` is the WARC date
    of all records.

    A null html is an empty payload and a null url leaves the target out.
    Among rows that repeat the smallest ``page_id`` one is the response.  Rows
    without ``page_id`` come after all others.
    """
    spark = pages.sparkSession
    captures = pages.select(
        F.monotonically_increasing_id().alias("record"),
        "page_id",
        "url",
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    index = stored(
        captures.select("record", "page_id", "url", "digest", F.octet_length("payload").cast("long").alias("size")),
        "warc_index",
    )
    first = (
        index.where(F.col("size") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min(F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "record")).alias("first"))
    )
    records = index.join(first, "digest", "left").withColumn("revisits", F.col("first.record") != F.col("record"))
    records.select("record", "page_id", "digest", _headers(captured_at).alias("headers")).write.parquet(
        os.path.join(folder, "headers")
    )
    # Equal digests must mean equal bytes: a second, unrelated hash confirms it.
    check = F.xxhash64("payload")
    (
        captures.groupBy("digest")
        .agg(F.first("payload").alias("payload"), F.min(check).alias("low"), F.max(check).alias("high"))
        .where(F.when(F.col("low") == F.col("high"), True).otherwise(
            F.raise_error(F.concat(F.lit("different payloads share the digest "), "digest")).cast("boolean")))
        .select("digest", "payload")
        .write.parquet(os.path.join(folder, "payloads"))
    )


def _name(page: Column, record: Column) -> Column:
    return F.concat(
        F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), record.cast("string"), F.lit(">")
    )


def _line(key: str, value: Column) -> Column:
    return F.concat(F.lit(f"{key}: "), value)


def _headers(captured_at: str) -> Column:
    """The header block of a record, up to and including its empty line."""
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"),
        F.lit("\r\n\r\n"),
    )
    revisits = F.coalesce("revisits", F.lit(False))
    body = F.length(http) + F.when(revisits, 0).otherwise(F.col("size"))
    return F.concat(
        F.concat_ws(
            "\r\n",
            F.lit("WARC/1.1"),
            _line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
            _line("WARC-Record-ID", _name(F.col("page_id"), F.col("record"))),
            # A line break in an address would start a new header.
            _line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
            F.lit(f"WARC-Date: {captured_at}"),
            _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            F.when(revisits, _line("WARC-Refers-To", _name(F.col("first.page_id"), F.col("first.record")))),
            F.when(revisits, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
            F.lit("Content-Type: application/http; msgtype=response"),
            _line("Content-Length", body.cast("string")),
        ),
        F.lit("\r\n\r\n"),
        http,
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive in ``folder`` with its whole payload.

    Columns: ``page_id``, ``record_type``, ``refers_to`` (the ``page_id`` of the
    response that a revisit refers to), ``digest``, ``payload`` and ``record``,
    the bytes of the WARC record.  A payload that no longer has its digest
    stops the read.
    """
    headers = spark.read.schema("record long, page_id long, digest string, headers string").parquet(
        os.path.join(folder, "headers")
    )
    payloads = spark.read.schema("digest string, payload binary").parquet(os.path.join(folder, "payloads"))
    sound = payloads.where(
        F.when(F.sha2("payload", 256) == F.col("digest"), True).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("boolean"))
    )
    kind = F.regexp_extract("headers", r"\r\nWARC-Type: (\w+)", 1)
    refers_to = F.regexp_extract("headers", r"\r\nWARC-Refers-To: <urn:page:(-?\d*):", 1)
    return headers.join(sound, "digest").select(
        "page_id",
        kind.alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"),
        "digest",
        "payload",
        F.concat(
            F.encode("headers", "UTF-8"),
            F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload")),
            F.lit(b"\r\n\r\n"),
        ).alias("record"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record."""
    folder = new_run_dir(spark, "warc")
    write_archive(spark.read.parquet(os.path.join(data_dir, "pages.parquet")), folder)
    return read_archive(spark, folder).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
