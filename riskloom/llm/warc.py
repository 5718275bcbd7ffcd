"""A content-addressed archive of web records in WARC form.

The archive is two tables.  ``payloads`` holds each distinct payload once, under its SHA-256
digest.  ``records`` holds the exact header bytes of every record.  A record is rebuilt by
joining the two and placing the payload behind its header; a revisit record has a header
only and names the record that holds its payload.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import Scratch

REVISIT_BYTES = 100
# The profile of records that stand for another with the same payload.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id",
                  url_column: str = "url", payload_column: str = "html",
                  revisit_bytes: int = REVISIT_BYTES, archived_at: dt.datetime | None = None) -> None:
    """Store one record for each page below ``path``, a new folder.

    Of the pages with equal payloads of at least ``revisit_bytes`` bytes, that with the
    smallest id becomes a response and the others revisit it.  Shorter payloads are all
    responses.  A NULL payload is empty, and a NULL address is left out of the header.  Of rows that
    repeat the id of a response, all are responses.  ``archived_at`` is the time in the headers, by
    default now; a time without a zone counts as UTC.
    """
    time = archived_at or dt.datetime.now(dt.timezone.utc)
    stamp = (time.astimezone(dt.timezone.utc) if time.tzinfo else time).strftime("%Y-%m-%dT%H:%M:%SZ")
    scratch = Scratch(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(
        f"{path}/payloads")
    heads = scratch.keep("heads", rows.select("id", "url", "digest",
                                              F.length("payload").alias("size")))
    firsts = scratch.keep("firsts", heads.where(F.col("size") >= revisit_bytes).groupBy(
        "digest").agg(F.min("id").alias("first")))
    known = heads.join(firsts, "digest", "left")
    revisit = "first IS NOT NULL AND NOT (id <=> first)"
    known.select("id", "digest", F.expr(f"""concat(
        'WARC/1.1\\r\\nWARC-Type: ', IF({revisit}, 'revisit', 'response'),
        '\\r\\nWARC-Record-ID: <urn:page:', coalesce(string(id), ''), '>',
        '\\r\\nWARC-Date: {stamp}', IF({revisit}, '\\r\\nWARC-Profile: {PROFILE}', ''),
        coalesce(concat('\\r\\nWARC-Target-URI: ', regexp_replace(url, '[\\\\r\\\\n]', ' ')), ''),
        '\\r\\nWARC-Payload-Digest: sha256:', digest,
        IF({revisit}, concat('\\r\\nWARC-Refers-To: <urn:page:', first, '>'), ''),
        '\\r\\nContent-Length: ', IF({revisit}, 0, size), '\\r\\n\\r\\n')""").cast("binary").alias(
        "header")).write.parquet(f"{path}/records")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its header fields and the facts of its payload, read from the rebuilt records.

    ``payload_bytes`` and ``payload_digest`` are measured on the block that follows a response's
    header; a revisit has those of the response that it refers to.  A response without its whole payload
    is damaged: both are then NULL, also for its revisits.
    """
    field = "nullif(regexp_extract(header, '\\\\r\\\\n{}: ([^\\\\r]*)', 1), '')".format
    block = "substring(record, length(header) + 1, length(record) - length(header) - 4)"
    size = F.expr(field("Content-Length")).cast("bigint")
    read = _rebuilt(spark, path).select("id", F.col("header").cast("string").alias("header"), F.expr(
        f"length({block})").cast("bigint").alias("bytes"), F.expr(f"sha2({block}, 256)").alias("measured"))
    records = Scratch(spark, "warc").keep("read", read.select(
        "id", F.expr(field("WARC-Type")).alias("record_type"), F.expr(field("WARC-Target-URI")).alias("url"),
        F.expr("nullif(regexp_extract(header, 'WARC-Refers-To: <urn:page:([^>]*)>', 1), '')").alias("refers_to"),
        F.expr(f"substring({field('WARC-Payload-Digest')}, 8)").alias("named"),
        F.when(F.col("bytes") == size, F.col("bytes")).alias("payload_bytes"),
        F.when(F.col("bytes") == size, F.col("measured")).alias("payload_digest")))
    columns = ["id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest"]
    responses = records.where("record_type = 'response'")
    facts = responses.groupBy(F.col("id").cast("string").alias("refers_to"), "named").agg(
        F.max("payload_bytes").alias("payload_bytes"), F.max("payload_digest").alias("payload_digest"))
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(
        facts, ["refers_to", "named"], "left")
    return responses.select(columns).union(revisits.select(columns))


def _rebuilt(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its header, as ``(id, header, record)``; only responses need their payload."""
    records = spark.read.parquet(f"{path}/records")
    payloads = spark.read.parquet(f"{path}/payloads").where(F.sha2("payload", 256) == F.col("digest"))
    revisit = F.expr("string(header) LIKE 'WARC/1.1\\r\\nWARC-Type: revisit\\r\\n%'")
    return records.where(~revisit).join(payloads, "digest", "left").select(
        "id", "header", F.expr("concat(header, payload, X'0D0A0D0A')").alias("record")).union(
        records.where(revisit).select("id", "header", F.expr("concat(header, X'0D0A0D0A')").alias("record")))


def rebuild(spark: SparkSession, path: str) -> DataFrame:
    """The original records, as ``(id, record)``: header, payload and closing line breaks.

    The type is read from the field that every header starts with, so no address can pass for it.
    A response whose stored payload doesn't match its digest is damaged: its record is NULL.
    """
    return _rebuilt(spark, path).select("id", "record")
