"""A content-addressed archive of web captures in WARC form.

Each payload is stored once, under its SHA-256 digest, however many captures share it. The
exact header bytes of every record are kept apart, with the digest. Joining both gives back
each original record, byte for byte. Of captures with the same payload, that with the
largest page id is the ``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.common import table
from clickforge.session import new_work_dir

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: five hex digits make four characters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _HEX32, _BASE32)


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, captured: datetime.datetime | None = None) -> None:
    """Write (page_id, url, html) as ``path``/payloads and ``path``/headers.

    Null html is an empty payload, a null url an empty target. Rows that repeat each other
    are captures of their own: the first is the response if it has the largest id, the rest
    revisit it. Payloads under ``min_revisit_bytes`` always make responses. ``captured`` is the
    time of the captures, by default that of the run.
    """
    date = (captured or datetime.datetime.now(datetime.timezone.utc)).astimezone(datetime.timezone.utc)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captures = pages.select("page_id", "url", payload.alias("payload")) \
                    .withColumn("digest", F.sha2("payload", 256))
    captures.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    # Equal captures travel as one row with their number.
    known = captures.groupBy("page_id", "url", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.first(F.octet_length("payload")).alias("length"),
        F.first(base32_sha1(F.col("payload"))).alias("sha1"))
    rank = F.struct(F.col("page_id").isNotNull().alias("known"), "page_id", F.coalesce("url", F.lit("")).alias("url"))
    last = known.groupBy("digest").agg(F.max(rank).alias("last"))
    each = (known.join(last, "digest")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .withColumn("response", (F.col("length") < min_revisit_bytes)
                        | ((F.col("last") == rank) & (F.col("copy") == 1))))
    name = lambda page, url, copy: F.concat(
        F.lit("<urn:sha256:"), F.sha2(F.concat_ws("\n", F.coalesce(page.cast("string"), F.lit("")), url, copy), 256), F.lit(">"))
    url = F.coalesce("url", F.lit(""))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("response"), "response").otherwise("revisit")),
        line("WARC-Record-ID", name(F.col("page_id"), url, F.col("copy").cast("string"))),
        line("WARC-Date", F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}")),
        line("WARC-Target-URI", F.regexp_replace(url, r"[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(F.col("response"), F.lit("")).otherwise(F.concat(
            line("WARC-Profile", F.lit(SAME_PAYLOAD)),
            line("WARC-Refers-To", name(F.col("last.page_id"), F.col("last.url"), F.lit("1"))),
            line("X-Refers-To-Page", F.coalesce(F.col("last.page_id").cast("string"), F.lit(""))))),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.col("length").cast("string")),
        F.lit("\r\n"))
    each.select("page_id", "digest", F.encode(header, "UTF-8").alias("header")).write.parquet(f"{path}/headers")


def verified_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(digest, payload) as stored; bytes that no longer have their digest stop the job."""
    stored = spark.read.parquet(f"{path}/payloads")
    good = F.sha2("payload", 256) == F.col("digest")
    return stored.withColumn("payload", F.when(good, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")))


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record): every capture's whole record, header, payload and end mark."""
    return (spark.read.parquet(f"{path}/headers").join(verified_payloads(spark, path), "digest")
            .select("page_id", F.concat("header", "payload", F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record")))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """What the headers and the verified payloads of an archive say about each record."""
    facts = verified_payloads(spark, path).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    text = F.decode("header", "UTF-8")
    field = lambda name: F.regexp_extract(text, rf"(?m)^{name}: ([^\r\n]*)", 1)
    return (spark.read.parquet(f"{path}/headers").join(facts, "digest")
            .select("page_id", "payload_bytes", "payload_digest", field("WARC-Type").alias("record_type"),
                    F.nullif(field("X-Refers-To-Page"), F.lit("")).cast("long").alias("refers_to")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list the records as the archive gives them back."""
    path = new_work_dir(spark, "warc")
    write_archive(table(spark, folder, "pages"), path)
    return read_index(spark, path)
