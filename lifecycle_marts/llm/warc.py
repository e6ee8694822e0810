"""A web archive that stores every payload once.

Each page becomes a WARC 1.1 record.  The exact bytes of its headers are kept in
one table and the payloads, each once under its SHA-256 digest, in another.  A
join of the two gives back the original records, byte by byte; a payload that
no longer matches its digest is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of binary ``payload`` as 32 base-32 characters, as WARC headers have it."""
    digits = []
    for start in range(1, 40, 10):
        forty_bits = F.conv(F.substring(F.sha1(payload), start, 10), 16, 10).cast("long")
        digits += [F.substring(F.lit(_BASE32), (F.shiftright(forty_bits, shift).bitwiseAND(31) + 1).cast("int"), F.lit(1)) for shift in range(35, -1, -5)]
    return F.concat(*digits)


def _headers(fields: dict[str, Column]) -> Column:
    """Header lines; a field that is null is left out."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in fields.items()))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) in the new folder ``folder``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with
    the smallest page_id is a response record and the others revisit it.  All other
    pages are responses, and so are repeated rows of that smallest page_id.  A null
    html is an empty payload.  Line breaks in a url are percent-encoded.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    captures.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")

    sized = captures.select("page_id", "url", "digest", F.octet_length("payload").alias("length"), base32_sha1(F.col("payload")).alias("sha1"))
    firsts = sized.where(F.col("length") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    typed = sized.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _headers({"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": F.col("length")}), F.lit("\r\n"))
    warc = _headers({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Refers-To": F.when(revisit, _record_id(F.col("first"))),
        "WARC-Profile": F.when(revisit, _SAME_PAYLOAD),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("length")),
    })
    headers = F.concat(F.lit("WARC/1.1\r\n"), warc, F.lit("\r\n"), http).cast("binary")
    typed.select("digest", revisit.alias("revisit"), headers.alias("headers")).write.parquet(f"{folder}/headers")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The original records of an archive: headers, payload (null in a revisit) and record, the bytes of all."""
    headers, payloads = spark.read.parquet(f"{folder}/headers"), spark.read.parquet(f"{folder}/payloads")
    damaged = F.raise_error(F.concat(F.lit("Damaged payload "), "digest")).cast("binary")
    sound = payloads.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged).alias("payload"))
    # Revisits have no payload of their own, so copies of a frequent page don't meet here.
    full = headers.where(~F.col("revisit")).join(sound, "digest").select("headers", "payload")
    both = full.unionByName(headers.where("revisit").select("headers", F.lit(None).cast("binary").alias("payload")))
    record = F.concat("headers", F.coalesce("payload", F.lit("").cast("binary")), F.lit(_END).cast("binary"))
    return both.withColumn("record", record)


def header_field(record: Column, name: str, part: int = 0) -> Column:
    """Value of a header of a record; ``part``: 0 for the WARC headers, 1 for the HTTP headers. Null if absent."""
    head = F.split_part(record.cast("string"), F.lit(_END), F.lit(part + 1))
    return F.nullif(F.regexp_extract(head, rf"(?i)\r\n{name}: ([^\r\n]*)", 1), F.lit(""))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of an archive, from its own bytes.

    Returns page_id, payload_bytes and payload_digest (of the full payload, in
    revisits too), record_type and refers_to (the page_id a revisit refers to).
    """
    records = read_records(spark, folder)

    def page(field: str) -> Column:
        return F.regexp_extract(header_field(F.col("headers"), field), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    length = F.coalesce(F.octet_length("payload"), header_field(F.col("headers"), "Content-Length", 1).cast("int"))
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        length.cast("long").alias("payload_bytes"),
        F.substring_index(header_field(F.col("headers"), "WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header_field(F.col("headers"), "WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
