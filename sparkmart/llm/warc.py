"""Write web pages as WARC 1.1 records (ISO 28500), deduplicating identical payloads."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from sparkmart.operators.joins import skew_aware_join
from sparkmart.scratch import materialize_to_parquet

# Extension fields that link a record to its source row.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_PER_FILE = 100_000


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32. Each group of ten hex digits maps to eight characters."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def write_warc(
    pages: DataFrame, output_dir: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one record per row to a new directory, with the UTF-8 encoded ``html`` as its payload.

    Spark compresses each file as one gzip stream; ``warc_members.normalize_archives`` makes them seekable.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest ``page_id`` becomes
    a response record. The others become revisit records that refer to it and contain only the HTTP header. Rows tied
    for the highest id are all responses, and null ids sort lowest. Null html becomes an empty payload, a null URL is
    written as ``about:blank``, and whitespace and control characters in a URL are percent-encoded. Pages are never
    truncated. Other columns are ignored, and empty input produces no records.
    """
    df = pages.selectExpr(
        "bigint(page_id) as page_id",
        "string(url) as url",
        "nvl(string(html), '') as payload",
    )
    df = df.withColumns(
        {"digest": payload_digest(col("payload")), "url_hash": xxhash64("url")}
    )
    candidate = when(
        octet_length("payload") >= min_revisit_bytes, struct("page_id", "url_hash")
    )
    digest_stats = df.groupBy("digest").agg(
        F.max(candidate).alias("original"), count("*").alias("count")
    )
    duplicates = materialize_to_parquet(digest_stats.filter("count > 1"), "originals")
    df = skew_aware_join(
        df, duplicates.drop("count"), ["digest"], "left", counts=duplicates
    )
    records = df.select(
        _format_record(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    )
    writer = records.write.options(
        **{"maxRecordsPerFile": _RECORDS_PER_FILE, "zlib.compress.level": "BEST_SPEED"}
    )
    writer.text(output_dir, compression="gzip", lineSep="\r\n\r\n")


def _format_record(date: str) -> Column:
    original = col("original")
    is_revisit = original.isNotNull() & ~original.page_id.eqNullSafe(col("page_id"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": octet_length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    payload = when(is_revisit, "").otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), col("url_hash")),
        "WARC-Date": date,
        "WARC-Target-URI": _percent_encode(coalesce("url", lit("about:blank"))),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original.page_id, original.url_hash)
        ),
        PAGE_ID: col("page_id"),
        REFERS_TO_PAGE_ID: when(is_revisit, original.page_id),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header) + octet_length(payload),
    }
    return concat(_format_header("WARC/1.1", warc_fields), http_header, payload)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header as ``first_line``, one line per non-null field, and a terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(page_id: Column, url_hash: Column) -> Column:
    """Build a name-based UUID, so task retries write the same record and a revisit can reference its original."""
    md5_hex = md5(concat_ws(":", page_id, url_hash, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _percent_encode(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def encode_char(char: Column) -> Column:
        return when(
            char.rlike(unsafe_pattern), concat(lit("%"), F.hex(char))
        ).otherwise(char)

    return when(
        url.rlike(unsafe_pattern),
        array_join(transform(split(url, ""), encode_char), ""),
    ).otherwise(url)
