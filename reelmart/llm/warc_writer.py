"""Write web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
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
    regexp_replace,
    sha2,
    translate,
    unhex,
    when,
)

from reelmart.llm.frames import null_as_empty, store
from reelmart.operators.joins import lookup_join
from reelmart.operators.lineage import release

CRLF = "\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"
# The WARC 1.1 profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark's conv and by RFC 4648, respectively.
RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(pages: DataFrame, output_dir: str, fetched_at: datetime) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new directory.

    Each task's part file is an uncompressed archive committed by Spark, so retries leave no
    partial files. The payload is the UTF-8 HTML, or empty if null. Among pages with identical
    payloads, the one with the largest id is written as the response and the rest as revisits.
    Duplicate rows produce duplicate records. The id is stored in the `Page-ID` header, a null URL
    becomes `about:blank`, and line breaks in URLs are percent-encoded.
    """
    hashed = pages.select(
        "page_id", "url", null_as_empty("html").alias("payload")
    ).withColumn("content", unhex(sha2("payload", 256)))
    duplicates = store(
        hashed.groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("pages"))
        .filter(col("pages") > 1)
        .select("content", "original")
    )
    records = lookup_join(hashed, duplicates, ["content"], "left").withColumn(
        "sha1", F.sha1("payload")
    )
    records.select(_record(fetched_at)).write.text(output_dir, lineSep=2 * CRLF)
    release(duplicates)


def _record(fetched_at: datetime) -> Column:
    original_id = col("original")
    page_id = col("page_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(page_id)
    block = concat(lit(HTTP_HEAD), when(is_revisit, "").otherwise(col("payload")))
    url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id, fetched_at),
        "WARC-Date": lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original_id, fetched_at)),
        "Page-ID": page_id,
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(block),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return concat_ws(CRLF, lit("WARC/1.1"), *lines, lit(""), block)


def _record_id(page_id: Column, fetched_at: datetime) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    digest = md5(concat_ws(" ", lit(fetched_at.isoformat()), F.hex("content"), page_id))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _base32(sha1: Column) -> Column:
    groups = [
        lpad(conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    ]
    return translate(concat(*groups), RADIX_DIGITS, BASE32_DIGITS)
