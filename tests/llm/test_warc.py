"""Tests for WARC round trips and split reads. The nested and truncated records are synthetic."""

import gzip
from base64 import b32encode
from datetime import datetime
from hashlib import sha1
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col

from reelmart.llm import jobs
from reelmart.llm.warc_reader import CorruptArchiveError, read_warc
from reelmart.llm.warc_writer import write_warc
from reelmart.session import temporary_settings
from tests.comparison import assert_rows
from tests.llm.corpus import add_conflicting_columns


def record(block: bytes, claimed: int | None = None) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: {claimed or len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize("split_bytes", ["397", "128m"])
def test_reads_only_top_level_records(spark, tmp_path, split_bytes):
    rng, inner = Random(1), record(b"inner")
    edge_cases = [
        b"",
        inner,
        inner * 3,
        b"x\n" + inner[:-4],
        record(b"", 9999),
        b"\nWARC/1.",
        b"\n\n",
    ]
    blocks = [rng.choice([*edge_cases, rng.randbytes(200)]) for _ in range(80)]
    records = list(map(record, blocks))
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": "8",
    }
    with temporary_settings(spark, settings):
        records_df = read_warc(spark, str(tmp_path))
    offsets = accumulate(map(len, records), initial=0)
    assert_rows(records_df.select("offset", "payload"), zip(offsets, blocks))


def test_reads_gzip_compressed_archives(spark, tmp_path):
    blocks = [b"one", b"x\n" + record(b"inner") * 2, b"", b"last\n"]
    records = list(map(record, blocks))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "by_record.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    expected = list(zip(accumulate(map(len, records), initial=0), blocks))
    assert_rows(
        read_warc(spark, str(tmp_path)).select("offset", "payload"), expected * 2
    )


def test_truncated_file_raises_if_strict_and_is_partially_read_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(record(b"one") + record(b"two")[:-1])
    with pytest.raises(CorruptArchiveError, match="cut.warc"):
        read_warc(spark, str(tmp_path))
    assert_rows(
        read_warc(spark, str(tmp_path), strict=False).select("payload"), [(b"one",)]
    )


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    nested = "<pre>\r\n\r\n" + record("đỉnh".encode()).decode() * 2
    htmls = [nested, "a", None, nested, "", "a", "é" * 2_000_000, "a"]
    rows = [
        (i, f"http://example.org/{i}\r\n\r\nWARC/1.1", html)
        for i, html in enumerate(htmls)
    ]
    rows += [rows[7], (None, None, "a")]
    create_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for (page_id, _, html), original_id in zip(
        rows, [3, 7, 4, None, None, 7, None, None, None, 7]
    ):
        payload = (html or "").encode()
        digest = b32encode(sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected.append((page_id, len(payload), digest, record_type, original_id))
    archive_dir = str(tmp_path / "archives")
    assert_rows(jobs.archive_pages(spark, str(tmp_path), archive_dir), expected)
    digests_df = read_warc(spark, archive_dir).select(
        col("headers")["warc-payload-digest"]
    )
    assert_rows(digests_df, [(f"sha1:{row[2]}",) for row in expected])


def test_empty_input_produces_empty_archive(spark, output):
    write_warc(create_pages_df(spark, []), output, datetime(2025, 1, 1))
    assert read_warc(spark, output).isEmpty()
