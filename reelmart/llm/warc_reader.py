"""Read WARC archives of any size in parallel by validating the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one quoted in a payload. Each line
that starts with the WARC magic bytes is therefore only a candidate, whose declared length points to
its successor. Valid records are the candidates reachable from the start of their file.

Within a task, candidates that point to their immediate neighbour are merged into runs. Pointer
jumping over the runs then takes O(log n) iterations, where n is the number of runs per file.
"""

import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelmart.llm.frames import store
from reelmart.operators.joins import lookup_join, semi_join
from reelmart.operators.lineage import release

MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,15})[ \t]*\r\n", re.IGNORECASE
)
# Bin size for the range join that finds the fragments of records containing the magic bytes.
CHUNK_BYTES = 2**16
BATCH_ROWS = 512
RUN_KEY = ["file", "split", "run"]

RECORD_TYPE = pa.struct(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_start": pa.int32(),
        "payload_bytes": pa.int32(),
        "payload_digest": pa.string(),
    }
)
CANDIDATE_TYPE = pa.struct(
    {"file": pa.string()}
    | dict.fromkeys(["file_size", "split", "run", "at", "size", "length"], pa.int64())
    | {"bytes": pa.binary(), "record": RECORD_TYPE}
)


class CorruptArchiveError(ValueError):
    """Raised when the record chain does not reach the end of a file."""


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, payloads: bool = True
) -> DataFrame:
    """Read all WARC records at `path`, on any file system that Spark supports.

    Returns `file`, `offset`, `headers` (with lowercase names), `payload`, `payload_bytes` and
    `payload_digest` (base32 SHA-1). For HTTP messages, the payload is the body. A truncated or
    corrupt file raises an error; with `strict=False`, the records before the corruption are
    returned instead. Empty files yield no records. A `.gz` file, compressed whole or per record,
    is read by a single task, and its offsets refer to uncompressed bytes.

    With `payloads=False`, `payload` is omitted and no copy of the archives is materialized. Sizes
    and digests are still returned, but records with embedded magic bytes require a second scan.
    """
    lines = spark.read.text(path, lineSep=f"\n{MAGIC.decode()}").select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        col("value").cast("binary"),
    )
    scan = lines.mapInArrow(_scan_candidates, from_arrow_type(CANDIDATE_TYPE))
    # Materialize each scan, because recomputing it might produce different input splits.
    candidates = store(scan if payloads else scan.withColumn("bytes", lit(b"")))
    runs = store(_summarize_runs(candidates))
    positioned = _with_offsets(candidates, runs)
    reachable_runs = store(
        runs.join(_find_run_entries(runs, positioned), ["file", "start"])
    )
    if strict:
        _check_complete(runs, reachable_runs)

    records = (
        _with_offsets(
            candidates.drop("file_size"), reachable_runs, "entry", "file_size"
        )
        .where(col("offset") >= col("entry"))
        .where(col("offset") + col("length") <= col("file_size"))
    )
    is_complete = col("length") <= col("size")
    complete = records.where(is_complete).select("file", "offset", "bytes", "record")
    fragmented = store(records.where(~is_complete).select("file", "offset", "length"))
    if not fragmented.isEmpty():
        if not payloads:
            rescan = store(
                semi_join(scan, store(fragmented.select("file").distinct()), ["file"])
            )
            positioned = _with_offsets(rescan, store(_summarize_runs(rescan)))
        complete = complete.unionByName(_reassemble_records(fragmented, positioned))
    payload = substring(
        "bytes", col("record.payload_start") + 1, "record.payload_bytes"
    )
    return complete.select(
        "file",
        "offset",
        "record.headers",
        *([payload.alias("payload")] if payloads else []),
        col("record.payload_bytes").cast("long").alias("payload_bytes"),
        "record.payload_digest",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the payload size and digest of responses, and of the response each revisit refers to.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`,
    the page id of a revisit's original response. Revisits with no matching response get nulls.
    """
    headers = col("headers")
    metadata = store(
        records.select(
            headers["page-id"].try_cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            headers["warc-type"].alias("record_type"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "holder"
            ),
        ).where(col("record_type").isin("response", "revisit"))
    )
    responses = metadata.where(col("record_type") == "response")
    revisits = metadata.where(col("record_type") == "revisit")
    originals = (
        responses.dropna(subset="holder")
        .groupBy("holder")
        .agg(
            F.max(struct("page_id", "payload_bytes", "payload_digest")).alias(
                "original"
            )
        )
    )
    resolved = lookup_join(revisits, originals, ["holder"], "left").select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )
    return resolved.unionByName(responses.drop("holder"), allowMissingColumns=True)


def _scan_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the fragments delimited by the magic bytes; `at` is the offset within the split."""
    current_split, pos, run = None, 0, 0
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            rows = []
            columns = [
                column.to_pylist() for column in batch.slice(start, BATCH_ROWS).columns
            ]
            for file, file_size, split, line in zip(*columns):
                if (file, split) != current_split:
                    current_split, pos, run = (file, split), 0, 0
                data = b"".join([MAGIC if split or pos else b"", line, b"\n"])
                length = _declared_length(data)
                record = (
                    _parse_record(data[:length])
                    if length and length <= len(data)
                    else None
                )
                rows.append(
                    (file, file_size, split, run, pos, len(data), length, data, record)
                )
                pos += len(data)
                if length != len(data):
                    run = pos
            yield pa.RecordBatch.from_struct_array(pa.array(rows, CANDIDATE_TYPE))


def _declared_length(data: bytes) -> int | None:
    """Return the total record length implied by the header, or None without a valid header."""
    header_end = data.find(BLANK_LINE)
    length_match = VERSION.match(data) and CONTENT_LENGTH.search(
        data, 0, header_end + 2
    )
    return (
        header_end + int(length_match[1]) + 2 * len(BLANK_LINE)
        if length_match
        else None
    )


def _parse_record(record: bytes) -> tuple:
    start = record.index(BLANK_LINE) + len(BLANK_LINE)
    end = len(record) - len(BLANK_LINE)
    header_text = re.sub(r"\r\n[ \t]+", " ", record[:start].decode(errors="replace"))
    fields = (line.partition(":") for line in header_text.split("\r\n"))
    headers = {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }
    if headers.get("content-type", "").startswith("application/http"):
        start = min(record.find(BLANK_LINE, start) + len(BLANK_LINE), end)
    digest = b32encode(sha1(record[start:end]).digest()).decode()
    return list(headers.items()), start, end - start, digest


def _summarize_runs(candidates: DataFrame) -> DataFrame:
    """Compute each run's `start` and `exit` file offsets and the `base` offset of its split."""
    runs = candidates.groupBy("file", "file_size", "split", "run").agg(
        F.sum("size").alias("size"),
        max_by(col("at") + col("length"), "at").alias("exit"),
    )
    split_end = F.sum("size").over(Window.partitionBy("file").orderBy("split"))
    # Subtract the extra newline that the scan appends to a file's last fragment.
    uncompressed_size = F.sum("size").over(Window.partitionBy("file")) - 1
    split_offsets = (
        runs.groupBy("file", "split")
        .agg(F.sum("size").alias("size"))
        .select(
            "file",
            "split",
            (split_end - col("size")).alias("base"),
            uncompressed_size.alias("unpacked"),
        )
    )
    is_gzipped = col("file").endswith(".gz")
    return lookup_join(runs, split_offsets, ["file", "split"]).withColumns(
        {
            "start": col("base") + col("run"),
            "exit": col("base") + col("exit"),
            "file_size": when(is_gzipped, col("unpacked")).otherwise(col("file_size")),
        }
    )


def _with_offsets(
    candidates: DataFrame, runs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join candidates to the given runs, adding the file `offset` and the run's `extra_cols`."""
    joined = lookup_join(
        candidates, runs.select(*RUN_KEY, "base", *extra_cols), RUN_KEY
    )
    return joined.withColumn("offset", col("base") + col("at"))


def _find_run_entries(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each reachable run's `start` and the `entry` offset where the record chain enters it."""
    targets = candidates.select(
        "file", col("offset").alias("exit"), (col("base") + col("run")).alias("target")
    )
    initial_jumps = lookup_join(runs, targets, ["file", "exit"])
    jumps = store(
        initial_jumps.select("file", "start", "target", col("exit").alias("entry"))
    )
    visited = runs.where(col("start") == 0).select(
        "file", "start", col("start").alias("entry")
    )
    while not jumps.where(col("start") == 0).isEmpty():
        successors = visited.select("file", "start").join(jumps, ["file", "start"])
        next_visited = store(
            visited.union(successors.select("file", "target", "entry"))
        )
        next_jumps = store(
            jumps.select("file", "start", col("target").alias("middle"))
            .join(jumps.withColumnRenamed("start", "middle"), ["file", "middle"])
            .drop("middle")
        )
        release(visited, jumps)
        visited, jumps = next_visited, next_jumps
    return visited


def _check_complete(runs: DataFrame, reachable_runs: DataFrame) -> None:
    complete = reachable_runs.where(col("exit") == col("file_size"))
    if corrupt := runs.select("file").join(complete, "file", "left_anti").first():
        raise CorruptArchiveError(
            f"The records of {corrupt.file} do not lead to its end"
        )


def _reassemble_records(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Reassemble records that were fragmented by false-positive boundaries."""

    @arrow_udf(from_arrow_type(RECORD_TYPE))
    def parse_udf(raw_records: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_record(raw.as_py()) for raw in raw_records], RECORD_TYPE
        )

    end = col("offset") + col("length")
    chunk_ids = sequence(floor(col("offset") / CHUNK_BYTES), floor(end / CHUNK_BYTES))
    record_chunks = records.select(
        "file", "offset", "length", explode(chunk_ids).alias("stretch")
    )
    fragments = candidates.select(
        "file",
        floor(col("offset") / CHUNK_BYTES).alias("stretch"),
        struct("offset", col("bytes").cast("string").alias("bytes")).alias("piece"),
    )
    # array_join only accepts strings; casting binary to string and back preserves the bytes.
    record_bytes = array_join(sort_array(collect_list("piece"))["bytes"], "").cast(
        "binary"
    )
    return (
        store(record_chunks)
        .join(fragments, ["file", "stretch"])
        .where(col("piece.offset").between(col("offset"), end - 1))
        .groupBy("file", "offset", "length")
        .agg(record_bytes.substr(lit(1), col("length").cast("int")).alias("bytes"))
        .select("file", "offset", "bytes", parse_udf("bytes").alias("record"))
    )
