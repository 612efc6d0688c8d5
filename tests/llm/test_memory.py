"""Test that Python stages receive bounded Arrow batches and release worker memory."""

import platform
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from reelmart.llm import toxicity
from reelmart.llm.frames import store
from reelmart.llm.words import SLICE_BYTES

TEXT_BYTES, TEXTS = 2**14, 1024

# Live allocations prevent the allocators from automatically returning freed memory to the OS.
WORKER_SCRIPT = """
import re
import numpy as np
import pyarrow as pa
from reelmart.llm.memory import returning_memory

def megabytes():
    with open("/proc/self/status") as status:
        return int(re.search(r"RssAnon:\\s+(\\d+)", status.read())[1]) // 1024

@returning_memory
def task(batches):
    for count in batches:
        yield [(np.ones(2**13), pa.repeat(1, 2**13)) for _ in range(count)][-1]

list(task([1]))
before = megabytes()
kept = list(task([1024]))
print(megabytes() - before)
"""


@pytest.fixture
def batch_sizes(spark):
    """Return the row and byte counts of each batch of long texts that one task sends to Python."""

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    df = spark.range(TEXTS, numPartitions=1).selectExpr(
        f"repeat('a', {TEXT_BYTES}) AS text"
    )
    return df.mapInArrow(measure_batches, "rows long, bytes long")


def assert_batches_complete_and_bounded(batch_sizes_df) -> None:
    row_counts, byte_counts = zip(*batch_sizes_df.collect())
    assert sum(row_counts) == TEXTS
    assert max(byte_counts) < SLICE_BYTES + 2 * TEXT_BYTES


def test_store_limits_batch_size(batch_sizes):
    assert_batches_complete_and_bounded(store(batch_sizes))


def test_standalone_toxicity_stage_limits_batch_size(
    spark, small_dir, batch_sizes, monkeypatch
):
    monkeypatch.setattr(
        toxicity, "learn_lexicon", lambda docs, labels: toxicity.build_lexicon([])
    )
    monkeypatch.setattr(toxicity, "drop_toxic", lambda docs, lexicon: docs)
    assert_batches_complete_and_bounded(
        corpus_pipeline.remove_toxic(spark, batch_sizes, small_dir)
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Needs the GNU C library on Linux"
)
def test_completed_task_releases_memory():
    root = Path(corpus_pipeline.__file__).parent
    assert (
        int(subprocess.check_output([sys.executable, "-c", WORKER_SCRIPT], cwd=root))
        < 16
    )
