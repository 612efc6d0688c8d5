"""Tests for secret scanning against regexes and held-out strings. All credentials are fake."""

import re
import string
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from reelmart.llm import jobs, secret_scan
from tests.comparison import assert_rows
from tests.llm.corpus import create_documents_df, generate_prose, generate_words

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
TEXT_FRAGMENTS = [
    "Token",
    "api_KEY",
    "secret",
    "to\N{KELVIN SIGN}en",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
]
TEXT_FRAGMENTS += ["0123456789ab", "ABCDEFGH", "abc", "x.y", "🔥", "\n"]


def find_secrets_by_regex(text: str) -> list[tuple]:
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(
            [
                ("assign", f"(?ai){SECRET_ASSIGNMENT_PATTERN}", 2, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 20),
                ("hex", "[0-9a-f]+", 0, 24),
            ]
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    docs_df = create_documents_df(
        spark, [(i, generate_prose(rng, 300)) for i in range(150)]
    )
    return secret_scan.train_model(secret_scan.generate_labelled_samples(docs_df))


def test_secret_report_matches_regex_reference(spark, tmp_path):
    rng = Random(2)
    rows = [(i, "".join(rng.choices(TEXT_FRAGMENTS, k=150))) for i in range(300)]
    rows += [(300, None), (301, ""), (None, "AKIA" + "Z" * 16), rows[0]]
    rows += [(302, "token:token:abcdef"), (303, "é" * 3_000_000 + "f" * 24)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = find_secrets_by_regex(text or "")
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows(
        jobs.secret_report(spark, str(tmp_path)).drop("spans", "n_learned"), expected
    )


def test_model_distinguishes_held_out_keys_from_identifiers(model):
    rng = Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_lowercase,
    ]
    keys = ["".join(rng.choices(alphabet, k=24)) for alphabet in alphabets * 300]
    identifiers = [
        separator.join(generate_words(rng, 3)) for separator in ["", "_", "-"] * 300
    ]
    assert (model.score(pa.array(keys)) >= 15).mean() > 0.98
    assert (model.score(pa.array(identifiers)) >= 15).mean() == 0


def test_model_adds_only_spans_not_covered_by_rules(spark, model):
    key = "Zx81QpL0vTq7RmB2yHc5KdW9"
    docs_df = create_documents_df(
        spark, [(1, f"é {key} bakemi_lonura_tevizo token={key}")]
    )
    spans = secret_scan.find_secrets(docs_df, model).first().spans
    assert [span[:3] for span in spans] == [("random", 2, 26), ("assign", 48, 78)]


def test_empty_input_produces_neutral_model_and_no_secrets(spark):
    docs_df = create_documents_df(spark, [])
    neutral_model = secret_scan.train_model(
        secret_scan.generate_labelled_samples(docs_df)
    )
    assert not neutral_model.log_ratios.any()
    assert secret_scan.find_secrets(docs_df, neutral_model).isEmpty()
