"""Tests for rule-based and learned PII detection and for redaction. All data is synthetic."""

import re
from hashlib import sha256
from random import Random

from reelmart.llm import jobs, pii
from tests.comparison import assert_rows
from tests.llm.corpus import create_documents_df

TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "_",
    "+",
    " ",
    "-",
    "(",
    "1",
    "255.",
    "256.",
    "0007.",
    "555",
    "🔥",
]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 (202) ", "x@y.z", "10.0.", "\n"]


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    indexed_digits = enumerate(reversed(extract_digits(value)))
    checksum = sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in indexed_digits)
    return 13 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def test_pii_report_matches_regex_reference(spark, tmp_path):
    rng = Random(1)
    rows = [(i, "".join(rng.choices(TEXT_FRAGMENTS, k=i % 90))) for i in range(500)]
    rows += [
        (500, None),
        (None, "a@b.c_d@e.f"),
        rows[80],
        (80, "1.2.3.4.5 9999999999999.1.1.1"),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        digest = sha256(",".join(sum(spans, [])).encode()).hexdigest()
        expected.append((doc_id, *map(len, spans), digest))
    assert_rows(
        jobs.pii_report(spark, str(tmp_path)).drop("spans", "n_learned"), expected
    )


def test_learned_matches_bootstrap_new_patterns(spark):
    texts = [f"Call me on +1 202 555 01{n:02}" for n in range(60)]
    local_numbers = [f"555-019{n}" for n in range(7)]
    texts += [f"call me on {number}" for number in local_numbers]
    texts += [f"Hotline: {number}" for number in [*local_numbers, "555-0777"]]
    texts += [
        "It was 555-0777, I think",
        "order number 123456",
        "order number +1 202 555 0100",
    ]
    pii_rows = pii.find_pii(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect()
    learned = {
        (
            span.kind,
            texts[row.doc_id][span.start : span.end],
            row.doc_id == len(texts) - 3,
        )
        for row in pii_rows
        for span in row.learned_spans
    }
    context_matches = {
        ("phone", number, False) for number in [*local_numbers, "555-0777"]
    }
    assert learned == context_matches | {("phone", "555-0777", True)}


def test_no_pattern_is_learned_from_duplicates_of_one_seed(spark):
    texts = ["ref no +1 202 555 0100"] * 50 + ["ref no 123456"]
    pii_df = pii.find_pii(create_documents_df(spark, list(enumerate(texts))))
    assert pii_df.filter("size(learned_spans) > 0").isEmpty()


def test_redaction_replaces_only_pii_spans_at_any_text_length(spark):
    cases = [
        ("🔥 a@b.example\ufeffand 10.0.0.1", "🔥 [EMAIL]\ufeffand [IP]"),
        ("4111111111111111@10.0.0.1.example!", "[CARD]!"),
        ("version 2.0", "version 2.0"),
        ("a" * 500_000 + "@ " + "1 " * 200_000, "a" * 500_000 + "@ " + "1 " * 200_000),
        ("é a@b.example" * 20_000, "é [EMAIL]" * 20_000),
        ("", ""),
        (None, None),
    ]
    docs_df = create_documents_df(
        spark, [(i % 2 or None, text) for i, (text, _) in enumerate(cases)] * 2
    )
    redacted_df = pii.redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [(i % 2 or None, text) for i, (_, text) in enumerate(cases)] * 2
    assert_rows(redacted_df.select("doc_id", "text"), expected)


def test_redaction_handles_empty_input(spark):
    assert pii.redact_pii(create_documents_df(spark, [])).isEmpty()
