"""Test that formatted conversations round-trip exactly. All chat turns are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import chat
from tests.comparison import assert_rows
from tests.llm.corpus import add_conflicting_columns

CONTROL_TOKENS = ["<s>", "</s>", "<|", "[INST]", "[/INST]"]
TEXT_FRAGMENTS = [
    *CONTROL_TOKENS,
    "<|body|>",
    "<|image_0|>",
    "<",
    "s>",
    "/",
    "\\",
    "\n",
    "ok",
    "🔥",
]


def turns_of(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return chat.with_text_parts(add_conflicting_columns(df))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_escape_removes_control_tokens_and_round_trips(text):
    escaped = chat.DEFAULT_TEMPLATE.escape(text)
    assert not any(token in escaped for token in CONTROL_TOKENS)
    assert chat.DEFAULT_TEMPLATE.unescape(escaped) == text


@pytest.mark.parametrize("limits", [{}, {"segment_turns": 7, "segment_chars": 100}])
def test_conversations_round_trip_regardless_of_segment_limits(
    spark, piece_model, limits
):
    rng = Random(1)
    roles = ["user", "assistant", "assistant", "system", "</s>", None]
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3, None]),
            rng.choice([None, *range(-3, 40)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(TEXT_FRAGMENTS, k=i % 9))]),
        )
        for i in range(400)
    ]
    rows += [rows[0], (4, 0, "assistant", "long \\" * 50_000)]
    expected = []
    for conv_id in (1, 2, 3, 4, None):
        turns = [
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    segments = chat.format_conversations(turns_of(spark, rows), piece_model, **limits)
    audit_df = chat.audit_conversations(segments)
    assert_rows(audit_df.select(audit_df.columns[:5]), expected)


def test_attachments_become_ordered_placeholders_with_token_counts(spark, piece_model):
    user_parts = [
        {"kind": "text", "text": "<"},
        {"kind": "text", "text": "s>"},
        {"kind": "image", "reference": "cat.png", "width": 900, "height": 400},
        None,
        {"kind": "audio", "reference": "purr.ogg", "seconds": 2.5},
    ]
    assistant_parts = [
        {"kind": "text", "text": "See"},
        {"kind": "document", "reference": "cats.pdf"},
        {"kind": "video"},
        {"kind": "text", "text": "too"},
    ]
    part_ddl = "kind string, text string, reference string, width int, height int, seconds double"
    turns = spark.createDataFrame(
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (2, 0, "user", None),
        ],
        f"conv_id long, turn long, role string, parts array<struct<{part_ddl}>>",
    )
    conv, empty_conv = (
        chat.format_conversations(turns, piece_model).orderBy("conv_id").collect()
    )
    assert conv.text == (
        "<s>user<|body|><\\s><|image_0|><|audio_1|></s>"
        "<s>assistant<|body|>See<|document_2|><|file_3|>too</s>"
    )
    assert [conv.text[start:end] for start, end in conv.loss_spans] == ["See", "too"]
    assert [
        (a.reference, conv.text[a.start : a.end], a.n_tokens) for a in conv.attachments
    ] == [
        ("cat.png", "<|image_0|>", 1024),
        ("purr.ogg", "<|audio_1|>", 63),
        ("cats.pdf", "<|document_2|>", 768),
        (None, "<|file_3|>", 1),
    ]
    assert 10 < conv.n_tokens - (1024 + 63 + 768 + 1) < 20
    assert (empty_conv.text, empty_conv.n_tokens) == ("<s>user<|body|></s>", 4)


def test_empty_input_returns_no_conversations(spark, piece_model):
    segments = chat.format_conversations(turns_of(spark, []), piece_model)
    assert chat.audit_conversations(segments).isEmpty()
