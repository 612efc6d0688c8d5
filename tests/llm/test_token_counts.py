"""Tests that token counts match encoding each full text with SentencePiece."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from reelmart.llm import jobs
from reelmart.llm.token_counts import count_tokens
from tests.comparison import assert_rows
from tests.llm.corpus import create_documents_df, generate_prose

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    " " * 17,
    "\n",
    "\r\n",
    "\t",
    "▁",
    "\xa0",
    "the",
    "ing",
    "12",
    ".",
    ");",
]
TEXT_FRAGMENTS += ["<s>", "</s>", "<unk>", "<0x0A>", "ﬁ", "字", "🔥", "\0", "\ufeff"]


@pytest.mark.parametrize("common_share", [2**-22, 0.001, 1.0])
def test_counts_are_exact_for_any_pre_token_broadcast_threshold(
    spark, piece_model, common_share
):
    rng = Random(1)
    rows = [(i, "".join(rng.choices(TEXT_FRAGMENTS, k=i % 40))) for i in range(800)]
    rows += [
        (800, None),
        (None, "no id"),
        rows[30],
        (30, "same id"),
        (801, generate_prose(rng, 50_000)),
    ]
    processor = SentencePieceProcessor(model_proto=piece_model)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (i, len(text.encode()), len(processor.encode(text))) for i, text in texts
    ]
    assert_rows(
        count_tokens(create_documents_df(spark, rows), piece_model, common_share),
        expected,
    )


def test_flags_long_documents_in_sample_data(spark, piece_model, medium_dir):
    processor = SentencePieceProcessor(model_proto=piece_model)
    docs = jobs.read_table(spark, medium_dir, "documents").collect()
    counts = [(doc.doc_id, len(processor.encode(doc.text))) for doc in docs]
    expected = [(doc_id, count, count > 4096) for doc_id, count in counts]
    assert_rows(jobs.document_token_counts(spark, medium_dir).drop("n_bytes"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_has_no_tokens(spark, piece_model, rows):
    assert_rows(
        count_tokens(create_documents_df(spark, rows), piece_model),
        [(1, 0, 0)] * len(rows),
    )
