"""Apply a chat template to multimodal conversations for training, and audit the output."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    floor,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from reelmart.llm.chat_template import ChatTemplate, TurnFormatter
from reelmart.llm.frames import null_as_empty

DEFAULT_TEMPLATE = ChatTemplate()
ROWS_PER_BATCH = 64

# Schema of a content part. Every field except `kind` is optional.
PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "reference": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}

SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
ATTACHMENT_FIELDS = {
    "kind": pa.string(),
    "reference": pa.string(),
    **SPAN_FIELDS,
    "n_tokens": pa.int64(),
}
SEGMENTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "overflow": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct(SPAN_FIELDS)),
        "attachments": pa.list_(pa.struct(ATTACHMENT_FIELDS)),
        "n_turns": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
AUDITS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_attachments": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a `parts` column that wraps each turn's `text` in a single text part."""
    part = struct(lit("text").alias("kind"), null_as_empty("text").alias("text"))
    return turns.withColumn("parts", array(part))


def format_conversations(
    turns: DataFrame,
    tokenizer_model: bytes,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    segment_turns: int = 1024,
    segment_chars: int = 2**20,
) -> DataFrame:
    """Apply the chat template to (`conv_id`, `turn`, `role`, `parts`) rows, using one shuffle.

    Each output row has the formatted `text`, `loss_spans` covering exactly the assistant's text,
    `attachments` in placeholder order, `n_turns`, and `n_tokens`, the SentencePiece token count
    after placeholder expansion. Offsets are in code points, and end offsets are exclusive.

    Most conversations produce one row. To bound task memory, long ones are split on turn
    boundaries, at every multiple of `segment_turns` and once a segment reaches `segment_chars`.
    Sort by `first_turn` (nulls last) and `overflow` to restore the segment order.

    Null turn numbers sort last, ties are broken by role and content, and duplicate rows are kept.
    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    """
    input_fields = turns.schema["parts"].dataType.elementType.names
    parts = transform(
        "parts",
        lambda part: when(
            part.isNotNull(),
            struct(
                *[
                    (part[name] if name in input_fields else lit(None))
                    .cast(dtype)
                    .alias(name)
                    for name, dtype in PART_FIELDS.items()
                ]
            ),
        ),
    )
    sorted_turns = (
        turns.select(
            "conv_id",
            floor(col("turn") / segment_turns).alias("stretch"),
            "turn",
            null_as_empty("role").alias("role"),
            parts.alias("parts"),
        )
        .repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", asc_nulls_last("turn"), "role", "parts")
    )

    def format_partition(rows: Iterable[dict]) -> Iterator[dict]:
        tokenizer = SentencePieceProcessor(model_proto=tokenizer_model)
        for (conv_id, _), group in groupby(rows, itemgetter("conv_id", "stretch")):
            for overflow, first_row in enumerate(group):
                formatter = TurnFormatter(
                    template, lambda text: len(tokenizer.encode(text))
                )
                row = first_row
                while row:
                    formatter.visit_turn(row["role"], row["parts"] or ())
                    row = formatter.n_chars < segment_chars and next(group, None)
                key = {
                    "conv_id": conv_id,
                    "first_turn": first_row["turn"],
                    "overflow": overflow,
                }
                yield key | formatter.result()

    return _map_rows(sorted_turns, format_partition, SEGMENTS_SCHEMA)


def audit_conversations(
    segments: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted segments and return one row of counts and checksums per conversation.

    `turns_sha256` hashes each turn's role and text, both newline-terminated, and `loss_sha256`
    hashes the unescaped text in the loss spans. They match the source checksums if formatting was
    lossless. Hashing is sequential, so each conversation is streamed through a single task.
    """

    def audit_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            audit = dict.fromkeys(AUDITS_SCHEMA.names, 0) | {"conv_id": conv_id}
            turns_sha, loss_sha = sha256(), sha256()
            for segment in group:
                for role, text in template.turns_of(segment["text"]):
                    turns_sha.update(f"{role}\n{text}\n".encode())
                    audit["n_turns"] += 1
                for span in segment["loss_spans"]:
                    text = template.unescape(
                        segment["text"][span["start"] : span["end"]]
                    )
                    loss_sha.update(text.encode())
                    audit["loss_chars"] += len(text)
                audit["formatted_chars"] += len(segment["text"])
                audit["n_attachments"] += len(segment["attachments"])
                audit["n_tokens"] += segment["n_tokens"]
            yield audit | {
                "turns_sha256": turns_sha.hexdigest(),
                "loss_sha256": loss_sha.hexdigest(),
            }

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("first_turn"), "overflow"
    )
    return _map_rows(sorted_segments, audit_partition, AUDITS_SCHEMA)


def _map_rows(df: DataFrame, func, schema: pa.Schema) -> DataFrame:
    """Stream each partition through a generator, in small batches to bound Python memory use."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
            for row in batch.slice(start, ROWS_PER_BATCH).to_pylist()
        )
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
