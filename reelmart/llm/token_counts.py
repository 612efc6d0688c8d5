"""Exact SentencePiece token counts, encoding each distinct pre-token only once.

No piece spans a word and the space or newline after it. A text can therefore be split at those
boundaries into pre-tokens whose piece counts sum to its total, so full texts are never encoded.
"""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    crc32,
    explode,
    expr,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    when,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from reelmart.llm.frames import null_as_empty, store
from reelmart.llm.words import (
    count_pairs,
    offsets_to_group_ids,
    slice_by_bytes,
    split_batches,
    utf8_bytes,
)
from reelmart.operators.joins import lookup_join

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_PIECE = "▁"

# Longer pre-tokens are never broadcast, regardless of frequency.
MAX_COMMON_BYTES = 24
# Number of pre-token count rows a task buffers and pre-aggregates before emitting them.
MERGE_ROWS = 2**20

FREQUENCIES_SCHEMA = (
    "common_tokens long, rare array<struct<pre_token string, frequency long>>"
)


def read_model(path: str | None = None) -> bytes:
    """Read a SentencePiece model, defaulting to the 32k model in $TOKENIZER_DIR.

    The file is only needed on the driver; its bytes are shipped to the executors.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def count_tokens(
    docs: DataFrame, model: bytes, common_share: float = 2**-22
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (excluding special tokens) per document.

    Frequencies are joined to piece counts with a skew join. Pre-tokens that exceed `common_share`
    of all occurrences (fewer than 1 / `common_share` of them) are broadcast and joined map-side.
    The rest contain no hot keys and are shuffled.
    """
    _check_separable(model)
    texts = docs.select("doc_id", null_as_empty("text").alias("text"))
    vocabulary = store(count_pieces(texts, model))
    total_occurrences = vocabulary.agg(F.sum("occurrences")).first()[0] or 0
    is_frequent = col("occurrences") > max(common_share * total_occurrences, 1)
    is_common = is_frequent & (octet_length("pre_token") <= MAX_COMMON_BYTES)
    common_vocab = vocabulary.filter(is_common).select("pre_token", "pieces")

    # The checksum distinguishes different texts with the same id.
    doc_counts = texts.select(
        "doc_id",
        crc32("text").alias("checksum"),
        octet_length("text").cast("long").alias("n_bytes"),
        _pre_token_frequencies(common_vocab).alias("found"),
    )
    is_first_row = zeroifnull("place") == 0
    rare = doc_counts.select(
        "*", posexplode_outer("found.rare").alias("place", "entry")
    ).select(
        "doc_id",
        "checksum",
        when(is_first_row, col("n_bytes")).alias("n_bytes"),
        when(is_first_row, col("found.common_tokens")).alias("common_tokens"),
        "entry.*",
    )
    rare_vocab = vocabulary.filter(~is_common).select("pre_token", "pieces")
    n_tokens = zeroifnull("common_tokens") + zeroifnull(
        col("frequency") * col("pieces")
    )
    totals = (
        lookup_join(rare, rare_vocab, ["pre_token"], "left")
        .groupBy("doc_id", "checksum")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            count("n_bytes").alias("copies"),
            F.sum(n_tokens).alias("tokens"),
        )
    )
    return totals.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id", "n_bytes", expr("tokens div copies").alias("n_tokens")
    )


def count_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Count the `occurrences` and `pieces` of each distinct `pre_token` in a corpus."""

    @arrow_udf("long")
    def count_pieces_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        # Prepend a letter to absorb the dummy space that SentencePiece adds before every input.
        prefix_length = len(processor.encode("a"))
        for pre_tokens in batches:
            prefixed = [f"a{pre_token}" for pre_token in pre_tokens.to_pylist()]
            counts = [
                len(ids) - prefix_length
                for ids in processor.encode(prefixed, num_threads=1)
            ]
            yield pa.array(counts, pa.int64())

    return (
        docs.select(null_as_empty("text").alias("text"))
        .mapInArrow(_count_occurrences, "pre_token string, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", count_pieces_udf("pre_token"))
    )


def _check_separable(model: bytes) -> None:
    processor = SentencePieceProcessor(model_proto=model)
    boundary_pattern = re.compile(f"[^{SPACE_PIECE}]{SPACE_PIECE}|\n")
    probe = " a  b\n"
    preserves_whitespace = processor.normalize(probe) == f" {probe}".replace(
        " ", SPACE_PIECE
    )
    pieces = processor.id_to_piece(list(range(len(processor))))
    if not preserves_whitespace or any(map(boundary_pattern.search, pieces)):
        raise ValueError(
            "The model changes white space, or has pieces that reach across it"
        )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of spaces and each newline; return pre-tokens and per-text offsets."""
    spaced = pc.replace_substring(texts.cast(pa.string()), SPACE_PIECE, " ")
    prefixed = pc.if_else(
        pc.equal(spaced, ""), "", pc.binary_join_element_wise("", spaced, " ")
    )
    data, text_offsets = utf8_bytes(prefixed)
    is_space = data == 32
    is_boundary = np.append((data == 10) | (is_space & ~np.roll(is_space, 1)), True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data),
    )
    return pre_tokens, np.searchsorted(boundaries, text_offsets)


def _count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(partial_counts).group_by(
            "values", use_threads=False
        )
        sums = grouped.aggregate([("counts", "sum")]).select(["values", "counts_sum"])
        return sums.rename_columns(["pre_token", "occurrences"]).to_batches()

    buffer = []
    for batch in split_batches(batches):
        counts = pc.value_counts(_pre_tokenize(batch["text"])[0])
        buffer.append(pa.RecordBatch.from_struct_array(counts))
        if sum(map(len, buffer)) >= MERGE_ROWS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _pre_token_frequencies(common_vocab: DataFrame) -> Column:
    """Return each text's token count from common pre-tokens and its rare pre-token frequencies."""
    vocab_bc = common_vocab.sparkSession.sparkContext.broadcast(
        common_vocab.toArrow().combine_chunks()
    )

    def count_chunk(texts: pa.Array) -> pa.StructArray:
        pre_tokens, bounds = _pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        doc_idx, ids, freqs = count_pairs(
            offsets_to_group_ids(bounds), encoded.indices.to_numpy()
        )
        vocab_idx = pc.index_in(encoded.dictionary, vocab_bc.value["pre_token"])
        piece_counts = (
            vocab_bc.value["pieces"].take(vocab_idx).fill_null(0).to_numpy()[ids]
        )
        common_tokens = np.bincount(doc_idx, freqs * piece_counts, len(texts)).astype(
            np.int64
        )
        is_rare = piece_counts == 0
        entries = pa.StructArray.from_arrays(
            [encoded.dictionary.take(ids[is_rare]), freqs[is_rare]],
            ["pre_token", "frequency"],
        )
        offsets = np.searchsorted(doc_idx[is_rare], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [common_tokens, pa.ListArray.from_arrays(offsets, entries)],
            ["common_tokens", "rare"],
        )

    @arrow_udf(FREQUENCIES_SCHEMA)
    def count_pre_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [count_chunk(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    return count_pre_tokens_udf("text")
