"""Mix sources to target weights using Poisson resampling."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.frames import store, uniform_hash
from reelmart.operators.joins import lookup_join
from reelmart.session import shuffle_partitions

# Documents with more copies than this are replicated across multiple tasks.
COPIES_PER_BLOCK = 1024
# The tail probability beyond this many standard deviations is far below double precision.
TAIL_DEVIATIONS = 12


def mix_sources(
    docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Return a shuffled mixture with characters per `source` proportional to its `weight`."""
    return replicate(
        docs,
        compute_repetition_rates(store(compute_source_sizes(docs)), weights, epochs),
        seed,
    )


def mix_by_temperature(
    docs: DataFrame, exponent: float = 0.5, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Mix sources by temperature sampling, from proportional (exponent 1) to uniform (0)."""
    sizes = store(compute_source_sizes(docs))
    weights = sizes.select("source", F.pow("size", exponent).alias("weight"))
    return replicate(docs, compute_repetition_rates(sizes, weights, epochs), seed)


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum a `size` measure, such as token count, per `source`. Defaults to character count."""
    doc_size = length("text") if size is None else size
    return docs.groupBy("source").agg(zeroifnull(F.sum(doc_size)).alias("size"))


def compute_repetition_rates(
    sizes: DataFrame, weights: DataFrame, epochs: float = 1.0
) -> DataFrame:
    """Compute the `rate` (mean copies per document) that gives each `source` its target share.

    The expected mixture size is `epochs` times the corpus size. Null is treated as a regular
    source, and multiple weights for a source are summed. Sources that are empty or have no
    positive weight get no rate, and their share is redistributed to the others.
    """
    positive_weights = (
        weights.filter(col("weight") > 0).groupBy("source").agg(F.sum("weight"))
    )
    weighted_sources = lookup_join(
        sizes.filter(col("size") > 0),
        positive_weights.toDF("source", "weight"),
        ["source"],
    )
    target_size = epochs * sizes.agg(F.sum("size")).scalar()
    share = col("weight") / weighted_sources.agg(F.sum("weight")).scalar()
    return weighted_sources.select(
        "source", (share * target_size / col("size")).cast("double").alias("rate")
    )


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the copies.

    Adds a zero-based `copy_index` and the `shuffle_key` used to sort the result, replacing any
    columns with those names. Copy counts and order are derived from hashes of the seed, ID and
    text, so they are independent of partitioning and retries, and duplicate rows are sampled
    identically. Documents whose source has no rate are dropped.
    """
    rates = store(rates.select("source", "rate").filter(col("rate") > 0))
    keyed_docs = docs.drop("copy_index", "shuffle_key").select(
        struct("*").alias("document"),
        "source",
        xxhash64(lit(seed), "doc_id", "text").alias("identity"),
    )
    quantile_udf = arrow_udf(poisson_quantiles, "long")

    def build_copy_blocks(source_rates: DataFrame) -> DataFrame:
        num_copies = quantile_udf(uniform_hash("identity"), "rate")
        sampled_docs = lookup_join(keyed_docs, source_rates, ["source"]).withColumn(
            "copies", num_copies
        )
        block_starts = sequence(lit(0), col("copies"), lit(COPIES_PER_BLOCK))
        return sampled_docs.withColumn("start", explode(block_starts))

    is_high_rate = col("rate") > COPIES_PER_BLOCK
    blocks = build_copy_blocks(rates.filter(~is_high_rate))
    if not rates.filter(is_high_rate).isEmpty():
        num_partitions = shuffle_partitions(docs.sparkSession)
        blocks = blocks.union(
            build_copy_blocks(rates.filter(is_high_rate)).repartition(
                num_partitions, "identity", "start"
            )
        )
    block_end = least("copies", col("start") + COPIES_PER_BLOCK)
    copy_indices = when(block_end > col("start"), sequence("start", block_end - 1))
    shuffle_key = xxhash64("identity", "copy_index").alias("shuffle_key")
    return (
        blocks.withColumn("copy_index", explode(copy_indices))
        .select("document.*", "copy_index", shuffle_key)
        .orderBy("shuffle_key")
    )


def poisson_quantiles(levels: pa.Array, means: pa.Array) -> pa.Array:
    """Return the smallest count at which the Poisson CDF reaches each level.

    Probabilities are computed in log space around the mean, so large means are numerically stable.
    """
    levels_np = levels.to_numpy()
    means_np = means.to_numpy()
    quantiles = np.zeros(len(levels_np), np.int64)
    for mean in np.unique(means_np):
        half_width = TAIL_DEVIATIONS * (math.sqrt(mean) + 2)
        counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
        log_masses = np.concatenate([[0], np.cumsum(np.log(mean / counts[1:]))])
        cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
        mask = means_np == mean
        quantiles[mask] = counts[
            np.searchsorted(cumulative, levels_np[mask] * cumulative[-1])
        ]
    return pa.array(quantiles)
