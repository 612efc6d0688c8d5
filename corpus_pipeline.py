"""From raw documents to a training mixture: filter, deduplicate, decontaminate, mask and mix.

    spark-submit corpus_pipeline.py INPUT OUTPUT

INPUT must contain the `documents`, `labels` and `benchmark` tables, each as `<name>.parquet`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelmart.llm import decontamination, jaccard_join, mixing, pii, toxicity
from reelmart.llm.frames import store
from reelmart.llm.jobs import read_table
from reelmart.operators.lineage import is_materialized, release
from reelmart.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn a toxicity lexicon from the labelled documents and drop the documents it flags.

    The result is materialized so that text reaches the Python workers in small batches,
    regardless of how the caller writes it.
    """
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return store(toxicity.drop_toxic(docs, lexicon))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark_items = decontamination.split_items(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_leaks(docs, benchmark_items)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` from the redacted text."""
    return pii.redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting sources by the square root of their character count."""
    return mixing.mix_by_temperature(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, each reading the previous stage's Parquet output.

    The caller writes the final result, because reading it back would lose its row order.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        result = stage(spark, docs, sf_dir)
        materialized = result if is_materialized(result) else store(result)
        release(docs)
        docs = materialized
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write the mixture to a new output directory in shuffled order."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
