"""Jobs that each apply one corpus operator to the tables in an input directory.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from reelmart.defaults import CRAWL_TIME
from reelmart.llm import (
    decontamination,
    jaccard_join,
    mixing,
    pii,
    pii_rules,
    secret_scan,
    token_counts,
    toxicity,
)
from reelmart.llm.warc_reader import read_warc, resolve_revisits
from reelmart.llm.warc_writer import write_warc
from reelmart.sources.files import scratch_folder
from reelmart.sources.inputs import input_path

FOLDS, HELD_OUT_FOLD = 4, 2
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(input_path(data_dir, name))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans that the rules and Markov models detect in each document."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_model(secret_scan.generate_labelled_samples(docs))
    kinds = [rule.kind for rule in secret_scan.RULES]
    rule_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return _build_span_report(
        secret_scan.find_secrets(docs, model), kinds, rule_spans, col("spans")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fold of labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    lexicon = toxicity.learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_matches",
        "n_misspelled",
        "n_quoted",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of five-word shingles."""
    return jaccard_join.jaccard_classes(read_table(spark, data_dir, "documents"))


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans that the rules and learned patterns detect in each document."""
    detections = pii.find_pii(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in pii_rules.RULES]
    ranked_spans = transform(
        concat("rule_spans", "learned_spans"),
        lambda span: struct(
            array_position(lit(kinds), span["kind"]), span.alias("span")
        ),
    )
    return _build_span_report(
        detections, kinds, col("rule_spans"), sort_array(ranked_spans)["span"]
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    model = token_counts.read_model(model_path)
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), model)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    items = decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_leaks(read_table(spark, data_dir, "documents"), items)


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list their records."""
    output_dir = output or scratch_folder(spark)
    write_warc(read_table(spark, data_dir, "pages"), output_dir, CRAWL_TIME)
    return resolve_revisits(read_warc(spark, output_dir, payloads=False))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting sources by the square root of their character count."""
    return mixing.mix_by_temperature(read_table(spark, data_dir, "documents"))


def _build_span_report(
    detections: DataFrame, kinds: Sequence[str], rule_spans: Column, all_spans: Column
) -> DataFrame:
    """Count and hash the rule-based spans and list all spans, omitting the sensitive text."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detections.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
        (size(all_spans) - size(rule_spans)).cast("long").alias("n_learned"),
    )
