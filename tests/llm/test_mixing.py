"""Test source mixing for target proportions, Poisson copy counts and deterministic ordering."""

import math
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from reelmart.llm import mixing
from tests.llm.corpus import add_conflicting_columns


def create_corpus_df(spark, source_counts: dict):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    rows = [(doc_id, "ten chars.", source) for doc_id, source in enumerate(sources)]
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )


def create_source_values_df(spark, column: str, rows: list[tuple]):
    return spark.createDataFrame(rows, f"source string, {column} double")


@pytest.mark.parametrize("mean", [0.001, 0.7, 30.0, 5000.0])
def test_poisson_quantiles_invert_cdf(mean):
    pmf = (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(6000)
    )
    cdf = list(accumulate(pmf))
    levels = [1e-9, *(n / 100 for n in range(1, 100)), 1 - 1e-7]
    expected = [sum(probability < level for probability in cdf) for level in levels]
    actual = mixing.poisson_quantiles(pa.array(levels), pa.array([mean] * len(levels)))
    assert actual.to_pylist() == expected


def test_mixture_matches_weights_and_order_is_independent_of_partitioning(spark):
    docs = create_corpus_df(spark, {"hot": 9000, None: 899, "tiny": 1, "unwanted": 100})
    weights = [("hot", 1.0), (None, 1.0), (None, 1.0), ("tiny", 1.0), ("absent", 9.0)]
    weights = create_source_values_df(spark, "weight", [*weights, ("unwanted", None)])
    mixture = mixing.mix_sources(docs, weights, epochs=2)
    assert mixture.columns == [*docs.columns, "copy_index", "shuffle_key"]
    rows = mixture.select("source", "doc_id", "copy_index", "shuffle_key").collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"hot": 5000, None: 10_000, "tiny": 5000}, rel=0.05
    )
    assert len({row[:3] for row in rows}) == len(rows)
    assert rows == sorted(rows, key=lambda row: row.shuffle_key)
    assert Counter(row.source for row in rows[:2000])[None] == pytest.approx(
        1000, rel=0.1
    )
    num_distinct_sampled = len({row.doc_id for row in rows if row.source == "hot"})
    assert num_distinct_sampled / 9000 == pytest.approx(1 - math.exp(-5 / 9), abs=0.02)

    rerun_df = mixing.mix_sources(docs.repartition(5), weights, epochs=2)
    assert (
        rerun_df.select("source", "doc_id", "copy_index", "shuffle_key").collect()
        == rows
    )


def test_replicate_handles_edge_case_rows(spark):
    rows = [(None, None, None, "x"), (1, "", None, "x"), (1, "", None, "x")]
    rows.append((2, "long " * 100_000, None, "x"))
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, copy_index string"
    )
    replicated_df = mixing.replicate(
        docs, create_source_values_df(spark, "rate", [(None, 20.0)])
    )
    assert replicated_df.columns == [
        "doc_id",
        "text",
        "source",
        "copy_index",
        "shuffle_key",
    ]
    copy_counts = dict(replicated_df.groupBy("doc_id").count().collect())
    assert copy_counts.keys() == {None, 1, 2} and copy_counts[1] % 2 == 0


def test_temperature_mixing_upsamples_small_sources_and_handles_empty_input(spark):
    mixture = mixing.mix_by_temperature(
        create_corpus_df(spark, {"large": 9000, "small": 1000})
    )
    source_counts = dict(mixture.groupBy("source").count().collect())
    assert source_counts == pytest.approx({"large": 7500, "small": 2500}, rel=0.06)
    assert mixing.mix_by_temperature(create_corpus_df(spark, {})).isEmpty()
