"""Test the Jaccard and SpotSigs similarity joins against a brute-force comparison."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sort_array, xxhash64

from reelmart.llm import jaccard_join, set_classes, spotsigs
from tests.comparison import assert_rows
from tests.llm.corpus import (
    cluster_by_brute_force,
    create_documents_df,
    mutate_text,
    generate_prose,
    generate_words,
)


def make_edge_case_corpus() -> list[tuple]:
    rng = Random(1)
    boilerplate = generate_prose(rng, 30)
    common_text = generate_prose(rng, 90)
    texts = []
    for _ in range(25):
        original = rng.choice(["", boilerplate + "\n"]) + generate_prose(
            rng, rng.choice([8, 60, 400])
        )
        texts += [
            mutate_text(rng, original, num_edits) for num_edits in (0, 0, 1, 2, 5)
        ]
    texts += [mutate_text(rng, common_text, rng.randrange(5)) for _ in range(90)]
    for _ in range(12):
        texts.append(mutate_text(rng, texts[-1], 1))
    words = generate_words(rng, 14)
    texts += [" ".join(words[:length]) for length in (14, 12, 9, 8, 5, 4)]
    texts += [
        None,
        "",
        " \t\n",
        "",
        "A b",
        "a\x0bB",
        "É",
        "é",
        generate_prose(rng, 60_000),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, common_text),
        (None, common_text),
        (None, "alone"),
    ]


def shingles(text: str | None) -> set:
    tokens = re.findall(rb"\S+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


ROWS = make_edge_case_corpus()


def compute_expected_clusters(threshold_pct: int) -> list[tuple]:
    ids, texts = zip(*ROWS)
    return cluster_by_brute_force(ids, list(map(shingles, texts)), threshold_pct)


@pytest.fixture
def small_packs(monkeypatch):
    monkeypatch.setattr(set_classes, "PACK_SETS", 6)
    monkeypatch.setattr(set_classes, "STAR_SETS", 3)


@pytest.mark.parametrize("percent, boundary", [(80, None), (80, 0), (50, 1000)])
def test_jaccard_join_matches_brute_force_at_any_boundary(
    spark, small_packs, percent, boundary
):
    actual = jaccard_join.jaccard_classes(
        create_documents_df(spark, ROWS), 5, percent / 100, True, boundary
    )
    assert_rows(actual, compute_expected_clusters(percent))


def test_deduplication_keeps_one_document_per_cluster(spark, small_packs):
    docs = create_documents_df(spark, ROWS)
    canonical_ids = {
        doc_id
        for doc_id, _, min_id, _ in compute_expected_clusters(80)
        if doc_id == min_id
    }
    deduped_df = jaccard_join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        {row for row in ROWS if row[0] in canonical_ids},
    )


def test_large_near_duplicate_cluster_is_packed_without_candidate_pairs(spark):
    rng = Random(2)
    original = generate_prose(rng, 100)
    docs = create_documents_df(spark, [(i, f"{original} {i}") for i in range(3000)])
    threshold = set_classes.to_jaccard_threshold(0.8)
    packed = set_classes.pack_sets(
        docs, jaccard_join.shingle_sets, threshold, 2, stars=True
    )
    pack_sizes = packed.packs.select(F.size("sets"), "unit").collect()
    assert max(size for size, _ in pack_sizes) < 1.5 * set_classes.PACK_SETS
    assert len({unit for _, unit in pack_sizes}) == 1
    assert packed.pairs(
        packed.packs.select("unit", col("unit").alias("other"))
    ).isEmpty()


@pytest.mark.parametrize("units, boundary", [(1, 2), (90, 19)])
def test_optimal_boundary_increases_with_posting_list_length(spark, units, boundary):
    postings = spark.range(40 * units).selectExpr(
        "id % 40 AS token", "id % 40 + 2 AS length"
    )
    assert jaccard_join.find_optimal_boundary(postings) == boundary


def test_spot_signatures_hash_anchors_with_word_chains(spark):
    rules = spotsigs.SpotRules(("the", "is"), ("of", "in"), chain_length=2, distance=2)
    text = "The cat of Rome, in short, is THE best cat ever"
    chains = [("the", "rome", "best"), ("is", "cat"), ("the", "cat")]
    expected = sort_array(array(*[xxhash64(*map(lit, chain)) for chain in chains]))
    actual = spotsigs.spot_signatures(lit(text), rules)
    assert spark.range(1).select(actual == expected).first()[0]


def test_similarity_ignores_navigation_menus_and_handles_edge_cases(spark):
    rng = Random(3)
    article = generate_prose(rng, 200)
    menu = " | ".join(generate_words(rng, 40))
    words = generate_words(rng, 400)
    pairs = [
        (article, f"{menu}\n{article.upper()}"),
        (article, generate_prose(rng, 200)),
        (" ".join(words), " ".join(words[:200])),
        (None, ""),
        ("", "?!"),
        ("?!", "?!"),
    ]
    signatures = [spotsigs.spot_signatures(column) for column in ("left", "right")]
    df = spark.createDataFrame(pairs, "left string, right string")
    scores = [
        score
        for (score,) in df.select(spotsigs.jaccard_similarity(*signatures)).collect()
    ]
    assert scores == [1, 0, pytest.approx(0.5, abs=0.15), 1, 0, 1]


def test_fingerprint_clusters_match_brute_force(spark, small_packs):
    docs = create_documents_df(spark, ROWS)
    ids, signatures = zip(
        *docs.select("doc_id", spotsigs.spot_signatures("text")).collect()
    )
    expected = cluster_by_brute_force(ids, list(map(set, signatures)), 80)
    assert_rows(spotsigs.fingerprint_classes(docs), [row[:3] for row in expected])


@pytest.mark.parametrize(
    "join", [jaccard_join.jaccard_classes, spotsigs.fingerprint_classes]
)
def test_empty_input_returns_no_clusters(spark, join):
    assert join(create_documents_df(spark, [])).isEmpty()
