"""Tests for toxicity scoring on handwritten cases and held-out labels. Insults are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import avg, col, lit

from reelmart.llm import jobs, toxicity
from tests.comparison import assert_rows
from tests.llm.corpus import create_documents_df, generate_prose, generate_words

LEXICON = toxicity.build_lexicon(["Idiot", "worthless", "scum"], harmless=["idiom"])
# Each case is (text, is toxic, match count, misspelling count, quotation count).
CASES = [
    ("You IDIOT!", True, 1, 0, 0),
    ("you idiiot", True, 1, 1, 0),
    ("you 1d1ot", True, 1, 0, 0),
    ("you are wurthles", True, 1, 1, 0),
    ("you ydiot", True, 1, 1, 0),
    ("you are vorthlesz", True, 1, 1, 0),
    ("a scam, in the local idiom", False, 0, 0, 0),
    ('The note read "you idiot" in red.', False, 1, 0, 1),
    ("Sur le mur : «idiot».", False, 1, 0, 1),
    ("> you idiot\nPlease be polite.", False, 1, 0, 1),
    ("Someone called the referee an idiot.", False, 1, 0, 1),
    ('Not "fine", you idiot, and not "good".', True, 1, 0, 0),
    ("calm " * 600_000 + "you scum. " * 40, True, 40, 0, 0),
    ("", False, 0, 0, 0),
    (None, False, 0, 0, 0),
]


def test_flags_misspelled_insults_but_not_quotations(spark):
    rows = [(i, case[0]) for i, case in enumerate(CASES)]
    scores_df = toxicity.score_toxicity(
        create_documents_df(spark, [*rows, rows[0]]), LEXICON
    )
    expected = [(i, *case[1:]) for i, case in enumerate(CASES)]
    predictions_df = scores_df.withColumn(
        "score", col("score") >= toxicity.TOXICITY_THRESHOLD
    )
    assert_rows(predictions_df, [*expected, expected[0]])


def test_drop_toxic_preserves_clean_rows_and_all_columns(spark):
    docs_df = create_documents_df(spark, [(1, "you idiot"), (1, "hello"), (None, None)])
    clean_df = toxicity.drop_toxic(docs_df, LEXICON)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), [(1, "hello"), (None, None)])


def test_learn_lexicon_is_robust_to_near_duplicates_and_similar_spellings(spark):
    rng = Random(1)
    duplicated_text = generate_prose(rng, 40) + " grobnak"
    toxic_texts = [
        f"{generate_prose(rng, 9)} grobnak {generate_prose(rng, 9)}" for _ in range(20)
    ]
    toxic_texts += [f"{word} {duplicated_text}" for word in generate_words(rng, 20)]
    clean_texts = [generate_prose(rng, 20) for _ in range(300)] + ["a grobnik"]
    texts = toxic_texts + clean_texts
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))] + [
        (0, 0),
        (50, None),
        (None, 1),
    ]
    lexicon = toxicity.learn_lexicon(
        create_documents_df(spark, [*enumerate(texts), (60, None)]),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert [term.word for term in lexicon.terms if term.weight > 0.5] == ["grobnak"]
    assert "grobnik" in lexicon.harmless


def test_empty_labels_or_documents_produce_no_toxic_matches(spark):
    docs_df = create_documents_df(spark, [(1, "you idiot")])
    labels_df = spark.range(0).selectExpr("id AS doc_id")
    lexicon = toxicity.learn_lexicon(docs_df, labels_df.withColumn("toxic", lit(1)))
    assert_rows(toxicity.score_toxicity(docs_df, lexicon), [(1, 0.0, 0, 0, 0)])
    assert toxicity.score_toxicity(create_documents_df(spark, []), LEXICON).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_and_false_positive_rate_on_held_out_labels(spark, samples, scale):
    scores_df = jobs.toxicity_scores(spark, str(samples / scale)).filter("held_out")
    labelled_df = scores_df.join(
        jobs.read_table(spark, str(samples / scale), "labels"), "doc_id"
    )
    positive_rates = dict(labelled_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] > 0.9
    assert positive_rates[0] < 0.02
