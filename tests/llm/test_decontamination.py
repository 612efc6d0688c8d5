"""Test benchmark decontamination against a brute-force comparison. All items are synthetic."""

from random import Random

import pytest

from reelmart.llm import decontamination, jobs
from tests.comparison import assert_rows
from tests.llm.corpus import (
    create_documents_df,
    mutate_text,
    generate_prose,
    add_conflicting_columns,
)

QUESTION = "Which river flows through the old town of Bakemi in spring?"


def create_benchmark_items_df(spark, rows):
    df = spark.createDataFrame(rows, "item_id long, text string")
    return decontamination.split_items(add_conflicting_columns(df))


def triples(text: str) -> set:
    words = text.split()
    return set(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("shard_terms", [10**6, 1500])
def test_retrieval_finds_all_items_meeting_overlap_threshold(spark, shard_terms):
    rng = Random(1)
    preamble = generate_prose(rng, 6)
    items = [
        f"{preamble} {generate_prose(rng, rng.choice([12, 40, 150]))}"
        for _ in range(40)
    ]
    texts = [
        f"{generate_prose(rng, 2 * i)} {mutate_text(rng, item, i % 16)} {generate_prose(rng, 30)}"
        for i, item in enumerate(items * 5)
    ]
    overlaps = [
        (doc_id, item_id, len(item_trigrams & doc_trigrams) / len(item_trigrams))
        for doc_id, doc_trigrams in enumerate(map(triples, texts))
        for item_id, item_trigrams in enumerate(map(triples, items))
    ]
    rules = decontamination.LeakRules(shard_terms=shard_terms)
    leaks = decontamination.find_leaks(
        create_documents_df(spark, list(enumerate(texts))),
        create_benchmark_items_df(spark, list(enumerate(items))),
        rules,
    )
    expected = [overlap for overlap in overlaps if overlap[2] >= 0.5]
    assert 100 < len(expected) < len(texts)
    assert_rows(leaks.select("doc_id", "item_id", "question_overlap"), expected)


def test_contamination_requires_question_and_answer_by_default(spark):
    item = (1, f"{QUESTION} Answer: The Lonu")
    items = create_benchmark_items_df(
        spark, [item, item, (2, None), (3, "so short"), (4, "")]
    )
    rows = [
        (1, f"{'filler ' * 400_000}{QUESTION.upper()}\nIt is: the “Lonu”."),
        (2, f"{QUESTION} Nobody knows."),
        (3, "The Lonu is so short."),
        (3, "The Lonu is so short."),
        (None, f"{QUESTION} the lonu"),
        (4, None),
        (5, ""),
    ]
    docs = create_documents_df(spark, rows)
    flags = decontamination.flag_leaks(docs, items).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert_rows(flags, [(i, i in (1, None), [1] * (i in (1, None))) for i, _ in rows])
    strict_rules = decontamination.LeakRules(min_answer_overlap=0)
    clean_df = decontamination.drop_leaks(docs, items, strict_rules)
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id"), [(3,), (3,), (4,), (5,)])


def test_empty_inputs_return_no_leaks(spark):
    docs = create_documents_df(spark, [(1, QUESTION)])
    items = create_benchmark_items_df(spark, [(1, QUESTION)])
    assert_rows(decontamination.flag_leaks(docs, items.limit(0)), [(1, False, [], 0.0)])
    assert decontamination.flag_leaks(create_documents_df(spark, []), items).isEmpty()


def test_detects_all_verbatim_leaks_in_sample_data(spark, medium_dir):
    items = [
        item.text for item in jobs.read_table(spark, medium_dir, "benchmark").collect()
    ]
    docs = jobs.read_table(spark, medium_dir, "documents").collect()
    verbatim_doc_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    leaks = jobs.benchmark_leaks(spark, medium_dir).filter("contaminated").collect()
    assert verbatim_doc_ids and verbatim_doc_ids <= {leak.doc_id for leak in leaks}
    assert len(leaks) < 0.05 * len(docs)
