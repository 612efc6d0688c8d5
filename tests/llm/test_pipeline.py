"""Tests for each stage of the corpus pipeline. The insults and email addresses are synthetic."""

from random import Random

import corpus_pipeline
from reelmart.llm.frames import store
from tests.comparison import assert_rows
from tests.llm.corpus import generate_prose, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input(
    spark, input_dir, docs: list, labels: list, benchmark_items: list
) -> str:
    tables = {
        "documents": add_conflicting_columns(
            spark.createDataFrame(docs, DOCUMENTS_SCHEMA)
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_prose(rng, 20)
    texts = [
        f"{generate_prose(rng, 20)} grobnak {generate_prose(rng, 5)} grobnak"
        for _ in range(10)
    ]
    texts += [generate_prose(rng, 100) for _ in range(90)]
    texts += [
        texts[20],
        f"{texts[21]} more",
        f"{generate_prose(rng, 50)} {benchmark_text}",
        "Write to a@b.example",
    ]
    texts += [None, "", generate_prose(rng, 50_000)]
    rows = [(i, text, None, [None, "web"][i % 2], None) for i, text in enumerate(texts)]
    labels = [(i, int(i < 10)) for i in range(100)]
    input_dir = write_input(
        spark, tmp_path, [*rows, rows[30]], labels, [(1, benchmark_text)]
    )

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = store(stage(spark, docs_df, input_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_rows = (
            docs_df.select("doc_id").exceptAll(output_df.select("doc_id")).collect()
        )
        removed_ids_by_stage.append(sorted(doc_id for (doc_id,) in removed_rows))
        docs_df = output_df
    assert removed_ids_by_stage == [list(range(10)), [30, 100, 101], [102], []]
    assert_rows(
        docs_df.filter("doc_id = 103").select("text", "n_chars"),
        [("Write to [EMAIL]", 16)],
    )

    mixture = corpus_pipeline.run(spark, input_dir).collect()
    assert mixture == corpus_pipeline.mix_sources(spark, docs_df, input_dir).collect()
    assert len(mixture) > 50


def test_empty_input_produces_empty_mixture(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input(spark, tmp_path, [], [], [])
    ).isEmpty()
