"""Test that each corpus pipeline stage applies its changes and handles edge-case rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.storage.scratch import materialize_to_parquet
from tests.llm.corpus import documents, edge_case_rows, prose, with_conflicting_columns
from tests.worlds import collect_sorted_rows

BENCHMARK_ITEM = prose("item", 25)


def write_documents(spark, data_dir, rows) -> str:
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "n_lines", "spans", "n_words"
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    passage = f"{prose('p', 30)}\n{prose('q', 30)}"
    long_text = prose("long", 3000)
    texts = {
        1: f"{prose(1, 40)}\n{passage}",
        2: "too short",
        3: f"{passage}\n{prose(3, 40)}",
        4: long_text,
        5: f"{long_text} more",
        6: f"{prose(6, 40)}. {BENCHMARK_ITEM}",
        7: f"{prose(1, 40)}\n{passage}",
        8: None,
    }
    expected_changes = {
        "quality_rules": {2: None, 8: None},
        "line_dedup": {3: prose(3, 40), 7: None},
        "near_dedup": {5: None},
        "decontamination": {6: f"{prose(6, 40)}. "},
    }
    data_dir = write_documents(spark, tmp_path, texts.items())
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, data_dir))
        texts = {
            doc_id: text
            for doc_id, text in (texts | expected_changes[name]).items()
            if text
        }
        assert docs.dtypes == input_df.dtypes
        assert collect_sorted_rows(docs, "doc_id", "text", "n_chars", "spans") == [
            (doc_id, text, len(text), "extra") for doc_id, text in texts.items()
        ]
    tokenized_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_sorted_rows(tokenized_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in (1, 3, 4, 6)
    ]


@pytest.mark.parametrize(
    ("name", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES), (4, 11, 11, 11, 14), strict=True)),
)
def test_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, rows_left):
    data_dir = write_documents(spark, tmp_path, edge_case_rows())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).collect())
        == rows_left
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).collect() == []
    )
