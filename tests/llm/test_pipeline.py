"""Tests that each pipeline stage removes exactly the test data injected for that stage."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_arrow_table, to_multiset


def write_corpus(docs, corpus_dir):
    docs.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [*((n, 1, 0) for n in range(20)), (None, 1, None), (8, None, None)]
    pq.write_table(
        create_arrow_table(labels, "doc_id bigint, quality int, toxic int"),
        corpus_dir / "labels.parquet",
    )


def run_pipeline_stages(spark, corpus_dir):
    docs = spark.read.parquet(str(corpus_dir / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(corpus_dir)).write.parquet(str(corpus_dir / name))
        result = spark.read.parquet(str(corpus_dir / name))
        assert (
            stage is corpus_pipeline.pack_into_sequences or result.schema == docs.schema
        )
        yield (docs := result).collect()


def test_each_stage_removes_only_its_injected_data(spark, tmp_path):
    clean_texts = {n: generate_text(n, 200) for n in range(40)}
    passage = generate_text(99, 51)
    injected_texts = {
        40: "too short",
        41: generate_text(41, 400).replace(" ", "### "),
        42: clean_texts[1].replace(" ", "\n"),
        43: apply_random_edits(clean_texts[2], 0, 2),
        44: f"{generate_text(44, 100)}\n{passage}\nThe end",
        45: f"{passage} {generate_text(45, 100)}",
        46: passage,
    }
    write_corpus(
        create_documents_df(spark, (clean_texts | injected_texts).items()), tmp_path
    )
    results = list(run_pipeline_stages(spark, tmp_path))
    removed_ids = [
        set(clean_texts | injected_texts) - {row.doc_id for row in rows}
        for rows in results
    ]
    assert removed_ids == [
        {40, 41},
        {40, 41, 42},
        {40, 41, 42, 43},
        {40, 41, 42, 43, 46},
        {40, 41, 42, 43, 46},
    ]
    expected_texts = clean_texts | {
        44: f"{generate_text(44, 100)}\nThe end",
        45: generate_text(45, 100),
    }
    assert to_multiset(map(tuple, results[3])) == to_multiset(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )
    assert to_multiset(
        corpus_pipeline.run_pipeline(spark, str(tmp_path))
    ) == to_multiset(map(tuple, results[4]))


@pytest.mark.parametrize(
    ("rows", "packed_ids"),
    [(make_edge_case_documents(), {None, 10, 11, 12, 14}), ([], set())],
)
def test_all_stages_handle_edge_cases_and_empty_input(
    spark, tmp_path, rows, packed_ids
):
    write_corpus(with_clashing_columns(create_documents_df(spark, rows)), tmp_path)
    *_, packed_rows = run_pipeline_stages(spark, tmp_path)
    assert to_multiset(
        row.doc_id for row in packed_rows if row.piece == 0
    ) == to_multiset(packed_ids)
