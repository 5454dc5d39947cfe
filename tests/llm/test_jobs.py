"""End-to-end tests for the jobs and the corpus pipeline."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from scorebook.definitions import load_sql_definition
from scorebook.llm import jobs
from scorebook.llm.__main__ import main
from scorebook.llm.storage import materialize
from tests.llm.corpus import (
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import (
    assert_equals_sql,
    to_multiset,
    connect_duckdb,
    df_from_tuples,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        jobs.benchmark_overlap(spark, sample_dir),
        connect_duckdb(sample_dir),
        load_sql_definition("benchmark_overlap"),
    )


def test_archived_payloads_match_reference_sql(spark, sample_dir):
    records_df = jobs.archived_pages(spark, sample_dir)
    assert_equals_sql(
        records_df.select(records_df.columns[:5]),
        connect_duckdb(sample_dir),
        load_sql_definition("archived_payloads"),
    )


def test_cli_writes_output(spark, sample_dir, tmp_path):
    main(["repeated_passages", "--data", sample_dir, "--output", str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == jobs.table(spark, sample_dir, "documents").count()
    )


def test_token_checksums(spark, sample_dir, ids_of):
    offset, expected = 0, []
    for row in jobs.table(spark, sample_dir, "documents").orderBy("doc_id").collect():
        token_ids = np.array(ids_of(row.text), "<u4")
        expected.append((row.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_multiset(jobs.token_file_checksums(spark, sample_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_held_out_accuracy_in_both_classes(spark, large_dir, job, label):
    held_out_df = (
        job(spark, large_dir)
        .filter("held_out")
        .join(jobs.table(spark, large_dir, "labels"), "doc_id")
    )
    class_accuracies = (
        held_out_df.selectExpr(label, f"int(predicted = {label}) AS right")
        .groupBy(label)
        .avg("right")
        .collect()
    )
    assert len(class_accuracies) == 2 and all(
        accuracy > 0.9 for _, accuracy in class_accuracies
    )


@pytest.fixture
def folder(spark, tmp_path):
    """Write a synthetic corpus with one case per pipeline stage, plus edge-case rows, and return its directory."""
    base_text = generate_text("base", 300)
    passage = generate_text("passage", 120)
    item_text = generate_text("item", 40)
    texts = {
        1: base_text,
        2: mutate_text(base_text, 1, 2),
        3: f"{generate_text(3, 40)}. You worthless idiot.",
        4: f"{generate_text(4, 200)} {passage}",
        5: f"{passage} {generate_text(5, 200)}",
        6: f"{generate_text(6, 100)} {item_text}",
    }
    rows = [
        (doc_id, text, None, "web" if doc_id == 1 else None, len(text or ""))
        for doc_id, text in [*texts.items(), *make_edge_case_rows(10)]
    ]
    with_conflicting_columns(documents(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    df_from_tuples(spark, "doc_id bigint, toxic int", [(1, 0), (3, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    df_from_tuples(
        spark, "item_id bigint, text string", [(1, item_text)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_changes_expected_documents(spark, folder, ids_of):
    docs_df = jobs.table(spark, folder, "documents")
    changed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        changed_ids.append(
            sorted(
                row[0]
                for row in (to_multiset(docs_df) - to_multiset(output_df)).elements()
            )
        )
        docs_df = output_df
    assert changed_ids == [[3], [2, 11, 60], [5], [6]]
    assert docs_df.filter("n_chars <> length(text)").isEmpty()

    packed_lengths_df = (
        corpus_pipeline.run_pipeline(spark, folder).groupBy("doc_id").sum("length")
    )
    assert to_multiset(packed_lengths_df) == to_multiset(
        (row.doc_id, len(ids_of(row.text))) for row in docs_df.collect()
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stages_handle_empty_input(spark, folder, stage):
    assert stage(spark, documents(spark, [], DOCUMENT_SCHEMA), folder).collect() == []
