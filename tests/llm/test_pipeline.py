"""The injected key and password are synthetic test data."""

import shutil

import pandas as pd
import pyarrow.parquet as pq

import corpus_pipeline
from signalsift.llm.__main__ import main
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document,
    create_df_with_conflicting_columns,
)


def run_pipeline_on_rows(spark, rows, data_dir, work_dir):
    """Run the pipeline on the rows and return each stage's persisted output, keyed by stage name."""
    create_df_with_conflicting_columns(spark, rows).write.parquet(
        str(work_dir / "documents.parquet")
    )
    shutil.copy(f"{data_dir}/benchmark.parquet", work_dir)
    result_df = corpus_pipeline.run(spark, str(work_dir), str(work_dir / "stages"))
    stage_outputs = {
        name: pd.read_parquet(work_dir / "stages" / name)
        for name, _ in corpus_pipeline.STAGES
    }
    assert result_df.count() == len(stage_outputs["packing"])
    return stage_outputs


def test_each_stage_handles_injected_defects_and_preserves_clean_documents(
    spark, medium_data, stored_rows, tmp_path
):
    benchmark_text = pq.read_table(f"{medium_data}/benchmark.parquet")["text"][
        2
    ].as_py()
    clean_text, *other_texts = (
        " ".join(reversed(row["text"].split())) for row in stored_rows[:3]
    )
    injected_rows = [
        make_document(9_000, clean_text, None),
        make_document(9_001, "404 :-("),
        make_document(9_002, clean_text.encode().upper().decode().replace(" ", "\n")),
        make_document(9_003, f"{other_texts[0]} {benchmark_text}"),
        make_document(9_004, f"{other_texts[1]} user=bob password=madeup-12345"),
    ]
    baseline_rows = [
        {**row, "doc_id": row["doc_id"] + 100} for row in stored_rows[:200]
    ]
    stage_outputs = run_pipeline_on_rows(
        spark, baseline_rows + injected_rows + EDGE_CASE_ROWS, medium_data, tmp_path
    )

    retained_ids = [
        sorted({int(doc_id) - 9_000 for doc_id in pdf.doc_id if doc_id >= 9_000})
        for pdf in stage_outputs.values()
    ]
    assert retained_ids == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4], [0, 4]]
    *filtered_pdfs, packed_pdf = stage_outputs.values()
    assert {tuple(pdf.columns) for pdf in filtered_pdfs} == {
        tuple(create_df_with_conflicting_columns(spark, []).columns)
    }
    final_pdf = filtered_pdfs[-1].set_index("doc_id")
    assert (final_pdf.text[9_000], final_pdf.lang[9_000]) == (
        clean_text,
        stored_rows[0]["lang"],
    )
    assert final_pdf.text[9_004] == f"{other_texts[1]} [REDACTED] [REDACTED]"
    assert final_pdf.text.is_unique and list(final_pdf.n_chars) == list(
        final_pdf.text.str.len()
    )
    assert (packed_pdf.piece == 0).sum() == len(final_pdf) > 170


def test_empty_corpus_produces_empty_stage_outputs(spark, small_data, tmp_path):
    assert all(
        pdf.empty
        for pdf in run_pipeline_on_rows(spark, [], small_data, tmp_path).values()
    )


def test_plan_runs_from_command_line(spark, small_data, tmp_path):
    main(["benchmark_contamination", small_data, str(tmp_path / "result")])
    assert len(pd.read_parquet(tmp_path / "result")) == 200
