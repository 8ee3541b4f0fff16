"""End-to-end pipeline tests on a synthetic corpus with one example of each defect."""

from pathlib import Path
from unittest import mock

import pytest

import corpus_pipeline
from slipwatch.llm.corpus import CORPUS_SCHEMAS
from slipwatch.session import create_local_df, get_shared_dir
from tests.llm import brute_force
from tests.llm.made_up import documents, generate_prose

PASSAGE = generate_prose(60, "passage")
ITEM = generate_prose(30, "item")
TEXTS = {
    1: generate_prose(200, "clean") + "\n",
    2: generate_prose(200, "junk").replace(" ", "### "),
    3: generate_prose(3000, "copied"),
    4: generate_prose(3000, "copied"),
    5: generate_prose(3000, "copied") + " edited",
    6: f"{generate_prose(90, 6)} six {PASSAGE}",
    7: f"{PASSAGE} seven {generate_prose(90, 7)}",
    8: f"{generate_prose(90, 8)} {ITEM}",
    9: None,
}


def write_inputs(spark, input_dir, docs_df):
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    benchmark_df = create_local_df(spark, [(1, ITEM)], CORPUS_SCHEMAS["benchmark"])
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_its_defect_and_interrupted_run_resumes(spark, tmp_path):
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in TEXTS.items()
    ]
    docs_df = create_local_df(spark, rows, CORPUS_SCHEMAS["documents"])
    input_dir = write_inputs(spark, tmp_path, docs_df)
    output_dir = str(tmp_path / "output")
    with mock.patch.object(
        corpus_pipeline, "drop_contaminated", side_effect=InterruptedError
    ):
        with pytest.raises(InterruptedError):
            corpus_pipeline.run(spark, input_dir, output_dir)
    with mock.patch.object(
        corpus_pipeline, "drop_near_duplicates", side_effect=AssertionError
    ):
        packed_df = corpus_pipeline.run(spark, input_dir, output_dir)

    stage_texts = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{output_dir}/{name}/attempt-1")
        assert stage_df.dtypes == docs_df.dtypes
        assert stage_df.filter("n_chars != length(text)").isEmpty()
        stage_texts.append({row.doc_id: row.text for row in stage_df.collect()})
    dropped_ids = [
        set(before) - set(after)
        for before, after in zip([TEXTS, *stage_texts], stage_texts)
    ]
    assert dropped_ids == [{2, 9}, {4, 5}, set(), {8}]
    assert stage_texts[-1][1] == TEXTS[1] and stage_texts[-1][3] == TEXTS[3]
    assert brute_force.split_words(stage_texts[-1][6]) == [
        *generate_prose(90, 6).split(),
        "six",
    ]
    assert stage_texts[-1][7] == f"seven {generate_prose(90, 7)}"
    assert {row.doc_id for row in packed_df.collect()} == {1, 3, 6, 7}
    assert all(len(row.ids) == 4 * row.length for row in packed_df.collect())
    assert not list(Path(get_shared_dir(spark)).glob("scratch-*"))


def test_pipeline_handles_edge_case_rows(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, documents(spark, rows))
    )
    output_ids = {row.doc_id for row in packed_df.collect()}
    assert output_ids <= {doc_id for doc_id, _ in rows} and bool(output_ids) == bool(
        rows
    )
