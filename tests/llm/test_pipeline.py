from __future__ import annotations

import pytest

import corpus_pipeline
from runledger.llm.queries import token_checksums
from runledger.llm.steps import store
from runledger.schemas import LONG, TEXT, build_schema
from runledger.session import session_settings
from runledger.sources.tables import create_local_df, write_table
from tests.llm.support import NO_BROADCAST_CONF, corpus, generate_text
from tests.support import get_file_mtimes, values

BENCHMARK_TEXT = generate_text(999, 30)


@pytest.fixture
def folder(spark, tmp_path):
    write_table(
        create_local_df(
            spark, [(1, BENCHMARK_TEXT)], build_schema(item_id=LONG, text=TEXT)
        ),
        str(tmp_path),
        "benchmark",
    )
    return str(tmp_path)


def test_applies_each_stage_and_outputs_tokens_in_curriculum_order(spark, folder):
    clean_rows = [
        (doc_id, generate_text(doc_id, 80), "aa", ("web", "books", None)[doc_id % 3])
        for doc_id in range(30)
    ]
    clean_rows += [
        (doc_id, generate_text(doc_id, 80, ("да", "но", "ми", "ре")), "bb", "web")
        for doc_id in range(30, 40)
    ]
    clean_rows += [(40, generate_text(40, 3_000), None, "books")]
    invalid_rows = [(50, None), (51, ""), (52, "1 2 3"), (None, generate_text(53, 80))]
    duplicate_rows = [
        clean_rows[0],
        (60, clean_rows[1][1]),
        (61, f"{clean_rows[2][1]} kalo"),
    ]
    documents_df = store(
        corpus(
            spark,
            [
                *clean_rows,
                *invalid_rows,
                *duplicate_rows,
                (70, f"{generate_text(70, 80)} {BENCHMARK_TEXT}"),
            ],
        )
    )

    stage_outputs, df = {}, documents_df
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == documents_df.columns
        # Disable broadcast joins so the stages use the same query plans as they would on a large corpus.
        with session_settings(spark, NO_BROADCAST_CONF):
            stage_outputs[name] = df = store(stage(spark, df, folder))
    assert values(stage_outputs["language_id"], "doc_id") == [*range(41), 60, 61, 70]
    assert values(stage_outputs["near_dedup"], "doc_id") == [*range(41), 70]
    assert values(stage_outputs["decontamination"], "doc_id") == [*range(41)]
    files = sorted(stage_outputs["source_mixing"].inputFiles())
    mixed_ids = [
        row.doc_id for file in files for row in spark.read.parquet(file).collect()
    ]
    assert len(mixed_ids) > len(set(mixed_ids)) and mixed_ids != sorted(mixed_ids)
    assert [
        doc_id for _, doc_id in values(stage_outputs["token_output"], "start", "doc_id")
    ] == mixed_ids


def test_failed_build_resumes_from_incomplete_stage(spark, folder, monkeypatch, capsys):
    def drop_first_document(spark, df, sf_dir):
        return df.where("doc_id > 0")

    def failing_stage(spark, df, sf_dir):
        return df.where("assert_true(doc_id < 3, 'stopped') IS NULL")

    def sort_by_id_desc(spark, df, sf_dir):
        return df.orderBy(df.doc_id.desc())

    write_table(
        corpus(spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(5)]),
        folder,
        "documents",
    )
    stages = [
        ("first", drop_first_document),
        ("second", failing_stage),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    argv = ["--data", folder, "--output", f"{folder}/built"]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    first_stage_mtimes = get_file_mtimes(f"{folder}/built/first")

    stages[1] = ("second", sort_by_id_desc)
    corpus_pipeline.main(argv)
    checksums_df = token_checksums(spark, capsys.readouterr().out.strip())
    assert [doc_id for _, doc_id in values(checksums_df, "start", "doc_id")] == [
        4,
        3,
        2,
        1,
    ]
    assert (
        first_stage_mtimes
        and get_file_mtimes(f"{folder}/built/first") == first_stage_mtimes
    )


def test_all_stages_handle_empty_corpus(spark, folder):
    write_table(corpus(spark, []), folder, "documents")
    assert corpus_pipeline.run(spark, folder).count() == 0
