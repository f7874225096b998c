"""Pipeline that converts raw documents into token files in training order.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and all but the last preserve the
input columns. The first four drop rows with a null ID and deduplicate by ID; the last writes every input row. Every
stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
)

from runledger.llm.curriculum import mix_sources, assign_schedules_round_robin
from runledger.llm.decontamination import drop_contaminated
from runledger.llm.language_id import drop_unidentified, train_language_model
from runledger.llm.near_duplicates import drop_near_duplicates
from runledger.llm.queries import (
    BUDGET,
    SCHEDULES,
    default_tokenizer,
    read_corpus_table,
    token_checksums,
)
from runledger.llm.steps import store, write_once
from runledger.llm.token_files import write_token_files
from runledger.scratch import new_scratch_path
from runledger.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the document labels and drop documents with an unknown language or no letters."""
    return drop_unidentified(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at 80% five-word shingle similarity, keeping the first document of each group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents that contain words by source weight, at most twice each, and sort them into training order."""
    return mix_sources(docs, assign_schedules_round_robin(docs, SCHEDULES), BUDGET)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the rows as token files in their stored order, which is the curriculum order.

    Returns each row's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, with the output path in ``token_files``.
    """
    path = new_scratch_path(spark, "tokens")
    _write_token_files_in_stored_order(docs, path)
    return token_checksums(spark, path).withColumn("token_files", lit(path))


def _write_token_files_in_stored_order(docs: DataFrame, path: str) -> None:
    file_name = input_file_name()
    # Part numbers can exceed five digits, so sort by file name length first.
    stored_order = [
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    write_token_files(docs, path, default_tokenizer(), order=stored_order)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> str:
    """Like ``run``, but checkpoint each stage under ``output`` and return the token file directory.

    A rerun resumes from the first incomplete stage. Checkpoints are not validated against the input, so use a new
    ``output`` when the data changes.
    """

    def write_stage(
        stage: Callable[[SparkSession, DataFrame, str], DataFrame],
        docs: DataFrame,
        path: str,
    ) -> None:
        store(stage(spark, docs, sf_dir), path)

    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = spark.read.parquet(
            write_once(spark, f"{output}/{name}", partial(write_stage, stage, docs))
        )
    return write_once(
        spark,
        f"{output}/token_output",
        partial(_write_token_files_in_stored_order, docs),
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into token files in training order and print their folder."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the results; give it again to resume after a stop",
    )
    arguments = parser.parse_args(argv)
    print(
        run_with_checkpoints(
            build_session("corpus-pipeline"), arguments.data, arguments.output
        )
    )


if __name__ == "__main__":
    main()
