from __future__ import annotations

from pathlib import Path
from urllib.parse import urlsplit

from runledger.llm.steps import (
    BROADCAST_SETTING,
    keeps_only_result,
    lookup,
    deduplicate_by_id,
    store,
)
from runledger.session import session_settings
from tests.llm.support import collect_by_id, corpus
from tests.support import physical_plan


def test_lookup_broadcasts_only_below_threshold(spark):
    df = spark.range(1_000)
    lookup_df = spark.range(0, 1_000, 10)
    for threshold, join_strategy in (
        ("10000", "BroadcastHashJoin"),
        ("1000", "SortMergeJoin"),
    ):
        with session_settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                BROADCAST_SETTING: threshold,
            },
        ):
            joined_df = lookup(df, lookup_df, "id")
            assert (
                join_strategy in physical_plan(joined_df) and joined_df.count() == 100
            )


def test_deduplicate_by_id_keeps_max_text_and_all_columns(spark):
    documents_df = corpus(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert collect_by_id(deduplicate_by_id(documents_df), "text") == {1: "b", 2: None}
    assert deduplicate_by_id(documents_df).columns == documents_df.columns


def test_cleans_up_intermediate_tables_and_keeps_result(spark):
    intermediate_paths = []

    @keeps_only_result
    def duplicate_rows(df):
        stored_df = store(df)
        intermediate_paths.extend(
            Path(urlsplit(file).path) for file in stored_df.inputFiles()
        )
        return stored_df.union(stored_df)

    assert duplicate_rows(spark.range(3)).count() == 6
    assert intermediate_paths and not any(path.exists() for path in intermediate_paths)
