"""Tests that each catalog query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

from functools import partial

import pytest

from runledger.plans.catalog import discover_queries
from runledger.plans.statements import statement, statement_files
from runledger.session import run_concurrently
from tests.support import assert_same_rows, assert_scalable_plan, connect_duckdb

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in statement_files()
}
DATASETS = ["sf0.01", "odd", "awkward", "empty"]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, folders, name):
    def run_and_compare(dataset: str):
        result_df = QUERIES[name](spark, folders[dataset])
        try:
            assert_same_rows(
                result_df, connect_duckdb(folders[dataset]).sql(statement(name))
            )
        except AssertionError as error:
            error.add_note(f"on the {dataset} tables")
            raise
        return result_df

    results = run_concurrently(
        spark,
        *(
            partial(run_and_compare, dataset)
            for dataset in DATASETS
            if dataset in folders
        ),
    )
    assert_scalable_plan(results[0])
