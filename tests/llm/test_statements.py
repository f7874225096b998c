from __future__ import annotations

import pytest

from runledger.llm import queries
from runledger.llm.__main__ import main
from runledger.llm.statements import get_sql_statements
from tests.support import assert_same_rows, connect_duckdb


@pytest.mark.parametrize("name", get_sql_statements())
def test_query_matches_reference_sql(spark, folders, name):
    folder = folders.get("odd", folders["sf0.001"])
    assert_same_rows(
        getattr(queries, name)(spark, folder),
        connect_duckdb(folder).sql(get_sql_statements()[name]),
    )


def test_cli_writes_query_result(spark, folders, tmp_path):
    main(["urls", "--data", folders["sf0.001"], "--output", str(tmp_path / "verdicts")])
    expected = connect_duckdb(folders["sf0.001"]).sql(
        get_sql_statements()["url_verdicts"]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "verdicts")), expected)
