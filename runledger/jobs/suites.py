"""Jobs that export query suites as CSV query files for a load generator."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from runledger.operators import suites
from runledger.operators.compare.differences import build_findings
from runledger.operators.compare.latency import DEFAULT_THRESHOLD_PCT
from runledger.operators.extraction import ReplayRules, filter_replayable
from runledger.operators.query_records import (
    accepted_queries,
    parse_query_files,
    rejected_records,
)
from runledger.scratch import stage
from runledger.sources.history import History
from runledger.sources.query_files import write_query_files
from runledger.sources.runs import RUN_KEY_COLUMNS, Runs
from runledger.sources.tables import write_table


def write_replay_suite(
    history: History,
    files: DataFrame,
    models: DataFrame,
    rules: ReplayRules,
    output: str,
) -> DataFrame:
    """Merge curated queries with replayable history, overwrite ``replay_suite`` and return the suite.

    Invalid records in ``files`` are written to ``rejected_records``.
    """
    records = stage(parse_query_files(files))
    write_table(rejected_records(records), output, "rejected_records")
    suite = stage(
        suites.merge_suite(
            filter_replayable(history, models, rules), accepted_queries(records)
        )
    )
    write_query_files(suite, f"{output}/replay_suite", order_by=["position"])
    return suite


def write_retests(
    runs: Runs,
    pairs: DataFrame,
    queries: DataFrame,
    files: DataFrame,
    output: str,
    threshold: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Write each run pair's failing queries under ``retests``, overwriting existing files for those pairs.

    Query text is looked up in the historical ``queries`` and in the query ``files``. Returns all failing queries;
    those with no matching text are also written to ``queries_without_text``.
    """
    query_texts = queries.select("query_text").union(
        accepted_queries(parse_query_files(files)).select("query_text")
    )
    retests = stage(
        suites.select_retest_queries(
            runs, pairs, build_findings(runs, pairs, threshold), query_texts
        )
    )
    replayable = _report_and_drop_missing_text(retests, output).withColumn(
        "pair", col("pair_id").cast("string")
    )
    pair_ids = [str(pair.pair_id) for pair in pairs.select("pair_id").collect()]
    write_query_files(
        replayable,
        f"{output}/retests",
        ["pair", "model"],
        ["position"],
        replacing=pair_ids,
    )
    return retests


def write_logged_workloads(
    log_lines: DataFrame, output: str, keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Write each logged run's queries under ``logged_workloads`` so the run can be replayed.

    Returns all logged queries; those with no text in any log are also written to ``queries_without_text``.
    """
    queries = stage(suites.extract_logged_queries(log_lines, keys))
    write_query_files(
        _report_and_drop_missing_text(queries, output),
        f"{output}/logged_workloads",
        [*RUN_KEY_COLUMNS, "model"],
        ["position"],
    )
    return queries


def _report_and_drop_missing_text(queries: DataFrame, output: str) -> DataFrame:
    """Write queries with a null ``query_text`` to ``queries_without_text`` and return the rest."""
    write_table(
        queries.where(col("query_text").isNull()), output, "queries_without_text"
    )
    return queries.where(col("query_text").isNotNull())
