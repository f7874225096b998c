"""Tests that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, when

from runledger.plans.estimates import queries
from runledger.plans.statements import statement
from runledger.schemas import TABLES
from tests.support import START_TIME, connect_duckdb

DATASETS = ["sf0.01", "awkward", "empty", "large"]


@pytest.fixture(scope="module")
def folders(spark, folders, tmp_path_factory):
    """Extend the shared dataset folders with a high-cardinality dataset that saturates every sketch."""
    large_dir = tmp_path_factory.mktemp("large")
    id_col = col("id")
    columns = {
        "query_id": id_col,
        "run_key": id_col,
        "run_id": id_col % 3,
        "service": lit("user-query"),
        "query_language": lit("sql"),
        "query_text": when(id_col % 200 == 0, "common")
        .when(id_col % 404 == 1, "not quite")
        .otherwise(id_col.cast("string")),
        "succeeded": lit(True),
        "planning_started": timestamp_seconds(
            id_col % 4 * 25 * 86_400 + int(START_TIME.timestamp())
        ),
        "duration_ms": id_col * id_col % 99_991,
        "row_hash": floor(id_col / 3) + id_col % 3 * 15_000,
    }
    for name, schema in TABLES.items():
        projection = (
            columns.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        )
        spark.range(120_000).select(*projection).write.parquet(
            f"{large_dir}/{name}.parquet"
        )
    return {**folders, "large": str(large_dir)}


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.mark.parametrize("data", DATASETS)
def test_percentile_rank_error_is_within_half_a_percent(spark, folders, data):
    durations = defaultdict(list)
    executions = (
        connect_duckdb(folders[data])
        .sql(statement("executions"))
        .filter("duration_ms IS NOT NULL")
        .order("duration_ms")
    )
    for protocol, model, run_id, duration in executions.select(
        "protocol, model, run_id, duration_ms"
    ).fetchall():
        durations[protocol, model, run_id].append(duration)
        durations[protocol, model, None].append(duration)
    estimates = queries.approx_latency_percentiles(spark, folders[data]).collect()
    assert Counter(row[:3] for row in estimates) == Counter(list(durations))
    for row in estimates:
        sorted_durations = durations[row[:3]]
        n = row.executions
        assert n == len(sorted_durations) and list(row[4:]) == sorted(row[4:])
        for percentile in (50, 75, 95, 99):
            low = math.floor((percentile - 0.5) * n / 100)
            high = math.ceil((percentile + 0.5) * n / 100) + 1
            assert (
                sorted_durations[max(low, 1) - 1]
                <= row[f"p{percentile}_ms"]
                <= sorted_durations[min(high, n) - 1]
            )


@pytest.mark.parametrize("data", DATASETS)
def test_daily_and_rolling_60_day_distinct_counts_are_within_tolerance(
    spark, folders, data
):
    texts = defaultdict(list)
    successful_queries = (
        connect_duckdb(folders[data])
        .sql(statement("user_queries"))
        .filter("succeeded AND planning_started IS NOT NULL")
    )
    rows = successful_queries.select(
        "cube_name, make_timestamp(epoch_us(planning_started))::DATE, query_text"
    )
    for model, day, text in rows.filter("query_text IS NOT NULL").fetchall():
        texts[model, day].append(text)
    estimates = queries.approx_distinct_queries(spark, folders[data]).collect()
    assert Counter(row[:2] for row in estimates) == Counter(list(texts))
    for model, day, num_queries, daily_count, rolling_count in estimates:
        window_texts = {
            text
            for offset in range(60)
            for text in texts.get((model, day - timedelta(days=offset)), ())
        }
        assert num_queries == len(texts[model, day])
        assert (daily_count, rolling_count) == (
            approx_count(len(set(texts[model, day]))),
            approx_count(len(window_texts)),
        )


@pytest.mark.parametrize("data", DATASETS)
def test_frequent_queries_include_all_heavy_hitters_and_exclude_rare_queries(
    spark, folders, data
):
    rows = connect_duckdb(folders[data]).sql(
        "SELECT query_language, query_text FROM queries WHERE service = 'user-query'"
    )
    non_null_rows = [row for row in rows.fetchall() if None not in row]
    counts = Counter(non_null_rows)
    totals = Counter(language for language, _ in non_null_rows)
    estimates = {
        row[:2]: row
        for row in queries.approx_frequent_queries(spark, folders[data]).collect()
    }
    assert {
        key for key, count in counts.items() if count * 200 >= totals[key[0]]
    } <= estimates.keys()
    for key, row in estimates.items():
        assert row.language_total == totals[key[0]] <= counts[key] * 400
        assert abs(row.estimated_count - counts[key]) * 400 <= row.language_total


@pytest.mark.parametrize("data", DATASETS)
def test_pairwise_run_overlap_approximates_jaccard_similarity(spark, folders, data):
    hashes = defaultdict(set)
    rows = connect_duckdb(folders[data]).sql(
        "SELECT run_id, row_hash FROM sql_details WHERE row_hash IS NOT NULL"
    )
    for run_id, row_hash in rows.fetchall():
        hashes[run_id].add(row_hash)
    estimates = queries.approx_result_overlap(spark, folders[data]).collect()
    assert sorted(row[:2] for row in estimates) == list(combinations(sorted(hashes), 2))
    for row in estimates:
        hashes_a = hashes[row.run_a]
        hashes_b = hashes[row.run_b]
        assert (row.hashes_a, row.hashes_b) == (
            approx_count(len(hashes_a)),
            approx_count(len(hashes_b)),
        )
        assert row.overlap == pytest.approx(
            len(hashes_a & hashes_b) / len(hashes_a | hashes_b), abs=0.05
        )
