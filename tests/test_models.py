"""Tests for the models, using reference implementations, injected effects and holdout data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from runledger.models import elapsed_time, failure_risk
from runledger.models.explanations import explain_regressions
from runledger.models.load_forecast import forecast_load
from runledger.models.phases import detect_latency_phases
from runledger.models.workload_clusters import cluster_workload, write_representatives
from runledger.plans.comparison.queries import regression_explanations
from runledger.plans.estimates.queries import run_speed_effects
from runledger.plans.periods import FORECAST_START, TRAINING_CUTOFF
from runledger.plans.reports.queries import latency_change_points
from runledger.plans.statements import statement
from runledger.session import session_settings
from runledger.sources.history import read_stored_history
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    append_rows,
    execution,
    create_runs,
    sha256,
    create_table_df,
    values,
)

TRAINING_FILTER = f"planning_started < '{TRAINING_CUTOFF}'"


def user_queries(data_dir: str):
    return connect_duckdb(data_dir).sql(statement("user_queries"))


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_speed_effects_match_ten_reference_backfitting_iterations(spark, folders, data):
    valid_filter = "status = 'SUCCEEDED' AND duration_ms > 0 AND query_hash IS NOT NULL"
    pdf = (
        connect_duckdb(folders[data])
        .sql(statement("executions"))
        .filter(valid_filter)
        .df()
    )
    log_ms = np.log(pdf.duration_ms.astype(float))
    run_effect = 0.0
    for _ in range(10):
        query_effect = (
            (log_ms - run_effect)
            .groupby([pdf.protocol, pdf.query_hash])
            .transform("mean")
        )
        run_effect = (
            (log_ms - query_effect)
            .groupby([pdf.protocol, pdf.run_id])
            .transform("mean")
        )
    expected = (
        np.exp(run_effect).groupby([pdf.protocol, pdf.run_id]).agg(["size", "first"])
    )
    actual = values(
        run_speed_effects(spark, folders[data]),
        "protocol",
        "run_id",
        "executions",
        "speed_factor",
    )
    assert actual == [
        (*run, size, pytest.approx(factor, rel=1e-10))
        for run, size, factor in expected.itertuples()
    ]


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "sf0.1", "awkward"])
def test_clusters_are_compact_and_deterministic_with_one_representative_each(
    spark, folders, data, tmp_path
):
    history = read_stored_history(spark, folders[data])
    clustered_df = cluster_workload(history)
    expected = user_queries(folders[data]).filter(
        "succeeded AND query_text IS NOT NULL AND result_size >= 0 AND elapsed_us > 0"
    )
    feature_exprs = "count(*) AS num_queries, avg(elapsed_us) / 1000 AS mean_ms, avg(result_size) AS mean_size"
    assert_same_rows(
        clustered_df.drop("cluster_id", "representative"),
        expected.aggregate(f"sha256(query_text) AS query_hash, {feature_exprs}"),
    )

    pdf = clustered_df.toPandas()
    log_features = np.log1p(pdf[["num_queries", "mean_ms", "mean_size"]].to_numpy())
    labels = pdf.cluster_id.to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert sorted(pdf.cluster_id[pdf.representative]) == list(range(8))
    sq_distances = np.stack(
        [
            ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(8)
        ]
    )
    assigned_sq_distances = sq_distances[labels, np.arange(len(pdf))]
    assert (sq_distances.argmin(axis=0) == labels).mean() >= 0.95
    assert assigned_sq_distances.sum() <= (points**2).sum() / 2
    assert all(
        assigned_sq_distances[i]
        == pytest.approx(assigned_sq_distances[labels == labels[i]].min())
        for i in np.flatnonzero(pdf.representative)
    )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(cluster_workload(history), clustered_df)
    written_df = write_representatives(history, clustered_df, str(tmp_path))
    assert {sha256(text) for text in values(written_df, "query_text")} == set(
        pdf.query_hash[pdf.representative]
    )


@pytest.mark.parametrize(
    ("sizes", "clusters"),
    [([], 0), ([5, 5], 1), ([1, 2, 3] * 9, 3), ([0] * 300 + [*range(900, 907)], 8)],
)
def test_cluster_count_matches_distinct_point_count(spark, tmp_path, sizes, clusters):
    common = {
        "service": "user-query",
        "succeeded": True,
        "planning_started": at(0),
        "finished": at(1),
    }
    rows = [
        {"query_id": str(n), "query_text": str(n), "result_size": size, **common}
        for n, size in enumerate(sizes)
    ]
    for table_name in ("queries", "queries_planned", "query_results", "subqueries"):
        append_rows(tmp_path, table_name, rows)
    assert (
        len(
            set(
                values(
                    cluster_workload(read_stored_history(spark, str(tmp_path))),
                    "cluster_id",
                )
            )
        )
        == clusters
    )


@pytest.mark.parametrize(
    ("data", "allowed"), [("sf0.01", 0.9), ("sf0.1", 0.9), ("awkward", 1.5)]
)
def test_elapsed_time_model_on_holdout_period(spark, folders, tmp_path, data, allowed):
    evaluation = elapsed_time.train_and_evaluate(
        read_stored_history(spark, folders[data]), TRAINING_CUTOFF, str(tmp_path)
    )
    timed_queries = user_queries(folders[data]).filter("succeeded AND elapsed_us > 0")
    timed_queries = timed_queries.select("*, elapsed_us / 1000 AS actual_ms")
    holdout = timed_queries.filter(f"({TRAINING_FILTER}) IS NOT TRUE").select(
        "query_id, actual_ms"
    )
    assert_same_rows(evaluation.predictions.drop("predicted_ms"), holdout)

    pdf = evaluation.predictions.toPandas()
    metrics = evaluation.quality.first()
    (baseline_ms,) = (
        timed_queries.filter(TRAINING_FILTER)
        .aggregate("geomean(actual_ms)")
        .fetchall()[0]
    )
    errors = [
        np.sqrt(np.mean(np.log(prediction / pdf.actual_ms.to_numpy()) ** 2))
        for prediction in (pdf.predicted_ms.to_numpy(), baseline_ms)
    ]
    assert [metrics.log_rmse, metrics.constant_log_rmse] == pytest.approx(errors)
    assert metrics.log_rmse <= allowed * metrics.constant_log_rmse


@pytest.mark.parametrize(
    ("data", "least_auc", "bias"),
    [("sf0.01", 0.55, 0.05), ("sf0.1", 0.65, 0.03), ("awkward", 0, 1)],
)
def test_failure_risk_model_on_holdout_period(
    spark, folders, tmp_path, data, least_auc, bias
):
    evaluation = failure_risk.train_and_evaluate(
        read_stored_history(spark, folders[data]), TRAINING_CUTOFF, str(tmp_path)
    )
    holdout = user_queries(folders[data]).filter(
        f"succeeded IS NOT NULL AND NOT {TRAINING_FILTER}"
    )
    assert_same_rows(
        evaluation.predictions.drop("risk"),
        holdout.select("query_id, NOT succeeded AS failed"),
    )

    pdf = evaluation.predictions.toPandas()
    pairwise_diffs = np.subtract.outer(
        pdf.risk[pdf.failed].to_numpy(), pdf.risk[~pdf.failed].to_numpy()
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert pdf.risk.between(
        0, 1
    ).all() and evaluation.quality.first().auc == pytest.approx(auc)
    assert auc >= least_auc and abs(pdf.risk.mean() - pdf.failed.mean()) <= bias


@pytest.mark.parametrize(
    ("data", "allowed"), [("sf0.01", 0.95), ("sf0.1", 0.7), ("awkward", 5)]
)
def test_forecast_on_holdout_week(spark, folders, tmp_path, data, allowed):
    forecast = forecast_load(
        read_stored_history(spark, folders[data]), FORECAST_START, str(tmp_path)
    )
    hours_expr = f"(epoch_us(planning_started) - epoch_us(TIMESTAMPTZ '{FORECAST_START}')) / 3600e6 AS hours"
    arrivals = (
        user_queries(folders[data]).select(f"cube_name, {hours_expr}").df().dropna()
    )
    baseline_rates = (
        arrivals[arrivals.hours < 0].groupby("cube_name").size() / -arrivals.hours.min()
    )
    hourly_counts = arrivals.groupby(["cube_name", np.floor(arrivals.hours)]).size()

    pdf = forecast.predictions.orderBy("cube_name", "hour_start").toArrow().to_pandas()
    assert list(pdf.actual) == [
        hourly_counts.get((cube_name, hour), 0)
        for cube_name in baseline_rates.index
        for hour in range(168)
    ]
    assert pdf.hour_start.min() == FORECAST_START and (pdf.forecast >= 0).all()
    errors = [
        ((prediction - pdf.actual) ** 2).sum()
        for prediction in (pdf.forecast, pdf.cube_name.map(baseline_rates))
    ]
    assert list(forecast.quality.first()[1:]) == pytest.approx(errors)
    assert errors[0] <= allowed * errors[1]


def test_phase_detection_finds_latency_shifts_and_ignores_query_mix(spark):
    rng, rows = random.Random(4), []
    for run_id, factors in (
        ("shifting", (2.5, 1, 1, 1, 3)),
        *((f"calm {n}", (1,) * 5) for n in range(6)),
    ):
        for second in range(1_000):
            # The query mix shifts to much slower queries in the second half of every run.
            base_ms = rng.choice([100, 300] if second < 500 else [300, 9_000])
            duration = int(
                base_ms * factors[second // 200] * rng.lognormvariate(0, 0.3)
            )
            rows.append(
                execution(
                    run_id,
                    second,
                    query_hash=str(base_ms),
                    start_ms=second * 1_000,
                    duration_ms=duration,
                )
            )
    phases_df = detect_latency_phases(create_runs(spark, xmla_headers=rows))
    assert values(phases_df, "run_id", "start_ms", "end_ms", "label") == [
        *((f"calm {n}", 0, 1_000_000, "steady") for n in range(6)),
        ("shifting", 0, 200_000, "warm_up"),
        ("shifting", 200_000, 800_000, "steady"),
        ("shifting", 800_000, 1_000_000, "saturation"),
    ]


@pytest.mark.parametrize(
    ("steps", "step_s", "every_s"), [(10, 100, 5), (10, 333, 1), (70, 400, 20)]
)
def test_detects_one_phase_per_ramp_step_and_one_for_constant_latency(
    spark, steps, step_s, every_s
):
    rows = [
        execution(
            run_id,
            second,
            start_ms=second * 1_000,
            duration_ms=int(100 * growth ** (second // step_s)),
        )
        for run_id, growth in (("ramp", 1.6), ("flat", 1))
        for second in range(0, steps * step_s, every_s)
    ]
    (_, flat_start), *ramp_phases = values(
        detect_latency_phases(create_runs(spark, xmla_headers=rows)),
        "run_id",
        "start_ms",
    )
    assert flat_start == 0
    assert ramp_phases == [
        ("ramp", pytest.approx(step * step_s * 1_000, abs=20_000))
        for step in range(steps)
    ]


def test_training_reports_convergence_status(spark, folders, tmp_path, caplog):
    history = read_stored_history(spark, folders["sf0.01"])
    for max_iter, converged in ((2, False), (500, True)):
        evaluation = failure_risk.train_and_evaluate(
            history, at(0), str(tmp_path / str(max_iter)), max_iterations=max_iter
        )
        assert values(evaluation.quality, "converged") == [converged]
    cluster_workload(history, max_iterations=1)
    assert "had not converged" in caplog.text


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_phases_cover_all_successful_executions_with_positive_duration(
    spark, folders, data
):
    executions = (
        connect_duckdb(folders[data])
        .sql(statement("executions"))
        .filter("status = 'SUCCEEDED' AND duration_ms > 0")
    )
    totals_df = (
        latency_change_points(spark, folders[data])
        .groupBy("protocol", "run_id")
        .sum("executions")
    )
    assert_same_rows(
        totals_df.toDF("protocol", "run_id", "n"),
        executions.aggregate("protocol, run_id, count(*) AS n"),
    )


def test_explanations_match_injected_root_causes(spark):
    rng, rows = random.Random(5), []
    for run_id in ("a", "b", "all slower"):
        for number in range(1_500):
            query_id = rng.randrange(10)
            num_users = rng.choice([1, 50])
            test_name = rng.choice(["smoke", "soak"])
            is_slow = run_id == "all slower" or (
                run_id == "b" and query_id < 3 and num_users == 50
            )
            is_failed = run_id == "b" and rng.random() < (
                0.3 if test_name == "soak" else 0.01
            )
            attributes = {
                "query_hash": str(query_id),
                "source_query_id": str(query_id),
                "concurrent_users": num_users,
                "test_name": test_name,
            }
            outcome = {
                "duration_ms": 300 if is_slow else 100,
                "status": "FAILED" if is_failed else "SUCCEEDED",
            }
            rows.append(execution(run_id, number, **attributes, **outcome))
    subqueries = [
        (str(n), f"SELECT 1 FROM wh.own_{n} JOIN {'wh.stale' if n < 3 else 'wh.fresh'}")
        for n in range(10)
    ]
    pairs_df = create_table_df(
        spark,
        "run_pairs",
        [(1, "sql", "a", "b"), (2, "sql", "a", "all slower"), (3, "sql", "a", "a")],
    )
    explanations_df = explain_regressions(
        create_runs(spark, sql_headers=rows),
        create_table_df(spark, "subqueries", subqueries),
        pairs_df,
    )
    assert values(
        explanations_df,
        "pair_id",
        "symptom",
        "model",
        "test_name",
        "concurrent_users",
        "warehouse_table",
    ) == [
        (1, "failure", None, None, None, None),
        (1, "failure", None, "soak", None, None),
        (1, "slowdown", None, None, 50, "wh.stale"),
        (2, "slowdown", None, None, None, None),
    ]


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_explanations_count_each_failure_once(spark, folders, data):
    failure_counts = connect_duckdb(folders[data]).sql(
        f"SELECT pair_id, count(DISTINCT run_key) AS n FROM ({statement('failed_queries')}) "
        "JOIN run_pairs USING (pair_id) WHERE run_id = run_b GROUP BY ALL"
    )
    explanations_df = regression_explanations(spark, folders[data]).where(
        "symptom = 'failure'"
    )
    assert_same_rows(
        explanations_df.groupBy("pair_id").sum("affected").toDF("pair_id", "n"),
        failure_counts,
    )
