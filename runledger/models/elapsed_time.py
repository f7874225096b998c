"""Predict query duration with ridge regression on log elapsed time."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, exp, lit, log, log1p, sqrt

from runledger.functions.times import MICROS_PER_MILLI
from runledger.models.features import (
    MAX_ITERATIONS,
    QUERY_FEATURES,
    Evaluation,
    fit_and_save,
    split_by_cutoff,
    with_convergence,
    with_query_features,
)
from runledger.operators.history import aggregate_subqueries_by_query
from runledger.scratch import stage
from runledger.sources.history import History

FEATURES = (*QUERY_FEATURES, "any_aggregate", "fan_out")
# Roughly the number of executions needed for a query text's own timings to outweigh those of its template.
_PRIOR_WEIGHT = 3.0


def build_elapsed_time_examples(history: History) -> DataFrame:
    """Return ``FEATURES`` and ``actual_ms`` for successful user queries with a positive elapsed time."""
    return (
        with_query_features(history.where(query_results=col("succeeded")))
        .where(col("elapsed_us") > 0)
        .join(aggregate_subqueries_by_query(history), "query_id", "left")
        .withColumn("fan_out", log1p(coalesce("subquery_rows", lit(0))))
        .select(
            "query_id",
            "planning_started",
            (col("elapsed_us") / MICROS_PER_MILLI).alias("actual_ms"),
            *FEATURES,
        )
    )


def predict(model: PipelineModel, queries: DataFrame) -> DataFrame:
    """Add ``predicted_ms`` to ``queries``, which must contain the ``FEATURES`` columns."""
    return model.transform(queries).select(
        *queries.columns, exp("prediction").alias("predicted_ms")
    )


def train_and_evaluate(
    history: History,
    cutoff: datetime,
    output: str,
    max_iterations: int = MAX_ITERATIONS,
) -> Evaluation:
    """Train on queries before ``cutoff``, save ``elapsed_time_model`` and evaluate it on the remaining queries."""
    train_df, test_df = split_by_cutoff(
        stage(build_elapsed_time_examples(history)), cutoff
    )
    train_df = train_df.withColumn("label", log("actual_ms"))
    estimator = LinearRegression(maxIter=max_iterations)
    model = fit_and_save(
        train_df, FEATURES, estimator, _PRIOR_WEIGHT, f"{output}/elapsed_time_model"
    )
    predictions = predict(model, test_df).select(
        "query_id", "actual_ms", "predicted_ms"
    )
    (mean_label,) = train_df.agg(avg("label")).first()
    metrics = predictions.agg(
        count("*").alias("queries"),
        _log_rmse(log("predicted_ms")).alias("log_rmse"),
        _log_rmse(lit(mean_label)).alias("constant_log_rmse"),
    )
    return Evaluation(predictions, with_convergence(metrics, model)).store(
        output, "elapsed_time"
    )


def _log_rmse(predicted_log: Column) -> Column:
    return sqrt(avg((predicted_log - log("actual_ms")) ** 2))
