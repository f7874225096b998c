"""Predict query failure probability with logistic regression."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from runledger.models.features import (
    MAX_ITERATIONS,
    QUERY_FEATURES,
    Evaluation,
    fit_and_save,
    split_by_cutoff,
    with_convergence,
    with_query_features,
)
from runledger.operators.ordered import global_running_sum
from runledger.scratch import stage
from runledger.sources.history import History

# Prior precision (inverse variance) of a feature's effect on the log-odds.
_PRIOR_WEIGHT = 4.0


def build_labelled_examples(history: History) -> DataFrame:
    """Return ``QUERY_FEATURES`` and a ``failed`` label for user queries with a known start time and outcome."""
    labelled_history = history.where(
        query_results=col("succeeded").isNotNull(),
        queries_planned=col("planning_started").isNotNull(),
    )
    failed = (~col("succeeded")).alias("failed")
    return with_query_features(labelled_history).select(
        "query_id", "planning_started", failed, *QUERY_FEATURES
    )


def predict(model: PipelineModel, queries: DataFrame) -> DataFrame:
    """Add ``risk``, the failure probability, to ``queries``, which must contain the ``QUERY_FEATURES`` columns."""
    return model.transform(queries).select(
        *queries.columns, vector_to_array("probability")[1].alias("risk")
    )


def train_and_evaluate(
    history: History,
    cutoff: datetime,
    output: str,
    max_iterations: int = MAX_ITERATIONS,
) -> Evaluation:
    """Train on queries before ``cutoff``, save ``failure_risk_model`` and evaluate it on the remaining queries."""
    train_df, test_df = split_by_cutoff(stage(build_labelled_examples(history)), cutoff)
    train_df = train_df.withColumn("label", col("failed").cast("double"))
    estimator = LogisticRegression(family="binomial", maxIter=max_iterations)
    model = fit_and_save(
        train_df,
        QUERY_FEATURES,
        estimator,
        _PRIOR_WEIGHT,
        f"{output}/failure_risk_model",
    )
    predictions = predict(model, test_df).select("query_id", "failed", "risk")
    return Evaluation(
        predictions,
        with_convergence(compute_classification_metrics(predictions), model),
    ).store(output, "failure_risk")


def compute_classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC ``auc`` and calibration metrics.

    AUC is the probability that a failed query ranks above a successful one, with ties counted as half.
    """
    counts_by_risk = predictions.groupBy("risk").agg(
        count_if("failed").alias("failures"),
        count_if(~col("failed")).alias("successes"),
    )
    failures = col("failures")
    successes = col("successes")
    ranked = global_running_sum(counts_by_risk, "up_to_here", successes, order=["risk"])
    u_statistic = F.sum(failures * (col("up_to_here") - successes / 2))
    query_count = F.sum(failures + successes)
    return ranked.agg(
        query_count.alias("queries"),
        try_divide(
            u_statistic, F.sum(failures).cast("double") * F.sum(successes)
        ).alias("auc"),
        (F.sum(col("risk") * (failures + successes)) / query_count).alias("mean_risk"),
        (F.sum(failures) / query_count).alias("failed_share"),
    )
