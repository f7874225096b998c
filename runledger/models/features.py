"""Pre-execution query features and shared training helpers for the predictive models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, log1p, pmod, xxhash64

from runledger.functions.query_text import template
from runledger.functions.times import epoch_hour, timestamp_literal
from runledger.operators.history import user_queries
from runledger.session import run_concurrently
from runledger.sources.history import History
from runledger.sources.tables import write_table

QUERY_FEATURES = (
    "cube_name",
    "project_id",
    "query_language",
    "hour",
    "template",
    "query_hash",
    "text_size",
)
# Feature hashing keeps the model size fixed regardless of the number of distinct query texts.
NUM_HASHED_FEATURES = 2**16
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Evaluation:
    """Predictions for a holdout period and a single row of evaluation metrics."""

    predictions: DataFrame
    quality: DataFrame

    def store(self, output: str, name: str) -> Evaluation:
        """Write the ``{name}_predictions`` and ``{name}_quality`` tables and return an ``Evaluation`` backed by them."""
        writes = (
            partial(write_table, df, output, f"{name}_{suffix}")
            for suffix, df in vars(self).items()
        )
        return Evaluation(*run_concurrently(self.quality.sparkSession, *writes))


def with_query_features(history: History) -> DataFrame:
    """Return ``user_queries`` with the ``QUERY_FEATURES`` columns. The query text is dropped before the joins."""
    text = col("query_text")
    featurized = history.queries.withColumns(
        {
            "template": F.hex(xxhash64(template(text, col("query_language")))),
            "text_size": log1p(coalesce(length(text), lit(0))),
        }
    )
    hour_of_day = pmod(epoch_hour("planning_started"), lit(24)).cast("string")
    return user_queries(history.with_tables(queries=featurized)).withColumn(
        "hour", hour_of_day
    )


def split_by_cutoff(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split examples into queries that started before ``cutoff`` and all others, including null start times."""
    is_before_cutoff = (col("planning_started") < timestamp_literal(cutoff)).eqNullSafe(
        True
    )
    return examples.where(is_before_cutoff), examples.where(~is_before_cutoff)


def fit_and_save(
    train_df: DataFrame,
    features: Sequence[str],
    estimator: Estimator,
    prior_weight: float,
    path: str,
) -> PipelineModel:
    """Fit a linear estimator on hashed features and save the model to ``path``.

    The ridge penalty acts as a fixed prior on each coefficient: predictions for a rare query text shrink toward its
    template and cube effects, while a frequent text gets its own effect.
    """
    num_examples = train_df.count()
    if num_examples == 0:
        raise ValueError("No query before the cutoff is fit for training.")
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator = estimator.copy().setParams(
        regParam=prior_weight / num_examples, standardization=False, tol=1e-4
    )
    model = Pipeline(stages=[hasher, estimator]).fit(train_df)
    model.write().overwrite().save(path)
    return model


def with_convergence(metrics: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the number of training ``iterations`` and whether the fit ``converged`` before the iteration limit."""
    linear_model = model.stages[-1]
    iterations = linear_model.summary.totalIterations
    return metrics.withColumns(
        {
            "iterations": lit(iterations),
            "converged": lit(iterations < linear_model.getMaxIter()),
        }
    )
