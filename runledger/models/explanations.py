"""Identify the factors associated with a candidate run's slow and failed executions."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    log,
    sort_array,
    struct,
    try_divide,
    when,
)

from runledger.functions.numbers import is_slower_by
from runledger.functions.query_text import extract_warehouse_tables
from runledger.operators.compare.latency import (
    DEFAULT_THRESHOLD_PCT,
    compute_baseline_medians,
)
from runledger.operators.compare.pairs import join_pair_side
from runledger.operators.percentiles import build_histogram
from runledger.operators.relational import (
    join_group_summary,
    greatest_per_key,
    union_all,
)
from runledger.schemas import FAILED, SUCCEEDED
from runledger.scratch import checkpoint
from runledger.sources.runs import Runs

_GROUP_KEYS = ("pair_id", "symptom")
_SETTING_COLUMNS = ("model", "test_name", "concurrent_users")
_FACTORS = (*_SETTING_COLUMNS, "warehouse_table")
# Minimum log-likelihood ratio for an explanation, allowing for multiple comparisons, and the penalty per factor.
_MIN_EVIDENCE = 5.0
_PENALTY_PER_FACTOR = 2.0


def explain_regressions(
    runs: Runs,
    subqueries: DataFrame,
    pairs: DataFrame,
    top_n: int = 3,
    threshold: float = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return up to ``top_n`` factor combinations with an elevated rate for each pair and ``symptom``.

    A symptom is a candidate execution's ``failure``, or its ``slowdown`` by ``threshold`` percent relative to the
    baseline median. A null factor matches any value. ``evidence`` is the log-likelihood ratio of a separate rate for
    the combination versus a pooled rate. Explanations are selected greedily from the executions not yet covered, so
    none is redundant. A final row with all-null factors reports the unexplained remainder.
    """
    remaining = cells = checkpoint(
        _build_contingency_cells(runs, subqueries, pairs, threshold)
    )
    explanations = []
    for position in range(1, top_n + 1):
        best = checkpoint(_find_best_combination(remaining))
        explanations.append(best.withColumn("position", lit(position)))
        remaining = _exclude_covered_cells(remaining, best)
    unexplained = _aggregate_totals(remaining).where(col("affected") > 0)
    return join_group_summary(
        union_all([*explanations, unexplained]),
        _aggregate_totals(cells, "run_"),
        _GROUP_KEYS,
    ).select(
        *_GROUP_KEYS,
        "position",
        *_FACTORS,
        "executions",
        "affected",
        (col("affected") / col("executions")).alias("rate"),
        "rate_elsewhere",
        (col("affected") / col("run_affected")).alias("share_of_affected"),
        "evidence",
    )


def _build_contingency_cells(
    runs: Runs, subqueries: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Count eligible and ``affected`` executions by pair, symptom, settings and set of ``tables``."""
    status = col("status")
    symptoms = {
        "failure": when(status.isin(SUCCEEDED, FAILED), status == FAILED),
        "slowdown": when(
            status == SUCCEEDED,
            is_slower_by(col("baseline_ms"), col("duration_ms"), threshold),
        ),
    }
    query_tables = (
        subqueries.withColumn(
            "table", explode(extract_warehouse_tables(col("subquery_text")))
        )
        .groupBy(col("query_id").alias("source_query_id"))
        .agg(sort_array(collect_set("table")).alias("tables"))
    )
    query_keys = [*_SETTING_COLUMNS, "source_query_id"]
    histogram_keys = [*query_keys, "query_hash", "status"]
    executions = join_pair_side(
        runs.executions(*histogram_keys, "duration_ms"), pairs, "b"
    )
    histogram = build_histogram(executions, ["pair_id", *histogram_keys], "duration_ms")
    query_counts = (
        join_group_summary(
            histogram,
            compute_baseline_medians(runs, pairs),
            ["pair_id", "model", "query_hash"],
            "left",
        )
        .withColumns(symptoms)
        .unpivot(
            ["pair_id", *query_keys, "frequency"], list(symptoms), "symptom", "shown"
        )
        .where(col("shown").isNotNull())
        .groupBy(*_GROUP_KEYS, *query_keys)
        .agg(
            F.sum("frequency").alias("executions"),
            F.sum(col("frequency") * col("shown").cast("int")).alias("affected"),
        )
    )
    return _aggregate_totals(
        join_group_summary(query_counts, query_tables, ["source_query_id"], "left"),
        per=(*_SETTING_COLUMNS, "tables"),
    )


def _aggregate_totals(
    cells: DataFrame, prefix: str = "", per: tuple[str, ...] = ()
) -> DataFrame:
    return cells.groupBy(*_GROUP_KEYS, *per).agg(
        *(F.sum(name).alias(prefix + name) for name in ("executions", "affected"))
    )


def _find_best_combination(cells: DataFrame) -> DataFrame:
    """Return the highest-scoring factor combination with an elevated rate for each pair and symptom, if any.

    The score is the evidence minus the penalty, and must be positive.
    """
    factor_values = {name: array(name) for name in _SETTING_COLUMNS} | {
        "warehouse_table": coalesce("tables", array())
    }
    combinations = cells
    for name, values in factor_values.items():
        combinations = combinations.withColumn(
            name, explode(array_union(values, array(lit(None))))
        )

    subgroup = (col("affected"), col("executions"))
    overall = (col("all_affected"), col("all_executions"))
    complement = tuple(total - count for total, count in zip(overall, subgroup))
    penalty = _MIN_EVIDENCE + sum(
        when(col(name).isNull(), 0).otherwise(_PENALTY_PER_FACTOR) for name in _FACTORS
    )
    scored = (
        join_group_summary(
            _aggregate_totals(combinations, per=_FACTORS),
            _aggregate_totals(cells, "all_"),
            _GROUP_KEYS,
        )
        .withColumn("rate_elsewhere", try_divide(*complement))
        .withColumn(
            "evidence",
            _log_likelihood(*subgroup)
            + _log_likelihood(*complement)
            - _log_likelihood(*overall),
        )
        .withColumn("score", col("evidence") - penalty)
        .where((col("score") > 0) & (try_divide(*subgroup) > col("rate_elsewhere")))
    )
    return greatest_per_key(scored, _GROUP_KEYS, ["score", *_FACTORS])


def _log_likelihood(affected: Column, executions: Column) -> Column:
    """Return the log-likelihood of a binomial sample at its observed rate."""
    outcomes = (affected, executions - affected)
    return sum(
        when(count > 0, count * log(count / executions)).otherwise(0.0)
        for count in outcomes
    )


def _exclude_covered_cells(cells: DataFrame, best: DataFrame) -> DataFrame:
    chosen = col("chosen")
    conditions = {name: chosen[name] == col(name) for name in _SETTING_COLUMNS}
    conditions["warehouse_table"] = array_contains("tables", chosen["warehouse_table"])
    is_covered = reduce(
        operator.and_,
        (chosen[name].isNull() | condition for name, condition in conditions.items()),
        chosen.isNotNull(),
    )
    joined = join_group_summary(
        cells,
        best.select(*_GROUP_KEYS, struct(*_FACTORS).alias("chosen")),
        _GROUP_KEYS,
        "left",
    )
    return joined.where(~is_covered.eqNullSafe(True)).drop("chosen")
