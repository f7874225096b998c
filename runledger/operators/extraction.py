"""Extract a replayable workload from query history."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
    substring,
    when,
)

from runledger.functions.digests import digest
from runledger.functions.numbers import weighted_mean
from runledger.functions.query_text import (
    AGGREGATE_PATTERN,
    is_housekeeping,
    uses_aggregate,
)
from runledger.functions.times import MICROS_PER_SECOND
from runledger.operators.history import (
    LOOKBACK_DAYS,
    join_history,
    aggregate_plans_by_query,
    aggregate_results_by_query,
    started_within,
    aggregate_subqueries_by_query,
)
from runledger.schemas import SQL, USER_SERVICE, XMLA
from runledger.sources.history import History

_QUERY_DEDUP_KEYS = ("query_language", "inbound_text", "cube_name", "project_id")
_NAME_HASH_LENGTH = 20


@dataclass(frozen=True)
class Edition:
    """Settings that vary by server edition: the SQL language code and the length that query text must exceed."""

    sql_language: str
    min_length: int


STANDARD = Edition(sql_language="sql", min_length=1)
INSTALLER = Edition(sql_language="installer_sql", min_length=100)
EDITIONS = {"standard": STANDARD, "installer": INSTALLER}


@dataclass(frozen=True)
class ReplayRules:
    """Criteria for selecting historical queries to replay.

    Testers can add custom filters: ``excluded_prefixes`` for the query text, and a Spark SQL ``condition`` over
    ``elapsed_us`` and the columns of ``queries``, ``queries_planned`` and ``query_results``. Queries for which
    the condition is null are excluded.
    """

    as_of: datetime
    edition: Edition = STANDARD
    days: int = LOOKBACK_DAYS
    min_count: int = 1
    aggregate_pattern: str = AGGREGATE_PATTERN
    excluded_prefixes: tuple[str, ...] = ()
    condition: str = "true"

    def tester_accepts(self) -> Column:
        predicates = (
            ~col("query_text").startswith(prefix) for prefix in self.excluded_prefixes
        )
        return reduce(operator.and_, predicates, expr(self.condition))

    def known_language(self) -> Column:
        return col("query_language").isin(self.edition.sql_language, XMLA)

    def recent(self) -> Column:
        return started_within(self.as_of, self.days)

    def long_enough(self) -> Column:
        return length("query_text") > self.edition.min_length


def filter_replayable(
    history: History, models: DataFrame, rules: ReplayRules
) -> DataFrame:
    """Return recent, successful user queries on the models listed in the ``model`` column of ``models``.

    The output schema matches that of ``join_history``.
    """
    filtered = history.where(
        queries=rules.known_language()
        & rules.long_enough()
        & ~is_housekeeping(col("query_text")),
        query_results=col("succeeded"),
        queries_planned=rules.recent(),
    )
    plans = filtered.queries_planned.join(
        models, col("cube_name") == col("model"), "left_semi"
    )
    joined = join_history(
        filtered.with_tables(queries_planned=plans), rules.aggregate_pattern
    )
    return joined.where(rules.tester_accepts())


def summarize_workload(replayable: DataFrame, min_count: int = 1) -> DataFrame:
    """Aggregate executions into one row per distinct query.

    Counts and means are weighted by each execution's join fan-out (``combinations``), which is usually its
    subquery count; use ``summarize_per_execution`` for unweighted statistics. The query ID and outbound text
    are independent maxima and may come from different executions.
    """
    weight = col("combinations")
    return (
        replayable.withColumnRenamed("query_text", "inbound_text")
        .groupBy("service", *_QUERY_DEDUP_KEYS)
        .agg(
            F.max("query_id").alias("source_query_id"),
            F.max("outbound_text").alias("outbound_text"),
            F.sum(weight).alias("num_times"),
            (weighted_mean(col("elapsed_us"), weight) / MICROS_PER_SECOND).alias(
                "elapsed_time_in_seconds"
            ),
            weighted_mean(col("result_size"), weight).alias("avg_result_size"),
        )
        .where(col("num_times") >= min_count)
    )


def flag_aggregate_use(
    workload: DataFrame, pattern: str = AGGREGATE_PATTERN
) -> DataFrame:
    """Add a ``used_agg`` flag for whether the single retained outbound text references a pre-aggregated table."""
    return workload.withColumn(
        "used_agg", uses_aggregate(col("outbound_text"), pattern)
    )


def extract_workload(
    history: History, models: DataFrame, rules: ReplayRules
) -> DataFrame:
    """Extract one row per distinct replayable query, covering all models and both protocols in a single pass."""
    workload = summarize_workload(
        filter_replayable(history, models, rules), rules.min_count
    )
    return flag_aggregate_use(workload, rules.aggregate_pattern).select(
        "service",
        "query_language",
        "inbound_text",
        "source_query_id",
        "outbound_text",
        "cube_name",
        "project_id",
        "used_agg",
        "num_times",
        "elapsed_time_in_seconds",
        "avg_result_size",
    )


def name_queries(workload: DataFrame) -> DataFrame:
    """Assign query names and convert an extracted workload to the query file schema.

    Names are derived from a hash of the query text and project ID, so they are stable across extractions.
    """
    name_hash = digest(concat_ws(":", digest("inbound_text"), "project_id"))
    return workload.select(
        col("cube_name").alias("model"),
        protocol_for_language(col("query_language")).alias("protocol"),
        concat(lit("Q-"), substring(name_hash, 1, _NAME_HASH_LENGTH)).alias(
            "query_name"
        ),
        "source_query_id",
        col("inbound_text").alias("query_text"),
    )


def protocol_for_language(language: Column) -> Column:
    """Map a query language to its replay protocol, or to null if the language is unknown."""
    sql_languages = [edition.sql_language for edition in EDITIONS.values()]
    return when(language == XMLA, XMLA).when(language.isin(sql_languages), SQL)


def summarize_per_execution(
    history: History, models: DataFrame, rules: ReplayRules
) -> DataFrame:
    """Summarize the workload with executions weighted equally. Only ``num_times`` includes subquery fan-out."""
    summary = (
        filter_replayable(history, models, rules)
        .withColumnRenamed("query_text", "inbound_text")
        .groupBy(*_QUERY_DEDUP_KEYS)
        .agg(
            count("*").alias("num_executions"),
            F.sum("combinations").alias("num_times"),
            count_if("any_aggregate").alias("agg_executions"),
            (avg("elapsed_us") / MICROS_PER_SECOND).alias("elapsed_time_in_seconds"),
            avg("result_size").alias("avg_result_size"),
            F.max("query_id").alias("source_query_id"),
        )
    )
    return summary.select("source_query_id", *summary.drop("source_query_id").columns)


def explain_exclusions(
    history: History, models: DataFrame, rules: ReplayRules
) -> DataFrame:
    """Count all historical queries by the first rule that excludes them from the workload."""
    # Evaluate the text predicates and hash before joining to avoid shuffling the query text.
    queries = history.queries.select(
        "query_id",
        "service",
        "query_language",
        rules.long_enough().alias("long_enough"),
        is_housekeeping(col("query_text")).alias("housekeeping"),
        digest("query_text").alias("query_hash"),
    )
    joined = (
        queries.join(aggregate_plans_by_query(history), "query_id", "left")
        .join(aggregate_results_by_query(history), "query_id", "left")
        .join(aggregate_subqueries_by_query(history), "query_id", "left")
        .join(
            models.select("model").distinct(), col("cube_name") == col("model"), "left"
        )
    )
    inclusion_checks = {
        "incomplete": col("plan_rows").isNotNull() & col("result_rows").isNotNull(),
        "no_subquery": col("subquery_rows").isNotNull(),
        "language": rules.known_language(),
        "too_old": rules.recent(),
        "model": col("model").isNotNull(),
        "service": col("service") == USER_SERVICE,
        "failed": col("succeeded"),
        "too_short": col("long_enough"),
        "housekeeping": ~col("housekeeping"),
    }
    exclusion_reasons = (
        when(~predicate.eqNullSafe(True), reason)
        for reason, predicate in inclusion_checks.items()
    )
    return joined.groupBy(
        "cube_name",
        "query_language",
        coalesce(*exclusion_reasons, lit("kept")).alias("reason"),
    ).agg(
        count("*").alias("num_queries"),
        count_distinct("query_hash").alias("distinct_texts"),
    )
