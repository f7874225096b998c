"""Regression mode: evaluate named queries once, and archive their statuses and hashed rows as a run."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    format_string,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    substring_index,
    timestamp_seconds,
    unhex,
    when,
)

from runledger.functions.digests import digest
from runledger.functions.numbers import floor_div
from runledger.functions.times import MILLIS_PER_SECOND
from runledger.operators.compare.pairs import create_single_pair_df
from runledger.operators.compare.results import find_unmatched_row_hashes
from runledger.operators.fingerprints import fingerprint_rows
from runledger.operators.ordered import number_staged_rows, compute_block_offsets
from runledger.operators.query_records import parse_query_files
from runledger.operators.redaction import is_redacted
from runledger.operators.relational import union_all, zero_if_null
from runledger.schemas import (
    FAILED,
    INT,
    LONG,
    REDACTED,
    SQL,
    SUCCEEDED,
    TEXT,
    build_schema,
)
from runledger.scratch import new_scratch_path
from runledger.session import run_concurrently, use_small_splits
from runledger.sources.archive import Archive, build_sql_logs
from runledger.sources.split_table import rebalance_by_partition
from runledger.sources.tables import DIGEST_CODEC, create_local_df, table_path

TEST_NAME = "regression snapshot"

_OUTCOME_SCHEMA = build_schema(
    position=INT,
    query_name=TEXT,
    source_query_id=TEXT,
    query_text=TEXT,
    start_ms=LONG,
    duration_ms=LONG,
    error=TEXT,
)
_FINGERPRINT_SCHEMA = build_schema(
    row_hash=TEXT, row_text=TEXT, task=INT, id=LONG, position=INT
)
# A query whose final stage has one task writes one file. Small row groups let it be read back in parallel.
_ROW_GROUP_BYTES = 8 * 2**20
# Logical plan classes for commands, inserts, scripts, procedure calls and dynamic statements.
_SIDE_EFFECT_PLAN_CLASSES = (
    "plans.logical.Command",
    "plans.logical.ParsedStatement",
    "plans.logical.InsertIntoDir",
    "plans.logical.CompoundBody",
    "plans.logical.ExecutableDuringAnalysis",
    "analysis.UnresolvedExecuteImmediate",
)


class NotAQueryError(ValueError):
    """Raised when a SQL statement could modify data or session state."""


@dataclass(frozen=True)
class NamedQuery:
    """A named Spark SQL query. If ``result`` is set, it is evaluated instead and ``text`` only identifies the query."""

    name: str
    text: str
    source_query_id: str | None = None
    result: DataFrame | None = None


def iter_named_queries(files: DataFrame) -> Iterator[NamedQuery]:
    """Yield queries from query files in order. Raises on a rejected record so that no query is silently skipped."""
    for record in (
        parse_query_files(files).orderBy("file_name", "position").toLocalIterator()
    ):
        if record.reason:
            raise ValueError(
                f"Record {record.position} of {record.file_name} is not a query: {record.reason}."
            )
        yield NamedQuery(record.query_name, record.query_text, record.source_query_id)


def create_sql_session(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> SparkSession:
    """Create a separate session for replaying SQL, with the given tables in ``data_dir`` registered as temp views.

    Double-quoted identifiers are enabled because BI tools quote names that way.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.ansi.enabled", "true")
    session.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    for name in tables:
        session.read.parquet(table_path(data_dir, name)).createTempView(name)
    return session


def take_snapshot(
    archive: Archive,
    queries: Sequence[NamedQuery],
    run_id: str,
    model: str,
    model_settings: DataFrame | None = None,
    session: SparkSession | None = None,
) -> DataFrame:
    """Evaluate the queries in order and archive them as a run, overwriting any SQL run with the same id.

    SQL runs in ``session``, which defaults to the archive's. A query fails only if it raises an error, and never
    affects later queries: non-query statements, such as DROP or INSERT, fail without being executed. Returns a
    summary per query, read from the stored run.
    """
    spark = archive.spark
    redacted = model_settings is None or is_redacted(model, model_settings)
    scratch_dir = new_scratch_path(spark, "results")
    outcomes = []
    for position, query in enumerate(queries, start=1):
        start_ms = int(time.time() * MILLIS_PER_SECOND)
        timer_start = time.perf_counter()
        error = _capture_fingerprints(
            session or spark, query, redacted, f"{scratch_dir}/position={position}"
        )
        duration_ms = int((time.perf_counter() - timer_start) * MILLIS_PER_SECOND)
        outcomes.append(
            (
                position,
                query.name,
                query.source_query_id,
                query.text,
                start_ms,
                duration_ms,
                error,
            )
        )

    fingerprints = _read_fingerprints(
        spark,
        scratch_dir,
        [position for position, *_, error in outcomes if error is None],
    )
    block_offsets = compute_block_offsets(fingerprints, by="position", block="task")
    row_counts = block_offsets.groupBy("position").agg(
        F.sum("size").alias("rows_returned")
    )
    executions = _build_executions(
        create_local_df(spark, outcomes, _OUTCOME_SCHEMA), run_id, model
    )
    headers = executions.join(row_counts, "position", "left").withColumns(
        zero_if_null("rows_returned")
    )
    details = number_staged_rows(
        fingerprints, "rownumber", "position", "task", block_offsets
    ).join(executions, "position")
    run = create_local_df(spark, [(run_id,)], build_schema(run_id=TEXT))
    rows_by_table = {
        "sql_details": details,
        "sql_logs": build_sql_logs(headers, details),
    }
    with use_small_splits(spark):
        run_concurrently(
            spark,
            *(
                partial(archive.replace_runs, name, rows, run)
                for name, rows in rows_by_table.items()
            ),
        )
    archive.replace_runs(
        "sql_headers", rebalance_by_partition(headers, ["run_id"]), run
    )
    return _summarize_snapshot(archive, run_id)


def _capture_fingerprints(
    spark: SparkSession, query: NamedQuery, redacted: bool, path: str
) -> str | None:
    """Write a query's row fingerprints to ``path``, or return its error message. Redacted values are never stored."""
    ordering_columns = {
        "task": spark_partition_id(),
        "id": monotonically_increasing_id(),
    }
    redactions = {"row_text": lit(REDACTED)} if redacted else {}
    try:
        fingerprints = fingerprint_rows(
            _run_read_only_query(spark, query.text)
            if query.result is None
            else query.result
        )
        writer = (
            fingerprints.withColumns(ordering_columns | redactions)
            .drop("row")
            .write.option("parquet.block.size", _ROW_GROUP_BYTES)
        )
        writer.parquet(path, compression=DIGEST_CODEC)
    except (PySparkException, Py4JJavaError, NotAQueryError) as exc:
        return str(exc).strip() or type(exc).__name__
    return None


def _run_read_only_query(spark: SparkSession, query_text: str) -> DataFrame:
    """Run a query after checking its parsed plan for side effects, since ``spark.sql`` executes commands eagerly."""
    side_effect_classes = [
        spark._jvm.java.lang.Class.forName(f"org.apache.spark.sql.catalyst.{name}")
        for name in _SIDE_EFFECT_PLAN_CLASSES
    ]
    nodes = [_parse_plan(spark, query_text)]
    for node in nodes:
        if any(plan_class.isInstance(node) for plan_class in side_effect_classes):
            raise NotAQueryError(
                f"Only queries are evaluated, and this text holds a {node.nodeName()}."
            )
        nodes += (
            node.children().apply(index) for index in range(node.children().size())
        )
    return spark.sql(query_text)


def _parse_plan(spark: SparkSession, query_text: str) -> JavaObject:
    """Parse SQL into a logical plan, temporarily activating ``spark`` because the parser uses the active session's config."""
    session_class = spark._jvm.org.apache.spark.sql.SparkSession
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        return spark._jsparkSession.sessionState().sqlParser().parsePlan(query_text)
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def _read_fingerprints(
    spark: SparkSession, base_path: str, positions: Sequence[int]
) -> DataFrame:
    if not positions:
        return create_local_df(spark, [], _FINGERPRINT_SCHEMA)
    paths = (f"{base_path}/position={position}" for position in positions)
    return (
        spark.read.schema(_FINGERPRINT_SCHEMA)
        .option("basePath", base_path)
        .parquet(*paths)
    )


def _build_executions(outcomes: DataFrame, run_id: str, model: str) -> DataFrame:
    """Convert query outcomes to execution records for a single simulated user."""
    end_ms = col("start_ms") + col("duration_ms")
    single_user = lit(1).cast("long")
    return outcomes.withColumns(
        {
            "run_key": concat(lit(run_id), format_string(":%010d", "position")),
            "run_id": lit(run_id),
            "model": lit(model),
            "query_hash": digest("query_text"),
            "status": when(col("error").isNull(), SUCCEEDED).otherwise(FAILED),
            "session_id": single_user,
            "ts": timestamp_seconds(floor_div(end_ms, MILLIS_PER_SECOND)),
            "end_ms": end_ms,
            "test_name": lit(TEST_NAME),
            "concurrent_users": single_user,
        }
    )


def _summarize_snapshot(archive: Archive, run_id: str) -> DataFrame:
    run = archive.runs([run_id])
    row_counts = run.sql_details.groupBy("run_key").agg(
        count("*").alias("rows_returned"),
        count_distinct(unhex("row_hash")).alias("distinct_row_hashes"),
    )
    summary = run.sql_headers.drop("rows_returned").join(row_counts, "run_key", "left")
    return summary.withColumns(
        zero_if_null("rows_returned", "distinct_row_hashes")
    ).select(
        "query_name",
        "run_id",
        substring_index("run_key", ":", -1).cast("int").alias("position"),
        "query_hash",
        "status",
        "error",
        "rows_returned",
        "distinct_row_hashes",
        "duration_ms",
    )


def diff_snapshots(
    archive: Archive,
    name: str,
    before: DataFrame,
    after: DataFrame,
    model: str,
    run_ids: tuple[str, str] = ("before", "after"),
) -> DataFrame:
    """Archive two versions of a result as redacted runs, and return each ``row`` whose hash is on only one ``side``.

    The diff is computed from the stored hashes alone; the input DataFrames only supply the values to display.
    """
    versions = list(zip(("before", "after"), run_ids, (before, after)))
    for _, run_id, result in versions:
        take_snapshot(archive, [NamedQuery(name, name, result=result)], run_id, model)
    unmatched = find_unmatched_row_hashes(
        archive.runs(run_ids).sql_details,
        create_single_pair_df(archive.spark, SQL, *run_ids),
    )
    fingerprints = union_all(
        fingerprint_rows(result).select(
            lit(side).alias("side"), lit(run_id).alias("run_id"), "row", "row_hash"
        )
        for side, run_id, result in versions
    )
    return fingerprints.join(unmatched, ["run_id", "row_hash"], "left_semi").select(
        "side", "row", "row_hash"
    )
