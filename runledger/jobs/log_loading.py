"""Jobs that load run logs into an archive by appending records, replacing runs or upserting executions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from runledger.operators.archive_care import build_inventory
from runledger.operators.log_records import (
    MALFORMED,
    RECORD,
    split_by_archive_table,
    join_headers_and_details,
    parse_lines,
)
from runledger.operators.relational import greatest_per_key, union_all
from runledger.schemas import ARCHIVE_TABLES, LINE_LOCATION_SCHEMA, PROTOCOLS, SQL
from runledger.scratch import checkpoint, stage
from runledger.session import run_concurrently
from runledger.sources.archive import PROTOCOL_TABLES, Archive
from runledger.sources.runs import HEADER_TABLE, RUN_KEY_COLUMNS
from runledger.sources.split_table import PartitionedTable

# Testers reuse log file names for new runs, so the record key needs the execution as well as the file and line.
_RECORD_KEY_COLUMNS = ["run_id", "run_key", *LINE_LOCATION_SCHEMA.names]
_VERSION_ORDER = ["ts", *LINE_LOCATION_SCHEMA.names]


class ChangedRecordsError(ValueError):
    """Raised when a log was rewritten after it had been archived."""


def parse_for_loading(
    lines: DataFrame,
    protocols: Sequence[str] = PROTOCOLS,
    keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse and stage the records and malformed lines of the given protocols, once for all target tables."""
    parsed = parse_lines(lines, keys).where(col("protocol").isin(*protocols))
    text_if_malformed = when(col("kind") == MALFORMED, col("line"))
    return stage(
        parsed.withColumn("line", text_if_malformed).drop(
            "message", "level", "logger", "source_line"
        )
    )


def runs_per_file(parsed: DataFrame) -> DataFrame:
    """Return the first line number and record count for each run in each log file."""
    return (
        parsed.where(col("kind") == RECORD)
        .groupBy("log_file", *RUN_KEY_COLUMNS)
        .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("records"))
    )


def insert_new_records(
    archive: Archive, parsed: DataFrame, protocols: Sequence[str] = PROTOCOLS
) -> DataFrame:
    """Insert records that are not yet archived, and return the runs found in each file.

    Nothing is overwritten: a run's files may be loaded incrementally, and rerunning a completed or interrupted load
    inserts only the missing records. If a log was rewritten, so that a record differs from the one archived from the
    same file and line, ``ChangedRecordsError`` is raised before anything is written.
    """
    tables = _route_records_to_tables(archive, parsed, protocols)
    run_concurrently(
        archive.spark,
        *(partial(_require_unchanged_records, table, rows) for table, rows in tables),
    )
    _write_tables(archive, parsed, tables, _insert_missing_rows)
    return runs_per_file(parsed)


def append_records(archive: Archive, parsed: DataFrame, maybe_stored: bool) -> None:
    """Append records. The archive is read only if ``maybe_stored`` is set, to skip records it already contains."""
    write_fn = _insert_missing_rows if maybe_stored else PartitionedTable.append
    _write_tables(
        archive, parsed, _route_records_to_tables(archive, parsed, PROTOCOLS), write_fn
    )


def overwrite_runs(archive: Archive, parsed: DataFrame) -> DataFrame:
    """Overwrite each logged run with its parsed records, and return those runs."""
    logged_runs = checkpoint(_get_logged_runs(parsed))
    rows_by_table = split_by_archive_table(parsed)
    replace_tasks = (
        partial(
            archive.replace_runs,
            name,
            rows_by_table[name],
            logged_runs.where(col("protocol") == protocol),
        )
        for protocol, names in PROTOCOL_TABLES.items()
        for name in names
    )
    run_concurrently(
        archive.spark,
        partial(_quarantine_malformed_lines, archive, parsed),
        *replace_tasks,
    )
    return logged_runs


def replace_runs(archive: Archive, parsed: DataFrame) -> DataFrame:
    """Overwrite each logged run with its parsed records. All of a run's files must be loaded together.

    Returns the archive's inventory, with each run's ``origin``: kept, replaced or added.
    """
    archived = (
        archive.runs()
        .records("run_id")
        .select(*RUN_KEY_COLUMNS, lit("replaced").alias("origin"))
        .distinct()
    )
    origins = checkpoint(
        _get_logged_runs(parsed)
        .join(archived, list(RUN_KEY_COLUMNS), "left")
        .fillna({"origin": "added"})
    )
    overwrite_runs(archive, parsed)
    return (
        build_inventory(archive.runs())
        .join(origins, list(RUN_KEY_COLUMNS), "left")
        .fillna({"origin": "kept"})
        .select(
            "table_name", "run_id", "origin", "row_count", "run_keys", "failed_rows"
        )
    )


def upsert_executions(archive: Archive, parsed: DataFrame) -> DataFrame:
    """Upsert logged headers into the archive by run key, rewriting only the affected runs.

    The latest version is kept. On timestamp ties, a header from a log takes precedence over one from another source,
    and remaining ties go to the later file and line, so load order doesn't matter. Returns every stored execution
    with its ``action``: inserted, updated or kept.
    """
    rows = split_by_archive_table(parsed)
    upsert_tasks = (
        partial(_upsert_headers, archive, protocol, rows[name])
        for protocol, name in HEADER_TABLE.items()
    )
    _, *merged = run_concurrently(
        archive.spark,
        partial(_quarantine_malformed_lines, archive, parsed),
        *upsert_tasks,
    )
    return union_all(merged)


def register_views(archive: Archive) -> None:
    """Register the archive's tables as temp views, plus ``sql_joined``, which joins SQL headers to their details."""
    tables = {name: archive.table(name).read() for name in ARCHIVE_TABLES}
    tables["sql_joined"] = join_headers_and_details(
        tables["sql_headers"], tables["sql_details"]
    )
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _upsert_headers(archive: Archive, protocol: str, logged: DataFrame) -> DataFrame:
    table_name = HEADER_TABLE[protocol]
    table = archive.table(table_name)
    version = struct(*_VERSION_ORDER)
    stored_versions = (
        table.read()
        .groupBy("run_key")
        .agg(
            F.max(version).alias("stored_version"),
            collect_set("run_id").alias("stored_in"),
        )
    )
    is_new = col("stored_version").isNull()
    upserts = stage(
        greatest_per_key(logged, ["run_key"], _VERSION_ORDER)
        .join(stored_versions, "run_key", "left")
        .where(is_new | (version >= col("stored_version")))
        .withColumn("action", when(is_new, "inserted").otherwise("updated"))
    )
    # A new version may have a different run id, in which case its previous run must be rewritten too.
    affected_run_ids = concat(array("run_id"), coalesce("stored_in", array()))
    affected_runs = checkpoint(
        upserts.select(explode(affected_run_ids).alias("run_id")).distinct()
    )
    unchanged = table.read_parts(affected_runs).join(upserts, "run_key", "left_anti")
    archive.rewrite_runs(
        table_name,
        unchanged.unionByName(upserts.select(*unchanged.columns)),
        affected_runs,
    )
    if protocol == SQL:
        archive.rebuild_sql_log(affected_runs)
    return (
        greatest_per_key(table.read(), ["run_key"], _VERSION_ORDER)
        .join(upserts.select("run_key", "action"), "run_key", "left")
        .fillna({"action": "kept"})
        .withColumn("protocol", lit(protocol))
    )


def _get_logged_runs(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("kind") == RECORD).select(*RUN_KEY_COLUMNS).distinct()


def _route_records_to_tables(
    archive: Archive, parsed: DataFrame, protocols: Sequence[str]
) -> list[tuple[PartitionedTable, DataFrame]]:
    rows_by_table = split_by_archive_table(parsed)
    return [
        (archive.table(name), rows_by_table[name])
        for protocol in protocols
        for name in PROTOCOL_TABLES[protocol]
    ]


def _write_tables(
    archive: Archive,
    parsed: DataFrame,
    tables: Sequence[tuple[PartitionedTable, DataFrame]],
    write_fn: Callable[[PartitionedTable, DataFrame], None],
) -> None:
    targets = [(archive.quarantine(), _get_malformed_lines(parsed)), *tables]
    run_concurrently(
        archive.spark, *(partial(write_fn, table, rows) for table, rows in targets)
    )


def _get_malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("kind") == MALFORMED)


def _quarantine_malformed_lines(archive: Archive, parsed: DataFrame) -> None:
    _insert_missing_rows(archive.quarantine(), _get_malformed_lines(parsed))


def _with_content_hash(table: PartitionedTable, rows: DataFrame) -> DataFrame:
    """Select the table's columns and add ``content``, a null-sensitive hash of all of them."""
    hash_inputs = (
        column for name in table.schema.names for column in (col(name).isNull(), name)
    )
    return rows.select(*table.schema.names, xxhash64(*hash_inputs).alias("content"))


def _insert_missing_rows(table: PartitionedTable, rows: DataFrame) -> None:
    if not table.is_empty():
        stored = _with_content_hash(table, table.read_parts(rows))
        rows = _with_content_hash(table, rows).join(
            stored, [*LINE_LOCATION_SCHEMA.names, "content"], "left_anti"
        )
    table.append(rows)


def _require_unchanged_records(table: PartitionedTable, rows: DataFrame) -> None:
    if table.is_empty():
        return
    versions = _with_content_hash(table, table.read_parts(rows)).groupBy(
        _RECORD_KEY_COLUMNS
    )
    matched = _with_content_hash(table, rows).join(
        versions.agg(collect_set("content").alias("stored")), _RECORD_KEY_COLUMNS
    )
    changed = matched.where(~array_contains("stored", col("content")))
    count, first = changed.agg(
        F.count("*"), F.min(struct(*LINE_LOCATION_SCHEMA.names, "run_id"))
    ).first()
    if count:
        raise ChangedRecordsError(
            f"{count} records differ from those archived from the same lines, the first at {first.log_file}:"
            f"{first.line_no} in run {first.run_id!r}. Replace the runs, or merge their executions, instead of adding."
        )
