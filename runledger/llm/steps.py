"""Steps that the corpus operators share: unique ids, durable intermediate tables and size-checked joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, max_by, octet_length, struct

from runledger import filesystem
from runledger.scratch import new_scratch_path, scratch_scope
from runledger.session import session_settings

BROADCAST_SETTING = "spark.runledger.llm.broadcastBytes"

_BROADCAST_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 32
_FINISHED = "_FINISHED"
_WRITE_SETTINGS = {
    # A hot join key is split over many tasks, whatever the session's defaults.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Once a table is committed nothing can need the shuffles behind it, so their disk space is given back at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(
    rows: DataFrame, path: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute ``rows`` once into a new Parquet table, by default in the shared folder, and return the stored rows."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with session_settings(spark, _WRITE_SETTINGS):
        rows.write.options(**options or {}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_once(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """The path of the finished attempt under ``folder``. If there is none, ``write`` is given a new path to fill.

    An interrupted attempt is neither read nor removed. The intermediate tables of a finished one are removed.
    """
    for name in filesystem.list_subfolders(spark, folder):
        if filesystem.exists(spark, f"{folder}/{name}/{_FINISHED}"):
            return f"{folder}/{name}"
    path = f"{folder}/attempt-{uuid.uuid4().hex}"
    with scratch_scope(spark):
        write(path)
    filesystem.touch(spark, f"{path}/{_FINISHED}")
    return path


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what an operator returns and remove the intermediate tables that it made on the way."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, operator.__name__)
        with scratch_scope(rows.sparkSession):
            return store(operator(rows, *args, **kwargs), path)

    return run


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """The rows that have an id, one for each id: of several, that with the greatest ``content``.

    Only the id column is shuffled unless an id does repeat.
    """
    named = rows.where(col(key).isNotNull())
    if (
        named.groupBy(key).agg(count("*").alias("rows")).where(col("rows") > 1).count()
        == 0
    ):
        return named
    whole_row = struct(*(col(f"`{name}`") for name in rows.columns))
    chosen = max_by(whole_row, struct(content, whole_row.cast("string")))
    return named.groupBy(key).agg(chosen.alias("chosen")).select("chosen.*")


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``table`` that is cheap to read twice, such as a stored one.

    The table is measured first. It is broadcast if it fits ``spark.runledger.llm.broadcastBytes`` (16 MiB), and
    otherwise joined by a shuffle in which adaptive execution splits the hot keys of ``rows``.
    """
    limit = int(rows.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    size = table.agg(F.sum(row_bytes)).first()[0] or 0
    side = broadcast(table) if size <= limit else table
    return rows.join(side, [keys] if isinstance(keys, str) else list(keys), how)


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose ``doc_id`` is not among the ``rejected``."""
    return lookup(
        deduplicate_by_id(documents), rejected.select("doc_id"), "doc_id", "left_anti"
    )
