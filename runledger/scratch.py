"""Durable intermediate results, kept in the folder that the cluster names in ``spark.checkpoint.dir``.

Everything here lies on shared storage, so losing an executor never loses an intermediate result.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from runledger import filesystem
from runledger.session import is_local_mode

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, use a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="runledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, under the active ``scratch_scope`` or else the application id."""
    parent_dir = (
        _SCOPE.get()
        or f"{shared_folder(spark)}/runledger-{spark.sparkContext.applicationId}"
    )
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in a ``with`` block when it succeeds. They must not be read afterwards."""
    scope_dir = new_scratch_path(spark, "scope")
    with filesystem.own_folder(spark, scope_dir):
        token = _SCOPE.set(scope_dir)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def stage(
    df: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize ``df`` as a Parquet table and read it back.

    Useful for wide or large results: downstream steps benefit from column pruning, and the planner knows the
    table's actual size when choosing a join strategy. The table is read with the ``spark`` session, if given.
    ``options`` are passed to the Parquet writer.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, preserving its partitioning."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
