"""Scratch space on shared storage, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricevault.sources.files import Folder

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_application_dirs: dict[tuple[str, str], str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the application exits."""
    shared_dir = get_shared_dir(spark)
    cache_key = spark.sparkContext.applicationId, shared_dir
    if cache_key not in _application_dirs:
        _application_dirs[cache_key] = Folder(spark, shared_dir).make_temporary()
    return f"{_application_dirs[cache_key]}/{prefix}-{uuid4().hex}"


def write_measured(
    rows: DataFrame, path: str, *partition_by: str, **metric_exprs: str
) -> dict[str, Any]:
    """Write rows to a new Parquet folder, computing the SQL aggregates in ``metric_exprs`` during the write."""
    observation = Observation()
    if metric_exprs:
        rows = rows.observe(
            observation,
            *[F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()],
        )
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get if metric_exprs else {}


def materialize_measured(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the values of the SQL aggregates in ``metric_exprs``."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    metrics = write_measured(rows, path, **metric_exprs)
    return spark.read.schema(rows.schema).parquet(path), metrics


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and read it back from shared storage.

    This truncates the lineage like a checkpoint, but also gives downstream plans column pruning
    and accurate size statistics for choosing a join strategy.
    """
    return materialize_measured(rows)[0]
