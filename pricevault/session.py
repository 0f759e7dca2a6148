"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # A load runs many short jobs with similar plans, so minimize planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 18


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("pricevault").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit`` function whose jobs inherit the caller's job group and tags.

    Jobs start in submission order, so a job can safely wait for the result of an earlier one.
    Exiting the context cancels any jobs that have not started.
    """
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    try:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that small tables don't leave the cluster idle."""
    with job_pool(spark) as submit:
        return [future.result() for future in [submit(job) for job in jobs]]
