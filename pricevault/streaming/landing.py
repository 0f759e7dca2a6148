"""Read landing folders as streams and replay stored tables through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pricevault.schemas import Table
from pricevault.sources.files import UNLIMITED_FILE_AGE, Folder
from pricevault.sources.scratch import new_scratch_path


def read_landing(
    spark: SparkSession, landing_dir: str, table: Table, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the table's declared schema.

    With ``batch_bytes``, a backlog is read in batches of about that size, oldest files first. The file
    age limit is disabled because Spark by default skips files a week older than the newest one.
    """
    reader = spark.readStream.schema(table.ddl).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(str(landing_dir))


def assign_deliveries_by_range(
    df: DataFrame, range_col: str, num_deliveries: int = 3
) -> Column:
    """Assign each row a delivery number by bucketing a numeric column into equal-width ranges."""
    min_value, max_value = (
        df.agg(agg_fn(range_col).cast("double")).scalar() for agg_fn in (F.min, F.max)
    )
    return F.least(
        F.width_bucket(F.col(range_col), min_value, max_value, num_deliveries),
        F.lit(num_deliveries),
    )


def replay(
    df: DataFrame,
    table: Table,
    delivery_key: Column,
    job: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay all rows of a stored table through a streaming job, to backfill its store or test a restart.

    Rows with the same ``delivery_key`` land together as one micro-batch, in lexicographic key
    order. Halfway through, the job is stopped and restarted from its checkpoint.
    """
    spark = df.sparkSession
    scratch_dir = Folder(spark, new_scratch_path(spark, "replay"))
    df.withColumn("delivery", delivery_key).write.parquet(
        scratch_dir / "waiting", partitionBy="delivery"
    )
    partitions = [
        name for name in scratch_dir.list("waiting") if name.startswith("delivery=")
    ]
    landing_dir = scratch_dir.make("landing")
    midpoint = (len(partitions) + 1) // 2
    for run_partitions in (partitions[:midpoint], partitions[midpoint:]):
        query = job(read_landing(spark, landing_dir, table)).start()
        try:
            for name in run_partitions:
                scratch_dir.rename(
                    f"waiting/{name}", f"landing/{name.replace('=', '-')}"
                )
                query.processAllAvailable()
        finally:
            query.stop()
