"""Reading the input tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tutorlake.session import work_location


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


#: Whether Spark deletes a job's shuffle files when the job ends, instead of when their plan is garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The most bytes of rows that Spark hands to Python at once. A task holds several copies of them, inside and outside the JVM.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCHES = 4 << 20


def keep(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    This cuts the lineage: when an executor is lost, later steps reread the
    files instead of computing the table again. The shuffle files behind it are freed.
    With `batch_bytes`, Python functions get the rows in batches of about that size at most.
    """
    spark = df.sparkSession
    path = work_location(spark, name)
    settings = {_FREE_SHUFFLES: "true"} | ({} if batch_bytes is None else {_BATCH_BYTES: str(batch_bytes)})
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
