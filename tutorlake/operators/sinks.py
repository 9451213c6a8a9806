"""Writers: partition overwrite, bucketed tables, snapshots and compact output.

``write_partitions`` replaces exactly the partitions present in the rows and
keeps the others (dynamic partition overwrite). Rows are rebalanced on the
partition columns first, so each partition is written by a few tasks and AQE
splits an oversized partition (one tenant may hold most rows) instead of
handing it to one writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tutorlake.session import work_location

SUCCESS_MARKER = "_SUCCESS"
# Partition folders hold empty text and null alike, so text they would lose is stored behind a mark.
_MARK = "~"
_LOST_TEXTS = ("", "__HIVE_DEFAULT_PARTITION__")


def _text_columns(df: DataFrame, names) -> list[str]:
    return [c for c in names if df.schema[c].dataType == T.StringType()]


def to_folder_text(df: DataFrame, partition_by) -> DataFrame:
    """``df`` with partition text as folders can hold it; ``from_folder_text`` reverses this."""
    def stored(value: Column) -> Column:
        return F.when(value.isin(*_LOST_TEXTS) | value.startswith(_MARK), F.concat(F.lit(_MARK), value)).otherwise(value)
    return df.withColumns({c: stored(F.col(c)) for c in _text_columns(df, partition_by)})


def from_folder_text(df: DataFrame, partition_by) -> DataFrame:
    """A stored table with its partition text as it was written. Filters on it still skip folders."""
    def written(value: Column) -> Column:
        return F.when(value.startswith(_MARK), F.regexp_replace(value, f"^{_MARK}", "")).otherwise(value)
    return df.withColumns({c: written(F.col(c)) for c in _text_columns(df, partition_by)})


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared work folder and return it as stored.

    Steps that repeat, or that come after a long one, then reread files instead of computing again,
    also when an executor is lost.
    """
    path = work_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_clustered(df: DataFrame, name: str, *keys: str) -> DataFrame:
    """``store`` for a table that is often joined or summed on ``keys``: its rows lie together by key, so no such step moves them again."""
    spark = df.sparkSession
    path = work_location(spark, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, *keys).write.option("path", path).bucketBy(buckets, *keys).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only its name: the files stay
    return stored


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] | list[str],
    compression: str = "snappy",
    max_records_per_file: int = 0,
) -> None:
    """Replace the partitions of ``path`` that ``df`` holds; leave the others."""
    writer = (
        to_folder_text(df, partition_by).hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy(*partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     partition_by: tuple[str, ...] = ("dt", "dn")) -> DataFrame:
    """Read a partitioned table with its declared schema (partition values stay text)."""
    table = spark.read.schema(schema).option("basePath", path).parquet(path)
    return from_folder_text(table, [c for c in partition_by if c in schema.fieldNames()])


def read_day(
    spark: SparkSession, path: str, schema: T.StructType, day: str, columns: list[str] | None = None
) -> DataFrame:
    """Chosen columns of one day of a table partitioned by ``dt``.

    The day is compared as text, so the filter prunes partition folders
    (``PartitionFilters``) and only the chosen columns are read.
    """
    stored_day = _MARK + day if day in _LOST_TEXTS or day.startswith(_MARK) else day
    table = read_partitioned(spark, path, schema, ()).where(F.col("dt") == stored_day)
    return from_folder_text(table, [c for c in ("dt", "dn") if c in table.columns]).select(*(columns or schema.fieldNames()))


def write_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    partition_by: tuple[str, ...],
    bucket_column: str,
    buckets: int = 10,
) -> None:
    """Replace a catalog table with one partitioned, bucketed and sorted on a key.

    Later joins on the bucket key read matching buckets side by side, with no
    shuffle of either input. Rows are first clustered by partition and bucket
    (Spark's bucket id is ``pmod(hash(key), buckets)``), so each partition's
    bucket is written as one file by one task instead of one file per task.
    """
    bucket_id = F.pmod(F.hash(F.col(bucket_column)), F.lit(buckets))
    (
        to_folder_text(df, partition_by).repartition(*[F.col(c) for c in partition_by], bucket_id)
        .write.mode("overwrite")
        .option("path", path)
        .partitionBy(*partition_by)
        .bucketBy(buckets, bucket_column)
        .sortBy(bucket_column)
        .saveAsTable(table)
    )


def read_bucketed(spark: SparkSession, table: str, partition_by: tuple[str, ...]) -> DataFrame:
    """A table that ``write_bucketed`` wrote."""
    return from_folder_text(spark.table(table), partition_by)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def newest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed snapshot under ``root`` (folder ``v=<n>`` with a success marker), older than ``before`` if given.

    Markers are looked up from the newest folder down, so usually only one is.
    """
    fs, hroot, jvm = _fs_and_path(spark, root)
    if not fs.exists(hroot):
        return None
    found = {}
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and (before is None or int(name[2:]) < before):
            found[int(name[2:])] = status.getPath()
    committed = (v for v in sorted(found, reverse=True) if fs.exists(jvm.org.apache.hadoop.fs.Path(found[v], SUCCESS_MARKER)))
    return next(committed, None)


class OwnFolders:
    """Folders that one writer made, by batch, so that it can remove its outdated ones and no others."""

    def __init__(self):
        self._paths: dict[int, str] = {}

    def add(self, spark: SparkSession, batch_id: int, path: str) -> None:
        """Note a folder that is about to be written. One that is there already isn't the writer's."""
        fs, hpath, _ = _fs_and_path(spark, path)
        if not fs.exists(hpath):
            self._paths[batch_id] = path

    def remove_before(self, spark: SparkSession, batch_id: int) -> None:
        for old in [b for b in self._paths if b < batch_id]:
            fs, hpath, _ = _fs_and_path(spark, self._paths.pop(old))
            fs.delete(hpath, True)


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def write_snapshot(df: DataFrame, root: str, version: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as snapshot ``version`` of the table at ``root``.

    A snapshot is never modified after its success marker exists; rewriting the
    same version (a replayed stream batch) replaces it with the same rows.
    """
    path = snapshot_path(root, version)
    writer = to_folder_text(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_snapshot(
    spark: SparkSession, root: str, schema: T.StructType, before: int | None = None, partition_by: tuple[str, ...] = ()
) -> DataFrame | None:
    """The newest committed snapshot (older than ``before`` if given), or None."""
    version = newest_version(spark, root, before)
    if version is None:
        return None
    return from_folder_text(spark.read.schema(schema).parquet(snapshot_path(root, version)), partition_by)


def next_version(spark: SparkSession, root: str) -> int:
    version = newest_version(spark, root)
    return 0 if version is None else version + 1
