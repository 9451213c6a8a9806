"""Serving tables written from streaming micro-batches.

``KeyedChangelog`` is a keyed table updated by upserts. Each micro-batch writes
only its changed keys, with absolute values, into its own folder named by the
batch id; the current table is the latest change of every key. A replayed batch
rewrites its own folder with the same rows, so a retry after a failure changes
nothing, and each batch writes in proportion to what changed rather than to the
table's size. Every ``compact_every`` batches the current rows are folded
into a base snapshot, so a read covers one base and the few change sets after
it. The change sets before the last base but one are then removed.

``ReplacedTable`` is a small table replaced whole after each batch (a
leaderboard, a funnel); each batch writes a new version and readers take the
newest committed one. The last few versions stay for readers that have begun.

Each table removes only folders that it wrote itself since it was opened.

``merge_totals`` and ``merge_id_sets`` merge a batch's partial results into
stored ones: totals add, id lists take the distinct union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tutorlake.operators import sinks

BATCH = "_batch"
UPDATE_TIME = "updatetime"


def update_time() -> Column:
    """Wall-clock time of the write, as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")


class KeyedChangelog:
    """An upsert table stored as per-batch change sets over a compacted base.

    Every ``compact_every`` batches the current rows are folded into a base
    snapshot (``base/v=<batch>``); readers take the newest committed base plus
    the change sets written after it, so reads never scan the whole history.
    """

    def __init__(self, root: str, keys: list[str], schema: T.StructType, stamp_update_time: bool = False,
                 compact_every: int = 100):
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.stamp_update_time = stamp_update_time
        self.compact_every = compact_every
        self._changes = sinks.OwnFolders()
        self._bases = sinks.OwnFolders()

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def base_path(self) -> str:
        return f"{self.root}/base"

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Record ``rows`` (absolute values) as the changes of ``batch_id``."""
        out = rows.select(*[F.col(f.name) for f in self.schema.fields])
        if self.stamp_update_time:
            out = out.withColumn(UPDATE_TIME, update_time())
        spark = rows.sparkSession
        path = f"{self.changes_path}/{BATCH}={batch_id:012d}"
        self._changes.add(spark, batch_id, path)
        out.write.mode("overwrite").parquet(path)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self._compact(spark, batch_id)

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        """Fold the changes up to ``batch_id`` into a new base, and remove what only older bases need.

        The base before it and the changes since stay: a replay of this batch starts from them.
        """
        previous = sinks.newest_version(spark, self.base_path, before=batch_id)
        self._bases.add(spark, batch_id, sinks.snapshot_path(self.base_path, batch_id))
        sinks.write_snapshot(self._current(spark, upto=batch_id), self.base_path, batch_id)
        if previous is not None:
            self._bases.remove_before(spark, previous)
            self._changes.remove_before(spark, previous + 1)

    def _columns(self) -> list[str]:
        columns = [f.name for f in self.schema.fields]
        return columns + [UPDATE_TIME] if self.stamp_update_time else columns

    def _stored_schema(self) -> T.StructType:
        fields = list(self.schema.fields)
        if self.stamp_update_time:
            fields.append(T.StructField(UPDATE_TIME, T.StringType()))
        return T.StructType(fields + [T.StructField(BATCH, T.LongType())])

    def _current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Each key's latest row (with its batch id), from the base and later change sets."""
        stored = self._stored_schema()
        base = sinks.newest_version(spark, self.base_path, before=upto)
        parts = []
        after = -1
        if base is not None:
            after = base
            parts.append(spark.read.schema(stored).parquet(sinks.snapshot_path(self.base_path, after)))
        fs, path, _ = sinks._fs_and_path(spark, self.changes_path)
        if fs.exists(path):
            changes = spark.read.schema(stored).option("basePath", self.changes_path).parquet(self.changes_path)
            window = F.col(BATCH) > after
            if upto is not None:
                window = window & (F.col(BATCH) <= upto)
            parts.append(changes.where(window))
        if not parts:
            return spark.createDataFrame([], stored)
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        values = [c for c in self._columns() if c not in self.keys] + [BATCH]
        latest = union.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH)).alias("_latest"))
        return latest.select(*[F.col(c) if c in self.keys else F.col(f"_latest.{c}").alias(c)
                               for c in self._columns() + [BATCH]])

    def read(self, spark: SparkSession, with_update_time: bool = False) -> DataFrame:
        """The current rows: each key's latest change."""
        columns = [f.name for f in self.schema.fields]
        if self.stamp_update_time and with_update_time:
            columns.append(UPDATE_TIME)
        return self._current(spark).select(*columns)

    def compact(self, spark: SparkSession, path: str) -> None:
        """Write the current rows as one table at ``path``."""
        self.read(spark, with_update_time=True).write.mode("overwrite").parquet(path)


class ReplacedTable:
    """A table replaced whole after each batch; versions are the batch ids, and the last ``keep`` stay."""

    def __init__(self, root: str, schema: T.StructType, keep: int = 10):
        self.root = root.rstrip("/")
        self.schema = schema
        self.keep = keep
        self._versions = sinks.OwnFolders()

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        self._versions.add(spark, batch_id, sinks.snapshot_path(self.root, batch_id))
        self._versions.remove_before(spark, batch_id - self.keep + 1)
        sinks.write_snapshot(rows.select(*[f.name for f in self.schema.fields]), self.root, batch_id)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        latest = sinks.latest_snapshot(spark, self.root, self.schema, before)
        return latest if latest is not None else spark.createDataFrame([], self.schema)


def merge_totals(stored: DataFrame, delta: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Stored totals FULL OUTER new counts, added; a missing side counts 0."""
    s = stored.select(*keys, F.col(value).alias("_stored"))
    d = delta.select(*keys, F.col(value).alias("_delta"))
    joined = s.join(d, keys, "full")
    total = F.coalesce(F.col("_stored"), F.lit(0)) + F.coalesce(F.col("_delta"), F.lit(0))
    return joined.select(*keys, total.cast(stored.schema[value].dataType).alias(value))


def merge_id_sets(stored: DataFrame, events: DataFrame, keys: list[str], ids: str, count: str) -> DataFrame:
    """Per key, the distinct union of a stored comma-joined id list and new ids, and its size.

    ``stored`` holds ``keys``, ``ids`` (comma-joined text) ; ``events`` holds
    ``keys`` and one id per row in column ``ids``. Ids come out sorted as text.
    """
    new = events.groupBy(*keys).agg(F.collect_set(ids).alias("_new"))
    old = stored.select(*keys, F.split(F.col(ids), ",").alias("_old"))
    joined = old.join(new, keys, "full")
    merged = F.array_sort(F.array_union(F.coalesce(F.col("_old"), F.array()), F.coalesce(F.col("_new"), F.array())))
    return joined.select(*keys, F.array_join(merged, ",").alias(ids), F.size(merged).alias(count))
