"""Near copies among embeddings by Euclidean p-stable hashing and exact cosine checks.

Unit vectors with cosine c are sqrt(2 - 2c) apart. Each hash is a random
projection cut into steps of `STEP`; a table joins several hashes into one bucket,
and there are as many tables as finding a pair at the bound needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.components import connected_components
from tutorlake.llm.tables import keep, read

STEP = 2.0
#: The chance that a pair exactly at the cosine bound is found; closer pairs are found more surely.
RECALL = 0.99
#: Unrelated vectors to expect in a bucket.
BUCKET = 32
#: Vectors of one bucket that a task compares with as many others at once.
BLOCK = 1500
#: Vectors to expect in a group of small buckets, which a task compares in one call. Most buckets hold a handful.
GROUP = 500
SEED = 11


def _same_step(distance: float) -> float:
    """The chance that two points this far apart fall into one step of a projection."""
    r = STEP / distance
    tail = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def _plan(vectors: int, cosine: float) -> tuple[int, int]:
    """Hashes per table and number of tables for a number of vectors."""
    unrelated, close = _same_step(math.sqrt(2)), _same_step(math.sqrt(2 - 2 * cosine))
    hashes = max(4, math.ceil(math.log(max(2, vectors / BUCKET)) / -math.log(unrelated)))
    return hashes, math.ceil(math.log(1 - RECALL) / math.log(1 - close**hashes))


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as unit vectors in bytes, and null where nothing can be compared."""
    for batch in batches:
        units, keys = [], []
        lengths = batch.column(1).value_lengths().fill_null(0).to_numpy()
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float)  # a null component becomes NaN
        ends = lengths.cumsum()
        for start, end in zip(ends - lengths, ends, strict=True):
            x = values[start:end]
            top = np.abs(x).max() if len(x) and np.isfinite(x).all() else 0.0
            x = x / top if top else x  # keeps squares of huge and tiny components in range
            unit = (x / math.sqrt(x @ x)).tobytes() if top else None
            units.append(unit)
            keys.append(unit and blake2b(unit, digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(units, pa.binary()), pa.array(keys, pa.binary())], ["vec_id", "unit", "key"])


def _hasher(hashes: int, tables: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            buckets = []
            for raw in batch.column("unit").to_pylist():
                x = np.frombuffer(raw)
                if len(x) not in drawn:
                    rng = np.random.default_rng([SEED, len(x)])
                    drawn[len(x)] = (rng.normal(size=(tables * hashes, len(x))), rng.uniform(0, STEP, tables * hashes),
                                     rng.integers(1, 1 << 62, hashes) | 1)
                lines, shift, odd = drawn[len(x)]
                steps = np.floor((lines @ x + shift) / STEP).astype(np.int64).reshape(tables, hashes)
                buckets.append((steps * odd).sum(axis=1) ^ len(x))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(buckets, pa.list_(pa.int64()))], [*batch.schema.names, "buckets"])
    return run


def _compare(cosine: float) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        """Links within each bucket of a group, or between two blocks of one bucket. All its vectors are equally long."""
        table, low, high = (group.column(c)[0].as_py() for c in ("table", "low", "high"))
        ids, copies, block, bucket = (group.column(c).to_numpy() for c in ("vec_id", "copies", "block", "bucket"))
        buckets = group.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        units = np.frombuffer(b"".join(group.column("unit").to_pylist())).reshape(len(ids), -1)
        by_bucket = np.argsort(bucket, kind="stable")
        ends = np.flatnonzero(np.diff(bucket[by_bucket])) + 1
        links = [(ids[:0], copies[:0], ids[:0])]
        for rows in np.split(by_bucket, ends):
            near = units[rows]
            linked = near @ near.T >= cosine
            np.fill_diagonal(linked, False)
            if low != high:
                linked &= block[rows][:, None] != block[rows]
            for earlier in range(table):  # a pair counts in the first table where it meets
                if not linked.any():
                    break
                linked &= buckets[rows, earlier][:, None] != buckets[rows, earlier]
            if not linked.any():
                continue
            label = np.arange(len(rows))
            while True:  # the smallest index that links reach within this bucket
                least = np.minimum(label, np.where(linked, label, len(rows)).min(axis=1))
                if (least == label).all():
                    break
                label = least
            found = linked.any(axis=1)
            links.append((ids[rows][found], (linked @ copies[rows])[found], ids[rows][label[found]]))
        return pa.table(dict(zip(("vec_id", "links", "other"), map(np.concatenate, zip(*links, strict=True)), strict=True)))
    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding).

    Two vectors link at a cosine of at least `cosine`; the component's id, and the
    row kept, is its smallest vec_id. A vector that is null, empty, zero or holds
    a null or non-finite component links with nothing, and so do vectors of
    different length and rows without vec_id. Other columns are ignored.
    """
    packed = keep(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                  .mapInArrow(_pack, "vec_id long, unit binary, key binary"), "unit-vectors")
    classes = keep(packed.where("key is not null and vec_id is not null").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")), "vectors")
    different = classes.count()
    hashes, tables = _plan(different, cosine)
    hashed = keep(classes.drop("key").mapInArrow(
        _hasher(hashes, tables), "vec_id long, copies long, unit binary, buckets array<long>"), "vector-buckets")
    rows = hashed.select("vec_id", F.posexplode("buckets").alias("table", "bucket"))
    shared = (rows.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
              .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")))
    # Each row meets every block of its bucket; a bucket's rows are dealt to blocks by hash.
    dealt = (rows.join(shared, ["table", "bucket"])
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "size"))
    # Small buckets share groups; a bucket of several blocks has its own.
    together = F.when(F.col("blocks") > 1, F.col("bucket")).otherwise(F.pmod(F.xxhash64("bucket"), F.lit(different // GROUP + 1)))
    groups = dealt.join(hashed, "vec_id").withColumn("group", together).drop("blocks").groupBy("table", "group", "low", "high", F.length("unit"))
    links = keep(groups.applyInArrow(_compare(cosine), "vec_id long, links long, other long"), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    named = (classes.select("key", "vec_id", "copies").join(counts, "vec_id", "left")
             .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    joined = packed.drop("unit").join(named, (packed.key == named.key) & packed.vec_id.isNotNull(), "left")
    result = joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                           F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near copies in the table `embeddings`."""
    return similar_vectors(read(spark, folder, "embeddings"))
