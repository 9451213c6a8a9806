"""Message topics: publishing raw feed records and reading them as a stream.

A ``Topic`` is either a Kafka topic (when bootstrap servers are given) or a
folder of Parquet files on shared storage. Messages carry the record text as
``value``, unchanged and without a key. A file topic also stores the arrival
instant as ``timestamp``, which is what a Kafka message's broker timestamp
gives; readers see both as ``value`` and ``arrived``.

A topic with ``partitions`` is read in capped batches: each takes at most ``batch_records``
records of every partition, so a backlog never floods a job.

``arrival_slices`` cuts a stored feed by arrival time, so that it can be
published piece by piece with a stream catching up in between.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])


@dataclass(frozen=True)
class Topic:
    name: str
    folder: str | None = None
    bootstrap_servers: str | None = None
    #: Number of partitions, where batches are capped.
    partitions: int | None = None
    #: The most records that a batch takes of one partition: 100 a second in batches of 3 seconds.
    batch_records: int = 300

    @property
    def path(self) -> str:
        if self.folder is None:
            raise ValueError("a file topic needs a folder")
        return f"{self.folder.rstrip('/')}/{self.name}"

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def publish(records: DataFrame, topic: Topic) -> None:
    """Append every record of ``records`` (``value``, optional ``arrived``) to the topic once.

    Each partition of a file topic is written by one task, in order of arrival, as files of one batch each.
    """
    if topic.is_kafka:
        (records.select(F.col("value").cast("string").alias("value"))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", topic.bootstrap_servers)
         .option("topic", topic.name)
         .save())
        return
    arrived = F.col("arrived") if "arrived" in records.columns else F.current_timestamp()
    messages = records.select(F.col("value"), arrived.cast("timestamp").alias("timestamp"))
    if topic.partitions is None:
        messages.write.mode("append").parquet(topic.path)
        return
    (messages.repartition(topic.partitions).withColumn("partition", F.spark_partition_id())
     .sortWithinPartitions("partition", "timestamp")
     .write.mode("append").option("maxRecordsPerFile", topic.batch_records).partitionBy("partition").parquet(topic.path))


def arrival_slices(records: DataFrame, slices: int) -> list[DataFrame]:
    """``records`` cut into consecutive arrival-time slices, oldest first.

    Bounds are approximate quantiles of ``arrived``. Equal arrival instants stay in
    one slice; records without one are in the first.
    """
    if slices == 1:
        return [records]
    time = F.col("arrived").cast("double")
    cuts = sorted(set(records.select(time.alias("_t")).approxQuantile("_t", [i / slices for i in range(1, slices)], 0.001)))
    nth = sum((F.coalesce(time >= cut, F.lit(False)).cast("int") for cut in cuts), F.lit(0))
    return [records.where(nth == i) for i in range(len(cuts) + 1)]


def _source(spark: SparkSession, topic: Topic, partition: int | None) -> DataFrame:
    """A whole topic as a stream, or one partition of it in capped batches."""
    if topic.is_kafka:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", topic.bootstrap_servers)
                  .option("startingOffsets", "earliest"))
        if partition is None:
            reader = reader.option("subscribe", topic.name)
        else:
            reader = (reader.option("assign", json.dumps({topic.name: [partition]}))
                      .option("maxOffsetsPerTrigger", topic.batch_records))
        return reader.load().select(F.col("value").cast("string").alias("value"), F.col("timestamp").alias("arrived"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if partition is None:
        messages = reader.parquet(topic.path)
    else:
        # As a pattern, the folder need not exist yet: a partition may still be empty.
        messages = reader.option("maxFilesPerTrigger", 1).parquet(f"{topic.path}/partition={{{partition}}}")
    return messages.select("value", F.col("timestamp").alias("arrived"))


def read_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic as a stream of ``value``, ``arrived``, from the earliest message.

    With ``topic.partitions``, a batch takes the next ``topic.batch_records`` messages of every partition,
    and the column ``partition`` tells them apart. Each partition is a source with a cap and progress of its own.
    In a file topic a batch also ends where a call of ``publish`` did, so it may take fewer, never more.
    """
    if topic.partitions is None:
        return _source(spark, topic, None)
    parts = [_source(spark, topic, i).withColumn("partition", F.lit(i)) for i in range(topic.partitions)]
    return reduce(DataFrame.unionByName, parts)


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message of a file topic, read back as a table (``value``)."""
    if topic.is_kafka:
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", topic.bootstrap_servers)
                .option("subscribe", topic.name)
                .option("startingOffsets", "earliest").load()
                .select(F.col("value").cast("string").alias("value")))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic.path).select("value")
