"""Topics read in capped batches."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from tutorlake.session import work_location
from tutorlake.sources.topics import Topic, publish, read_stream
from tutorlake.streaming import jobs
from tutorlake.streaming import queries as Q


def _check_laws(rows, values, cap):
    assert Counter(r.value for r in rows) == Counter(values)
    for partition in {r.partition for r in rows}:
        sizes = Counter(r.batch for r in rows if r.partition == partition)
        assert sorted(sizes) == list(range(len(sizes)))
        last = max(sizes)
        assert all(n == cap for batch, n in sizes.items() if batch != last) and sizes[last] <= cap


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_batches_are_capped_per_partition(spark, size):
    folder = data_dir(size)
    got = Q.topic_source(spark, folder)
    assert got.dtypes == [("value", "string"), ("partition", "int"), ("batch", "bigint")]
    rows = got.collect()
    _check_laws(rows, [r.value for r in Q.raw.feed(spark, folder, "register_feed").collect()], 300)
    assert {r.partition for r in rows} == {0, 1, 2, 3} and max(r.batch for r in rows) >= 2


def test_a_failed_batch_is_taken_again_and_later_records_follow(spark):
    work = work_location(spark, "capped")
    topic = Topic("numbers", folder=work, partitions=3, batch_records=10)
    locations = jobs.StreamLocations(f"{work}/serving", f"{work}/checkpoints")
    publish(spark.range(100).select(F.col("id").cast("string").alias("value")), topic)

    def fail_in_third(batch, batch_id):
        batch.select("value", "partition").write.mode("overwrite").parquet(f"{locations.table('intake')}/batch={batch_id}")
        if batch_id == 2:
            raise RuntimeError("made up for the test: the job dies after writing, before its progress is noted")

    stopped = jobs._start(read_stream(spark, topic), "intake", locations, "append", fail_in_third, jobs.CATCH_UP_TRIGGER)
    with pytest.raises(Exception, match="made up for the test"):
        stopped.awaitTermination()
    Q._await(jobs.start_intake(read_stream(spark, topic), locations, jobs.CATCH_UP_TRIGGER))
    rows = jobs.read_intake(spark, locations).collect()
    _check_laws(rows, [str(i) for i in range(100)], 10)

    publish(spark.createDataFrame([("late",)], "value string"), topic)
    Q._await(jobs.start_intake(read_stream(spark, topic), locations, jobs.CATCH_UP_TRIGGER))
    after = jobs.read_intake(spark, locations).collect()
    assert Counter(r.value for r in after) == Counter([*(str(i) for i in range(100)), "late"])
    assert [r.batch for r in after if r.value == "late"] == [max(r.batch for r in rows) + 1]
