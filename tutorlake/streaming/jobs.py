"""The three Structured Streaming jobs and their result definitions.

Each result is first defined as a function on a DataFrame of parsed records,
which works on a batch table and a stream alike; the ``start_*`` functions wire
those into streaming queries with checkpoints and serving-table sinks.

* Registrations: running totals per platform (update mode, state per platform),
  shown after each batch, and counts in 60-second windows sliding every 6 seconds
  on the arrival time: one query keeps every window's count up to date (update
  mode), another emits each window once the watermark closes it (append mode);
  both drop the state of closed windows. A fourth query counts steps of 3 seconds,
  from which the totals after each step follow, also for platforms that were silent
  in it. It keeps no state: each batch stores its own part of every step's count.
* Knowledge points: one streaming aggregate per user, course and point feeds
  both the question history and the mastery table. Distinct questions are kept
  as a set in the state store (use the RocksDB state store at scale: this state
  grows with users x points).
* Pages: jump counts per page triple (update mode), the 1 -> 2 -> 3 funnel from
  complete per-page totals (at most three keys of state), and visits per
  province: each micro-batch counts its own records after a stream-static range
  join and merges them into the stored totals, from which the top 3 is rebuilt.

Sinks write absolute values keyed by the batch id, so a batch replayed after a
failure rewrites the same rows.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tutorlake.functions.ipv4 import field, ipv4_to_long
from tutorlake.functions.numeric import ratio_half_up
from tutorlake.functions.text import PLATFORMS
from tutorlake.operators.joins import range_lookup
from tutorlake.operators.serving import KeyedChangelog, ReplacedTable, merge_totals
from tutorlake.streaming.parse import parse_page, parse_quiz, parse_register

# Processing-time batches of the live jobs.
LIVE_TRIGGER = {"processingTime": "3 seconds"}
# Process everything available, in rate-limited batches, then stop.
CATCH_UP_TRIGGER = {"availableNow": True}
QUESTIONS_PER_POINT = 30
FUNNEL_STEPS = (1, 2, 3)
UNKNOWN_PROVINCE = "unknown"


@dataclass(frozen=True)
class StreamLocations:
    """Where a job keeps its serving tables and its checkpoints (shared storage)."""

    serving: str
    checkpoints: str

    def table(self, name: str) -> str:
        return f"{self.serving.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints.rstrip('/')}/{name}"


def _start(df: DataFrame, name: str, locations: StreamLocations, mode: str, batch_writer, trigger: dict) -> StreamingQuery:
    return (df.writeStream.outputMode(mode)
            .foreachBatch(batch_writer)
            .option("checkpointLocation", locations.checkpoint(name))
            .trigger(**trigger)
            .queryName(f"{name}_{abs(hash(locations.checkpoints)) % 10**8}")
            .start())


# ---------------------------------------------------------------- intake

INTAKE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("batch", T.LongType()),
])


def start_intake(feed: DataFrame, locations: StreamLocations, trigger: dict = LIVE_TRIGGER) -> list[StreamingQuery]:
    """Store the records of a capped topic with the partition and the batch that brought them.

    A batch has a folder of its own, so one that is run again after a failure replaces its records.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("value", "partition").write.mode("overwrite").parquet(f"{locations.table('intake')}/batch={batch_id}")

    return [_start(feed, "intake", locations, "append", write, trigger)]


def read_intake(spark: SparkSession, locations: StreamLocations) -> DataFrame:
    return spark.read.schema(INTAKE_SCHEMA).parquet(locations.table("intake"))


# ---------------------------------------------------------------- registrations

def running_totals(registrations: DataFrame) -> DataFrame:
    return registrations.groupBy("app_name").agg(F.count(F.lit(1)).alias("num"))


def sliding_counts(registrations: DataFrame, length: str = "60 seconds", slide: str = "6 seconds",
                   watermark: str | None = None) -> DataFrame:
    """Records per platform in windows [start, start + length), start a multiple of ``slide``."""
    rows = registrations.withWatermark("arrived", watermark) if watermark else registrations
    counts = rows.groupBy(F.window("arrived", length, slide).alias("_w"), "app_name").agg(
        F.count(F.lit(1)).alias("num"))
    return counts.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "app_name", "num")


RUNNING_TOTAL_SCHEMA = T.StructType([T.StructField("app_name", T.StringType()), T.StructField("num", T.LongType())])
SLIDING_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("app_name", T.StringType()), T.StructField("num", T.LongType()),
])


STEP_SCHEMA = T.StructType([
    T.StructField("batch_end", T.TimestampType()), T.StructField("app_name", T.StringType()),
    T.StructField("part", T.LongType()), T.StructField("num", T.LongType()),
])


def step_counts(registrations: DataFrame, length: str = "3 seconds") -> DataFrame:
    """Records per platform in steps of arrival time, each named by its end."""
    return registrations.groupBy(F.window("arrived", length)["end"].alias("batch_end"), "app_name").agg(
        F.count(F.lit(1)).alias("num"))


def totals_after_steps(counts: DataFrame) -> DataFrame:
    """The running total of every platform seen so far, after each step that has records.

    ``counts`` (``batch_end``, ``app_name``, ``num``) may hold a step's count in parts. Days are summed
    apart and continued from the days before, so no window grows beyond a platform's steps of a day.
    """
    steps = counts.groupBy("batch_end").agg(
        *[F.sum(F.when(F.col("app_name") == name, F.col("num")).otherwise(0)).alias(name) for name in PLATFORMS])
    rows = steps.select("batch_end", F.to_date("batch_end").alias("_day"), F.explode(F.array(
        *[F.struct(F.lit(name).alias("app_name"), F.col(name).alias("num")) for name in PLATFORMS])).alias("_r")).select(
        "batch_end", "_day", "_r.*")
    days = rows.groupBy("app_name", "_day").agg(F.sum("num").alias("_of_day"))
    before = Window.partitionBy("app_name").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("app_name", "_day", F.coalesce(F.sum("_of_day").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("app_name", "_day").orderBy("batch_end").rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.withColumn("_within", F.sum("num").over(within)).join(days, ["app_name", "_day"])
    return totals.select("batch_end", "app_name", (F.col("_before") + F.col("_within")).alias("num")).where("num > 0")


class RegisterTables:
    def __init__(self, locations: StreamLocations):
        self.totals = KeyedChangelog(locations.table("register_running_total"), ["app_name"], RUNNING_TOTAL_SCHEMA)
        # Every window with its count so far, updated as records arrive.
        self.windows = KeyedChangelog(locations.table("register_sliding_count"), ["window_start", "app_name"],
                                      SLIDING_SCHEMA)
        # Windows the watermark has closed, each written once with its final count.
        self.closed_windows = KeyedChangelog(locations.table("register_closed_windows"),
                                             ["window_start", "app_name"], SLIDING_SCHEMA)
        # Records per step and platform, in the parts that the stream's batches brought.
        self.steps = KeyedChangelog(locations.table("register_step_counts"), ["batch_end", "app_name", "part"], STEP_SCHEMA)


def show(title: str, rows: DataFrame) -> None:
    """Print a small serving table for whoever watches the stream (standard error leaves results alone)."""
    print(f"{title}: " + ", ".join(" ".join(str(v) for v in r) for r in sorted(rows.collect())), file=sys.stderr)


REGISTER_OUTPUTS = ("totals", "windows", "closed_windows", "steps")


def start_register_stream(feed: DataFrame, locations: StreamLocations, trigger: dict = LIVE_TRIGGER,
                          watermark: str = "1 minute", outputs: tuple[str, ...] = REGISTER_OUTPUTS) -> list[StreamingQuery]:
    """Start the queries that keep the given tables of ``RegisterTables``."""
    tables = RegisterTables(locations)
    parsed = parse_register(feed)

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        tables.totals.upsert(batch, batch_id)
        show(f"registrations after batch {batch_id}", tables.totals.read(batch.sparkSession))

    def write_steps(batch: DataFrame, batch_id: int) -> None:
        tables.steps.upsert(step_counts(batch).withColumn("part", F.lit(batch_id).cast("long")), batch_id)

    started = {
        "totals": lambda: _start(running_totals(parsed), "register_running_total", locations, "update", write_totals, trigger),
        "windows": lambda: _start(sliding_counts(parsed, watermark=watermark), "register_sliding_count", locations, "update",
                                  tables.windows.upsert, trigger),
        "closed_windows": lambda: _start(sliding_counts(parsed, watermark=watermark), "register_closed_windows", locations,
                                         "append", tables.closed_windows.upsert, trigger),
        "steps": lambda: _start(parsed, "register_step_counts", locations, "append", write_steps, trigger),
    }
    return [started[name]() for name in outputs]


# ---------------------------------------------------------------- knowledge points

POINT_KEYS = ["userid", "courseid", "pointid"]


def point_aggregate(answers: DataFrame) -> DataFrame:
    """Cumulative figures per user, course and point; distinct questions as a set."""
    return answers.groupBy(*POINT_KEYS).agg(
        F.count(F.lit(1)).alias("qz_sum"),
        F.collect_set("questionid").alias("_questions"),
        F.count_if(F.col("istrue") == "1").alias("qz_istrue"),
        F.min("createtime").alias("createtime"),
    )


def question_history(aggregate: DataFrame) -> DataFrame:
    return aggregate.select(*POINT_KEYS, F.array_join(F.array_sort("_questions"), ",").alias("questionids"),
                            "createtime")


def mastery(aggregate: DataFrame, questions_per_point: int = QUESTIONS_PER_POINT) -> DataFrame:
    """Correct rate and mastery rate; mastery is not capped at 1."""
    correct = F.col("qz_istrue").cast("double") / F.col("qz_sum").cast("double")
    count = F.size("_questions").cast("int")
    return aggregate.select(
        *POINT_KEYS, "qz_sum", count.alias("qz_count"), "qz_istrue", correct.alias("correct_rate"),
        (count.cast("double") / F.lit(float(questions_per_point)) * correct).alias("mastery_rate"),
        "createtime",
    )


def approx_distinct_questions(answers: DataFrame, log_buckets: int = 12) -> DataFrame:
    """Estimated distinct questions per user, course and point, in bounded memory per key.

    Uses a HyperLogLog sketch of at most ``2**log_buckets`` buckets per key. The
    sketch lists exact hash coupons while a key is small, so keys with few
    questions are counted exactly; past that the relative standard error is
    about ``1.04 / sqrt(2**log_buckets)`` (1.6% for 12). Sketches merge, so
    partial sketches are combined across tasks and batches.
    """
    sketch = F.hll_sketch_agg(F.col("questionid"), log_buckets)
    return answers.groupBy(*POINT_KEYS).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_questions"))


HISTORY_SCHEMA = T.StructType([
    T.StructField("userid", T.IntegerType()), T.StructField("courseid", T.IntegerType()),
    T.StructField("pointid", T.IntegerType()), T.StructField("questionids", T.StringType()),
    T.StructField("createtime", T.StringType()),
])
MASTERY_SCHEMA = T.StructType([
    T.StructField("userid", T.IntegerType()), T.StructField("courseid", T.IntegerType()),
    T.StructField("pointid", T.IntegerType()), T.StructField("qz_sum", T.LongType()),
    T.StructField("qz_count", T.IntegerType()), T.StructField("qz_istrue", T.LongType()),
    T.StructField("correct_rate", T.DoubleType()), T.StructField("mastery_rate", T.DoubleType()),
    T.StructField("createtime", T.StringType()),
])


class PointTables:
    def __init__(self, locations: StreamLocations):
        self.history = KeyedChangelog(locations.table("qz_point_history"), POINT_KEYS, HISTORY_SCHEMA,
                                      stamp_update_time=True)
        self.detail = KeyedChangelog(locations.table("qz_point_detail"), POINT_KEYS, MASTERY_SCHEMA,
                                     stamp_update_time=True)


def start_point_stream(feed: DataFrame, locations: StreamLocations, trigger: dict = LIVE_TRIGGER) -> list[StreamingQuery]:
    tables = PointTables(locations)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        tables.history.upsert(question_history(batch), batch_id)
        tables.detail.upsert(mastery(batch), batch_id)
        batch.unpersist()

    return [_start(point_aggregate(parse_quiz(feed)), "qz_point", locations, "update", write, trigger)]


# ---------------------------------------------------------------- pages

JUMP_KEYS = ["last_page_id", "page_id", "next_page_id"]
JUMP_SCHEMA = T.StructType([
    T.StructField("last_page_id", T.IntegerType()), T.StructField("page_id", T.IntegerType()),
    T.StructField("next_page_id", T.IntegerType()), T.StructField("num", T.LongType()),
])
RATE_SCHEMA = T.StructType([
    T.StructField("page_id", T.IntegerType()), T.StructField("num", T.LongType()),
    T.StructField("jump_rate", T.DecimalType(10, 2)),
])
PROVINCE_SCHEMA = T.StructType([T.StructField("province", T.StringType()), T.StructField("num", T.LongType())])


def jump_counts(views: DataFrame) -> DataFrame:
    return views.groupBy(*JUMP_KEYS).agg(F.count(F.lit(1)).alias("num"))


def step_totals(views: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    return views.where(F.col("page_id").isin(list(steps))).groupBy("page_id").agg(F.count(F.lit(1)).alias("num"))


def conversion_rates(spark: SparkSession, totals: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """One row per funnel step: its total and 100 x total / previous step's total.

    The first step is 100.00; a step after an empty step has a null rate.
    """
    # Summed, not joined: a join may skip partitions of ``totals`` that hold no step, and a streaming batch
    # fails unless all its partitions are read.
    none = spark.createDataFrame([(p, i, 0) for i, p in enumerate(steps)], "page_id int, _step int, num long")
    joined = none.unionByName(totals.select("page_id", "num"), allowMissingColumns=True).groupBy("page_id").agg(
        F.max("_step").alias("_step"), F.sum("num").alias("num")).where(F.col("_step").isNotNull())
    previous = F.lag("num").over(Window.orderBy("_step"))
    rate = F.when(F.col("_step") == 0, F.lit(100).cast("decimal(10,2)")).otherwise(
        ratio_half_up(F.col("num") * F.lit(100), previous, 2, 10))
    return joined.select("page_id", "num", rate.alias("jump_rate"))


def with_province(views: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each view with the province of its IPv4 address, or ``unknown``."""
    looked_up = range_lookup(views, ipv4_to_long(F.col("ip")), ranges, "ip_start", "ip_end")
    province = F.coalesce(field(F.col("region"), 3), F.lit(UNKNOWN_PROVINCE))
    return looked_up.select(*views.columns, province.alias("province"))


def province_totals(views_with_province: DataFrame) -> DataFrame:
    return views_with_province.groupBy("province").agg(F.count(F.lit(1)).alias("num"))


def top_provinces(totals: DataFrame, n: int = 3) -> DataFrame:
    return totals.orderBy(F.col("num").desc(), F.col("province").asc()).limit(n)


class PageTables:
    def __init__(self, locations: StreamLocations):
        self.jumps = KeyedChangelog(locations.table("page_jump_counts"), JUMP_KEYS, JUMP_SCHEMA)
        self.rates = KeyedChangelog(locations.table("page_jump_rate"), ["page_id"], RATE_SCHEMA)
        self.provinces = ReplacedTable(locations.table("tmp_city_num_detail"), PROVINCE_SCHEMA)
        self.top = ReplacedTable(locations.table("top_city_num"), PROVINCE_SCHEMA)


def start_page_stream(spark: SparkSession, feed: DataFrame, ranges: DataFrame, locations: StreamLocations,
                      trigger: dict = LIVE_TRIGGER) -> list[StreamingQuery]:
    tables = PageTables(locations)
    views = parse_page(feed)

    def write_rates(batch: DataFrame, batch_id: int) -> None:
        tables.rates.upsert(conversion_rates(spark, batch), batch_id)

    def write_provinces(batch: DataFrame, batch_id: int) -> None:
        counts = province_totals(batch)
        totals = merge_totals(tables.provinces.read(spark, before=batch_id), counts, ["province"], "num")
        tables.provinces.replace(totals, batch_id)
        tables.top.replace(top_provinces(tables.provinces.read(spark)), batch_id)

    return [
        _start(jump_counts(views), "page_jump_counts", locations, "update", tables.jumps.upsert, trigger),
        _start(step_totals(views), "page_jump_rate", locations, "complete", write_rates, trigger),
        _start(with_province(views, ranges), "province_visits", locations, "append", write_provinces, trigger),
    ]
