"""Stream results over a whole feed table.

``replay_feed`` publishes a feed table to a file topic in arrival order and lets
a streaming job catch up after each slice, resuming from its checkpoint, so
each result below comes from the same streaming queries, checkpoints and
serving tables a live job uses. Results that are not defined as streams (the
parsers, the approximate counts, the province lookup) are plain batch queries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tutorlake.plans.reference import compose
from tutorlake.session import work_location
from tutorlake.sources import raw
from tutorlake.sources.topics import Topic, arrival_slices, publish, read_batch, read_stream
from tutorlake.streaming import jobs
from tutorlake.streaming.parse import parse_page, parse_quiz, parse_register

Starter = Callable[[DataFrame, jobs.StreamLocations], list]


def _await(queries) -> None:
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def replay_feed(spark: SparkSession, records: DataFrame, feed_name: str, start: Starter,
                slices: int = 2) -> jobs.StreamLocations:
    """Publish ``records`` to a new file topic slice by slice, running ``start``'s queries after each.

    A slice is written and read by as many tasks as its size needs.
    """
    work = work_location(spark, feed_name)
    topic = Topic(feed_name, folder=f"{work}/topics")
    locations = jobs.StreamLocations(f"{work}/serving", f"{work}/checkpoints")
    for part in arrival_slices(records, slices):
        publish(part, topic)
        _await(start(read_stream(spark, topic), locations))
    return locations


def _catch_up(starter):
    return lambda feed, locations: starter(feed, locations, trigger=jobs.CATCH_UP_TRIGGER)


# ---------------------------------------------------------------- parsers

def parse_register_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return parse_register(raw.feed(spark, raw_dir, "register_feed"))


def parse_quiz_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return parse_quiz(raw.feed(spark, raw_dir, "quiz_feed"))


def parse_page_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return parse_page(raw.feed(spark, raw_dir, "page_feed"))


# ---------------------------------------------------------------- registrations

def _register_run(spark: SparkSession, raw_dir: str, *outputs: str, slices: int = 2) -> jobs.RegisterTables:
    """Replay the registration feed to the queries that keep the given tables."""
    def start(feed: DataFrame, locations: jobs.StreamLocations) -> list:
        return jobs.start_register_stream(feed, locations, jobs.CATCH_UP_TRIGGER, outputs=outputs)
    return jobs.RegisterTables(replay_feed(spark, raw.feed(spark, raw_dir, "register_feed"), "register_feed", start, slices))


def register_running_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _register_run(spark, raw_dir, "totals").totals.read(spark)


def register_sliding_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _register_run(spark, raw_dir, "windows").windows.read(spark)


def register_closed_windows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The sliding windows that the watermark has closed, each written once with its final count."""
    return _register_run(spark, raw_dir, "closed_windows").closed_windows.read(spark)


def register_batch_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each platform's running total after every 3 seconds in which someone registered."""
    return jobs.totals_after_steps(_register_run(spark, raw_dir, "steps").steps.read(spark))


def register_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The registration job end to end, with all its tables; returns the running totals."""
    return _register_run(spark, raw_dir, *jobs.REGISTER_OUTPUTS).totals.read(spark)


# ---------------------------------------------------------------- knowledge points

def _point_run(spark: SparkSession, raw_dir: str) -> jobs.PointTables:
    locations = replay_feed(spark, raw.feed(spark, raw_dir, "quiz_feed"), "quiz_feed",
                            _catch_up(jobs.start_point_stream))
    return jobs.PointTables(locations)


def point_question_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _point_run(spark, raw_dir).history.read(spark)


def point_mastery(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _point_run(spark, raw_dir).detail.read(spark)


def quiz_point_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The knowledge-point job end to end; returns the mastery table."""
    return point_mastery(spark, raw_dir)


def point_distinct_questions_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return jobs.approx_distinct_questions(parse_quiz_feed(spark, raw_dir))


def stream_resume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mastery from a stream that stops after half the feed and resumes from its checkpoint.

    The final table must equal that of one uninterrupted run.
    """
    return _point_run(spark, raw_dir).detail.read(spark)


# ---------------------------------------------------------------- pages

def _page_run(spark: SparkSession, raw_dir: str) -> jobs.PageTables:
    ranges = raw.ip_ranges(spark, raw_dir)
    locations = replay_feed(
        spark, raw.feed(spark, raw_dir, "page_feed"), "page_feed",
        lambda feed, loc: jobs.start_page_stream(spark, feed, ranges, loc, trigger=jobs.CATCH_UP_TRIGGER))
    return jobs.PageTables(locations)


def page_jump_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _page_run(spark, raw_dir).jumps.read(spark)


def page_conversion_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _page_run(spark, raw_dir).rates.read(spark)


def province_visit_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _page_run(spark, raw_dir).provinces.read(spark)


def province_top3(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _page_run(spark, raw_dir).top.read(spark)


def page_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The page job end to end; returns the page jump totals."""
    return page_jump_counts(spark, raw_dir)


def page_view_province(spark: SparkSession, raw_dir: str) -> DataFrame:
    views = parse_page_feed(spark, raw_dir)
    located = jobs.with_province(views, raw.ip_ranges(spark, raw_dir))
    return located.select("uid", "ip", "last_page_id", "page_id", "next_page_id", "province")


# ---------------------------------------------------------------- publishing

def topic_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the registration feed to a new file topic and read every message back."""
    topic = Topic("register_topic", folder=f"{work_location(spark, 'topics')}")
    publish(raw.feed(spark, raw_dir, "register_feed"), topic)
    return read_batch(spark, topic)


def topic_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every registration record with its partition and the capped batch that took it from a waiting topic."""
    work = work_location(spark, "topic_source")
    topic = Topic("register_topic", folder=f"{work}/topics", partitions=4)
    publish(raw.feed(spark, raw_dir, "register_feed"), topic)
    locations = jobs.StreamLocations(f"{work}/serving", f"{work}/checkpoints")
    _await(jobs.start_intake(read_stream(spark, topic), locations, jobs.CATCH_UP_TRIGGER))
    return jobs.read_intake(spark, locations)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw feed tables. A stream's final serving table
# must equal the batch statement over the whole feed.

_PARSE_REGISTER = r"""
SELECT p[1] AS uid, CASE p[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS app_name,
  p[3] AS regtime, arrived
FROM (SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS p, arrived FROM register_feed)
WHERE len(p) = 3
"""

_WHOLE = "CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"

_PARSE_QUIZ = f"""
SELECT * FROM (
  SELECT {_WHOLE.format(v='p[1]')} AS userid, {_WHOLE.format(v='p[2]')} AS courseid,
    {_WHOLE.format(v='p[3]')} AS pointid, p[4] AS questionid, p[5] AS istrue, p[6] AS createtime, arrived
  FROM (SELECT string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS p, arrived FROM quiz_feed)
  WHERE len(p) = 6)
WHERE userid IS NOT NULL AND courseid IS NOT NULL AND pointid IS NOT NULL
"""

_PAGE_TEXT = ", ".join(f"coalesce(json_extract_string(j, '$.\"{k}\"'), '') AS {k}" for k in
                       ["uid", "app_id", "device_id", "ip", "last_page_id", "page_id", "next_page_id"])

_PARSE_PAGE = f"""
SELECT uid, app_id, device_id, ip, {_WHOLE.format(v='last_page_id')} AS last_page_id,
  {_WHOLE.format(v='page_id')} AS page_id, {_WHOLE.format(v='next_page_id')} AS next_page_id, arrived
FROM (SELECT {_PAGE_TEXT}, arrived FROM (SELECT trim(value) AS j, arrived FROM page_feed)
      WHERE json_valid(j) AND json_type(j) = 'OBJECT')
WHERE {_WHOLE.format(v='last_page_id')} IS NOT NULL AND {_WHOLE.format(v='page_id')} IS NOT NULL
  AND {_WHOLE.format(v='next_page_id')} IS NOT NULL
"""

_RUNNING_TOTAL = "SELECT app_name, COUNT(*) AS num FROM registrations GROUP BY app_name"

_SLIDING_COUNT = """
SELECT make_timestamp(CAST(start_s * 1000000 AS BIGINT)) AS window_start,
  make_timestamp(CAST((start_s + 60) * 1000000 AS BIGINT)) AS window_end, app_name, COUNT(*) AS num
FROM (SELECT (floor(epoch(arrived) / 6) - k) * 6 AS start_s, app_name
      FROM registrations, range(10) AS t(k))
GROUP BY start_s, app_name
"""

# Windows end at the latest arrival minus one minute, and count what the sliding counts do.
_CLOSED_WINDOWS = """
SELECT * FROM sliding WHERE window_end <= (SELECT max(arrived) - INTERVAL 60 SECOND FROM registrations)
"""

_BATCH_TOTALS = """
SELECT s.batch_end, r.app_name, COUNT(*) AS num
FROM (SELECT DISTINCT make_timestamp(CAST((floor(epoch(arrived) / 3) + 1) * 3000000 AS BIGINT)) AS batch_end FROM registrations) s
JOIN registrations r ON r.arrived < s.batch_end
GROUP BY s.batch_end, r.app_name
"""

_QUESTION_HISTORY = """
SELECT userid, courseid, pointid, array_to_string(list_sort(list_distinct(list(questionid))), ',') AS questionids,
  MIN(createtime) AS createtime
FROM answers GROUP BY userid, courseid, pointid
"""

_MASTERY = """
SELECT userid, courseid, pointid, qz_sum, qz_count, qz_istrue, qz_istrue / qz_sum AS correct_rate,
  qz_count / 30.0 * (qz_istrue / qz_sum) AS mastery_rate, createtime
FROM (SELECT userid, courseid, pointid, COUNT(*) AS qz_sum, COUNT(DISTINCT questionid)::INTEGER AS qz_count,
        COUNT(*) FILTER (WHERE istrue = '1') AS qz_istrue, MIN(createtime) AS createtime
      FROM answers GROUP BY userid, courseid, pointid)
"""

_JUMPS = "SELECT last_page_id, page_id, next_page_id, COUNT(*) AS num FROM views GROUP BY ALL"

_RATES = """
WITH steps AS (SELECT * FROM (VALUES (1, 0), (2, 1), (3, 2)) s(page_id, step)),
t AS (SELECT page_id, COUNT(*) AS num FROM views WHERE page_id IN (1, 2, 3) GROUP BY page_id),
j AS (SELECT s.page_id, s.step, COALESCE(t.num, 0) AS num FROM steps s LEFT JOIN t ON s.page_id = t.page_id),
l AS (SELECT *, LAG(num) OVER (ORDER BY step) AS prev FROM j)
SELECT page_id::INTEGER AS page_id, num,
  (CASE WHEN step = 0 THEN 100 WHEN prev > 0 THEN
     CAST((20000 * num + prev) // (2 * prev) AS DECIMAL(18,0)) * 0.01 END)::DECIMAL(10,2) AS jump_rate
FROM l
"""

_PROVINCES = r"""
SELECT v.uid, v.ip, v.last_page_id, v.page_id, v.next_page_id,
  COALESCE(split_part(r.region, '|', 3), 'unknown') AS province
FROM (SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
             AND greatest(CAST(string_split(ip, '.')[1] AS BIGINT), CAST(string_split(ip, '.')[2] AS BIGINT),
                          CAST(string_split(ip, '.')[3] AS BIGINT), CAST(string_split(ip, '.')[4] AS BIGINT)) <= 255
           THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
              + CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(ip, '.')[4] AS BIGINT) END AS n
      FROM views) v
LEFT JOIN ip_ranges r ON v.n BETWEEN r.ip_start AND r.ip_end
"""

_PROVINCE_TOTALS = "SELECT province, COUNT(*) AS num FROM located GROUP BY province"
_PROVINCE_TOP3 = "SELECT province, num FROM province_totals ORDER BY num DESC, province ASC LIMIT 3"

PARSE_REGISTER_FEED_SQL = _PARSE_REGISTER
PARSE_QUIZ_FEED_SQL = _PARSE_QUIZ
PARSE_PAGE_FEED_SQL = _PARSE_PAGE
REGISTER_RUNNING_TOTAL_SQL = compose(_RUNNING_TOTAL, ("registrations", _PARSE_REGISTER))
REGISTER_SLIDING_COUNT_SQL = compose(_SLIDING_COUNT, ("registrations", _PARSE_REGISTER))
REGISTER_CLOSED_WINDOWS_SQL = compose(_CLOSED_WINDOWS, ("registrations", _PARSE_REGISTER), ("sliding", _SLIDING_COUNT))
REGISTER_BATCH_TOTALS_SQL = compose(_BATCH_TOTALS, ("registrations", _PARSE_REGISTER))
POINT_QUESTION_HISTORY_SQL = compose(_QUESTION_HISTORY, ("answers", _PARSE_QUIZ))
POINT_MASTERY_SQL = compose(_MASTERY, ("answers", _PARSE_QUIZ))
PAGE_JUMP_COUNTS_SQL = compose(_JUMPS, ("views", _PARSE_PAGE))
PAGE_CONVERSION_RATE_SQL = compose(_RATES, ("views", _PARSE_PAGE))
PAGE_VIEW_PROVINCE_SQL = compose(_PROVINCES, ("views", _PARSE_PAGE))
PROVINCE_VISIT_TOTALS_SQL = compose(_PROVINCE_TOTALS, ("views", _PARSE_PAGE), ("located", _PROVINCES))
PROVINCE_TOP3_SQL = compose(_PROVINCE_TOP3, ("views", _PARSE_PAGE), ("located", _PROVINCES),
                            ("province_totals", _PROVINCE_TOTALS))
TOPIC_PUBLISH_SQL = "SELECT value FROM register_feed"
