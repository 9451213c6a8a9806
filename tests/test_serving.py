"""Serving tables that are written for a long time."""

from pathlib import Path

from pyspark.sql import functions as F

from tutorlake.operators import sinks
from tutorlake.operators.serving import KeyedChangelog, ReplacedTable
from tutorlake.streaming.jobs import PROVINCE_SCHEMA


def _folders(path) -> list[str]:
    return sorted(p.name for p in Path(path).glob("*") if p.is_dir())


def _batch(spark, i):
    return spark.range(1).select(F.lit(f"p{i % 7}").alias("province"), F.lit(i).cast("long").alias("num"))


def test_keyed_table_keeps_a_constant_number_of_folders(spark, tmp_path):
    table = KeyedChangelog(str(tmp_path), ["province"], PROVINCE_SCHEMA, compact_every=5)
    counts = []
    for i in range(36):
        table.upsert(_batch(spark, i), i)
        if i % 5 == 0:
            counts.append(len(_folders(tmp_path / "changes")) + len(_folders(tmp_path / "base")))
    assert counts[2:] == [7] * 6
    want = {f"p{i % 7}": i for i in range(36)}
    assert dict(table.read(spark).collect()) == want
    # The last batch again, after a restart: nothing changes.
    again = KeyedChangelog(str(tmp_path), ["province"], PROVINCE_SCHEMA, compact_every=5)
    again.upsert(_batch(spark, 35), 35)
    assert dict(again.read(spark).collect()) == want
    assert len(_folders(tmp_path / "changes")) == 5


def test_replaced_table_keeps_its_last_versions_and_what_others_wrote(spark, tmp_path):
    ReplacedTable(str(tmp_path), PROVINCE_SCHEMA).replace(_batch(spark, 0), 0)
    table = ReplacedTable(str(tmp_path), PROVINCE_SCHEMA, keep=3)
    for i in range(1, 12):
        table.replace(_batch(spark, i), i)
    assert _folders(tmp_path) == [f"v={i:012d}" for i in (0, 9, 10, 11)]
    assert [r.num for r in table.read(spark).collect()] == [11]
    assert [r.num for r in table.read(spark, before=11).collect()] == [10]


def test_a_version_without_its_marker_does_not_count(spark, tmp_path):
    sinks.write_snapshot(_batch(spark, 1), str(tmp_path), 1)
    (tmp_path / "v=000000000002").mkdir()
    assert sinks.newest_version(spark, str(tmp_path)) == 1
    assert sinks.newest_version(spark, str(tmp_path), before=1) is None
