"""Embedding groups and url verdicts on small rows made up for the tests."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from tutorlake.llm import embedding_dedup, url_filter
from tutorlake.llm.components import connected_components


def test_similar_vectors_match_all_pairs(spark):
    vectors = [[math.cos(a / 9), math.sin(a / 9), 0.0] for a in range(20)] + [[1.0, 0.0, 0.0], None, [], [0.0] * 3, [math.nan, 1.0, 1.0], [None, 1.0, 1.0], [1.0, 0.0]]

    def linked(a, b):
        if not all(v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v) and any(v) for v in (a, b)):
            return False
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b) >= 0.95

    want = [sum(i != j and linked(a, b) for j, b in enumerate(vectors)) for i, a in enumerate(vectors)]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.similar_vectors(df).collect()}
    assert len(got) == len(vectors)
    assert all(got[i].n_links <= n for i, n in enumerate(want)) and sum(r.n_links for r in got.values()) >= 0.9 * sum(want)
    assert all(got[i].kept for i in range(21, len(vectors)))
    assert embedding_dedup.similar_vectors(df.limit(0)).count() == 0


def test_vectors_without_id_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.0]), (7, [2.0, 0.0]), (7, [2.0, 0.0]), (5, [1.0, 0.01]), (9, [0.0, 1.0]), (8, None)]
    got = embedding_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert Counter(map(tuple, got)) == Counter([(None, 0, None, True)] * 2 + [(7, 2, 5, False)] * 2 + [(5, 2, 5, True)] + [(9, 0, 9, True), (8, 0, 8, True)])


def test_vectors_are_packed_as_unit_vectors_or_null():
    vectors = [[9.0], [3.0, 4.0], None, [], [None, 1.0], [math.inf, 1.0], [0.0, 0.0], [3e300, 4e300]]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array(vectors, pa.list_(pa.float64()))], ["vec_id", "embedding"]).slice(1)
    packed = next(embedding_dedup._pack([batch])).to_pylist()
    assert [r["vec_id"] for r in packed if r["unit"] is None and r["key"] is None] == [2, 3, 4, 5, 6]
    assert np.allclose([np.frombuffer(packed[i]["unit"]) for i in (0, 6)], [0.6, 0.8])


def test_buckets_that_are_compared_in_one_call_stay_apart():
    units, buckets = [np.array([1.0, 0.0]).tobytes()] * 6, [[1, 10], [2, 20], [1, 10], [3, 20], [4, 10], [2, 30]]
    group = pa.table({"table": [1] * 6, "low": [0] * 6, "high": [0] * 6, "block": [0] * 6, "vec_id": range(6), "copies": [1, 1, 1, 1, 5, 1],
                      "bucket": [b for _, b in buckets],
                      "unit": units, "buckets": buckets})
    got = embedding_dedup._compare(0.95)(group).to_pylist()
    # Vectors 0 and 2 met in the first table already; 5 is alone in its bucket.
    assert sorted((r["vec_id"], r["links"], r["other"]) for r in got) == [(0, 5, 0), (1, 1, 1), (2, 5, 0), (3, 1, 1), (4, 2, 0)]


def test_rules_and_reputation(spark):
    pages = [(1, "https://A.example.org/es/1?x#y"), (2, "http://example.org/en/12"), (3, "x://b.com/fr/"), (4, "x://notexample.org/es/"),
             (5, "x://org"), (6, None), (7, "no address"), *((10 + i, f"x://bad.net/{i}") for i in range(60)), *((100 + i, f"x://good.net/{i}") for i in range(60))]
    outcomes = [(i, int(i >= 100)) for i, _ in pages if i >= 10]
    got = {r.page_id: r for r in url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string"),
                                                       spark.createDataFrame(outcomes, "page_id long, good int")).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert [got[i].rule for i in (2, 3, 4, 5)] == ["example.org/en/1", "com/fr/", "org/", None]
    assert (got[6].host, got[6].path, got[7].host) == ("", "", "")
    assert got[10].verdict == "block" and got[100].verdict == "allow"


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(200, 200), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)}
