"""Exact groups of documents whose five-word shingle sets are at least 80 % alike.

A join in the metric space of the Jaccard distance. Most documents resemble no
other, so their distance to any pivot is 1 and tells nothing; pivots are
therefore elected only where documents can be close at all:

1. Similar sets share many of their smallest hashes. Documents whose smallest
   hashes are too rarely found elsewhere are set aside; they link with nothing.
2. The others are ordered by how rare their shingles are. Each rare shingle that
   several documents share elects the smallest of them as pivot, and all of them
   join the pivot's region. Two similar documents always meet in some region.
3. The distance of every member to the pivot links those within the bound. A
   region that still holds several components is cut into rings of that width. By
   the triangle inequality only members of one ring or of neighbouring ones can be
   similar, so each is copied to its own ring and the next, and rings join exactly.
   Rings are dealt to blocks of bounded size.

No step lists the pairs of a group of copies: equal sets are one member, and near
copies link to their pivot. No cap or sample is used; the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm import bitfilter
from tutorlake.llm.components import connected_components
from tutorlake.llm.shingles import word_shingle_sets
from tutorlake.llm.tables import keep, read

#: Members of a ring that a task compares with as many others at once.
BLOCK = 400


class _Bound:
    """What a similarity of `percent` implies for a set of n shingles."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.distance = 1 - percent / 100

    def overlap(self, n):
        """The fewest shingles shared with any similar set."""
        return (n * self.percent + 99) // 100

    @staticmethod
    def slack(n):
        """How many shared shingles the smallest hashes of two similar sets of size n must have."""
        return n // 20 + 1

    def prefix(self, n):
        """So many smallest hashes hold at least `slack(n)` of the shared shingles."""
        return n - self.overlap(n) + self.slack(n)

    def overlap_sql(self, n: str) -> str:
        return f"(({n} * {self.percent} + 99) div 100)"

    def similar(self, shared: Column, n: Column, m: Column) -> Column:
        return 100 * shared >= self.percent * (n + m - shared)


def _summarise(bound: _Bound):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, prefixes = [], [], []
            for tokens in word_shingle_sets(batch.column(1).to_pylist()):
                n = len(tokens)
                sizes.append(n)
                keys.append(blake2b(tokens.tobytes(), digest_size=16).digest() if n else None)
                prefixes.append(tokens[: bound.prefix(n)].view("int64") if n else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "prefix"])
    return run


def _full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [x.view("int64") for x in word_shingle_sets(batch.column(1).to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
            ["doc_id", "n", "tokens"])


def _shared_tokens(rows: DataFrame) -> DataFrame:
    """Tokens that several rows have, with their number."""
    return rows.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df >= 2")


def _candidates(sets: DataFrame, classes: DataFrame, bound: _Bound) -> DataFrame:
    """Representatives of the classes of equal sets that may be similar to another class."""
    rows = sets.where("doc_id is not null").select("doc_id", F.explode("prefix").alias("token"))
    hits = (rows.join(_shared_tokens(rows).hint("shuffle_hash"), "token")
            .groupBy("doc_id").agg(F.count(F.lit(1)).alias("hits")))
    least = f"({bound.overlap_sql('n_shingles')} div 20 + 1)"
    return classes.join(hits, "doc_id").where(f"hits >= {least}").select("doc_id")


def _regions(full: DataFrame, bound: _Bound) -> DataFrame:
    """(pivot, doc_id): the members of each pivot's region, the pivot itself left out."""
    rows = full.select("doc_id", "n", F.explode("tokens").alias("token"))
    shared = rows.join(_shared_tokens(rows).hint("shuffle_hash"), "token")
    # Of a set's rarest n - overlap + 1 shingles, those found nowhere else come first.
    own = shared.groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared"))
    rare = own.withColumn("room", F.expr(f"n - {bound.overlap_sql('n')} + 1 - (n - size(shared))")).where("room > 0")
    rare = keep(rare.select("doc_id", F.explode(F.expr("slice(shared.token, 1, cast(room as int))")).alias("token")),
                "rare-shingles")
    pivots = rare.groupBy("token").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    return (rare.join(pivots.where("pivot < last").select("token", "pivot").hint("shuffle_hash"), "token")
            .where("doc_id <> pivot").select("pivot", "doc_id").distinct())


def _compare(pairs: DataFrame, full: DataFrame, bound: _Bound) -> DataFrame:
    """`pairs` (a, b, ...) with both sizes, the distance, and whether they are similar."""
    a = full.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("tokens_a"))
    b = full.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("tokens_b"))
    met = pairs.join(a, "a").join(b, "b").withColumn("shared", F.size(F.array_intersect("tokens_a", "tokens_b")))
    return met.select(*pairs.columns, "n_a", "n_b",
                      (1 - F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("distance"),
                      bound.similar(F.col("shared"), F.col("n_a"), F.col("n_b")).alias("similar"))


def _mixed_regions(met: DataFrame, links: DataFrame) -> DataFrame:
    """(pivot, doc_id, distance, component): the members of regions that hold several components."""
    pivots = met.select(F.col("b").alias("pivot"), F.col("b").alias("doc_id"), F.lit(0.0).alias("distance")).distinct()
    members = met.select(F.col("b").alias("pivot"), F.col("a").alias("doc_id"), "distance").unionByName(pivots)
    found = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    named = keep(members.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "region-members")
    mixed = named.groupBy("pivot").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return named.join(mixed.where("low < high").select("pivot"), "pivot")


def _compare_rings(percent: int):
    def run(group: pa.Table) -> pa.Table:
        """Links between the members of two blocks of a ring, one for each member that has any."""
        ids, component, n = (group.column(c).to_numpy() for c in ("doc_id", "component", "n"))
        tokens = group.column("tokens").combine_chunks()
        owner = np.repeat(np.arange(len(ids)), n)
        _, token, uses = np.unique(tokens.flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = uses[token] > 1  # a token of one member adds nothing
        owner, token = owner[common], np.unique(token[common], return_inverse=True)[1]
        order = np.argsort(token, kind="stable")
        owner, token = owner[order], token[order]
        shared = np.zeros((len(ids), len(ids)), dtype=np.float32)
        last = int(token[-1]) + 1 if len(token) else 0
        for start in range(0, last, 2048):
            low, high = np.searchsorted(token, [start, start + 2048])
            held = np.zeros((len(ids), 2048), dtype=np.float32)
            held[owner[low:high], token[low:high] - start] = 1
            shared += held @ held.T
        shared = shared.astype(np.int64)
        linked = (100 * shared >= percent * (n[:, None] + n[None, :] - shared)) & (component[:, None] != component[None, :])
        label = np.arange(len(ids))
        while True:  # the first member that links reach
            least = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(axis=1))
            if (least == label).all():
                break
            label = least
        return pa.table({"a": ids[label != np.arange(len(ids))], "b": ids[label][label != np.arange(len(ids))]})
    return run


def _links(full: DataFrame, bound: _Bound) -> DataFrame:
    """Links (a, b) with the same components as all pairs of similar sets."""
    regions = _regions(full, bound).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
    met = keep(_compare(regions, full, bound), "pivot-distances")
    links = met.where("similar").select("a", "b")
    width = bound.distance + 1e-9
    ring = F.floor(F.col("distance") / width).cast("int")
    rings = keep(_mixed_regions(met, links).withColumn("ring", F.explode(F.array(ring, ring + 1))), "rings")
    # A ring's rows meet every block of it; rows are dealt to blocks by hash.
    sizes = rings.groupBy("pivot", "ring").agg(F.count(F.lit(1)).alias("size")).where("size > 1").withColumn(
        "blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    dealt = (rings.join(sizes, ["pivot", "ring"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("pivot", "ring", "doc_id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    more = dealt.join(full, "doc_id").groupBy("pivot", "ring", "low", "high").applyInArrow(_compare_rings(bound.percent), "a long, b long")
    return links.unionByName(more)


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    Two documents link when they share at least `percent` % of the union of their
    five-word shingles; a component's id is its smallest doc_id. A null or empty
    text has no shingles and links with nothing, and so does a row without
    doc_id, whose component is null. Rows that share a doc_id are one member.
    Other columns are ignored.
    """
    spark, bound = docs.sparkSession, _Bound(percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = keep(texts.mapInArrow(_summarise(bound), "doc_id long, n_shingles long, set_key binary, prefix array<long>"),
                "shingle-prefixes")
    classes = (sets.where("doc_id is not null and set_key is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")))
    candidates = keep(_candidates(sets, classes, bound), "candidates")
    bits = bitfilter.bits_for(candidates.count())
    words = bitfilter.build(candidates.select(bitfilter.position(F.col("doc_id"), bits).alias("position")).distinct())
    likely = bitfilter.add_membership(texts, F.col("doc_id"), bits, words, "likely").where("likely")
    full = keep(likely.select("doc_id", "text").mapInArrow(_full_sets, "doc_id long, n long, tokens array<long>")
                .where("n > 0"), "shingle-sets")
    groups = connected_components(_links(full, bound))
    named = classes.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return sets.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of near copies in the table `documents`."""
    return similar_documents(read(spark, folder, "documents"))
