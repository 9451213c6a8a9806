"""Removing lines that repeat, exactly or nearly, across all documents.

Copies of a line group by their text, whatever its length. Near copies share at
least `PERCENT` % of their runs of three characters. Lines that may be near copies
agree in a band of their MinHash signatures. Each first meets the smallest line it
shares a bucket with; where that leaves lines of several components together, all
of them are compared, in blocks of bounded size. Union-find over the links makes
components, and only the first line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm import bitfilter
from tutorlake.llm.components import connected_components
from tutorlake.llm.shingles import min_hashes, mix
from tutorlake.llm.tables import keep, read

#: Characters of the runs that near copies share. One letter changed in a line of 29 still leaves 80 %.
RUN = 3
PERCENT = 80
#: Bytes of the runs that signatures are made of; long ones keep unlike lines apart. Near copies of a shorter line have the same runs of three.
WIDTH = 9
#: An edit spoils more of a short line's signature, so its bands are of two values, and of three in others. Of pairs at
#: the bound whose edits all lie apart, 98 % of short ones and 96 % of others share a band; nearly all closer ones do.
BANDS = 24
#: Lines of fewer bytes than the second have bands of two values, those of at least the first have bands of three.
SHORT = (64, 84)
#: Lines that a task compares with as many others at once.
BLOCK = 400
#: The most removed lines, with their documents, that are broadcast: about 50 MB.
SENT_WHOLE = 1 << 20
_BATCH_BYTES = 1 << 16
#: Band keys that a task packs at once, and those of a slice, which one task looks through.
_DEALT_KEYS = 1 << 20
_SLICE_KEYS = 1 << 20
#: Pairs of lines that are compared at once.
_PAIRS = 100
_RUN_BITS = np.uint64(44)


def _lines(docs: DataFrame) -> DataFrame:
    """The lines that are not blank: doc_id, nth (from 0), line, and a hash that tells lines apart."""
    rows = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("nth", "line"))
    return rows.where(F.col("line").rlike(r"\S")).withColumn("hash", F.xxhash64("line"))


def _bands_of(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The band keys of lines of at least `WIDTH` bytes, one line after the other, and how many each has."""
    values = min_hashes(lines, WIDTH, BANDS * 3).astype(np.uint64).reshape(-1, BANDS, 3)
    keys = []
    for used in (2, 3):
        key = np.arange(used * BANDS, (used + 1) * BANDS, dtype=np.uint64)
        for k in range(used):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
        keys.append(key)
    size = np.array([len(x) for x in lines])
    has = np.stack([size < SHORT[1], size >= SHORT[0]], axis=1)
    return np.stack(keys, axis=1)[has].ravel(), has.sum(axis=1) * BANDS


def _runs(line: str) -> set[str]:
    text = line.lower()
    return {text[i : i + RUN] for i in range(len(text) - RUN + 1)} or {text}


def _band_keys(hashes: np.ndarray, lines: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Band keys with the hash of their line; of equal lines only one gets them."""
    firsts = np.sort(np.unique(hashes, return_index=True)[1])
    part, owners, size = [], [], 0
    short, short_owners = [], []
    for owner, line in zip(hashes[firsts].tolist(), lines.take(pa.array(firsts)).to_pylist(), strict=True):
        if len(raw := line.encode("utf-8", "replace").lower()) < WIDTH:
            short.append(crc32("\n".join(sorted(_runs(line))).encode("utf-8", "replace")))
            short_owners.append(owner)
            continue
        part.append(raw)
        owners.append(owner)
        size += len(raw)
        if size >= _BATCH_BYTES:
            keys, counts = _bands_of(part)
            yield keys, np.repeat(np.array(owners), counts)
            part, owners, size = [], [], 0
    if part:
        keys, counts = _bands_of(part)
        yield keys, np.repeat(np.array(owners), counts)
    if short:
        yield mix(np.array(short, dtype=np.uint64)), np.array(short_owners)


def _deal(keys: np.ndarray, hashes: np.ndarray, slices: int) -> pa.RecordBatch:
    """One row for each slice of the key space: the low halves of its keys, and the hashes of their lines."""
    at = ((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.uint16 if slices <= 1 << 16 else np.uint32)
    order = np.argsort(at, kind="stable")
    at = at[order]
    bounds = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1], [True])))
    columns = [pa.array(at[bounds[:-1]].astype(np.int32))]
    for values in (keys.astype(np.uint32)[order], hashes[order]):
        offsets = (bounds * values.itemsize).astype(np.int32)
        columns.append(pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(columns, ["slice", "keys", "hashes"])


def _dealt_bands(batches: Iterable[pa.RecordBatch], slices: int) -> Iterator[pa.RecordBatch]:
    """The band keys of lines (hash, line), packed by slice, so that a key with its line takes 12 bytes."""
    found, size = [], 0
    for batch in batches:
        for keys, hashes in _band_keys(batch.column(0).to_numpy(), batch.column(1)):
            found.append((keys, hashes))
            size += len(keys)
            if size >= _DEALT_KEYS:
                yield _deal(*map(np.concatenate, zip(*found, strict=True)), slices)
                found, size = [], 0
    if found:
        yield _deal(*map(np.concatenate, zip(*found, strict=True)), slices)


def _shared_buckets(group: pa.Table) -> pa.Table:
    """(hash, first) for the lines of one slice that share a key with a smaller line, the smallest being `first`."""
    keys, hashes = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in group.column(name)])
                    for name, kind in (("keys", np.uint32), ("hashes", np.int64)))
    order = np.argsort(keys)
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    # Most lines are alone in their buckets.
    shared = np.concatenate(([False], same)) | np.concatenate((same, [False]))
    keys, hashes = keys[shared], hashes[order[shared]]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, dtype=np.int64)
    first = np.repeat(np.minimum.reduceat(hashes, starts), np.diff(np.append(starts, len(keys)))) if len(keys) else hashes
    other = hashes != first
    return pa.table({"hash": hashes[other], "first": first[other]}).group_by(["hash", "first"]).aggregate([])


def _run_keys(lines: list[str]) -> np.ndarray:
    """The runs of each line once, sorted: the line's place in the high 20 bits, a hash of the run in the others."""
    # A line shorter than a run is one itself.
    texts = [x.lower().ljust(RUN, "\U0010FFFF") for x in lines]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(x) for x in texts])
    last = len(codes) - RUN + 1
    runs = codes[:last]
    for i in range(1, RUN):
        runs = runs | codes[i : last + i] << np.uint64(21 * i)
    keys = (owner[:last] << _RUN_BITS | mix(runs) >> np.uint64(64) - _RUN_BITS)[owner[:last] == owner[RUN - 1 :]]
    keys.sort()
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))]


def _are_similar(a: list[str], b: list[str]) -> np.ndarray:
    """Whether each line of `a` is a near copy of the line of `b` at the same place."""
    keys = np.sort(np.concatenate([_run_keys(a), _run_keys(b)]))
    owner = (keys >> _RUN_BITS).astype(np.int64)
    shared = np.bincount(owner[1:][keys[1:] == keys[:-1]], minlength=len(a))
    return 100 * shared >= PERCENT * (np.bincount(owner, minlength=len(a)) - shared)


def _similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of hashes with their lines; returns whether they are near copies."""
    for batch in batches:
        for start in range(0, len(batch), _PAIRS):
            part = batch.slice(start, _PAIRS)
            same = _are_similar(part.column(2).to_pylist(), part.column(3).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(same)], ["a", "b", "similar"])


def _compare(lines: list[str], component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of near copies of different components among some lines, one pair for two components."""
    keys = _run_keys(lines)
    owner = (keys >> _RUN_BITS).astype(np.int64)
    size = np.bincount(owner, minlength=len(lines))
    runs = keys & (np.uint64(1) << _RUN_BITS) - np.uint64(1)
    order = np.argsort(runs)
    owner, runs = owner[order], runs[order]
    # Only runs that several of the lines have can be shared.
    same = runs[1:] == runs[:-1]
    several = np.concatenate(([False], same)) | np.concatenate((same, [False]))
    number = np.cumsum(np.concatenate(([True], ~same)) & several)[several] - 1
    owner = owner[several]
    shared = np.zeros((len(lines), len(lines)), dtype=np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, 2048):
        low, high = np.searchsorted(number, [start, start + 2048])
        held = np.zeros((len(lines), int(number[high - 1]) - start + 1), dtype=np.float32)
        held[owner[low:high], number[low:high] - start] = 1
        shared += held @ held.T
    shared = shared.astype(np.int64)
    linked = (100 * shared >= PERCENT * (size[:, None] + size[None, :] - shared)) & (component[:, None] != component[None, :])
    a, b = np.nonzero(np.triu(linked))
    if not len(a):
        return a, b
    # One link between two components is enough.
    one = np.unique(np.sort(np.stack([component[a], component[b]], axis=1), axis=1), axis=0, return_index=True)[1]
    return a[one], b[one]


def _compare_blocks(group: pa.Table) -> pa.Table:
    """Links between near copies of different components that have the same `first`."""
    group = group.sort_by("first")
    ids, component, first = (group.column(name).to_numpy() for name in ("hash", "component", "first"))
    bounds = np.flatnonzero(np.concatenate(([True], first[1:] != first[:-1], [True]))).tolist()
    ends = []
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        a, b = _compare(group.column("line").slice(low, high - low).to_pylist(), component[low:high])
        ends.append(np.stack([ids[low + a], ids[low + b]]))
    a, b = np.concatenate(ends, axis=1)
    return pa.table({"a": a, "b": b})


def _members(texts: DataFrame, lines: int) -> DataFrame:
    """(hash, first): each line with the smallest line of every bucket that it is in."""
    slices = lines * BANDS // _SLICE_KEYS + 1
    dealt = texts.mapInArrow(lambda batches: _dealt_bands(batches, slices), "slice int, keys binary, hashes binary")
    return dealt.groupBy("slice").applyInArrow(_shared_buckets, "hash long, first long").distinct()


def _links(texts: DataFrame, lines: int) -> DataFrame:
    """Links (a, b) between the hashes of near copies, with the same components as all pairs that share a bucket."""
    members = keep(_members(texts, lines), "line-buckets")
    met = members.select("hash").unionByName(members.select(F.col("first").alias("hash"))).distinct()
    known = keep(bitfilter.likely_in(texts, "hash", keep(met, "met-lines")).groupBy("hash").agg(F.first("line").alias("line")), "bucket-lines")
    sides = members.select(F.col("hash").alias("a"), F.col("first").alias("b")).join(
        known.select(F.col("hash").alias("a"), F.col("line").alias("line_a")), "a").join(
        known.select(F.col("hash").alias("b"), F.col("line").alias("line_b")), "b")
    found = keep(sides.select("a", "b", "line_a", "line_b").mapInArrow(_similar, "a long, b long, similar boolean"), "line-pairs")
    links = found.where("similar").select("a", "b")
    # Lines unlike the first one may still be like each other, or like those that resemble it.
    groups = connected_components(links).withColumnRenamed("node", "hash")
    together = members.unionByName(members.select(F.col("first").alias("hash"), "first").distinct())
    named = keep(together.join(groups, "hash", "left").withColumn("component", F.coalesce("component", "hash")), "bucket-components")
    mixed = named.groupBy("first").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = mixed.where("size > 2 and low < high").select("first", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    # Lines are dealt to blocks by hash, and each block meets every other. Small groups are compared many at a time.
    packs = named.count() // (5 * BLOCK) + 1
    pack = F.when(F.col("blocks") > 1, F.col("first")).otherwise(F.pmod(F.xxhash64("first"), F.lit(packs)))
    dealt = (named.join(mixed, "first").withColumn("block", F.pmod(F.xxhash64("hash"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select(pack.alias("pack"), "first", "hash", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    more = dealt.join(known, "hash").groupBy("pack", "low", "high").applyInArrow(_compare_blocks, "a long, b long")
    return links.unionByName(more)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with repeated lines taken out of `text`, and the columns n_lines and n_removed.

    Needs doc_id and text; other columns stay as they are. The first line of a
    component, by doc_id and then position, stays. Lines end at a newline; blank ones
    all stay. Rows that share a doc_id count as one document; a row without doc_id or
    text stays as it is.
    """
    texts = _lines(docs.select("doc_id", "text"))
    lines = keep(texts.select("doc_id", "nth", "hash"), "line-hashes")
    components = connected_components(_links(texts.select("hash", "line"), lines.count()))
    place = F.struct("doc_id", "nth")
    classes = lines.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("lines"))
    # Lines that occur once and are like no other end here.
    classes = classes.join(components.withColumnRenamed("node", "hash"), "hash", "left").where("lines > 1 or component is not null")
    classes = keep(classes.withColumn("component", F.coalesce("component", "hash")), "line-classes")
    firsts = classes.groupBy("component").agg(F.min("first").alias("stays"), F.sum("lines").alias("all")).where("all > 1")
    repeated = keep(classes.join(firsts, "component").select("hash", "stays"), "repeated-lines")
    removed = keep(bitfilter.likely_in(lines.select("doc_id", "nth", "hash"), "hash", repeated).join(repeated, "hash").where(place != F.col("stays"))
                   .groupBy("doc_id").agg(F.collect_set("nth").alias("removed")), "removed-lines")
    # Only documents that lose a line are joined; the others pass straight through.
    n_docs, n_removed = removed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("removed")), F.lit(0))).first()
    bits = bitfilter.bits_for(n_docs)
    words = bitfilter.build(removed.select(bitfilter.position(F.col("doc_id"), bits).alias("position")).distinct())
    marked = bitfilter.add_membership(docs, F.col("doc_id"), bits, words, "loses_lines")
    n_lines = F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0))
    same = marked.where("not loses_lines").drop("loses_lines").withColumns(
        {"n_lines": F.when(F.col("text").isNull(), 0).otherwise(n_lines), "n_removed": F.lit(0)})
    # A short list of removed lines is sent whole, so that no text is shuffled.
    removed = F.broadcast(removed) if n_docs + n_removed <= SENT_WHOLE else removed
    changed = marked.where("loses_lines").drop("loses_lines").join(removed, "doc_id", "left").withColumn("parts", F.split("text", "\n", -1))
    stay = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.coalesce("removed", F.expr("cast(array() as array<int>)")))
    changed = changed.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size("parts")), "n_removed": F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")),
        "text": F.when(F.col("removed").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(stay, lambda i: F.get("parts", i)), "\n"))})
    return same.unionByName(changed.select(*same.columns))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The table `documents` without repeated lines."""
    return remove_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
