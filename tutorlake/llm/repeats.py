"""Removing passages that repeat across documents: every string of `LEAST` bytes stays once.

This is prefix doubling over a sample of positions. A position is sampled if the `FIRST` bytes
from it hash lowest in some string of `LEAST` bytes, so equal strings sample the same place. Spark
ranks the sampled positions by these first bytes and drops those that no other document has. Of the
others, those whose whole surroundings an earlier document has are settled. The rest are ranked again
by the strings of `LEAST` bytes around them, made of pairs of shorter strings at growing offsets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm import bitfilter
from tutorlake.llm.shingles import mix
from tutorlake.llm.tables import keep, read

#: Bytes of a string that may stay only once.
LEAST = 50
#: Bytes by which positions are ranked first.
FIRST = 16
#: Strings of `LEAST` bytes that may be sampled by one position: they start up to `REACH` bytes before it.
REACH = LEAST - FIRST
#: Positions that a task ranks at once.
GROUP = 100_000
#: Positions with the same first bytes beyond which their strings are dealt to tasks one by one.
HOT = 50_000
_AROUND = REACH + LEAST
#: What is known of a sampled position: nothing yet; that some strings around it may repeat, or that all do. The last tells others only.
ASKS, OPEN, COVERED, TELLS = range(4)
_BYTES = np.random.default_rng(13).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Stands for what lies outside of a text; UTF-8 has no such byte.
_OUTSIDE = 255
_PIECE = 1 << 20
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _longer(left: np.ndarray, right: np.ndarray, length: int, offset: int) -> np.ndarray:
    """Hashes of strings made of one at each place and another, of `length` bytes, `offset` places on (last axis)."""
    places = right.shape[-1] - offset
    return left[..., :places] * np.uint64(pow(_BASE, length, 1 << 64)) + right[..., offset:]


def _hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash for each string of `length` bytes along the last axis, by doubling."""
    part, size = _BYTES[text], 1
    whole, done = None, 0
    while True:
        if length & size:
            whole = part if whole is None else _longer(whole, part, size, done)
            done += size
        if done == length:
            return whole
        part, size = _longer(part, part, size, size), size * 2


def _sample(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled positions in texts that follow each other up to `ends`, and the hashes of their first bytes."""
    if len(text) < LEAST:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    first = mix(_hashes(text, FIRST))
    low = np.uint64((1 << 32) - 1)
    least = (first & ~low) | np.arange(len(first), dtype=np.uint64)
    size = 1
    while size < REACH + 1:  # the lowest of so many places, by doubling
        step = min(size, REACH + 1 - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    whole = np.ones(len(least), dtype=bool)
    for end in ends[:-1]:
        whole[max(0, end - LEAST + 1) : end] = False  # strings that would cross into the next text
    at = (least[whole] & low).astype(np.int64)
    at = np.unique(at)
    return at, first[at].view(np.int64)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray, np.ndarray]]:
    """Slices of rows with about `_PIECE` bytes of text: the rows, their texts, these joined, and where each ends."""
    for batch in batches:
        texts = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in batch.column("text").cast(pa.large_binary())]
        total = np.cumsum([len(x) for x in texts])
        start = 0
        while start < len(texts):
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + _PIECE)))
            yield batch.slice(start, stop - start), texts[start:stop], np.frombuffer(b"".join(texts[start:stop]), dtype=np.uint8), total[start:stop] - before
            start = stop


def _ranked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sampled position with the ranks of its first bytes and of all bytes around it, and what the texts of a piece tell about it."""
    for rows, texts, text, ends in _pieces(batches):
        at, first = _sample(text, ends)
        row = np.searchsorted(ends, at, side="right")
        start = (ends - [len(x) for x in texts])[row]
        around = np.append(mix(_hashes(text, _AROUND)), np.uint64(0)) if len(text) >= _AROUND else np.zeros(1, dtype=np.uint64)
        own = mix(first.view(np.uint64) ^ rows.column("row").to_numpy()[row].view(np.uint64))  # near an end there is less to compare
        inside = (at - REACH >= start) & (at + LEAST <= ends[row])
        around = np.where(inside, around[np.where(inside, at - REACH, -1)], own).view(np.int64)
        ids = rows.column("doc_id").to_numpy()[row]
        order = np.lexsort((ids, around, first))
        first, around, ids, row, at = first[order], around[order], ids[order], row[order], (at - start)[order]
        opens, alike = _changes(first), _changes(first) | _changes(around)
        role = np.where(ids > ids[alike][np.cumsum(alike) - 1], COVERED, ASKS)
        groups, group = np.flatnonzero(opens), np.cumsum(opens) - 1
        low, high, kinds = (f.reduceat(x, groups)[group] if len(groups) else x for f, x in ((np.minimum, ids), (np.maximum, ids), (np.add, alike.astype(int))))
        mixed = (low < high) & (kinds > 1)
        role[mixed & (role == ASKS)] = OPEN
        tells = np.flatnonzero(mixed & (opens | np.append(opens[1:], True)[: len(opens)] | (ids == low) | (ids == high)))
        take = np.append(np.arange(len(at)), tells)
        role = np.append(role, np.full(len(tells), TELLS))
        yield pa.RecordBatch.from_arrays(
            [pa.array(first[take]), pa.array(around[take]), pa.array(ids[take]), rows.column("row").take(pa.array(row[take])),
             pa.array(at[take].astype(np.int32)), pa.array(role.astype(np.int8))], ["first", "around", "doc_id", "row", "at", "role"])


def _surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each position in `places`."""
    for rows, texts, text, ends in _pieces(batches):
        row = np.repeat(np.arange(len(rows)), rows.column("places").value_lengths().to_numpy())
        at, start = rows.column("places").flatten().to_numpy(), (ends - [len(x) for x in texts])[row]
        place = (at + start)[:, None] + np.arange(-REACH, LEAST)
        inside = (place >= start[:, None]) & (place < ends[row][:, None])
        around = np.where(inside, text[np.where(inside, place, 0)], _OUTSIDE).astype(np.uint8)
        first = mix(_hashes(around[:, REACH : REACH + FIRST], FIRST)[:, 0]).view(np.int64)
        offsets = pa.py_buffer((np.arange(len(at) + 1) * _AROUND).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(first), rows.column("doc_id").take(pa.array(row)), rows.column("row").take(pa.array(row)), pa.array(at),
             pa.Array.from_buffers(pa.binary(), len(at), [None, offsets, pa.py_buffer(around.tobytes())])], ["first", "doc_id", "row", "at", "around"])


def _strings_around(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """For each position, hashes of the strings of `LEAST` bytes that contain its first bytes, and which lie in the text."""
    around = np.frombuffer(b"".join(table.column("around").to_pylist()), dtype=np.uint8).reshape(-1, _AROUND)
    inside = around != _OUTSIDE
    return _hashes(around, LEAST), inside[:, : REACH + 1] & inside[:, LEAST - 1 :]


def _seen_before(group: pa.Table) -> pa.Table:
    """The strings around each position that also start in a document with a smaller id, as bits."""
    group = group.sort_by("doc_id")
    ids = group.column("doc_id").to_numpy()
    hashes, inside = _strings_around(group)
    bits = np.zeros(len(ids), dtype=np.int64)
    for nth in range(REACH + 1):
        rows = np.flatnonzero(inside[:, nth])
        order = rows[np.argsort(hashes[rows, nth], kind="stable")]
        opens = _changes(hashes[order, nth])
        smallest = ids[order][opens][np.cumsum(opens) - 1]
        bits[order[ids[order] > smallest]] |= 1 << nth
    some = pa.array(bits != 0)
    return pa.table({"row": group.column("row"), "at": group.column("at"), "bits": pa.array(bits)}).filter(some)


def _single_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, inside = _strings_around(batch)
        position, nth = np.nonzero(inside)
        at = pa.array(position)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[position, nth].view(np.int64)), batch.column("doc_id").take(at), batch.column("row").take(at),
             batch.column("at").take(at), pa.array(np.left_shift(1, nth))], ["string", "doc_id", "row", "at", "bits"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the bytes of all strings in `found` out of the texts."""
    for batch in batches:
        found = batch.column("found")
        at, bits = (found.flatten().field(name).to_numpy() for name in (0, 1))
        stops = np.cumsum(found.value_lengths().fill_null(0).to_numpy())
        kept, removed = [], []
        for nth_text, (text, stop) in enumerate(zip(batch.column("text").cast(pa.large_binary()).to_pylist(), stops)):
            own = slice(stops[nth_text - 1] if nth_text else 0, stop)
            text = np.frombuffer(text, dtype=np.uint8)
            starts = np.zeros(len(text) + 1, dtype=np.int32)
            for nth in range(REACH + 1):
                starts[at[own][bits[own] >> nth & 1 == 1] - REACH + nth] = 1
            so_far = np.cumsum(starts)
            so_far[LEAST:] -= so_far[:-LEAST].copy()
            covered = so_far[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]]))).reshape(-1, 2)
            kept.append(text[~covered].tobytes())
            removed.append([{"start": int(a), "end": int(b)} for a, b in edges])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, _SPANS)], ["doc_id", "kept", "removed"])


def _around_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """What surrounds the sampled positions `listed` (row, at)."""
    lists = keep(listed.groupBy("row").agg(F.collect_set("at").alias("places")), "open-places")
    return bitfilter.likely_in(docs, "row", lists).join(lists, "row").select("doc_id", "row", "text", "places").mapInArrow(
        _surroundings, "first long, doc_id long, row long, at int, around binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, removed) for every row of `docs` (doc_id, text).

    Each byte of a text goes that lies in a string of `LEAST` bytes which also starts in a
    document with a smaller doc_id. Strings are judged on the whole input, not on what is left.
    `kept` holds the other bytes, and `removed` the spans (start, end) taken out, in bytes of UTF-8.

    A null text counts as empty, and shorter texts stay whole, as do rows without doc_id. Rows that
    share a doc_id count as one document, so they don't remove each other's text. Other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    named = docs.where("doc_id is not null")
    ranked = named.mapInArrow(_ranked, "first long, around long, doc_id long, row long, at int, role byte")
    # Positions that need no answer stay apart from the others, so a very common string doesn't meet in one task.
    ranked = ranked.withColumn("apart", F.expr(f"if(role in ({OPEN}, {COVERED}), row, 0)"))
    ranked = ranked.withColumn("smallest", F.expr("min(doc_id) over (partition by first, apart, around)"))
    same = "over (partition by first, apart)"
    mixed = f"min(doc_id) {same} < max(doc_id) {same} and min(around) {same} < max(around) {same}"
    known = keep(ranked.withColumn("mixed", F.expr(mixed)).where(f"role <> {TELLS}").selectExpr(
        "first", "row", "at", f"case when role <> {ASKS} then role when doc_id > smallest then {COVERED} when mixed then {OPEN} end as role")
        .where("role is not null"), "repeated-positions")
    whole = known.where(f"role = {COVERED}").select("row", "at", F.lit((1 << REACH + 1) - 1).alias("bits"))
    repeated = known.where(f"role = {OPEN}")
    common = keep(repeated.groupBy("first").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > HOT).select("first"), "common-strings")
    groups = F.lit(max(1, repeated.count() // GROUP))
    found = whole.unionByName(_around_listed(named, repeated.join(common, "first", "left_anti")).groupBy(
        F.pmod("first", groups)).applyInArrow(_seen_before, "row long, at int, bits long"))
    if not common.isEmpty():
        strings = keep(_around_listed(named, repeated.join(common, "first", "left_semi")).mapInArrow(
            _single_strings, "string long, doc_id long, row long, at int, bits long"), "common-surroundings")
        smallest = keep(strings.groupBy("string").agg(F.min("doc_id").alias("smallest"), F.max("doc_id").alias("largest"))
                        .where("smallest < largest").drop("largest"), "first-documents")
        found = found.unionByName(strings.join(smallest, "string").where("doc_id > smallest").select("row", "at", "bits"))
    found = keep(found.groupBy("row").agg(F.collect_list(F.struct("at", "bits")).alias("found")), "repeats")
    bits = bitfilter.bits_for(found.count())
    words = keep(bitfilter.build(found.select(bitfilter.position(F.col("row"), bits).alias("position"))), "repeats-filter")
    docs = bitfilter.add_membership(docs, F.col("row"), bits, words, "likely")
    spans = "array<struct<start:int,end:int>>"
    cut = docs.where("likely").join(found, "row", "left").select("doc_id", "text", "found").mapInArrow(_cut, f"doc_id long, kept binary, removed {spans}")
    return cut.unionByName(docs.where("not likely").selectExpr("doc_id", "cast(text as binary) as kept", f"cast(array() as {spans}) as removed"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each text in the table `documents` repeats, and a digest of what is left."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", (F.length("kept") + length).alias("n_bytes"), length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
