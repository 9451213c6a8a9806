"""Where patterns match in texts, in code points, with built-in functions only."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorlake.llm.tables import keep

#: Characters kept on both sides of a match.
CONTEXT = 48


def _gaps(pattern: str) -> Column:
    """The text before, between and after the matches: lengths, and the ends next to a match."""
    return F.transform(F.split("text", pattern, -1), lambda gap: F.struct(
        F.length(gap).alias("length"), F.right(gap, F.lit(CONTEXT)).alias("before"), F.left(gap, F.lit(CONTEXT)).alias("after")))


def _matches(pattern: str, needed: Sequence[str]) -> Column:
    """All matches in a text; null, without a search, where it holds none of the `needed` pieces."""
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    return F.when(reduce(or_, [F.col("text").contains(piece) for piece in needed]), matches) if needed else matches


def find_spans(docs: DataFrame, patterns: Mapping[str, str], name: str, needed: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """One row per row of `docs` (doc_id, text): row, doc_id, and `found`, the matches of each pattern.

    Matches are leftmost and don't overlap within a pattern. `needed` lists, for some patterns,
    pieces of text of which every match holds at least one. A null text counts as empty. The
    table is written to shared storage, so that `row` tells rows apart for good, also where
    doc_id repeats or is null.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = found.withColumns({f"matches_{number}": _matches(pattern, (needed or {}).get(kind, ()))
                               for number, (kind, pattern) in enumerate(patterns.items())})
    parts = []
    for number, pattern in enumerate(patterns.values()):
        matches, gaps = F.col(f"matches_{number}"), _gaps(pattern)
        joined = F.transform(F.arrays_zip(matches.alias("match"), gaps.alias("gap"), F.slice(gaps, 2, 1 << 30).alias("next")),
                             lambda x, i: F.struct(F.lit(number).alias("kind"), i.alias("nth"), x["match"].alias("match"), x["gap"]["length"].alias("gap"),
                                                   x["gap"]["before"].alias("before"), x["next"]["after"].alias("after")))
        parts.append(F.when(F.size(matches) > 0, F.filter(joined, lambda x: x["match"].isNotNull())))
    empty = F.expr("cast(array() as array<struct<kind:int,nth:int,match:string,gap:int,before:string,after:string>>)")
    found = found.select("doc_id", F.concat(*[F.coalesce(p, empty) for p in parts]).alias("found"))
    return keep(found.withColumn("row", F.monotonically_increasing_id()), name)


def placed(found: DataFrame) -> DataFrame:
    """One row per match: row, kind, start, end, match, before, after."""
    rows = found.where(F.size("found") > 0).select("row", F.inline("found"))
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    ends = rows.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
    return ends.select("row", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match", "before", "after")


def _joined(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans as `kind:start:end`, joined by commas in their order."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def digest_spans(found: DataFrame, strict: Iterable[str], kinds: Sequence[str]) -> DataFrame:
    """doc_id, the number of strict spans of each kind, a digest of them, and all spans as text."""
    sure = F.filter("spans", lambda s: s["strict"])

    def number(kind: str) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == kinds.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, strict), F.sha2(_joined(sure, kinds), 256).alias("base_sha256"),
                        _joined(F.col("spans"), kinds).alias("spans"))
