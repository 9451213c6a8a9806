"""Mixing sources to target weights by entropy balancing.

Every document gets a rate between 0 and `LIMIT` copies, as close to one as the
targets allow: the rates maximise entropy around one copy while each source's
words meet its target. The dual has one multiplier per source, and a document's
rate is the exponential tilt `LIMIT / (1 + exp(-multiplier * size))`. Newton steps over
the whole table find the multipliers. Rates then become whole copies, and one
document per source is taken in part so that the source's words meet the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorlake.llm.tables import keep, read

WEIGHTS = (3, 1, 2)
#: The words of the mix, as a share of all words.
SHARE = 1.5
#: The most copies of a document, and of a source's words.
LIMIT = 2
#: A word is a run of characters other than space and the controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
_TOLERANCE = 1e-7
_MOST_STEPS = 60
#: Tables with one row per source are broadcast up to this many rows.
_BROADCAST_SOURCES = 100_000
_BINS = 4096


def _joined(rows: DataFrame, sources: DataFrame, few: bool) -> DataFrame:
    """`rows` with the columns of their source; a null source is a source too."""
    other = sources.withColumnRenamed("source", "own_source")
    return rows.join(F.broadcast(other) if few else other, F.col("source").eqNullSafe(F.col("own_source"))).drop("own_source")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target, mean): the words that each source has to give.

    Works on one row per source. Sources in code-point order, null last, repeat the
    weights; a target stops at `LIMIT` times the source's words, and the excess goes
    to the others by weight until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("mean"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighed = sources.withColumn("weight", weights[(F.row_number().over(order) - 1) % len(WEIGHTS)])
    # By the share of the total at which they reach their limit, sources are full up to some point and free after it.
    limit = F.col("source_size") * LIMIT
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / F.sum("weight").over(after))
    free = weighed.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct(limit / F.col("weight"), F.col("level")))).over(everything)["level"])
    target = F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit.cast("double")))
    return free.select("source", "source_size", target.alias("target"), F.coalesce("mean", F.lit(1.0)).alias("mean"))


def _rate(multiplier: Column, size: Column, mean: Column) -> Column:
    return LIMIT / (1 + F.exp(-multiplier * size / mean))


def _multipliers(sizes: DataFrame, targets: DataFrame, few: bool) -> DataFrame:
    """`targets` with the multiplier at which the rates meet each target, null where every word is taken at the limit."""
    lengths = keep(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), "text-lengths")
    state = targets.withColumns({
        "full": F.col("target") >= F.col("source_size") * LIMIT * (1 - 1e-12),
        "multiplier": F.lit(0.0), "low": F.lit(-1e7), "high": F.lit(1e7), "gap": F.lit(1.0)})
    for _ in range(_MOST_STEPS):
        state = keep(state, "multipliers")
        if state.where(~F.col("full") & (F.col("gap") > _TOLERANCE)).isEmpty():
            break
        rate = _rate(F.col("multiplier"), F.col("size"), F.col("mean"))
        sums = _joined(lengths, state.where("not full").select("source", "multiplier", "mean"), few).groupBy("source").agg(
            F.sum(F.col("docs") * F.col("size") * rate).alias("words"),
            F.sum(F.col("docs") * F.col("size") ** 2 / F.col("mean") * rate * (1 - rate / LIMIT)).alias("slope"))
        met = state.join(F.broadcast(sums.withColumnRenamed("source", "s")) if few else sums.withColumnRenamed("source", "s"),
                         F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
        over = F.col("words") - F.col("target")
        low = F.when(over < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(over >= 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.try_divide(over, F.col("slope"))
        state = met.withColumns({"low": low, "high": high, "newton": newton,
                                 "gap": F.coalesce(F.abs(over) / F.greatest("target", F.lit(1.0)), F.lit(0.0))})
        # A step that leaves the interval known to hold the solution is replaced by halving it.
        state = state.withColumn("multiplier", F.when(F.col("gap") <= _TOLERANCE, F.col("multiplier")).when(
            (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton")).otherwise(
            (F.col("low") + F.col("high")) / 2)).drop("words", "slope", "newton")
    return state.select("source", "source_size", "target", "mean", F.when(~F.col("full"), F.col("multiplier")).alias("multiplier"))


def _cut(rows: DataFrame, needs: DataFrame, bin_column: str) -> DataFrame:
    """The bin of each source in which its words, added up bin by bin, reach the need: (source, cut, need), the need less earlier bins."""
    sums = rows.groupBy("source", bin_column).agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("source").orderBy(bin_column)
    added = sums.withColumn("before", F.sum("words").over(so_far) - F.col("words"))
    return (_joined(added, needs, False).where("before < need and need <= before + words")
            .select("source", F.col(bin_column).alias("cut"), (F.col("need") - F.col("before")).alias("need")))


def _extra_words(rows: DataFrame, needs: DataFrame, few: bool) -> DataFrame:
    """`rows` with `extra`, the words of one more copy, such that each source's extras sum to its need.

    Documents come in the order of `draw`. Two rounds of sums over bins find where
    the need is met, so that only the few rows around that point are put in order.
    """
    def bins(scale: int) -> Column:
        return F.floor(F.col("draw") * scale).cast("long")

    rows = rows.withColumns({"coarse": bins(_BINS), "fine": bins(_BINS * _BINS)})
    first = keep(_cut(rows, needs, "coarse"), "cuts")
    at_first = _joined(rows, first.select("source", "cut"), few).where("coarse = cut").drop("cut")
    second = keep(_cut(at_first, first.select("source", "need"), "fine"), "cuts")
    cuts = needs.select("source", F.col("need").alias("whole_need")).join(
        second.select(F.col("source").alias("s"), F.col("cut"), "need"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    placed = _joined(rows, cuts, few).drop("coarse")
    in_order = Window.partitionBy("source").orderBy("draw", "doc_id", "row")
    last = placed.where("fine = cut").withColumn("before", F.sum("size").over(in_order) - F.col("size")).withColumn(
        "extra", F.greatest(F.lit(0), F.least(F.col("size"), F.col("need") - F.col("before")))).drop("before")
    # Without a cut a source needs nothing more, or all it has.
    others = placed.where("not (fine <=> cut)").withColumn("extra", F.when(
        F.coalesce(F.col("fine") < F.col("cut"), F.col("whole_need") > 0), F.col("size")).otherwise(0))
    return last.unionByName(others).drop("fine", "cut", "need", "whole_need")


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes: one row for every row of `docs` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target (the source's
    words in the mix), rate (copies before rounding), copies (whole ones) and taken
    (all words taken, repeats counted). A null text has no words. The draw depends
    on doc_id only, so reruns agree. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                             size.alias("size")).withColumn("row", F.monotonically_increasing_id()), "text-sizes")
    targets = keep(source_targets(sizes), "targets")
    few = targets.count() <= _BROADCAST_SOURCES
    tilted = _multipliers(sizes, targets, few)
    rate = F.when(F.col("multiplier").isNull(), F.lit(float(LIMIT))).otherwise(_rate(F.col("multiplier"), F.col("size"), F.col("mean")))
    rates = _joined(sizes, tilted, few).withColumn("rate", rate).withColumn("copies", F.floor("rate").cast("long")).withColumn(
        "part", F.col("rate") - F.col("copies"))
    # A uniform number by doc_id, pulled towards 0 by the part of a copy that is due.
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(6)), 11) + 0.5) / float(1 << 53)
    odds = chance / (1 - chance) * (1 - F.col("part")) / F.col("part")
    rates = keep(rates.withColumn("draw", F.when(F.col("part") > 0, odds / (1 + odds))).drop("mean", "multiplier", "part"), "rates")
    needs = keep(rates.groupBy("source").agg(
        (F.round(F.first("target")) - F.sum(F.col("copies") * F.col("size"))).cast("long").alias("need")), "needs")
    whole = rates.where("draw is null").withColumn("extra", F.lit(0))
    extra = _extra_words(rates.where("draw is not null"), needs, few)
    return whole.unionByName(extra).withColumn("taken", F.col("copies") * F.col("size") + F.col("extra")).withColumn(
        "copies", F.col("copies") + F.when((F.col("extra") == F.col("size")) & (F.col("size") > 0), 1).otherwise(0)).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies", F.col("taken").cast("long").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the table `documents`."""
    return mix_sources(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
