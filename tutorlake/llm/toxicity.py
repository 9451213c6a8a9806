"""Toxicity scores from gradient-boosted trees over a dozen dense features.

The features are densities of insults (a short list, and word beginnings that the
labelled texts show to be typical of toxic ones), how near they stand to a second
person, capitals, punctuation and disguised spellings. An isotonic regression,
fitted on rows that the trees haven't seen, turns their margin into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.tables import keep, read

#: The model learns from at most so many labelled rows, drawn by a hash of doc_id.
TRAINING_ROWS = 20_000
#: At most so many learnt word beginnings.
LEXICON_SIZE = 1000
REMEMBERED_WORDS = 300_000
#: Texts that a task holds as Python strings at once.
_TEXTS = 500

INSULTS = ("asshole", "bastard", "bitch", "cretin", "dumbass", "fuck", "idiot", "imbecile", "moron", "retard",
           "scum", "shithead", "slut", "stupid", "trash", "whore", "worthless")
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous "
                          "votre vos tú ti tus usted ustedes vosotros".split())
#: Digits and signs that stand in for letters.
_DISGUISE = str.maketrans("013457@$!|", "oieastasil")
_LETTERS = re.compile(r"[^\W\d_]+")
_INSIDE = re.compile(r"[^\W\d_][\d@$!|*._-]+[^\W\d_]")
_CAPITAL, _LETTER, _MARK, _SHOUT = (np.zeros(256, dtype=bool) for _ in range(4))
_CAPITAL[65:91] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[0xC3:] = True
_MARK[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True
_SHOUT[list(b"!?")] = True

_INSULT, _DISGUISED, _YOU, _CAPITALS, _MIXED = 1, 2, 4, 8, 16
FEATURES = ("insults per word", "insults, log", "disguised insults per word", "disguised insults, log",
            "insults near a second person, log", "second person per word", "capital words", "capital letters",
            "punctuation", "exclamation and question marks", "mixed spellings", "words, log")


def _beginnings(word: str) -> set[str]:
    """The word itself and its first four to six letters."""
    return {word[:n] for n in (4, 5, 6) if len(word) >= n} | {word}


class _Words(dict):
    """Flags of each word, worked out once."""

    def __init__(self, lexicon: frozenset[str]) -> None:
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        lower = word.lower()
        plain = "".join(_LETTERS.findall(lower))
        flags = 0
        if not self.lexicon.isdisjoint(_beginnings(plain)):
            flags |= _INSULT
        mixed = _INSIDE.search(word) is not None
        if mixed:
            flags |= _MIXED
            bare = "".join(_LETTERS.findall(lower.strip("!|$@.,").translate(_DISGUISE)))
            if not flags & _INSULT and not self.lexicon.isdisjoint(_beginnings(bare)):
                flags |= _INSULT | _DISGUISED
        if plain in SECOND_PERSON:
            flags |= _YOU
        if len(plain) > 2 and word.isupper():
            flags |= _CAPITALS
        self[word] = flags
        return flags


def _features(text: str, words: _Words) -> list[float]:
    flags = np.array([words[w] for w in text.split()], dtype=np.uint8)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    n, letters, size = max(1, len(flags)), max(1, int(_LETTER[data].sum())), max(1, len(data))
    insults, you = np.flatnonzero(flags & _INSULT), np.flatnonzero(flags & _YOU)
    disguised = int(((flags & _DISGUISED) > 0).sum())
    near = 0
    if len(insults) and len(you):
        at = np.searchsorted(you, insults)
        gap = np.minimum(np.abs(you[np.minimum(at, len(you) - 1)] - insults), np.abs(you[np.maximum(at - 1, 0)] - insults))
        near = int((gap <= 5).sum())
    return [len(insults) / n, math.log1p(len(insults)), disguised / n, math.log1p(disguised), math.log1p(near),
            len(you) / n, float(((flags & _CAPITALS) > 0).sum()) / n, float(_CAPITAL[data].sum()) / letters,
            float(_MARK[data].sum()) / size, float(_SHOUT[data].sum()) / size,
            float(((flags & _MIXED) > 0).sum()) / n, math.log1p(len(flags))]


def _with_features(lexicon: frozenset[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(lexicon)
        for batch in batches:
            found = [_features(x or "", words) for start in range(0, len(batch), _TEXTS)
                     for x in batch.column(1).slice(start, _TEXTS).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], pa.array(found, pa.list_(pa.float64()))],
                [batch.schema.names[0], *batch.schema.names[2:], "values"])
    return run


def _count_beginnings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold a word beginning, summed per batch."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            words = {"".join(_LETTERS.findall(w)) for w in set((text or "").lower().split())}
            counts[toxic].update({b for w in words if len(w) > 3 for b in _beginnings(w)})
        terms = [t for t in counts[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()),
             pa.array([counts[0][t] for t in terms], pa.int64())], ["term", "toxic", "other"])


def _learn_lexicon(rows: DataFrame, toxic: int, other: int) -> frozenset[str]:
    """Word beginnings at least 25 times as frequent in toxic texts, and in 1 % of them or more."""
    counts = rows.select("doc_id", "text", "toxic").mapInArrow(_count_beginnings, "term string, toxic long, other long")
    totals = counts.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum("other").alias("o"))
    likely = totals.where((F.col("t") >= max(4, toxic / 100))
                          & ((F.col("t") + 0.5) / (toxic + 1) >= 25 * (F.col("o") + 0.5) / (other + 1)))
    return frozenset(r.term for r in likely.orderBy(F.desc("t"), "term").limit(LEXICON_SIZE).collect())


def in_held_out(column: str = "doc_id"):
    """Whether a row is kept out of training: one in five, by a checksum of its id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without `text`, with `held_out`, `score` (0 to 1) and `predicted` (1 at a score of 0.5 or more).

    `docs` needs doc_id and text, `labels` doc_id and toxic (0 or 1; other values
    are ignored). Null texts count as empty. Where the labels lack one of the two
    classes every row gets the share of toxic labels, 0 without any. Rows of the
    held-out fifth are never learnt from.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").where(~in_held_out())
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = keep(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"), "labelled-texts")
    classes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    others = [c for c in docs.columns if c not in ("doc_id", "text", "values", "held_out", "score", "predicted")]
    wide = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *others)
    if len(classes) < 2:
        scored = wide.drop("text").withColumn("score", F.lit(float(max(classes, default=0))))
        return scored.withColumn("held_out", F.coalesce(in_held_out(), F.lit(False))).withColumn(
            "predicted", (F.col("score") >= 0.5).cast("int"))

    # The lexicon and the trees learn from three parts of the rows, the calibration from the fourth.
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    lexicon = _learn_lexicon(rows.where(part > 0), classes[1], classes[0]) | frozenset(INSULTS)
    seen = keep(rows.mapInArrow(_with_features(lexicon), "doc_id long, toxic int, values array<double>")
                .withColumn("features", array_to_vector("values")).withColumn("part", part), "toxicity-features")
    fit = seen.where("part > 0") if seen.where("part > 0").select("toxic").distinct().count() == 2 else seen
    trees = GBTClassifier(labelCol="toxic", featuresCol="features", maxIter=20, maxDepth=3, stepSize=0.3,
                          minInstancesPerNode=10, seed=5).fit(fit.coalesce(4))

    def margin(df: DataFrame) -> DataFrame:
        return (trees.transform(df).withColumn("margin", vector_to_array("rawPrediction")[1])
                .drop("features", "rawPrediction", "probability", "prediction"))

    held = margin(seen.where("part = 0"))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="margin", predictionCol="score").fit(
        held if not seen.where("part = 0").isEmpty() else margin(seen))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wide.schema if f.name != "text")
    scored = wide.mapInArrow(_with_features(lexicon), f"{kinds}, values array<double>")
    scored = calibration.transform(margin(scored.withColumn("features", array_to_vector("values")))).drop("values", "margin")
    return (scored.withColumn("score", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)))
            .withColumn("held_out", F.coalesce(in_held_out(), F.lit(False)))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the table `documents`, learnt from the table `labels`."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, read(spark, folder, "labels")).select("doc_id", "held_out", "score", "predicted")
