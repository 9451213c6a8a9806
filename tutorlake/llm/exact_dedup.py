"""Exact duplicates by two passes over text hashes with a Bloom filter between them.

The first pass marks the hash positions that at least two documents fall on. The
second sends only documents on such a position to be grouped; all others are
known to be unique and pass straight through. The filter has a size bound, past
which it lets more unique documents through to the grouping, which stays exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm import bitfilter
from tutorlake.llm.tables import keep, read


def _hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # bytes.lower() changes A-Z only, in UTF-8 too.
        hashes = [sha256((x or "").encode("utf-8", "surrogatepass").lower()).hexdigest()
                  for x in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.string())], ["doc_id", "text_sha256"])


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of `docs` (doc_id, text).

    Texts are equal when they match after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest doc_id stays, a null doc_id ranking
    last, and one of them where rows repeat that doc_id. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashed = keep(texts.mapInArrow(_hash_texts, "doc_id long, text_sha256 string")
                  .withColumn("row", F.monotonically_increasing_id()), "text-hashes")
    bits = bitfilter.bits_for(hashed.count())
    repeated = (hashed.groupBy(bitfilter.position(F.col("text_sha256"), bits).alias("position"))
                .agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    marked = bitfilter.add_membership(hashed, F.col("text_sha256"), bits,
                                      bitfilter.build(repeated.select("position")), "repeated")
    unique = marked.where("not repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    maybe = marked.where("repeated")
    groups = maybe.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("best"),
                                              F.count(F.lit(1)).alias("group_size"))
    return unique.unionByName(maybe.join(groups, "text_sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of equal texts in the table `documents`."""
    return mark_exact_duplicates(read(spark, folder, "documents"))
