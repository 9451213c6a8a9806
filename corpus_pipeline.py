"""From raw documents to training tokens, in stages.

Each stage takes (spark, docs, folder), works on all documents that the one before
kept, and returns the columns of `documents`; the last returns the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.bpe import encode_documents, vocabulary_path
from tutorlake.llm.jaccard_join import similar_documents
from tutorlake.llm.line_dedup import remove_repeated_lines
from tutorlake.llm.mixing import WORD, mix_sources
from tutorlake.llm.tables import SMALL_BATCHES, keep, read
from tutorlake.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents scored as toxic."""
    scores = keep(score_toxicity(docs.select("doc_id", "text"), read(spark, folder, "labels")), "toxicity-scores", SMALL_BATCHES)
    toxic = scores.where("predicted = 1").select("doc_id")
    return docs.join(toxic.distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out repeated lines, and documents that have nothing else."""
    cleaned = remove_repeated_lines(docs)
    left = cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(WORD))
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", length).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the smallest doc_id of each group of near copies."""
    groups = keep(similar_documents(docs), "document-groups")
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their target weights.

    The one document per source that is due in part gives a whole copy or none, whichever is nearer.
    """
    taken = keep(mix_sources(docs).select("doc_id", "size", "taken").where("taken > 0").dropDuplicates(["doc_id"]), "mix")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return docs.join(taken.select("doc_id", F.explode(F.array_repeat("size", copies))).select("doc_id"), "doc_id").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, with the text they decode to."""
    return encode_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
