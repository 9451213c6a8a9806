"""Secrets in texts, with credentials linked from several parts.

Strict patterns (an assignment to a secret's name, an access key id, a long hex
string) are reported by themselves. Weaker parts are not: a login name, a random
looking string or a service address is common in harmless text. They are reported
only when an interval join finds the parts that complete a credential close by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.spans import digest_spans, find_spans, placed
from tutorlake.llm.tables import keep, read

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
#: Possessive repeats keep the search linear for long runs.
STRICT = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+",
}
WEAK = {
    "login": r"""\b(?i:user(?:name|_id)?|login|client_id|account)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9._@-]{3,}+""",
    "random": r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"\b(?:https?|jdbc:[a-z]{2,}+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9._:@-]{3,}+",
}
PATTERNS = STRICT | WEAK
KINDS = tuple(PATTERNS)
#: The part of a credential that each kind can be.
ROLES = {"assign": "secret", "access": "id", "hex": "secret", "login": "id", "random": "secret", "endpoint": "endpoint"}
#: Parts belong together within so many characters.
SCOPE = 400


def _by_kind(values: dict[str, object]) -> Column:
    return F.get(F.array(*[F.lit(values[k]) for k in KINDS]), F.col("kind"))


def _linked(parts: DataFrame) -> DataFrame:
    """The weak parts (row, kind, start, end) whose complement lies within their scope.

    An id needs a secret, a secret an id, and an endpoint both. Every part is listed
    in the stretches of text that its scope touches, three or a few more, so the join
    only compares neighbours.
    """
    weak = parts.where(~F.col("strict"))
    stretch = F.explode(F.sequence(F.floor((F.col("start") - SCOPE) / SCOPE), F.floor((F.col("end") + SCOPE) / SCOPE)))
    near = parts.select("row", F.col("role").alias("near_role"), F.col("kind").alias("near_kind"), F.col("start").alias("near_start"),
                        F.col("end").alias("near_end"), stretch.alias("stretch"))
    own = F.explode(F.sequence(F.floor(F.col("start") / SCOPE), F.floor(F.col("end") / SCOPE)))
    met = weak.withColumn("stretch", own).join(near, ["row", "stretch"]).where(
        (F.col("near_start") < F.col("end") + SCOPE) & (F.col("near_end") > F.col("start") - SCOPE)
        & ((F.col("near_end") <= F.col("start")) | (F.col("near_start") >= F.col("end"))))
    roles = met.groupBy("row", "kind", "role", "start", "end").agg(
        F.bool_or(F.col("near_role") == "id").alias("has_id"), F.bool_or(F.col("near_role") == "secret").alias("has_secret"))
    return roles.where("(role = 'id' or has_id) and (role = 'secret' or has_secret)").select("row", "kind", "start", "end")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets for every row of `docs` (doc_id, text).

    Returns doc_id, spans (start, kind, end, strict), ordered by start and kind.
    Offsets count code points and the end is exclusive. A null or empty text has
    none; other columns are ignored.
    """
    found = find_spans(docs, PATTERNS, "secret-parts")
    value = F.length(F.regexp_extract("match", _ASSIGN, 1))
    parts = placed(found).where((F.col("kind") != KINDS.index("assign")) | (value >= 8)).select(
        "row", "kind", "start", "end", _by_kind(ROLES).alias("role"), (F.col("kind") < len(STRICT)).alias("strict"))
    parts = keep(parts, "secret-spans")
    chosen = parts.where("strict").select("row", "kind", "start", "end", "strict").unionByName(_linked(parts).withColumn("strict", F.lit(False)))
    by_row = chosen.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "strict"))).alias("spans"))
    # Where a weak span overlaps a strict one, the strict one says enough.
    alone = F.expr("filter(spans, s -> s.strict or not exists(spans, t -> t.strict and t.start < s.end and s.start < t.end))")
    return found.select("row", "doc_id").join(by_row.select("row", alone.alias("spans")), "row", "left").select(
        "doc_id", F.coalesce("spans", F.expr("array()")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and offsets of the secrets in the table `documents`."""
    found = find_secrets(read(spark, folder, "documents"))
    return digest_spans(found, STRICT, KINDS)
