"""Personal data in texts by weak supervision.

Patterns propose spans. Labelers of three sorts vote on each: its form, lists of
known values, and the words around it. Expectation-maximisation over the counts
of vote patterns estimates how reliable each labeler is and how likely each
pattern is personal data. A logistic classifier learns from those likelihoods and
decides on the proposed spans. Spans with a strict form that pass their check are
always reported; the classifier adds those whose form alone proves nothing.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.llm.spans import digest_spans, find_spans, placed
from tutorlake.llm.tables import keep, read

#: Possessive repeats keep the search linear and off the stack for long runs. Where a pattern looks behind,
#: its possible first characters are checked before that, as most places in a text fail there.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "spelt_email": r"(?<![\w.+-])[A-Za-z0-9._+-]{2,}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{2,}+(?: ?[(\[]dot[)\]] ?|\.)[A-Za-z]{2,}+",
    "local_phone": r"(?=[0-9+(])(?<![0-9+(.)-])(?:\+?1[ .-])?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "national_id": r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "name": r"(?=[MDP])\b(?:Mr|Mrs|Ms|Dr|Prof)\. \p{Lu}\p{L}++(?: \p{Lu}\p{L}++)?",
}
PATTERNS = STRICT | LOOSE
KINDS = tuple(PATTERNS)
#: Every match of these patterns holds one of the pieces, so other texts needn't be searched for them.
NEEDED = {"email": ("@",), "phone": ("+",), "spelt_email": ("at)", "at]")}

_DOMAIN_ENDINGS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "it", "eu", "info")
_GIVEN_NAMES = ("anna", "carlos", "david", "emma", "hans", "james", "john", "jose", "julia", "laura", "maria", "marie",
                "mary", "michael", "peter", "pierre", "robert", "sarah", "sofia", "thomas")
_PERSONAL = (r"(?i)\b(?:e-?mail|mail|contact|call|phone|tel|mobile|cell|fax|card|visa|account|ssn|social security|born|"
             r"address|name|patient|customer|kontakt|telefon|correo|téléphone|ip)\b[^.\n]{0,24}$")
_IMPERSONAL = r"(?i)\b(?:version|v|isbn|issn|doi|order|ticket|invoice|build|release|serial|page|section|figure|table|no|nr)\b[.: #]{0,3}$"
#: The labelers' columns; each votes 1 (personal), -1 (not personal) or 0 (no opinion).
VOTES = ("form", "known_value", "words_before", "digits")
_STEPS = 100


def _valid(kind: str) -> Column:
    """Whether a match of a strict pattern passes its check."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"
    return {"email": F.lit(True), "ip": F.col("match").rlike(rf"\A{part}(?:\.{part}){{3}}\z"),
            "card": F.length(digits).between(13, 19) & F.expr("luhn_check(regexp_replace(match, '[^0-9]', ''))"),
            "phone": F.length(digits).between(9, 15)}[kind]


def _is(*kinds: str) -> Column:
    return F.col("kind").isin(*[KINDS.index(k) for k in kinds])


def _votes(spans: DataFrame) -> DataFrame:
    ending = F.lower(F.regexp_extract("match", r"([A-Za-z]+)\z", 1))
    given = F.lower(F.regexp_extract("match", r"\. (\p{L}+)", 1))
    distinct = F.size(F.array_distinct(F.split(F.regexp_replace("match", "[^0-9]", ""), "")))
    vote = {
        "form": F.when(F.col("strict"), 1).when(_is(*STRICT), -1).otherwise(0),
        "known_value": F.when(_is("email", "spelt_email"), F.when(ending.isin(*_DOMAIN_ENDINGS), 1).otherwise(-1))
        .when(_is("name"), F.when(given.isin(*_GIVEN_NAMES), 1).otherwise(-1)).otherwise(0),
        "words_before": F.when(F.col("before").rlike(_IMPERSONAL), -1).when(F.col("before").rlike(_PERSONAL), 1).otherwise(0),
        "digits": F.when(~_is("email", "spelt_email", "name"), F.when(distinct < 4, -1).otherwise(0)).otherwise(0),
    }
    return spans.withColumns({k: v.cast("int") for k, v in vote.items()})


def estimate_reliability(counts: Mapping[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The likelihood that each pattern of votes is personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth. The start assumes that they
    are right more often than not, which settles which class is which.
    """
    labelers = range(len(next(iter(counts), ())))
    share = 0.5
    says = [{True: {1: 0.6, 0: 0.3, -1: 0.1}, False: {1: 0.1, 0: 0.3, -1: 0.6}} for _ in labelers]
    likely: dict[tuple[int, ...], float] = {}
    for _ in range(_STEPS):
        for votes in counts:
            yes = share * math.prod(says[i][True][votes[i]] for i in labelers)
            no = (1 - share) * math.prod(says[i][False][votes[i]] for i in labelers)
            likely[votes] = yes / (yes + no)
        total = sum(counts.values())
        yes = sum(n * likely[v] for v, n in counts.items())
        share = (yes + 1) / (total + 2)
        for i in labelers:
            for truth, mass in ((True, yes), (False, total - yes)):
                for vote in (1, 0, -1):
                    seen = sum(n * (likely[v] if truth else 1 - likely[v]) for v, n in counts.items() if v[i] == vote)
                    says[i][truth][vote] = (seen + 10 * (0.6 if (vote == 1) == truth and vote else 0.2)) / (mass + 10)
    return likely


def _inputs(kind: int, votes: tuple[int, ...]) -> list[float]:
    return [1.0, *(float(v == 1) for v in votes), *(float(v == -1) for v in votes), float(kind >= len(STRICT))]


def train_classifier(counts: Mapping[tuple[int, tuple[int, ...]], int]) -> list[float]:
    """Weights of a logistic classifier of spans, from the number of spans by kind and votes."""
    by_votes: dict[tuple[int, ...], int] = {}
    for (_, votes), n in counts.items():
        by_votes[votes] = by_votes.get(votes, 0) + n
    likely = estimate_reliability(by_votes)
    rows = [(_inputs(kind, votes), likely[votes], n) for (kind, votes), n in counts.items()]
    total = sum(counts.values())
    weights = [0.0] * len(_inputs(0, (0,) * len(VOTES)))
    for _ in range(500):
        slope = [0.002 * w for w in weights]
        for x, y, n in rows:
            gap = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x, strict=True)))) - y
            slope = [s + gap * a * n / total for s, a in zip(slope, x, strict=True)]
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return weights


def _score(weights: list[float]) -> Column:
    first, *rest = weights
    ups, downs, loose = rest[: len(VOTES)], rest[len(VOTES): 2 * len(VOTES)], rest[-1]
    total = F.lit(first) + F.when(_is(*LOOSE), loose).otherwise(0.0)
    for name, up, down in zip(VOTES, ups, downs, strict=True):
        total += F.when(F.col(name) == 1, up).when(F.col(name) == -1, down).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data for every row of `docs` (doc_id, text).

    Returns doc_id, spans (kind, start, end, strict), ordered by kind and start. Offsets
    count code points and the end is exclusive. `strict` spans passed the check of
    their form. A null or empty text has none; other columns are ignored.
    """
    found = find_spans(docs, PATTERNS, "personal-data", NEEDED)
    strict = F.lit(False)
    for kind in STRICT:
        strict = F.when(_is(kind), _valid(kind)).otherwise(strict)
    spans = keep(_votes(placed(found).withColumn("strict", strict)).drop("match", "before", "after"), "votes")
    # At most 8 kinds times 3 votes of each labeler: a table of bounded size.
    counts = {(r.kind, tuple(r[v] for v in VOTES)): r["count"] for r in spans.groupBy("kind", *VOTES).count().collect()}
    score = _score(train_classifier(counts)) if counts else F.lit(0.0)
    chosen = spans.where(F.col("strict") | (_is(*LOOSE) & (score >= 0.5)))
    span = F.struct("kind", "start", "end", "strict")
    by_row = chosen.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    # Where a loose span overlaps a strict one, the strict one says enough.
    alone = F.expr("filter(spans, s -> s.strict or not exists(spans, t -> t.strict and t.start < s.end and s.start < t.end))")
    return found.select("row", "doc_id").join(by_row.select("row", alone.alias("spans")), "row", "left").select(
        "doc_id", F.coalesce("spans", F.expr("array()")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and offsets of the personal data in the table `documents`."""
    found = find_personal_data(read(spark, folder, "documents"))
    return digest_spans(found, STRICT, KINDS)
