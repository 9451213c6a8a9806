"""How hard items are, allowing for how able the people were who tried them.

Every learner has an ability a and every item a difficulty d; an answer is right with
probability 1 / (1 + exp(d - a)). The fit maximises the probability of all answers, with a
standard normal prior on both, which makes it unique and keeps it finite for learners with
only right answers.

Answers are first counted per learner and item. Then abilities and difficulties take turns:
each value makes one Newton step from sums over its own counts, which are partly summed where
the rows are read. Moving all values of a group by the same amount changes no probability, so
the best such move, which single steps find only slowly, follows from two sums.

The counts lie together by learner, and a pass over them moves only the learners' values to where their
counts are. Difficulties are stored before each use, so that the planner knows when they are few enough to send whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorlake.operators.sinks import store, store_clustered

#: Largest distance of all values from the optimum at which the fit ends. The prior makes it at most the gradient's length.
DISTANCE = 0.005
#: Newton steps are cut to this length, within which the curve bends little enough for each to come closer.
LONGEST_STEP = 0.6


def _stepped(counts: DataFrame, own: DataFrame, other: DataFrame, group: str, side: int) -> DataFrame:
    """Each value of ``own`` with its gradient and its value after one step; ``side`` is 1 for abilities, -1 for difficulties."""
    key, other_key = own.columns[1], other.columns[1]
    rows = counts.join(own.withColumnRenamed("value", "_own"), [group, key]).join(other.withColumnRenamed("value", "_other"), [group, other_key])
    p = 1 / (1 + F.exp((F.col("_other") - F.col("_own")) * side))
    sums = rows.withColumn("_p", p).groupBy(group, key).agg(
        F.sum((F.col("answers") * F.col("_p") - F.col("right")) * side).alias("_slope"),
        F.sum(F.col("answers") * F.col("_p") * (1 - F.col("_p"))).alias("_bend"), F.max("_own").alias("_own"))
    gradient = F.col("_slope") + F.col("_own")
    step = F.greatest(F.least(gradient / (F.col("_bend") + 1), F.lit(LONGEST_STEP)), F.lit(-LONGEST_STEP))
    return sums.select(group, key, gradient.alias("gradient"), (F.col("_own") - step).alias("value"))


def _centred(abilities: DataFrame, difficulties: DataFrame, group: str) -> tuple[DataFrame, DataFrame]:
    """Both tables with each group moved so that all its values add up to 0."""
    mean = store(abilities.select(group, "value").unionByName(difficulties.select(group, "value")).groupBy(group).agg(F.avg("value").alias("_mean")), "means")
    return tuple(t.join(mean, group).select(group, t.columns[1], (F.col("value") - F.col("_mean")).alias("value"))
                 for t in (abilities, difficulties))


def _squares(steps: DataFrame) -> float:
    return steps.agg(F.sum(F.col("gradient") * F.col("gradient"))).first()[0] or 0.0


def item_difficulties(answers: DataFrame, learner: str, item: str, group: str, right: Column) -> DataFrame:
    """(``item``, ``group``, ``answers``, ``difficulty``) for every item in ``answers``.

    Each group is fitted alone. ``right`` says whether a row is a right answer. Repeated rows
    count again; rows with a null learner, item or group don't count.
    """
    known = answers.dropna(subset=[learner, item, group])
    counts = store_clustered(known.groupBy(group, learner, item).agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(right).alias("right")), "answer-counts", group, learner)
    start = F.lit(0.0).alias("value")
    abilities, difficulties = (counts.select(group, key).distinct().select(group, key, start) for key in (learner, item))
    difficulties = store(difficulties, "difficulties")
    while True:
        stepped = store(_stepped(counts, abilities, difficulties, group, 1), "abilities")
        left = _squares(stepped)
        if left <= DISTANCE**2 and left + _squares(_stepped(counts, difficulties, abilities, group, -1)) <= DISTANCE**2:
            break
        abilities = stepped.drop("gradient")
        difficulties = store(_stepped(counts, difficulties, abilities, group, -1), "difficulties").drop("gradient")
        abilities, difficulties = _centred(abilities, difficulties, group)
        difficulties = store(difficulties, "difficulties")
    totals = counts.groupBy(group, item).agg(F.sum("answers").alias("answers"))
    return totals.join(difficulties, [group, item]).select(item, group, "answers", F.col("value").alias("difficulty"))
