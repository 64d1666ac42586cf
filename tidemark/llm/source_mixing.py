"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the characters over its present share. A
document is repeated as often as a Poisson distribution with that mean says, inverted at a number
between 0 and 1 that a seeded hash of the document gives. Expected shares are exact, a rerun repeats the
same documents, and no document has to know of any other. All copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import join_ids, materialised

#: Larger means are drawn as sums of draws with at most this mean, where few terms of the distribution matter.
LARGEST_MEAN = 8.0
#: Terms of the distribution with mean LARGEST_MEAN beyond which less than 1e-16 is left.
TERMS = 48


def uniform(*key: Column) -> Column:
    """A number from 0 to 1, both exclusive, that a hash of ``key`` fixes."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 12) + 0.5) / float(1 << 52)


def poisson_steps(mean: Column) -> Column:
    """The probabilities of at most 0, 1, 2, ... repetitions; ``mean`` is at most LARGEST_MEAN."""
    begin = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(term.alias("term"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + term)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), begin, add, lambda state: state["sums"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, size: float) -> DataFrame:
    """``__source, __draws, __steps``: how many draws a document of each source gets, and the distribution of one."""
    length = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))
    totals = docs.groupBy(F.coalesce("source", F.lit("")).alias("__source")).agg(F.sum(length).alias("chars"))
    weight = F.lit(1.0)
    if weights is not None:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("__source") == source, float(value)).otherwise(weight)
    totals = totals.withColumn("weight", weight)
    totals = materialised(totals)
    all_chars, all_weight = totals.agg(F.sum("chars"), F.sum("weight")).first()
    rated = totals.withColumn("mean", F.col("weight") * (size * (all_chars or 0) / (all_weight or 1.0)) / F.col("chars"))
    draws = F.greatest(F.ceil(F.col("mean") / LARGEST_MEAN), F.lit(1)).cast("int")
    return rated.select("__source", draws.alias("__draws"), poisson_steps(F.col("mean") / draws).alias("__steps"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 7) -> DataFrame:
    """``docs`` with each row repeated or left out so that sources reach their target share of all characters.

    ``weights`` gives each source's share in any unit; sources that it does not name are left out, and
    without it all sources weigh the same. ``size`` is the size of the result over that of the input. A
    null source counts as an empty name, an empty text as one character. Rows equal in id, text and source
    are drawn alike. The order is random but fixed by ``seed``; an empty table gives an empty result.
    """
    columns = docs.columns
    key = [F.lit(seed), F.col("doc_id"), F.xxhash64("text"), F.col("source")]
    rated = join_ids(docs.withColumn("__source", F.coalesce("source", F.lit(""))), repetition_rates(docs, weights, size), "__source")
    draw = F.transform(F.sequence(F.lit(1), F.col("__draws")), lambda k: F.size(F.filter("__steps", lambda step: step < uniform(F.col("__place"), k))))
    count = F.aggregate(draw, F.lit(0), lambda total, n: total + n)
    counted = rated.withColumn("__place", F.xxhash64(*key)).withColumn("__count", count).where("__count > 0")
    copies = counted.select(*columns, "__place", F.explode(F.sequence(F.lit(1), F.col("__count"))).alias("__copy"))
    shuffled = copies.withColumn("__order", F.xxhash64("__place", "__copy", F.lit("order")))
    return shuffled.repartition("__order").sortWithinPartitions("__order").select(*columns)
