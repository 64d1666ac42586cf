"""As-of joins: pair each row with the latest row of another table at or before its time.

Spark has no public as-of join, so two compositions are used:

* ``interval_join`` gives each state row a validity interval ``[from, to)``
  (``to`` = the next state's time) and equi-joins points on ``(key, time
  bin)``, so every point meets only the intervals overlapping its bin.  It
  emits exactly one row per matching point and state owner.
* ``asof_lookup`` unions query rows with state rows and forward-fills the
  latest state within ``(key, time bin)``; the state that closes each earlier
  bin is carried in through a small per-bin table, so a key with a huge share
  of rows is still split by time.  Bins that hold too many rows for one task
  are cut further, at times that follow their own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import DAY_MICROS, day_bin
from tidemark.session import computed_once

# Each time bin has this many slots; crowded bins are cut between them.
SLOTS = 86_400
# Cut times are broadcast up to this many (under 2 MB).
MOST_BROADCAST_CUTS = 50_000


def interval_join(
    states: DataFrame,
    points: DataFrame,
    key: Sequence[str],
    owner: Sequence[str],
    state_time: str,
    point_time: str,
    bin_micros: int = DAY_MICROS,
) -> DataFrame:
    """For each point and each owner of a state on the same key, the owner's latest state.

    ``states`` holds one row per ``(owner, key, state_time)``; ``points`` one
    row per ``(key, point_time)``.  A state applies to points with
    ``state_time <= point_time`` until the owner's next state.  Points before
    an owner's first state give no row for that owner.  Output: all point
    columns plus all state columns.
    """
    key, owner = list(key), list(owner)
    lead_w = Window.partitionBy(*owner, *key).orderBy(state_time)
    pts = points.withColumn("_bin", day_bin(F.col(point_time), bin_micros)).where(F.col("_bin").isNotNull())
    # Whole rows, not times alone: both uses of the points then need the same columns, and Spark computes them once.
    whole = F.struct(point_time, *(c for c in points.columns if c != point_time))
    ends = pts.groupBy(*key).agg(F.min(whole).alias("_first"), F.max(whole).alias("_last"))
    bounds = ends.select(*key, F.col("_first")[point_time].alias("_pmin"), F.col("_last")[point_time].alias("_pmax"))
    iv = (
        states.withColumn("_valid_to", F.lead(state_time).over(lead_w))
        .join(bounds, key)
        .where(
            (F.col(state_time) <= F.col("_pmax"))
            & (F.col("_valid_to").isNull() | (F.col("_valid_to") > F.col("_pmin")))
        )
    )
    first_bin = day_bin(F.greatest(F.col(state_time), F.col("_pmin")), bin_micros)
    last_bin = day_bin(F.least(F.coalesce(F.col("_valid_to"), F.col("_pmax")), F.col("_pmax")), bin_micros)
    iv = iv.withColumn("_bin", F.explode(F.sequence(first_bin, last_bin))).drop("_pmin", "_pmax")
    joined = pts.join(iv, [*key, "_bin"]).where(
        (F.col(state_time) <= F.col(point_time))
        & (F.col("_valid_to").isNull() | (F.col(point_time) < F.col("_valid_to")))
    )
    return joined.drop("_bin", "_valid_to")


def crowded_bins(rows: DataFrame, key: Sequence[str], most_rows: int) -> DataFrame:
    """Where to cut the bins that hold more than ``most_rows`` rows: ``key, _bin, _cuts``.

    ``rows`` have their ``_bin`` and the ``_slot`` within it.  ``_cuts`` are the slots at
    which parts of about ``most_rows`` rows start.  Rows of one slot stay together.
    """
    bins = [*key, "_bin"]
    crowded = rows.groupBy(*bins).count().where(F.col("count") > most_rows)
    # There are few crowded bins: at most one for each `most_rows` rows.
    slots = rows.join(F.broadcast(crowded), bins, "left_semi").groupBy(*bins, "_slot").count()
    upto = Window.partitionBy(*bins).orderBy("_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part = F.floor((F.sum("count").over(upto) - F.col("count")) / most_rows)
    starts = slots.withColumn("_part", part).groupBy(*bins, "_part").agg(F.min("_slot").alias("_start"))
    return starts.groupBy(*bins).agg(F.collect_list("_start").alias("_cuts"))


def _split_crowded(rows: DataFrame, key: Sequence[str], most_rows: int) -> DataFrame:
    """``rows`` with the number of their ``_part`` within the bin; 0 throughout bins that aren't crowded."""
    cuts = computed_once(crowded_bins(rows, key, most_rows))
    n_cuts = cuts.agg(F.sum(F.size("_cuts"))).first()[0]
    if not n_cuts:
        return rows.withColumn("_part", F.lit(0))
    if n_cuts <= MOST_BROADCAST_CUTS:
        cuts = F.broadcast(cuts)
    part = F.size(F.filter("_cuts", lambda start: start <= F.col("_slot")))
    return rows.join(cuts, [*key, "_bin"], "left").withColumn("_part", F.when(F.col("_cuts").isNull(), 0).otherwise(part)).drop("_cuts")


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_time: str,
    right_time: str,
    payload: Sequence[str],
    bin_micros: int = DAY_MICROS,
    most_rows: int = 1_000_000,
) -> DataFrame:
    """Add to each ``left`` row the ``payload`` of the latest ``right`` row with
    the same key and ``right_time <= left_time`` (NULLs when there is none).

    Of several ``right`` rows at one time, the one with the greatest ``payload``,
    compared column by column, counts; so tick messages need no deduplication
    first.  Every left row is kept, duplicates included.  Bins of more than ``most_rows`` rows are
    spread over several tasks; this doesn't change the result.
    """
    key, payload = list(key), list(payload)
    others = [c for c in left.columns if c not in (*key, left_time)]
    state = F.struct(right_time, *[p for p in payload if p != right_time])
    r = right.select(*key, F.col(right_time).alias("_time"), F.lit(0).alias("_side"), state.alias("_state"))
    l = left.select(*key, F.col(left_time).alias("_time"), F.lit(1).alias("_side"), *others)
    both = r.unionByName(l, allowMissingColumns=True).withColumn("_bin", day_bin(F.col("_time"), bin_micros))
    slot = F.floor(F.pmod(F.unix_micros("_time"), F.lit(bin_micros)) * SLOTS / bin_micros)
    both = _split_crowded(both.withColumn("_slot", slot), key, most_rows)
    part = [*key, "_bin", "_part"]

    # State that closes each part, carried into later parts of the same key.
    closing = both.groupBy(*part).agg(F.max("_state").alias("_close"))
    carry_w = Window.partitionBy(*key).orderBy("_bin", "_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = closing.select(*part, F.last("_close", ignorenulls=True).over(carry_w).alias("_carry"))

    fill_w = Window.partitionBy(*part).orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (
        both.withColumn("_in_part", F.max("_state").over(fill_w))
        .where(F.col("_side") == 1)
        .join(carried, part, "left")
        .withColumn("_match", F.coalesce("_in_part", "_carry"))
    )
    found = {left_time: F.col("_time").alias(left_time)}
    return filled.select(*[found.get(c, F.col(c)) for c in left.columns], *[F.col(f"_match.{p}").alias(p) for p in payload])
