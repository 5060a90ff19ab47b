"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Among the document rates that meet it, entropy
balancing takes the ones closest to 1 in relative entropy, which are exponentially tilted:
``rate = exp(a * ln(1 + size))``, at most ``LIMIT``, with one coefficient per source. The tilt is mild in
the size, so a source that has to shrink gives up more of its very long documents than of its
short ones. The coefficients solve a convex dual problem: Newton steps, kept inside a bracket,
run for all sources side by side over a histogram of sizes.

The rates are rounded to whole copies along running sums from the largest size to the smallest: a size gets what the rounded
sum gains with it. The sum is never off by more than half a document, so the words taken stay within half of the
largest document from the target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LIMIT = 3
WEIGHTS = (5, 2, 1)
MAX_STEPS = 60
TOLERANCE = 1e-7

# Up to so many documents of one source and size, exactly the planned number gets an extra copy; beyond, each one
# by chance, which averages out.
COUNTED = 1000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources in code-point order, null last, take the weights in turn and share the sum of all sizes
    by them. A target stops at ``limit`` times the size of its source and the excess goes to the
    others by weight. Sources stop in the order of their limit per unit of weight, so running
    sums in that order settle all shares at once. The windows hold one row per source.
    """
    place = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(place) - 1) % len(weights) + 1
    rows = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(limit)))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    stopped = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - stopped) / open_weight)
    level = F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return rows.withColumn("level", level).select(
        "source", "source_size",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
    )


def _tilts(histogram: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """``(source, tilt)`` such that the expected words of each source meet its target."""
    highest = math.log(limit) / math.log(2) + 1e-9
    state = targets.select(
        F.col("source").alias("s"), "target",
        F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(highest).alias("high"),
    )
    words = F.col("n") * F.col("size")
    spread = F.log1p(F.col("size").cast("double"))
    rate = F.exp(F.col("tilt") * spread)
    for _ in range(MAX_STEPS):
        sums = histogram.where("size > 0").join(state, F.col("source").eqNullSafe(F.col("s"))).groupBy(
            "s", "target", "tilt", "low", "high"
        ).agg(
            F.sum(words * F.least(rate, F.lit(float(limit)))).alias("taken"),
            F.sum(F.when(rate < limit, words * spread * rate).otherwise(0.0)).alias("slope"),
        )
        gap = F.col("taken") - F.col("target")
        bracket = sums.withColumn("gap", gap).withColumn(
            "low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        ).withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") - F.col("gap") / F.when(F.col("slope") > 0, F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        near = F.abs("gap") <= TOLERANCE * F.col("target")
        state = bracket.select(
            "s", "target", "low", "high", near.alias("near"),
            F.when(near, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"),
        ).checkpoint()
        if state.where("not near").isEmpty():
            break
        state = state.drop("near")
    return state.select("s", "tilt")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    limit: int = LIMIT,
) -> DataFrame:
    """Every input row with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` (0 to ``limit``) says how often the mix takes the document. Documents without words
    are taken once and count nothing. Null is a source of its own. Rows of the same source and
    size are interchangeable; those with the smallest hashes of the id get an extra copy, so
    reruns agree and rows that repeat an id share one fate. An empty table gives an empty
    result; input columns that carry a result's name are replaced.
    """
    results = ("size", "source_size", "target", "copies")
    columns = [c for c in docs.columns if c not in results]
    size, draw = word_count(F.col(text_col)), F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sized = docs.select(*columns, size.alias("size"), draw.alias("__draw"))
    drawn = docs.select(F.col(source_col).alias("source"), size.alias("size"), draw.alias("draw")).checkpoint()
    histogram = drawn.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = histogram.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(totals, weights, limit).checkpoint()
    tilts = _tilts(histogram, targets, limit)

    rate = F.least(F.exp(F.coalesce("tilt", F.lit(0.0)) * F.log1p(F.col("size").cast("double"))), F.lit(float(limit)))
    rated = histogram.where("size > 0").join(tilts, F.col("source").eqNullSafe(F.col("s")))
    larger = Window.partitionBy("source").orderBy(F.desc("size"))
    so_far = F.round(F.sum(F.col("n") * rate).over(larger.rowsBetween(Window.unboundedPreceding, 0)))
    planned = rated.withColumn("sum", so_far).withColumn("copies", F.col("sum") - F.coalesce(F.lag("sum").over(larger), F.lit(0.0)))
    plan = planned.select(
        "source", "size", "n", F.floor(F.col("copies") / F.col("n")).alias("whole"), (F.col("copies") % F.col("n")).cast("int").alias("extra")
    ).checkpoint()
    few = plan.where((F.col("n") <= COUNTED) & (F.col("extra") > 0)).select(F.col("source").alias("s"), F.col("size").alias("z"), "extra")
    last = (
        drawn.join(few, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
        .groupBy("s", "z", "extra").agg(F.sort_array(F.collect_list("draw")).alias("draws"))
        .select("s", "z", F.element_at("draws", F.col("extra")).alias("last"))
    )
    plan = plan.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")), "left").select(
        F.col("source").alias("__source"), F.col("size").alias("__size"), F.col("whole").alias("__whole"),
        F.coalesce("last", F.when(F.col("extra") > 0, F.col("extra") / F.col("n")), F.lit(-1.0)).alias("__last"),
    )
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.col("__whole") + (F.col("__draw") <= F.col("__last")).cast("long"))
    joined = sized.join(
        plan, F.col(source_col).eqNullSafe(F.col("__source")) & (F.col("size") == F.col("__size")), "left"
    ).join(targets.select(F.col("source").alias("__of"), "source_size", "target"), F.col(source_col).eqNullSafe(F.col("__of")))
    return joined.select(*columns, "size", "source_size", "target", copies.cast("long").alias("copies"))
