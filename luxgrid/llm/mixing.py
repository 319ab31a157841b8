"""Mixing sources to target weights by entropy balancing.

Every source gets a share of all words.  Within a source, the document rates
that meet its share while staying closest to one copy each (in relative entropy
bounded by ``MOST`` copies) are tilted exponentially by document size.  One
multiplier per source, the dual variable, fixes all of them; Newton steps find
it.  Documents of one source and size share a rate, so each step runs over the
counts of (source, size) and never over the documents.  The rates are then
rounded to whole copies so that the running totals stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from luxgrid.llm.text import word_count
from luxgrid.session import materialize

#: Most copies of a document.
MOST = 3
#: Documents of one source and size that are ranked together.
SLOT_ROWS = 512
#: Equal rows that are written out together.
SPAN = 4096
STEPS, CLOSE = 40, 1e-6


def source_targets(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Per source: total words (``source_size``), documents and ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    all words.  No target exceeds ``MOST`` times its source; what that frees is
    shared again by weight.  That ends where target = min(limit, level * weight)
    for one common level, which the running sums over the sources find directly.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    limited = totals.withColumn("weight", turn).withColumn("limit", (MOST * F.col("source_size")).cast("double"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left / F.sum("weight").over(rest))
    # the first source whose limit holds its share sets the level for itself and all after it
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    level = F.max(F.coalesce(fits, F.lit(0.0))).over(everywhere)
    return levels.withColumn("target", F.least("limit", level * F.col("weight"))).select("source", "source_size", "documents", "target")


def _rate(tilt: Column) -> Column:
    """Copies at an exponential tilt: 1 at no tilt, between 0 and ``MOST``."""
    return MOST / (1 + (MOST - 1) * F.exp(-tilt))


def solve_tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` plus ``tilt``, the dual variable that makes each source's expected words its target.

    Newton steps on a rising function of one variable per source; a step that
    leaves the bracket known so far is replaced by the bracket's middle.
    """
    state = materialize(
        targets.withColumn("mean", F.greatest(F.col("source_size") / F.col("documents"), F.lit(1.0)))
        .withColumn("tilt", F.lit(0.0))
        .withColumn("low", F.lit(-1e7))
        .withColumn("high", F.lit(1e7))
        .withColumn("miss", F.lit(1.0)),
        "mix-tilts",
    )
    for _ in range(STEPS):
        cells = sizes.withColumnRenamed("source", "_source").join(state, F.col("_source").eqNullSafe(F.col("source")))
        z = F.col("size") / F.col("mean")
        rate, words = _rate(F.col("tilt") * z), F.col("n") * F.col("size")
        sums = cells.groupBy(*state.columns).agg(
            F.sum(words * rate).alias("_got"), F.sum(words * z * rate * (1 - rate / MOST)).alias("_slope")
        )
        over = F.col("_got") - F.col("target")
        low = F.when(over < 0, F.greatest("low", "tilt")).otherwise(F.col("low"))
        high = F.when(over > 0, F.least("high", "tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(over, F.col("_slope"))
        step = F.least(F.greatest(step, F.col("tilt") - 2 - F.abs("tilt")), F.col("tilt") + 2 + F.abs("tilt"))
        inside = (step > low) & (step < high)
        middle = F.when((low > -1e7) & (high < 1e7), (low + high) / 2).when(over > 0, F.col("tilt") * 2 - 2).otherwise(F.col("tilt") * 2 + 2)
        miss = F.coalesce(F.abs(F.try_divide(over, F.col("target"))), F.lit(0.0))
        moved = sums.select(
            "source", "source_size", "documents", "target", "mean",
            F.when(miss < CLOSE, F.col("tilt")).when(inside, step).otherwise(middle).alias("tilt"),
            low.alias("low"), high.alias("high"), miss.alias("miss"),
        )
        state = materialize(moved, "mix-tilts")
        # a source at its limit takes MOST copies of everything, which no finite tilt reaches
        open_ = state.where((F.col("miss") >= CLOSE) & (F.col("target") < MOST * F.col("source_size") * (1 - 1e-9)))
        if open_.isEmpty():
            break
    return state


def document_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often each distinct document is taken.

    One row for each ``_id``, ``source`` and text, the last as ``size`` (words)
    and ``_text`` (hash).  Of its ``_rows`` equal rows ``_more`` are taken
    ``_each`` + 1 times and the others ``_each`` times.
    """
    named = docs.select(F.col(key).alias("_id"), F.col(source).cast("string").alias("source"), word_count(text).alias("size"), F.xxhash64(text).alias("_text"))
    rows = materialize(named.groupBy("_id", "source", "size", "_text").agg(F.count(F.lit(1)).alias("_rows")), "mix-sizes")
    sizes = materialize(rows.groupBy("source", "size").agg(F.sum("_rows").alias("n")), "mix-cells")
    tilts = solve_tilts(sizes, source_targets(sizes, weights))

    full = F.col("target") >= MOST * F.col("source_size") * (1 - 1e-9)
    rate = F.when(F.col("size") == 0, 1.0).when(full, float(MOST)).otherwise(_rate(F.col("tilt") * F.col("size") / F.col("mean")))
    cells = sizes.withColumnRenamed("source", "_source").join(tilts, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    # whole copies for each size: the running total from the longest documents down is rounded, so errors do not add up
    down = Window.partitionBy("source").orderBy(F.desc("size"))
    total = F.floor(F.sum(F.col("n") * rate).over(down) + 0.5)
    cells = cells.withColumn("_total", total).withColumn("quota", F.col("_total") - F.coalesce(F.lag("_total").over(down), F.lit(0)))
    cells = materialize(cells.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "n", "quota", "source_size", "target"), "mix-quotas")

    dealt = rows.join(cells, rows["source"].eqNullSafe(cells["_source"]) & (rows["size"] == cells["_size"])).drop("_source", "_size")
    dealt = dealt.withColumn("_slot", F.pmod(F.xxhash64("_id", "_text", F.lit("slot")), F.ceil(F.col("n") / SLOT_ROWS)))
    # the slots of a size share its copies in the same way, by a rounded running total
    along = Window.partitionBy("source", "size").orderBy("_slot")
    slots = dealt.groupBy("source", "size", "_slot", "n", "quota").agg(F.sum("_rows").alias("_here"))
    slots = slots.withColumn("_total", F.floor(F.sum("_here").over(along) * (F.col("quota") / F.col("n")) + 0.5))
    slots = slots.withColumn("_share", F.col("_total") - F.coalesce(F.lag("_total").over(along), F.lit(0)))
    slots = slots.select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("_slot").alias("_at"), "_here", "_share")
    dealt = dealt.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("_slot") == F.col("_at")))

    in_turn = Window.partitionBy("source", "size", "_slot").orderBy(F.xxhash64("_id", "_text"), "_id", "_text").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("_rows").over(in_turn) - F.col("_rows")
    more = F.greatest(F.least(F.col("_share") % F.col("_here") - before, F.col("_rows")), F.lit(0))
    each = F.floor(F.col("_share") / F.col("_here")).cast("long")
    return dealt.select("_id", "source", "size", "_text", "_rows", "source_size", "target", each.alias("_each"), more.alias("_more"))


def copies_of(number: Column) -> Column:
    """Copies of the row with this number, from 1, among the equal rows of a document."""
    return F.least(F.col("_each") + (number <= F.col("_more")).cast("long"), F.lit(MOST)).cast("long")


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: ``key``, source, size (words), source_size, target, copies and taken (copies * size).

    Each source's taken words come near its target, no document is taken more
    than ``MOST`` times, and a rerun takes the same documents.  A null text has
    no words and is taken once; a null source is a source of its own, the last.
    Rows that share a key are told apart by their text.  Other columns are
    ignored; an empty table gives an empty result.
    """
    found = document_copies(docs, weights, key, text, source)
    # in two steps, so that no array grows with the number of equal rows
    found = found.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows"), F.lit(SPAN).cast("long"))))
    found = found.withColumn("_number", F.explode(F.sequence(F.col("_from"), F.least(F.col("_from") + SPAN - 1, F.col("_rows")))))
    return found.withColumn("copies", copies_of(F.col("_number"))).select(
        F.col("_id").alias(key), F.col("source").alias(source), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
