"""Mixing of sources to target weights by entropy balancing.

Each source gets a target number of words. Among all rates at which its
documents could be drawn, none above three, the ones that meet the target and
stay closest to taking every document once (least relative entropy) have the
form ``exp(tilt * words)``, cut off at three, with one tilt per source. Newton's
method finds the tilts; rates are then rounded into whole copies. A source that
must shrink so gives up few long documents rather than many short ones, and one
that must grow repeats long ones. All of it is DataFrame and SQL work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayout.llm.tables import keyed, stored, unused

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MOST_COPIES = 3
#: Newton steps at most, and the share of its target by which a source may miss it before rounding.
NEWTON_STEPS = 60
TOLERANCE = 1e-6
#: Rounds in which each source may swap one document to come nearer its target.
SETTLING_ROUNDS = 4


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that the mix takes from every source in (source, size).

    Sources in code-point order, null last, weigh 1, 2, 3, repeating, and share
    the words of the whole corpus. A target stops at three times its source's
    words and the excess is shared again by weight. Returns (source,
    source_size, least, target), one row per source; ``least`` is the size of
    its shortest document with words, null if there is none.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least")
    )
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weights = F.array(*[F.lit(float(weight)) for weight in WEIGHTS])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    most = F.col("source_size") * F.lit(float(MOST_COPIES))
    weighed = sources.withColumn("weight", F.get(weights, place % len(WEIGHTS))).withColumn("most", most)
    # Sources reach their limit in the order of limit per weight. The level at
    # which words are poured rises until the first source that stays below.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - spent) / left
    targets = weighed.withColumn("level", level).withColumn(
        "target", F.least("most", F.col("weight") * F.max("level").over(everything))
    )
    return targets.select("source", F.col("source_size").cast("long"), "least", "target")


def drawing_rate(tilt: str | Column, size: str | Column) -> Column:
    """How often a document of so many words is taken, on average."""
    tilt, size = (F.col(c) if isinstance(c, str) else c for c in (tilt, size))
    return F.least(F.exp(tilt * size), F.lit(float(MOST_COPIES)))


def _newton_step(state: DataFrame, counts: DataFrame) -> DataFrame:
    """Move each source's tilt towards the one at which its words meet the target.

    ``low`` and ``high`` enclose that tilt. Where Newton's step leaves them, or
    the last one did not halve the miss, their middle is tried instead.
    """
    tilts = state.select(F.col("source").alias("name"), "tilt")
    rate = drawing_rate("tilt", "size")
    words = F.col("n") * F.col("size") * rate
    sums = (
        counts.join(tilts, F.col("source").eqNullSafe(F.col("name")))
        .groupBy("name")
        .agg(
            F.sum(words).alias("words"),
            F.sum(F.when(rate < MOST_COPIES, words * F.col("size")).otherwise(0.0)).alias("slope"),
        )
    )
    miss, tilt = F.col("words") - F.col("target"), F.col("tilt")
    moved = state.join(sums, F.col("source").eqNullSafe(F.col("name"))).withColumns({
        "miss": miss,
        "low": F.when(miss < 0, tilt).otherwise(F.col("low")),
        "high": F.when(miss > 0, tilt).otherwise(F.col("high")),
        "halved": F.abs(miss) <= F.col("last") / 2,
    })
    low, high = F.col("low"), F.col("high")
    # The scale of tilts is unknown, so the middle is that of their logarithms where both have one sign.
    middle = F.when(low * high > 0, F.signum(low) * F.sqrt(low * high)).otherwise((low + high) / 2)
    newton = tilt - F.try_divide("miss", "slope")
    done = F.abs("miss") <= TOLERANCE * F.col("target")
    next_tilt = F.when(done, tilt).when(F.col("halved") & (newton > low) & (newton < high), newton).otherwise(middle)
    return moved.select(
        "source", "target", "low", "high", F.abs("miss").alias("last"), next_tilt.alias("tilt"), done.alias("done")
    )


def source_tilts(sizes: DataFrame) -> DataFrame:
    """Target and tilt of every source in (source, size), as (source, source_size, target, tilt).

    Documents of one source and size share a rate, so every Newton step sums
    over the numbers of documents per size, which are counted once. Documents
    without words are taken once, whatever the tilt.
    """
    targets = stored(source_targets(sizes), "targets")
    counts = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    share = F.col("target") / F.col("source_size")
    shrinks = F.col("target") < F.col("source_size")
    # At the outer bound even the shortest document has the rate of the whole source, or more than three.
    low = F.when(shrinks, F.log(share) / F.col("least")).otherwise(0.0)
    high = F.when(shrinks, 0.0).otherwise(2 * math.log(MOST_COPIES) / F.col("least"))
    start = F.when(share >= MOST_COPIES, high).otherwise(0.0)
    state = targets.where("source_size > 0").select(
        "source", "target", low.alias("low"), high.alias("high"),
        F.lit(float("inf")).alias("last"), start.alias("tilt"), F.lit(False).alias("done"),
    )
    for _ in range(NEWTON_STEPS):
        state = stored(_newton_step(state, counts), "tilts")
        if state.where("NOT done").isEmpty():
            break
    tilts = state.select(F.col("source").alias("name"), "tilt")
    return targets.join(tilts, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", "target", F.coalesce("tilt", F.lit(0.0)).alias("tilt")
    )


def _rounded(rate: Column, row: Column) -> Column:
    """A rate as whole copies: the fraction decides by a draw fixed by the row."""
    draw = F.pmod(F.xxhash64(row), F.lit(1 << 32)) / float(1 << 32)
    return F.least(F.floor(rate + draw), F.lit(MOST_COPIES)).cast("int")


def _settle(drawn: DataFrame) -> DataFrame:
    """Changes of one copy that bring sources nearer their targets, as (row, change).

    In each round a source adds or gives up the one document whose size is
    nearest to what it lacks or has too much.
    """
    swaps = drawn.sparkSession.createDataFrame([], "row long, change int")
    for _ in range(SETTLING_ROUNDS):
        now = drawn.join(swaps, "row", "left").withColumn(
            "copies", F.col("copies") + F.coalesce("change", F.lit(0))
        )
        taken = now.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
        lack = taken.select(F.col("source").alias("name"), (F.col("target") - F.col("taken")).alias("lack"))
        step = F.signum("lack").cast("int")
        rest = F.abs(F.abs("lack") - F.col("size"))
        swap = (
            now.where("change IS NULL")
            .join(lack, F.col("source").eqNullSafe(F.col("name")))
            .where((F.col("copies") + step).between(0, MOST_COPIES) & (rest < F.abs("lack")))
            .groupBy("source")
            .agg(F.min(F.struct(rest.alias("rest"), "row", step.alias("change"))).alias("best"))
            .select("best.row", "best.change")
        )
        swaps = stored(swaps.union(swap), "swaps")
    return swaps


def plan_mix(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes, source tilts and settled swaps for rows that ``keyed`` has keyed.

    The first holds every document without its text, with its copies:
    (row, source, size, source_size, target, copies).
    """
    sizes = stored(rows.select(F.col(key).alias("row"), "source", word_count().alias("size")), "sizes")
    tilts = stored(source_tilts(sizes), "mix")
    drawn = sizes.join(
        tilts.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))
    ).withColumn("copies", _rounded(drawing_rate("tilt", "size"), F.col("row")))
    drawn = drawn.drop("name", "tilt")
    swaps = _settle(drawn)
    settled = drawn.join(swaps, "row", "left").withColumn(
        "copies", F.col("copies") + F.coalesce("change", F.lit(0))
    )
    return settled.drop("change"), tilts, swaps


def mix_sources(docs: DataFrame) -> DataFrame:
    """Repeat each document as often as the mix takes it, dropping those not taken.

    Returns the columns of ``docs``. Null texts and others without words stay
    once. Reruns take the same copies. Texts are not shuffled: tilts and swaps,
    a few rows per source, travel to them.
    """
    rows, key = keyed(docs)
    _, tilts, swaps = plan_mix(rows, key)
    name, tilt, change, copy = (unused(rows, n) for n in ("name", "tilt", "change", "copy"))
    tilts = tilts.select(F.col("source").alias(name), F.col("tilt").alias(tilt))
    swaps = swaps.select(F.col("row").alias(key), F.col("change").alias(change))
    copies = _rounded(drawing_rate(tilt, word_count()), F.col(key)) + F.coalesce(change, F.lit(0))
    return (
        rows.join(tilts, F.col("source").eqNullSafe(F.col(name)))
        .join(swaps, key, "left")
        .withColumn(copy, F.explode(F.array_repeat(F.lit(1), copies)))
        .select(*docs.columns)
    )
