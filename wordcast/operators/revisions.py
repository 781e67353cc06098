"""Fits on a table of revised figures as it was known at a given time.

The training pairs of a series are (today, tomorrow). Each publication that changes one takes the old pair out of the
sums and puts the new one in. Running sums in order of publication then hold the fit at every time, and no day is
paired with all earlier publications. Values are whole numbers, so what is taken out leaves nothing behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.operators.selection import exact

#: Sums of a least-squares line: pairs, x, y, x * x and x * y.
SUMS = ("c", "x", "y", "xx", "xy")


def pair_changes(publications: DataFrame, start: str) -> DataFrame:
    """``(state, day, at, c, x, y, xx, xy)``: what each publication adds to the sums over the pairs from ``start`` on.

    ``publications``: ``(state, day, at, value)``, one row per publication of a day. A pair counts while both of its
    days have a value."""
    value = F.struct("value")
    none = F.lit(None).cast("struct<value:bigint>")
    as_today = publications.select("state", "day", "at", value.alias("today"), none.alias("tomorrow"))
    as_tomorrow = publications.select("state", F.date_sub("day", 1).alias("day"), "at", none.alias("today"), value.alias("tomorrow"))
    both = as_today.unionByName(as_tomorrow).where(F.col("day") >= F.lit(start).cast("date"))
    events = both.groupBy("state", "day", "at").agg(F.max("today").alias("today"), F.max("tomorrow").alias("tomorrow"))
    pair = Window.partitionBy("state", "day").orderBy("at")
    known = events.select(
        "state", "day", "at", *[F.last(c, ignorenulls=True).over(pair)["value"].alias(c) for c in ("today", "tomorrow")]
    )
    x, y = exact("today"), exact("tomorrow")
    whole = F.col("today").isNotNull() & F.col("tomorrow").isNotNull()
    terms = [F.when(whole, exact(term)).otherwise(exact(F.lit(0))) for term in (F.lit(1), x, y, x * x, x * y)]
    stated = known.select("state", "day", "at", *[term.alias(name) for term, name in zip(terms, SUMS)])
    before = [F.coalesce(F.lag(c).over(pair), exact(F.lit(0))) for c in SUMS]
    return stated.select("state", "day", "at", *[exact(F.col(c) - b).alias(c) for c, b in zip(SUMS, before)])


def _running(changes: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked (state, day, at)`` with the sums of all changes published by then."""
    zero = [exact(F.lit(0)).alias(c) for c in SUMS]
    rows = changes.select("state", "at", *SUMS, F.lit(None).cast("date").alias("day"))
    rows = rows.unionByName(asked.select("state", "at", *zero, "day"))
    upto = Window.partitionBy("state").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("state", "day", "at", *[exact(F.sum(c).over(upto)).alias(c) for c in SUMS]).where("day is not null")


def _too_late(changes: DataFrame, asked: DataFrame) -> DataFrame:
    """Sums of the changes that were published in time for an asked day but belong to that day or a later one.

    Only changes that came before the latest question up to their own day can be among them. Figures are published
    after their day, so these are few."""
    upto = Window.partitionBy("state").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = changes.select("state", "day", "at", *SUMS, F.lit(None).cast("timestamp_ntz").alias("asked_at"))
    marked = marked.unionByName(asked.select("state", "day", "at", F.col("at").alias("asked_at")), allowMissingColumns=True)
    early = marked.withColumn("latest", F.max("asked_at").over(upto)).where("asked_at is null and at <= latest")
    late = early.select("state", F.col("day").alias("of"), F.col("at").alias("published"), *SUMS)
    found = asked.join(late, "state").where("of >= day and published <= at")
    return found.groupBy("state", "day").agg(*[exact(F.sum(c)).alias(f"late_{c}") for c in SUMS])


def line(n: Column, x: Column, y: Column, xx: Column, xy: Column) -> tuple[Column, Column]:
    """Slope and intercept from exact sums, NULL without rows or if all x are equal."""
    spread = exact(n * xx - x * x)
    slope = F.when(spread > 0, exact(n * xy - x * y).cast("double") / spread.cast("double"))
    return slope, (y.cast("double") - slope * x.cast("double")) / n.cast("double")


def fits_as_published(publications: DataFrame, asked: DataFrame, start: str) -> DataFrame:
    """``(state, day, n_train, slope, intercept)`` for each ``asked (state, day, at)``.

    The line of tomorrow's value on today's runs through the days from ``start`` to before ``day``, with the figures
    that were current at ``at``, publications of that moment included."""
    changes = pair_changes(publications, start)
    sums = _running(changes, asked).join(_too_late(changes, asked), ["state", "day"], "left")
    left = [exact(F.col(c) - F.coalesce(f"late_{c}", exact(F.lit(0)))).alias(c) for c in SUMS]
    slope, intercept = line(*[F.col(c) for c in SUMS])
    return sums.select("state", "day", *left).select(
        "state", "day", F.col("c").cast("bigint").alias("n_train"), slope.alias("slope"), intercept.alias("intercept")
    )
