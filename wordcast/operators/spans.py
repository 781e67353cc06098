"""Distinct words over any span of days, from one small sketch a day.

Sketches of distinct values can be merged, and merging one twice changes nothing. So a span is the union of two blocks
of days, as long as the largest power of two that fits, which may overlap. The blocks are few: one for each day and power.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.session import materialize

#: Logarithm of a sketch's registers: 8 KB and a standard error of about 1.2 %.
REGISTERS = 13
#: Up to this many days all blocks together stay small enough to be sent to every task.
FEW_DAYS = 1000


def daily_summaries(terms: DataFrame) -> DataFrame:
    """``(day, sketch)`` from ``terms (day, term)``; words are merged on the way, not shuffled one by one."""
    return terms.groupBy("day").agg(F.hll_sketch_agg("term", REGISTERS).alias("sketch"))


def day_blocks(days: DataFrame, count: int) -> DataFrame:
    """``(power, start, sketch)``: the union of 2 ** power days from ``start`` on; ``days``: ``(start, sketch)``."""
    levels = [days.select(F.lit(0).alias("power"), "start", "sketch")]
    while 2 ** len(levels) <= count:
        half = 2 ** (len(levels) - 1)
        later = levels[-1].select((F.col("start") - half).alias("start"), F.col("sketch").alias("later"))
        union = F.hll_union("sketch", "later").alias("sketch")
        levels.append(materialize(levels[-1].join(later, "start").select(F.lit(len(levels)).alias("power"), "start", union)))
    return reduce(DataFrame.unionByName, levels)


def distinct_by_span(summaries: DataFrame) -> DataFrame:
    """``(first_day, last_day, terms_est)`` for every pair of days in ``summaries (day, sketch)``, one row per day."""
    order = Window.orderBy("day")
    days = materialize(summaries.select("day", (F.row_number().over(order) - 1).alias("start"), "sketch"))
    count = days.count()
    blocks = day_blocks(days.select("start", "sketch"), count)
    if count <= FEW_DAYS:
        blocks = F.broadcast(blocks)
    firsts = days.select(F.col("day").alias("first_day"), F.col("start").alias("first"))
    spans = firsts.select("*", F.explode(F.sequence("first", F.lit(count - 1))).alias("last"))
    power = F.length(F.bin(F.col("last") - F.col("first") + 1)) - 1
    spans = spans.withColumn("power", power).withColumn("second", F.expr("last - shiftleft(1, power) + 1"))
    one = blocks.select("power", F.col("start").alias("first"), F.col("sketch").alias("one"))
    two = blocks.select("power", F.col("start").alias("second"), F.col("sketch").alias("two"))
    found = spans.join(one, ["power", "first"]).join(two, ["power", "second"])
    estimate = F.hll_sketch_estimate(F.hll_union("one", "two")).alias("terms_est")
    lasts = days.select(F.col("day").alias("last_day"), F.col("start").alias("last"))
    return found.select("first_day", "last", estimate).join(lasts, "last").select("first_day", "last_day", "terms_est")
