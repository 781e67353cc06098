"""Bursts of words: the days on which a word was used far more than its overall share.

Each day is calm or a burst, and the days are chosen that explain the counts best if every start of a burst has a price.
Only days on which the word occurs can start or end a burst. So a word's days are folded one by one, and what the days
between them cost comes from running sums over all words.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.operators.scalars import attach
from wordcast.session import materialize

BURSTS = "array<struct<first:date,last:date,n:bigint,gain:double>>"


def day_totals(counts: DataFrame) -> DataFrame:
    """``(day, nth, total, upto)``: a day's place, all its counts, and those of all days up to it. One row per day."""
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = materialize(counts.groupBy("day").agg(F.sum("n").alias("total")))
    return days.select("day", F.count("day").over(upto).cast("int").alias("nth"), "total", F.sum("total").over(upto).alias("upto"))


def word_bursts(counts: DataFrame) -> DataFrame:
    """``(term, first_day, last_day, n, weight)`` from ``counts (day, term, n)``, one row for each burst.

    On a burst day with n of N counts, a word with the overall share q gains n ln 2 + (N - n) ln((1 - 2q) / (1 - q)).
    The price is the logarithm of the number of days; ``weight`` is a burst's gain less the price. Of equal choices the
    one with fewer burst days is taken. Words with half of all counts or more have no bursts."""
    days = materialize(day_totals(counts))
    whole = days.agg(F.sum("total").alias("everything"), F.log(F.count(F.lit(1))).alias("price"))
    listed = F.sort_array(F.collect_list(F.struct("day", "nth", "n", "total", "upto"))).alias("days")
    words = counts.join(days, "day").groupBy("term").agg(F.sum("n").alias("own"), listed)
    # No word gains more than ln 2 an occurrence, so the others can't pay for a burst.
    words = attach(words, whole).where((F.col("own") * math.log(2) > F.col("price")) & (2 * F.col("own") < F.col("everything")))
    share = F.col("own") / F.col("everything")
    words = words.withColumn("other", F.log1p(-share / (1 - share)))

    def follow(state, day):
        """``calm`` and ``burst`` are the best choices so far that end in that state: value, less its days, bursts."""
        calm, burst = state["calm"], state["burst"]
        gain = day["n"] * math.log(2) + (day["total"] - day["n"]) * F.col("other")
        between = (day["upto"] - day["total"] - state["upto"]) * F.col("other")
        one = F.struct(day["day"].alias("first"), day["day"].alias("last"), day["n"].alias("n"), gain.alias("gain"))
        begun = F.struct(
            (calm["value"] + gain - F.col("price")).alias("value"), (calm["less"] - 1).alias("less"),
            calm["bursts"].alias("bursts"), one.alias("open"),
        )
        longer = F.struct(
            burst["open"]["first"].alias("first"), day["day"].alias("last"),
            (burst["open"]["n"] + day["n"]).alias("n"), (burst["open"]["gain"] + between + gain).alias("gain"),
        )
        went_on = F.struct(
            (burst["value"] + between + gain).alias("value"), (burst["less"] - (day["nth"] - state["nth"])).alias("less"),
            burst["bursts"].alias("bursts"), longer.alias("open"),
        )
        better = (went_on["value"] > begun["value"]) | ((went_on["value"] == begun["value"]) & (went_on["less"] > begun["less"]))
        now = F.when(burst["open"].isNotNull() & better, went_on).otherwise(begun)
        closed = F.struct(now["value"].alias("value"), now["less"].alias("less"), F.concat(now["bursts"], F.array(now["open"])).alias("bursts"))
        ends = (now["value"] > calm["value"]) | ((now["value"] == calm["value"]) & (now["less"] > calm["less"]))
        return F.struct(F.when(ends, closed).otherwise(calm).alias("calm"), now.alias("burst"), day["upto"].alias("upto"), day["nth"].alias("nth"))

    none = f"named_struct('value', 0D, 'less', 0, 'bursts', cast(array() as {BURSTS}))"
    opened = BURSTS.removeprefix("array<").removesuffix(">")
    start = F.expr(
        f"named_struct('calm', {none}, 'burst', named_struct('value', 0D, 'less', 0, 'bursts', cast(array() as {BURSTS}), "
        f"'open', cast(null as {opened})), 'upto', 0L, 'nth', 0)"
    )
    best = words.select("term", "price", F.explode(F.aggregate("days", start, follow)["calm"]["bursts"]).alias("b"))
    return best.select(
        "term", F.col("b.first").alias("first_day"), F.col("b.last").alias("last_day"), "b.n",
        (F.col("b.gain") - F.col("price")).alias("weight"),
    )
