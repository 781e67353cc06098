"""Daily series: labels, gaps, coverage, chronological positions and the split.

Positions and running sums over days use a two-level scan: rows are grouped into calendar-month
blocks, block totals get their exclusive running sum over the (small) block table, and each block is
then scanned on its own. No window ever holds a whole series in one partition.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.session import materialize

NATIONAL = "ALL"


def national_series(series: DataFrame, state: str = NATIONAL) -> DataFrame:
    """``(day, value)`` of one region's current figures, value as double, rows with a null value absent."""
    return series.where((F.col("state") == state) & F.col("value").isNotNull()).select(
        "day", F.col("value").cast("double").alias("value")
    )


def with_calendar_label(values: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Add ``label``: the value of the same key on the next calendar day, NULL if that day is missing or null.

    An equi-join on (keys, day + 1), so no ordering or window is needed."""
    keys = list(keys)
    nxt = values.select(*keys, F.date_sub("day", 1).alias("day"), F.col("value").alias("label")).where(
        F.col("label").isNotNull()
    )
    return values.join(nxt, keys + ["day"], "left")


def labelled_days(values: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Rows with a non-null value and a non-null next-calendar-day label."""
    return with_calendar_label(values.where(F.col("value").isNotNull()), keys).where(F.col("label").isNotNull())


def next_day_labels(series: DataFrame) -> DataFrame:
    """``(state, day, value, label, next_row_label)`` per region.

    ``label`` follows the calendar rule; ``next_row_label`` is the value of the region's next later day
    that has a row (NULL if none or null). Rows need a value and at least one label."""
    values = series.select("state", "day", F.col("value").cast("double").alias("value"))
    w = Window.partitionBy("state").orderBy("day")
    with_next = values.withColumn("next_row_label", F.lead("value").over(w))
    labelled = with_calendar_label(values, ["state"])
    return (
        with_next.join(labelled.select("state", "day", "label"), ["state", "day"], "left")
        .where(F.col("value").isNotNull() & (F.col("label").isNotNull() | F.col("next_row_label").isNotNull()))
        .select("state", "day", "value", "label", "next_row_label")
    )


def series_gaps(series: DataFrame) -> DataFrame:
    """``(state, day, kind)``: days inside each region's span with no row ('missing') or a null value
    ('null_value')."""
    spans = series.groupBy("state").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    every = spans.select("state", F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    missing = every.join(series.select("state", "day"), ["state", "day"], "left_anti").withColumn(
        "kind", F.lit("missing")
    )
    nulls = series.where(F.col("value").isNull()).select("state", "day", F.lit("null_value").alias("kind"))
    return missing.unionByName(nulls)


def month_block(day: Column) -> Column:
    return F.trunc(day, "month")


def positions(df: DataFrame, keys: list[str] | tuple = (), order_col: str = "day", name: str = "step") -> DataFrame:
    """Add ``name``: the zero-based position of each row in ``order_col`` order within its key."""
    keys = list(keys)
    blocked = df.withColumn("_block", month_block(F.col(order_col)))
    sizes = blocked.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*keys, "_block").orderBy(order_col)
    return (
        blocked.join(offsets, keys + ["_block"], "inner")
        .withColumn(name, (F.col("_offset") + F.row_number().over(inner) - 1).cast("int"))
        .drop("_block", "_offset")
    )


def exclusive_prefix_sums(df: DataFrame, cols: list[str], keys: list[str] | tuple = (), order_col: str = "day") -> DataFrame:
    """Add ``cum_<c>`` for each of ``cols``: the sum over the key's rows strictly earlier in ``order_col``
    (0 for the first row)."""
    keys = list(keys)
    blocked = df.withColumn("_block", month_block(F.col(order_col)))
    totals = blocked.groupBy(*keys, "_block").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_block", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols]
    )
    inner = Window.partitionBy(*keys, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = blocked.join(offsets, keys + ["_block"], "inner")
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inner), F.lit(0)))
    return out.drop("_block", *[f"_o_{c}" for c in cols])


def train_count(n: Column, train_fraction: float) -> Column:
    """floor(train_fraction * n) in exact integer arithmetic."""
    frac = Fraction(train_fraction).limit_denominator(1_000_000)
    return F.floor(n * F.lit(frac.numerator) / F.lit(frac.denominator)).cast("bigint")


def split_by_fraction(rows: DataFrame, keys: list[str] | tuple = (), train_fraction: float = 0.8) -> DataFrame:
    """Add ``step`` and ``split``: sorted by day, the row at zero-based position floor(fraction * n) is the
    first 'test' row of its key; earlier rows are 'train'. An exact order statistic, no sampling."""
    keys = list(keys)
    if keys:
        counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        placed = positions(rows, keys).join(counted, keys, "inner")
    else:
        rows = materialize(rows)  # one row per day; else counting it would build it twice
        placed = positions(rows, keys).withColumn("_n", F.lit(rows.count()))
    cut = train_count(F.col("_n"), train_fraction)
    return placed.withColumn("split", F.when(F.col("step") < cut, F.lit("train")).otherwise(F.lit("test"))).drop(
        "_n"
    )


def split_at_day(rows: DataFrame, cutoff: str) -> DataFrame:
    """Add ``split``: 'train' before the fixed ``cutoff`` day, 'test' on and after it."""
    return rows.withColumn(
        "split", F.when(F.col("day") < F.lit(cutoff).cast("date"), F.lit("train")).otherwise(F.lit("test"))
    )


def cutoff_days(split_rows: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """The first test day per key."""
    return split_rows.where(F.col("split") == "test").groupBy(*keys).agg(F.min("day").alias("cutoff"))


def day_coverage(calendar: DataFrame, post_days: DataFrame, count_days: DataFrame, values: DataFrame) -> DataFrame:
    """``(day, has_posts, has_counts, value, label)`` for each calendar day, so lost days are visible."""
    tomorrow = values.select(F.date_sub("day", 1).alias("day"), F.col("value").alias("label"))
    return (
        calendar.join(post_days.withColumn("has_posts", F.lit(True)), "day", "left")
        .join(count_days.withColumn("has_counts", F.lit(True)), "day", "left")
        .join(values.select("day", "value"), "day", "left")
        .join(tomorrow, "day", "left")
        .select(
            "day",
            F.coalesce("has_posts", F.lit(False)).alias("has_posts"),
            F.coalesce("has_counts", F.lit(False)).alias("has_counts"),
            "value",
            "label",
        )
    )
