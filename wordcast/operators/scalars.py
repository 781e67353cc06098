"""Attach per-key summary rows to detail rows without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(detail: DataFrame, summary: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Join ``summary`` (one row per key) onto ``detail``.

    With keys this is an equi-join; details without a summary get nulls. Without keys the summary is a single aggregate row: it is fetched
    once and its values become literals, so no nested-loop or cartesian join appears in the plan."""
    keys = list(keys)
    if keys:
        return detail.join(summary, keys, "left")
    row = summary.first()
    if row is None:
        return detail.limit(0).select(*detail.columns, *[F.lit(None).alias(c) for c in summary.columns])
    fields = {f.name: f.dataType for f in summary.schema.fields}
    return detail.select(*detail.columns, *[F.lit(row[c]).cast(fields[c]).alias(c) for c in summary.columns])
