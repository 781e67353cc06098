"""Repeatable Bernoulli sampling by hashing a key, reproducible by any engine with MD5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_keep(key_text: Column, seed: int, fraction: float) -> Column:
    """True when the first 8 hex digits of md5('<seed>:' + key_text), read unsigned, are below fraction * 2^32.

    The decision depends on the key alone, so it does not change with row order, partitioning or copies.
    """
    if fraction >= 1.0:
        return F.lit(True)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head < F.lit(float(fraction) * 4294967296.0)
