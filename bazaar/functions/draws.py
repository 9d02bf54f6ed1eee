"""Repeatable pseudo-random draws from a seed and a key.

Each draw is a function of md5(seed, salt, key) only, so repeated rows get equal values and the
result does not depend on partitioning or row order. md5 exists in Spark and in most SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_draw(seed: int, salt: str, key: Column) -> Column:
    """A uniform double in [0, 1) from the first 13 hex digits (52 bits) of md5(seed|salt|key)."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(salt), key.cast("string")))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(float(2**52))


def int_draw(seed: int, salt: str, key: Column, low: int, high: int) -> Column:
    """A uniform integer in [low, high]."""
    return (F.lit(low) + F.floor(unit_draw(seed, salt, key) * F.lit(high - low + 1))).cast("int")
