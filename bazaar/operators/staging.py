"""Staging: keep each distinct raw row once, stamped with its first arrival.

A raw row is the tuple of all raw text columns, compared exactly with null equal to null.
``stage_all`` stages a whole series of deliveries at once (it equals staging them one by one in
delivery order); ``stage_delivery`` appends one delivery to an existing staging table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.operators.keys import repeats_apart


def stage_all(feed: DataFrame, raw_cols: list[str]) -> DataFrame:
    """One row per distinct raw row with ``batch_id`` (first delivery) and ``refresh_dt`` (its arrival)."""
    alone, repeated = repeats_apart(feed, raw_cols)
    once = alone.select(*raw_cols, F.col(S.DELIVERY_ID).cast("int").alias(S.BATCH_ID), F.col(S.DELIVERED_AT).alias(S.REFRESH_DT))
    return once.unionByName(_first_arrivals(repeated, raw_cols))


def _first_arrivals(feed: DataFrame, raw_cols: list[str]) -> DataFrame:
    return feed.groupBy(*raw_cols).agg(
        F.min(S.DELIVERY_ID).cast("int").alias(S.BATCH_ID),
        F.min(S.DELIVERED_AT).alias(S.REFRESH_DT),
    )


def null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


# Up to so many rows (some 100 MB of hashes), a delivery's row hashes go to all tasks that read staged rows.
SMALL_DELIVERY = 3_000_000
ROW_HASH = "row_hash"


def with_row_hash(rows: DataFrame, raw_cols: list[str]) -> DataFrame:
    """Staging that is stored with its hashes needn't hash all its rows again for each delivery."""
    return rows.withColumn(ROW_HASH, F.xxhash64(*raw_cols))


def stage_delivery(staged: DataFrame, delivery: DataFrame, raw_cols: list[str], small: int = SMALL_DELIVERY) -> DataFrame:
    """Rows of one delivery not yet staged (distinct), stamped with this delivery.

    Of the staged rows, only those with the hash of a delivered row are shuffled and compared, unless the delivery has
    more than ``small`` rows. Hashes are read from ``staged`` if it has them (see ``with_row_hash``)."""
    known = staged.select(*raw_cols)
    if delivery.count() > small:
        incoming = stage_all(delivery, raw_cols)
    else:
        incoming = _first_arrivals(delivery, raw_cols)
        hashes = F.broadcast(with_row_hash(delivery, raw_cols).select(ROW_HASH).distinct())
        hashed = staged if ROW_HASH in staged.columns else with_row_hash(staged, raw_cols)
        # Files from before hashes were stored have none; their rows are all compared.
        known = hashed.join(hashes, ROW_HASH, "left_semi").select(*raw_cols).unionByName(
            hashed.where(F.col(ROW_HASH).isNull()).select(*raw_cols))
    return incoming.join(known, null_safe_match(incoming, known, raw_cols), "left_anti")


def reload_from_delivery(feed: DataFrame, raw_cols: list[str], delivery_id: int) -> DataFrame:
    """Staging rebuilt from one delivery, keeping repeated rows as they arrived."""
    return feed.filter(F.col(S.DELIVERY_ID) == delivery_id).select(
        *raw_cols,
        F.col(S.DELIVERED_AT).alias(S.REFRESH_DT),
        F.col(S.DELIVERY_ID).cast("int").alias(S.BATCH_ID),
    )


SALE_DAY = "sale_day"
MAX_DAYS = 5000


def sale_day(col: str = "timestamp"):
    """First ten characters of the raw sale-time text: equal raw rows have equal sale days."""
    return F.substring(F.col(col), 1, 10)


def with_sale_day(df: DataFrame) -> DataFrame:
    return df.withColumn(SALE_DAY, sale_day())


def history_that_can_match(staged: DataFrame, delivery: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Staged rows with a sale day present in the delivery (null with null): the only rows a delivery
    row can equal. With staging stored sorted by ``sale_day`` the filter skips row groups by their
    statistics. The day list is bounded by the calendar, not by the data; past ``max_days`` days
    every staged row is kept."""
    days = [r[0] for r in delivery.select(sale_day().alias("d")).distinct().limit(max_days + 1).collect()]
    if len(days) > max_days:
        return staged
    if SALE_DAY not in staged.columns:
        staged = with_sale_day(staged)
    known = [d for d in days if d is not None]
    cond = F.col(SALE_DAY).isin(known) if known else F.lit(False)
    if len(known) < len(days):
        cond = cond | F.col(SALE_DAY).isNull()
    return staged.filter(cond)
