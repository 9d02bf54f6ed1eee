"""Erasure of the personal attributes of customers who stopped buying. Their codes, sales and amounts stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.functions.parsing import strict_timestamp
from bazaar.operators.validation import card_checks

CARD_ATTRIBUTES = ["gender", "age", "customer_name"]


def inactive_customers(valid_invoices: DataFrame, valid_cards: DataFrame, months: int) -> DataFrame:
    """Customers whose sales in both feeds all lie ``months`` or more before the latest sale of anyone: customer_id, last_sale, cutoff."""
    sales = valid_invoices.select("customer_id", "event_dt").unionByName(valid_cards.select("customer_id", "event_dt"))
    last = sales.groupBy("customer_id").agg(F.max("event_dt").alias("last_sale"))
    cutoff = sales.agg((F.max("event_dt") - F.make_ym_interval(F.lit(0), F.lit(months))).alias("cutoff"))
    return last.join(F.broadcast(cutoff), F.col("last_sale") < F.col("cutoff"))  # one row


def _for(rows: DataFrame, erased: DataFrame, code: str, values: dict[str, Column], applies: Column | None = None) -> DataFrame:
    """``rows`` with ``values`` in place of the attributes of erased customers."""
    due = rows.join(erased.select(F.col("customer_id").alias("_due"), "cutoff"), F.col(code) == F.col("_due"), "left")
    erase = F.col("_due").isNotNull() if applies is None else F.col("_due").isNotNull() & applies
    return due.withColumns({c: F.when(erase, v).otherwise(F.col(c)) for c, v in values.items()}).select(*rows.columns)


def erase_cards(cards: DataFrame, erased: DataFrame) -> DataFrame:
    """Raw card rows without name, gender and age of ``erased`` customers (see ``inactive_customers``).

    New deliveries pass through this before they are staged: an old row that comes again then equals its erased copy, and
    isn't staged. Valid sales from the cutoff on are those of a customer who came back, and keep their attributes.
    """
    valid = reduce(Column.__and__, (passed for _, passed in card_checks()))
    came_back = valid & F.coalesce(strict_timestamp("timestamp") >= F.col("cutoff"), F.lit(False))
    return _for(cards, erased, "customer_id", {c: F.lit(None).cast("string") for c in CARD_ATTRIBUTES}, ~came_back)


def erase_versions(versions: DataFrame, erased: DataFrame) -> DataFrame:
    """Customer versions with unknown name, gender and age for ``erased`` customers."""
    return _for(versions, erased, "customer_src_id", {
        "customer_name": F.lit(S.NA), "customer_gender": F.lit(S.NA), "customer_age": F.lit(-1).cast("smallint")})
