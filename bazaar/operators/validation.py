"""Type checks of staged rows: the first failing check names the reason; valid rows are typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.functions.parsing import (
    DECIMAL_PATTERN,
    MONEY_PATTERN,
    SIGNED_MONEY_PATTERN,
    matches,
    quantity_ok,
    strict_timestamp,
)


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Reason of the first failing check (each check is True when the row passes), null if none fails."""
    expr = F.lit(None).cast("string")
    for reason, ok in reversed(checks):
        expr = F.when(~ok, F.lit(reason)).otherwise(expr)
    return expr


def invoice_checks() -> list[tuple[str, Column]]:
    c = F.col

    def coord_ok(x: str) -> Column:
        return c(x).isNull() | matches(x, DECIMAL_PATTERN)

    return [
        ("invoice_no", c("invoice_no").isNotNull()),
        ("customer_id", c("customer_id").isNotNull()),
        ("shopping_mall", c("shopping_mall").isNotNull()),
        ("timestamp", strict_timestamp("timestamp").isNotNull()),
        ("quantity", quantity_ok("quantity")),
        ("price", matches("price", MONEY_PATTERN)),
        ("discount", matches("discount", MONEY_PATTERN)),
        ("costs", matches("costs", MONEY_PATTERN)),
        ("revenue", matches("revenue", SIGNED_MONEY_PATTERN)),
        ("lat", coord_ok("lat") & coord_ok("long")),
    ]


def card_checks() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("customer_id", c("customer_id").isNotNull()),
        ("shopping_mall", c("shopping_mall").isNotNull()),
        ("timestamp", strict_timestamp("timestamp").isNotNull()),
        ("payment_amount", matches("payment_amount", MONEY_PATTERN)),
    ]


def check_rows(staged: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Staged rows with ``reason`` (first failed check or null) and ``is_valid``."""
    return staged.withColumn("reason", _first_failure(checks)).withColumn("is_valid", F.col("reason").isNull())


def typed_invoices(checked: DataFrame) -> DataFrame:
    """Valid invoice rows with typed columns; raw texts kept as they are."""
    v = checked.filter("is_valid")
    return v.select(
        "invoice_no", "customer_id", "category", "payment_method", "coupon_id", "discount_size",
        "shopping_mall", "district", "company_name", "customer_rating",
        F.col("timestamp").alias("timestamp_text"),
        strict_timestamp("timestamp").alias("event_dt"),
        F.col("quantity").cast("smallint").alias("quantity"),
        F.col("price").try_cast(S.MONEY).alias("price"),
        F.col("discount").try_cast(S.MONEY).alias("discount"),
        F.col("costs").try_cast(S.MONEY).alias("costs"),
        F.col("revenue").try_cast(S.MONEY).alias("revenue"),
        F.col("lat").try_cast(S.COORD).alias("lat"),
        F.col("long").try_cast(S.COORD).alias("long"),
        F.struct(*S.INVOICE_COLUMNS).alias("raw"),
        S.BATCH_ID, S.REFRESH_DT,
    )


def typed_cards(checked: DataFrame) -> DataFrame:
    """Valid card rows with typed sale time and amount; customer attributes stay text."""
    v = checked.filter("is_valid")
    return v.select(
        "customer_id", "gender", "age", "payment_method", "shopping_mall", "customer_name",
        F.col("timestamp").alias("timestamp_text"),
        strict_timestamp("timestamp").alias("event_dt"),
        F.col("payment_amount").try_cast(S.MONEY).alias("payment_amount"),
        S.BATCH_ID, S.REFRESH_DT,
    )
