"""Normalized sales: both feeds typed, unioned and keyed.

Invoice rows carry their own texts and measures, with payment amount = price x quantity. Card rows
carry n.a. for sale id, category and coupon, -1 for quantity and the four measures, and the card's
net amount. A lookup miss keeps the row with key -1; no sale is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.operators.keys import join_large

SALE_COLUMNS = [
    "sale_id", "origin_system", "sale_src_id", "event_dt", "customer_src_id", "store_name", "coupon_src_id",
    "category_name", "payment_method_name", "quantity_cnt", "price_liras", "discount_liras", "cost_liras",
    "revenue_liras", "payment_amount_liras", "batch_id",
]


def _na(c):
    return F.coalesce(F.col(c), F.lit(S.NA))


def sale_rows(valid_invoices: DataFrame, valid_cards: DataFrame) -> DataFrame:
    """Typed, unioned sales rows of both feeds, before keys are assigned."""
    m1 = F.lit(-1).cast(S.MONEY)
    inv = valid_invoices.select(
        F.lit(S.INVOICE_ORIGIN).alias("origin_system"), F.lit(S.INVOICE_SYSTEM).alias("source_system"),
        F.col("invoice_no").alias("sale_src_id"), "event_dt", F.col("customer_id").alias("customer_src_id"),
        F.col("shopping_mall").alias("store_name"), _na("coupon_id").alias("coupon_src_id"),
        _na("discount_size").alias("discount_size"), _na("category").alias("category_name"),
        _na("payment_method").alias("payment_method_name"),
        F.col("quantity").alias("quantity_cnt"), F.col("price").alias("price_liras"),
        F.col("discount").alias("discount_liras"), F.col("costs").alias("cost_liras"),
        F.col("revenue").alias("revenue_liras"),
        (F.col("price") * F.col("quantity")).cast(S.MONEY).alias("payment_amount_liras"),
        S.BATCH_ID, S.REFRESH_DT,
    )
    card = valid_cards.select(
        F.lit(S.CARD_ORIGIN).alias("origin_system"), F.lit(S.CARD_SYSTEM).alias("source_system"),
        F.lit(S.NA).alias("sale_src_id"), "event_dt", F.col("customer_id").alias("customer_src_id"),
        F.col("shopping_mall").alias("store_name"), F.lit(S.NA).alias("coupon_src_id"),
        F.lit(S.NA).alias("discount_size"), F.lit(S.NA).alias("category_name"),
        _na("payment_method").alias("payment_method_name"),
        F.lit(-1).cast("smallint").alias("quantity_cnt"), m1.alias("price_liras"), m1.alias("discount_liras"),
        m1.alias("cost_liras"), m1.alias("revenue_liras"), F.col("payment_amount").alias("payment_amount_liras"),
        S.BATCH_ID, S.REFRESH_DT,
    )
    return inv.unionByName(card)


def resolve_entity_ids(sales: DataFrame, stores, coupons, categories, payment_methods, customer_ids, many_customers: bool = False) -> DataFrame:
    """Attach the five normalized ids by the row's own feed; a miss becomes -1.

    ``customer_ids`` maps (customer_src_id, source_system) to the durable customer id. The tables are stored, so
    Spark knows their sizes and picks each join by them: small lookups don't shuffle the sales. ``many_customers`` says
    that the customers are no small lookup.
    """
    cust_system = F.when(F.col("source_system") == S.INVOICE_SYSTEM, F.lit(S.INVOICE_SYSTEM)).otherwise(F.lit(S.WORK_SYSTEM))
    st = stores.select(F.col("store_src_id").alias("store_name"), "source_system", "store_id")
    cp = coupons.select("coupon_src_id", "discount_size", "coupon_id")
    ct = categories.select(F.col("category_src_id").alias("category_name"), "category_id")
    pm = payment_methods.select(F.col("payment_method_src_id").alias("payment_method_name"), "source_system", "payment_method_id")
    cu = customer_ids.select(F.col("customer_src_id"), F.col("source_system").alias("customer_system"), "customer_id")
    by_customer, customer = sales.withColumn("customer_system", cust_system), ["customer_src_id", "customer_system"]
    # Customers come first: the sales shuffle before the other ids widen them.
    out = (
        (join_large(by_customer, cu, customer) if many_customers else by_customer.join(cu, customer, "left"))
        .join(st, ["store_name", "source_system"], "left")
        .join(cp, ["coupon_src_id", "discount_size"], "left")
        .join(ct, ["category_name"], "left")
        .join(pm, ["payment_method_name", "source_system"], "left")
    )
    for c in ["store_id", "coupon_id", "category_id", "payment_method_id", "customer_id"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(S.UNKNOWN_ID)).cast("bigint"))
    return out


def pending_rows(sales_rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows whose ``refresh_dt`` is strictly after their feed's mark; a feed with no mark takes everything."""
    m = marks.select(F.col("src_table_name").alias("origin_system"), F.col("latest_load_ts").alias("_mark"))
    m = m.groupBy("origin_system").agg(F.max("_mark").alias("_mark"))
    j = sales_rows.join(m, "origin_system", "left")
    return j.filter(F.col("_mark").isNull() | (F.col(S.REFRESH_DT) > F.col("_mark"))).drop("_mark")


def advance_marks(marks: DataFrame, loaded: DataFrame, target: str = "CE_SALES", procedure: str = "CE_SALES_LOAD") -> DataFrame:
    """Upsert (src, target, procedure) -> latest loaded refresh_dt; a mark never moves back."""
    new = loaded.groupBy(F.col("origin_system").alias("src_table_name")).agg(F.max(S.REFRESH_DT).alias("_new"))
    new = new.select("src_table_name", F.lit(target).alias("target_table_name"), F.lit(procedure).alias("procedure_name"), "_new")
    keys = ["src_table_name", "target_table_name", "procedure_name"]
    j = marks.select(*keys, "latest_load_ts").join(new, keys, "full")
    return j.select(*keys, F.greatest(F.col("latest_load_ts"), F.col("_new")).alias("latest_load_ts"))
