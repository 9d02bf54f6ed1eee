"""The minute-grain sales fact: one row per sale, dimension surrogates, date and minute of day.

A sale's customer key is the version active right after the delivery that first loaded it, so a
later customer change never adds or alters a fact. Facts already present (by ``sale_src_id``, the
normalized sale id as text) are never appended again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.functions.calendar import half_year_label
from bazaar.functions.parsing import utc_date
from bazaar.operators.customers import active_version_after
from bazaar.operators.keys import join_large

FACT_COLUMNS = [
    "event_dt", "event_minutes", "sale_surr_id", "customer_surr_id", "store_surr_id", "coupon_surr_id",
    "category_surr_id", "payment_method_surr_id", "quantity_cnt", "fct_price_liras", "fct_discount_liras",
    "fct_cost_liras", "fct_revenue_liras", "fct_payment_amount_liras", "insert_dt", "sale_src_id",
    "source_system", "source_entity", "origin_system", "half_year", "batch_id",
]


def minute_of_day(ts) -> "F.Column":
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.hour(ts) * 60 + F.minute(ts)).cast("int")


def build_fact(sales: DataFrame, versions: DataFrame, dim_customers: DataFrame, dim_stores: DataFrame,
               dim_coupons: DataFrame, dim_categories: DataFrame, dim_payment_methods: DataFrame,
               insert_dt=None, many_customers: bool = False) -> DataFrame:
    """Fact rows for keyed sales (``many_customers`` as in ``sales.resolve_entity_ids``), with descriptive columns kept
    next to the stored ones (``customer_version_start``, texts) for reporting."""
    cust_system = F.when(F.col("origin_system") == S.INVOICE_ORIGIN, F.lit(S.INVOICE_SYSTEM)).otherwise(F.lit(S.WORK_SYSTEM))
    s = sales.withColumn("source_system", cust_system)
    keys = s.select("customer_src_id", "source_system", S.BATCH_ID).distinct()
    dc = dim_customers.select(F.col("customer_src_id").alias("_cust_src"), F.col("start_dt").alias("version_start_dt"), "customer_surr_id")
    # Each customer's surrogate is found before the sales come in, so that they shuffle once.
    act = active_version_after(versions, keys).withColumn("_cust_src", F.col("customer_id").cast("string")).drop("customer_id").join(
        dc, ["_cust_src", "version_start_dt"], "left")
    ds = dim_stores.select(F.col("store_src_id").try_cast("bigint").alias("store_id"), "store_surr_id").filter(F.col("store_id").isNotNull())
    dk = dim_coupons.select(F.col("coupon_src_id").try_cast("bigint").alias("coupon_id"), "coupon_surr_id").filter(F.col("coupon_id").isNotNull())
    dg = dim_categories.select("category_name", "category_surr_id")
    dp = dim_payment_methods.select(F.col("payment_method_src_id").try_cast("bigint").alias("payment_method_id"), "payment_method_surr_id").filter(
        F.col("payment_method_id").isNotNull()
    )
    customer = ["customer_src_id", "source_system", S.BATCH_ID]
    j = (
        (join_large(s, act, customer) if many_customers else s.join(act, customer, "left"))
        .join(ds, "store_id", "left").join(dk, "coupon_id", "left")
        .join(dg, "category_name", "left").join(dp, "payment_method_id", "left")
    )

    def neg(c: str):
        return F.coalesce(F.col(c), F.lit(S.UNKNOWN_ID)).cast("bigint").alias(c)

    return j.select(
        F.to_date("event_dt").alias("event_dt"), minute_of_day("event_dt").alias("event_minutes"),
        F.col("sale_id").alias("sale_surr_id"), neg("customer_surr_id"), neg("store_surr_id"), neg("coupon_surr_id"),
        neg("category_surr_id"), neg("payment_method_surr_id"), "quantity_cnt",
        F.col("price_liras").alias("fct_price_liras"), F.col("discount_liras").alias("fct_discount_liras"),
        F.col("cost_liras").alias("fct_cost_liras"), F.col("revenue_liras").alias("fct_revenue_liras"),
        F.col("payment_amount_liras").alias("fct_payment_amount_liras"),
        (F.lit(insert_dt).cast("date") if insert_dt is not None else utc_date(F.col(S.REFRESH_DT))).alias("insert_dt"),
        F.col("sale_id").cast("string").alias("sale_src_id"),
        F.lit(S.NORMALIZED_SYSTEM).alias("source_system"), F.lit("CE_SALES").alias("source_entity"),
        "origin_system", half_year_label(F.to_date("event_dt")).alias("half_year"), S.BATCH_ID,
        # descriptive columns for reports and checks
        F.col("sale_src_id").alias("business_sale_src_id"), "store_name", "coupon_src_id", "category_name",
        "payment_method_name", "customer_src_id", "version_start_dt",
    )


def in_date_order(fact: DataFrame) -> DataFrame:
    """The stored columns, laid out by half-year and date; a large half-year takes many tasks."""
    order = ["half_year", "event_dt", "event_minutes"]
    return fact.select(*FACT_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)


def write_fact(fact: DataFrame, path: str, mode: str = "append") -> None:
    """Write facts partitioned by half-year, date-ordered within each file."""
    in_date_order(fact).write.mode(mode).partitionBy("half_year").parquet(path)
