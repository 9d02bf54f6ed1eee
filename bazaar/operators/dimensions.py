"""Mart dimensions copied from the normalized layer, each with its own surrogate key.

Insert-only (type 0) copies for categories, payment methods and stores, a type 1 upsert for
coupons, a version mirror (type 2) for customers, and a generated calendar. ``*_src_id`` holds
the normalized id as decimal text. Each loader takes the dimension as it stands (or None for a
fresh one seeded with its unknown member) and returns the new dimension and the rows it added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.functions.calendar import calendar_columns
from bazaar.operators.entities import literal_rows
from bazaar.operators.keys import assign_dense_ids, next_id_base, rank_lookup

AUDIT = "insert_dt date, update_dt date, source_system string, source_entity string"
CALENDAR_START = "1970-01-01"
CALENDAR_DAYS = 21915


def _seed(spark, ddl, row, existing):
    return existing if existing is not None else literal_rows(spark, ddl, [row])


def _append(existing: DataFrame, new: DataFrame, surr: str, order: list[str], fresh_dense: bool = False) -> DataFrame:
    """New rows with surrogates continuing after the dimension's largest one, in ``order``.

    ``fresh_dense`` says the dimension holds only its unknown member and the single order column is
    already a dense 1..n id (normalized ids are); the surrogate then equals it with no ranking pass.
    """
    if fresh_dense:
        return new.withColumn(surr, F.col(order[0]).cast("bigint"))
    return rank_lookup(new, order, surr, next_id_base(existing, surr))


def load_dim_categories(spark: SparkSession, categories: DataFrame, existing: DataFrame | None = None):
    """Categories by name: the smallest normalized id per name wins; names already present are skipped."""
    ddl = f"category_surr_id bigint, category_src_id string, category_name string, {AUDIT}"
    dim = _seed(spark, ddl, (S.UNKNOWN_ID, S.NA, S.NA, S.UNKNOWN_DATE, S.UNKNOWN_DATE, S.MANUAL, S.MANUAL), existing)
    first = categories.filter(F.col("category_id") != S.UNKNOWN_ID).groupBy("category_name").agg(
        F.min(F.struct("category_id", "insert_dt")).alias("f")
    )
    new = first.join(dim.select("category_name"), "category_name", "left_anti").select(
        F.col("f.category_id").alias("_order"), F.col("f.category_id").cast("string").alias("category_src_id"),
        "category_name", F.col("f.insert_dt").alias("insert_dt"), F.col("f.insert_dt").alias("update_dt"),
        F.lit(S.NORMALIZED_SYSTEM).alias("source_system"), F.lit("CE_CATEGORIES").alias("source_entity"),
    )
    added = _append(dim, new, "category_surr_id", ["_order"], fresh_dense=existing is None).drop("_order")
    return dim.unionByName(added), added


def load_dim_payment_methods(spark, payment_methods: DataFrame, existing: DataFrame | None = None):
    """Insert-only copy by normalized id, leaving out the normalized unknown member."""
    ddl = f"payment_method_surr_id bigint, payment_method_src_id string, payment_method_name string, {AUDIT}"
    dim = _seed(spark, ddl, (S.UNKNOWN_ID, S.NA, S.NA, S.UNKNOWN_DATE, S.UNKNOWN_DATE, S.MANUAL, S.MANUAL), existing)
    src = payment_methods.filter(F.col("payment_method_id") != S.UNKNOWN_ID).select(
        F.col("payment_method_id").alias("_order"), F.col("payment_method_id").cast("string").alias("payment_method_src_id"),
        "payment_method_name", "insert_dt", F.col("insert_dt").alias("update_dt"),
        F.lit(S.NORMALIZED_SYSTEM).alias("source_system"), F.lit("CE_PAYMENT_METHODS").alias("source_entity"),
    )
    new = src.join(dim.select("payment_method_src_id"), "payment_method_src_id", "left_anti")
    added = _append(dim, new, "payment_method_surr_id", ["_order"], fresh_dense=existing is None).drop("_order")
    return dim.unionByName(added), added


STORE_DIM_DDL = (
    "store_surr_id bigint, store_src_id string, store_name string, store_location_lat decimal(18,15), "
    "store_location_long decimal(18,15), store_company_id bigint, store_company_name string, store_district_id bigint, "
    f"store_district_name string, {AUDIT}"
)


def load_dim_stores(spark, stores: DataFrame, companies: DataFrame, districts: DataFrame, existing: DataFrame | None = None):
    """Stores flattened with company and district names (n.a. when the parent is unknown); insert only."""
    fresh = existing is None
    if existing is None:
        existing = literal_rows(
            spark, STORE_DIM_DDL,
            [(S.UNKNOWN_ID, S.NA, S.NA, None, None, S.UNKNOWN_ID, S.NA, S.UNKNOWN_ID, S.NA, S.UNKNOWN_DATE, S.UNKNOWN_DATE, S.MANUAL, S.MANUAL)],
        ).withColumn("store_location_lat", F.lit(-1).cast(S.COORD)).withColumn("store_location_long", F.lit(-1).cast(S.COORD))
    c = companies.filter(F.col("company_id") != S.UNKNOWN_ID).select(F.col("company_id"), F.col("company_name").alias("store_company_name"))
    d = districts.filter(F.col("district_id") != S.UNKNOWN_ID).select(F.col("district_id"), F.col("district_name").alias("store_district_name"))
    src = (
        stores.filter(F.col("store_id") != S.UNKNOWN_ID)
        .join(c, "company_id", "left").join(d, "district_id", "left")
        .select(
            F.col("store_id").alias("_order"), F.col("store_id").cast("string").alias("store_src_id"), "store_name",
            "store_location_lat", "store_location_long", F.col("company_id").alias("store_company_id"),
            F.coalesce("store_company_name", F.lit(S.NA)).alias("store_company_name"),
            F.col("district_id").alias("store_district_id"),
            F.coalesce("store_district_name", F.lit(S.NA)).alias("store_district_name"),
            "insert_dt", F.col("insert_dt").alias("update_dt"),
            F.lit(S.NORMALIZED_SYSTEM).alias("source_system"), F.lit("CE_STORES").alias("source_entity"),
        )
    )
    new = src.join(existing.select("store_src_id"), "store_src_id", "left_anti")
    added = _append(existing, new, "store_surr_id", ["_order"], fresh_dense=fresh).drop("_order")
    return existing.unionByName(added), added


def upsert_dim_coupons(spark, coupons: DataFrame, existing: DataFrame | None, run_date) -> tuple[DataFrame, DataFrame]:
    """Type 1: new normalized ids inserted; a changed discount size overwritten with update_dt = run date.
    Surrogate and insert_dt never change; an unchanged row is not touched."""
    ddl = f"coupon_surr_id bigint, coupon_src_id string, discount_size string, {AUDIT}"
    dim = _seed(spark, ddl, (S.UNKNOWN_ID, S.NA, S.NA, S.UNKNOWN_DATE, S.UNKNOWN_DATE, S.MANUAL, S.MANUAL), existing)
    src = coupons.filter(F.col("coupon_id") != S.UNKNOWN_ID).select(
        F.col("coupon_id").alias("_order"), F.col("coupon_id").cast("string").alias("coupon_src_id"),
        F.col("discount_size").alias("_size"), F.col("insert_dt").alias("_ins"),
    )
    j = dim.join(src, "coupon_src_id", "left")
    changed = F.col("_size").isNotNull() & ~F.col("discount_size").eqNullSafe(F.col("_size"))
    kept = j.select(
        "coupon_surr_id", "coupon_src_id",
        F.when(changed, F.col("_size")).otherwise(F.col("discount_size")).alias("discount_size"), "insert_dt",
        F.when(changed, F.lit(run_date).cast("date")).otherwise(F.col("update_dt")).alias("update_dt"),
        "source_system", "source_entity",
    )
    new = src.join(dim.select("coupon_src_id"), "coupon_src_id", "left_anti").select(
        "_order", "coupon_src_id", F.col("_size").alias("discount_size"), F.col("_ins").alias("insert_dt"),
        F.col("_ins").alias("update_dt"), F.lit(S.NORMALIZED_SYSTEM).alias("source_system"),
        F.lit("CE_COUPONS").alias("source_entity"),
    )
    added = _append(dim, new, "coupon_surr_id", ["_order"], fresh_dense=existing is None).drop("_order")
    return kept.unionByName(added), added


CUSTOMER_DIM_COLUMNS = ["customer_surr_id", "customer_src_id", "customer_name", "customer_gender", "customer_age",
                        "start_dt", "end_dt", "is_active", "insert_dt", "source_system", "source_entity"]


def version_rows_for_mart(versions: DataFrame) -> DataFrame:
    """Normalized versions other than the unknown member, one per (customer_id, start_dt).

    Where old double loads left two rows with one start, the active one, then the later end, wins."""
    v = versions.filter(F.col("customer_id") != S.UNKNOWN_ID)
    pick = F.max(F.struct(
        (F.col("is_active") == "Y").alias("act"), "end_dt", "customer_name", "customer_gender", "customer_age",
        "is_active", "insert_dt", *[c for c in ["open_batch"] if c in versions.columns],
    ))
    g = v.groupBy("customer_id", "start_dt").agg(pick.alias("p"))
    return g.select("customer_id", "start_dt", "p.*").drop("act")


def mirror_dim_customers(spark, versions: DataFrame, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert versions on (durable id, start_dt): matched rows take the version's current attributes and
    dates, unmatched versions are inserted with new surrogates. Never deletes."""
    ddl = ", ".join(
        ["customer_surr_id bigint", "customer_src_id string", "customer_name string", "customer_gender string",
         "customer_age smallint", "start_dt date", "end_dt date", "is_active string", "insert_dt date",
         "source_system string", "source_entity string"]
    )
    dim = _seed(
        spark, ddl,
        (S.UNKNOWN_ID, S.NA, S.NA, S.NA, -1, S.UNKNOWN_DATE, S.OPEN_END, "Y", S.UNKNOWN_DATE, S.MANUAL, S.MANUAL), existing,
    )
    src = version_rows_for_mart(versions).select(
        F.col("customer_id").cast("string").alias("customer_src_id"), "customer_name", "customer_gender", "customer_age",
        "start_dt", "end_dt", "is_active", "insert_dt",
        *([F.col("open_batch")] if "open_batch" in versions.columns else [F.lit(0).alias("open_batch")]),
    )
    key = ["customer_src_id", "start_dt"]
    s = src.select(*key, *[F.col(c).alias(f"_{c}") for c in ["customer_name", "customer_gender", "customer_age", "end_dt", "is_active", "insert_dt"]])
    j = dim.join(s, key, "left")
    take = F.col("_end_dt").isNotNull()
    kept = j.select(
        "customer_surr_id", *key[:1],
        *[F.when(take, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ["customer_name", "customer_gender", "customer_age"]],
        "start_dt",
        *[F.when(take, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ["end_dt", "is_active", "insert_dt"]],
        "source_system", "source_entity",
    )
    new = src.join(dim.select(*key), key, "left_anti").withColumn("_id", F.col("customer_src_id").cast("bigint"))
    new = new.select(
        "open_batch", "_id", *key, "customer_name", "customer_gender", "customer_age", "end_dt", "is_active", "insert_dt",
        F.lit(S.NORMALIZED_SYSTEM).alias("source_system"), F.lit("CE_CUSTOMERS_SCD").alias("source_entity"),
    )
    base = 0 if existing is None else next_id_base(dim, "customer_surr_id")
    added = assign_dense_ids(new, ["open_batch", "_id", "start_dt"], "customer_surr_id", base).drop("open_batch", "_id")
    return kept.unionByName(added), added


def calendar(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start``, 27 columns (generated, no input)."""
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(days).select(*calendar_columns(d))
