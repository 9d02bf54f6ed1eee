"""Insert-only entity loads: members not seen before get new ids, existing members never change.

Candidates carry ``batch_id`` and ``refresh_dt``. A member's first batch is the smallest batch
holding it, so one call over a whole series of deliveries gives the same table as calling it
delivery by delivery: ids count on in order of first batch, then key (code-point order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.functions.parsing import utc_date
from bazaar.operators.keys import rank_lookup, next_id_base

ENTITY_AUDIT = "insert_dt date, update_dt date, source_system string, source_entity string"


def literal_rows(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def first_arrivals(candidates: DataFrame, key_cols: list[str], attr_cols: list[str] | None = None) -> DataFrame:
    """One row per key: its first batch, that batch's stamp and (optionally) the lowest attribute tuple seen in it."""
    attr_cols = attr_cols or []
    first = F.min(F.struct(F.col(S.BATCH_ID).alias("b"), F.col(S.REFRESH_DT).alias("r"), *[F.col(a) for a in attr_cols]))
    out = candidates.groupBy(*key_cols).agg(first.alias("_f"))
    return out.select(
        *key_cols,
        *[F.col(f"_f.{a}").alias(a) for a in attr_cols],
        F.col("_f.b").alias("first_batch"),
        utc_date(F.col("_f.r")).alias("insert_dt"),
    )


def insert_new_members(
    candidates: DataFrame,
    existing: DataFrame,
    key_cols: list[str],
    id_col: str,
    attr_cols: list[str] | None = None,
    base: int | None = None,
) -> DataFrame:
    """New members (not in ``existing`` by key) with ids continuing after the largest existing id."""
    firsts = first_arrivals(candidates, key_cols, attr_cols)
    new = firsts.join(existing.select(*key_cols), key_cols, "left_anti")
    if base is None:
        base = next_id_base(existing, id_col)
    return rank_lookup(new, ["first_batch", *key_cols], id_col, base)


# ---- named entities -------------------------------------------------------------------------

def _na(c: str):
    return F.coalesce(F.col(c), F.lit(S.NA))


def _named_entity(spark, candidates, existing, prefix: str, system: str, entity: str):
    """Entities keyed by one text: categories, companies, districts."""
    id_col, src_col, name_col = f"{prefix}_id", f"{prefix}_src_id", f"{prefix}_name"
    ddl = f"{id_col} bigint, {src_col} string, {name_col} string, {ENTITY_AUDIT}"
    base = 0 if existing is None else None
    if existing is None:
        existing = literal_rows(spark, ddl, [(S.UNKNOWN_ID, S.NA, S.NA, S.UNKNOWN_DATE, S.UNKNOWN_DATE, S.MANUAL, S.MANUAL)])
    added = insert_new_members(candidates, existing, [src_col], id_col, base=base)
    added = added.select(
        id_col, src_col, F.col(src_col).alias(name_col), "insert_dt", F.col("insert_dt").alias("update_dt"),
        F.lit(system).alias("source_system"), F.lit(entity).alias("source_entity"), "first_batch",
    )
    table = existing.unionByName(added.drop("first_batch"))
    return table, added


def category_candidates(valid_invoices: DataFrame) -> DataFrame:
    return valid_invoices.select(_na("category").alias("category_src_id"), S.BATCH_ID, S.REFRESH_DT)


def load_categories(spark, valid_invoices, existing=None):
    """Category entity plus the rows this call added."""
    return _named_entity(spark, category_candidates(valid_invoices), existing, "category", S.INVOICE_SYSTEM, S.INVOICE_ENTITY)


def load_companies(spark, valid_invoices, existing=None):
    cands = valid_invoices.select(_na("company_name").alias("company_src_id"), S.BATCH_ID, S.REFRESH_DT)
    return _named_entity(spark, cands, existing, "company", S.INVOICE_SYSTEM, S.INVOICE_ENTITY)


def load_districts(spark, valid_invoices, existing=None):
    cands = valid_invoices.select(_na("district").alias("district_src_id"), S.BATCH_ID, S.REFRESH_DT)
    return _named_entity(spark, cands, existing, "district", S.INVOICE_SYSTEM, S.INVOICE_ENTITY)


def load_coupons(spark, valid_invoices, existing=None):
    """Coupon entity keyed by (code, discount size); the no-coupon code -1 is an ordinary member."""
    ddl = f"coupon_id bigint, coupon_src_id string, discount_size string, {ENTITY_AUDIT}"
    base = 0 if existing is None else None
    if existing is None:
        existing = literal_rows(spark, ddl, [(S.UNKNOWN_ID, S.NA, S.NA, S.UNKNOWN_DATE, S.UNKNOWN_DATE, S.MANUAL, S.MANUAL)])
    cands = valid_invoices.select(
        _na("coupon_id").alias("coupon_src_id"), _na("discount_size").alias("discount_size"), S.BATCH_ID, S.REFRESH_DT
    )
    added = insert_new_members(cands, existing, ["coupon_src_id", "discount_size"], "coupon_id", base=base)
    added = added.select(
        "coupon_id", "coupon_src_id", "discount_size", "insert_dt", F.col("insert_dt").alias("update_dt"),
        F.lit(S.INVOICE_SYSTEM).alias("source_system"), F.lit(S.INVOICE_ENTITY).alias("source_entity"), "first_batch",
    )
    return existing.unionByName(added.drop("first_batch")), added


def payment_method_candidates(valid_invoices: DataFrame, valid_cards: DataFrame) -> DataFrame:
    inv = valid_invoices.select(
        _na("payment_method").alias("payment_method_src_id"), F.lit(S.INVOICE_SYSTEM).alias("source_system"),
        S.BATCH_ID, S.REFRESH_DT,
    )
    card = valid_cards.select(
        _na("payment_method").alias("payment_method_src_id"), F.lit(S.CARD_SYSTEM).alias("source_system"),
        S.BATCH_ID, S.REFRESH_DT,
    )
    return inv.unionByName(card)


def load_payment_methods(spark, valid_invoices, valid_cards, existing=None):
    """Payment methods keyed by (text, feed): the same method in both feeds gives two members."""
    ddl = f"payment_method_id bigint, payment_method_src_id string, payment_method_name string, {ENTITY_AUDIT}"
    base = 0 if existing is None else None
    if existing is None:
        existing = literal_rows(spark, ddl, [(S.UNKNOWN_ID, S.NA, S.NA, S.UNKNOWN_DATE, S.UNKNOWN_DATE, S.MANUAL, S.MANUAL)])
    keys = ["payment_method_src_id", "source_system"]
    added = insert_new_members(payment_method_candidates(valid_invoices, valid_cards), existing, keys, "payment_method_id",
                               base=base)
    entity = F.when(F.col("source_system") == S.INVOICE_SYSTEM, F.lit(S.INVOICE_ENTITY)).otherwise(F.lit(S.CARD_ENTITY))
    added = added.select(
        "payment_method_id", "payment_method_src_id", F.col("payment_method_src_id").alias("payment_method_name"),
        "insert_dt", F.col("insert_dt").alias("update_dt"), "source_system", entity.alias("source_entity"), "first_batch",
    )
    return existing.unionByName(added.drop("first_batch")), added


STORE_DDL = (
    "store_id bigint, store_src_id string, district_id bigint, company_id bigint, store_name string, "
    "store_location_lat decimal(18,15), store_location_long decimal(18,15), insert_dt date, update_dt date, "
    "source_system string, source_entity string"
)


def load_stores(spark, valid_invoices, valid_cards, districts, companies, existing=None):
    """Stores keyed by (mall text, feed). Invoice stores keep the lowest attribute tuple of their
    first batch and resolve district and company ids by name; card stores get unknown parents."""
    base = 0 if existing is None else None
    if existing is None:
        existing = literal_rows(
            spark, STORE_DDL,
            [(S.UNKNOWN_ID, S.NA, S.UNKNOWN_ID, S.UNKNOWN_ID, S.NA, None, None, S.UNKNOWN_DATE, S.UNKNOWN_DATE, S.MANUAL, S.MANUAL)],
        ).withColumn("store_location_lat", F.lit(-1).cast(S.COORD)).withColumn("store_location_long", F.lit(-1).cast(S.COORD))
    minus1 = F.lit(-1).cast(S.COORD)
    inv = valid_invoices.select(
        F.col("shopping_mall").alias("store_src_id"), F.lit(S.INVOICE_SYSTEM).alias("source_system"),
        _na("district").alias("district_name"), _na("company_name").alias("company_name"),
        F.coalesce(F.col("lat"), minus1).alias("lat"), F.coalesce(F.col("long"), minus1).alias("long"),
        S.BATCH_ID, S.REFRESH_DT,
    )
    card = valid_cards.select(
        F.col("shopping_mall").alias("store_src_id"), F.lit(S.CARD_SYSTEM).alias("source_system"),
        F.lit(None).cast("string").alias("district_name"), F.lit(None).cast("string").alias("company_name"),
        minus1.alias("lat"), minus1.alias("long"), S.BATCH_ID, S.REFRESH_DT,
    )
    keys = ["store_src_id", "source_system"]
    added = insert_new_members(
        inv.unionByName(card), existing, keys, "store_id", attr_cols=["district_name", "company_name", "lat", "long"],
        base=base,
    )
    d = districts.select(F.col("district_src_id").alias("district_name"), "district_id")
    c = companies.select(F.col("company_src_id").alias("company_name"), "company_id")
    entity = F.when(F.col("source_system") == S.INVOICE_SYSTEM, F.lit(S.INVOICE_ENTITY)).otherwise(F.lit(S.CARD_ENTITY))
    added = (
        added.join(d, "district_name", "left").join(c, "company_name", "left")
        .select(
            "store_id", "store_src_id",
            F.coalesce("district_id", F.lit(S.UNKNOWN_ID)).cast("bigint").alias("district_id"),
            F.coalesce("company_id", F.lit(S.UNKNOWN_ID)).cast("bigint").alias("company_id"),
            F.col("store_src_id").alias("store_name"),
            F.col("lat").alias("store_location_lat"), F.col("long").alias("store_location_long"),
            "insert_dt", F.col("insert_dt").alias("update_dt"), "source_system", entity.alias("source_entity"),
            "first_batch",
        )
    )
    return existing.unionByName(added.drop("first_batch")), added
