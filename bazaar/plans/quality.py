"""Audits and checks over the feeds, the history and the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.operators import audits as A
from bazaar.plans.replay import Warehouse
from bazaar.session import scratch_dir
from bazaar.sources import tables as T
from bazaar.sources.stored import StoredTables

INPUT_TABLES = ["invoice_lines", "card_payments", "shopping_source", "customer_history", "mall_directory",
                "district_points", "coupon_rates", "load_marks"]


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every input table, repeats included."""
    return A.union_all([
        T.read_table(spark, root, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in INPUT_TABLES
    ])


def distinct_customer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer codes per feed and over both, in one aggregation."""
    inv = T.invoice_feed(spark, root).select("customer_id", F.lit(True).alias("inv"))
    card = T.card_feed(spark, root).select("customer_id", F.lit(False).alias("inv"))
    u = inv.unionByName(card)
    return u.agg(
        F.count_distinct(F.when(F.col("inv"), F.col("customer_id"))).alias("invoice_customers"),
        F.count_distinct(F.when(~F.col("inv"), F.col("customer_id"))).alias("card_customers"),
        F.count_distinct("customer_id").alias("all_customers"),
    )


def count_duplicated_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row, per feed (every delivery counts)."""
    inv = A.duplicated_keys(T.invoice_feed(spark, root), ["invoice_no"])
    card = A.duplicated_keys(T.card_feed(spark, root), ["customer_id", "shopping_mall", "timestamp"])
    return A.labelled("feed", "invoices", inv).unionByName(A.labelled("feed", "cards", card))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Feed values with no parent in the lookups (nulls are never orphans)."""
    inv, card = T.invoice_feed(spark, root), T.card_feed(spark, root)
    malls = T.read_table(spark, root, "mall_directory").select("shopping_mall")
    districts = T.read_table(spark, root, "district_points").select("district")
    coupons = (
        T.read_table(spark, root, "coupon_rates").select(F.col("coupon_id").cast("string").alias("coupon_id"))
    )

    def orphans(name, rows, col, parents):
        o = rows.filter(F.col(col).isNotNull()).select(col).join(parents, col, "left_anti")
        return o.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(col).alias("orphan_values")).select(
            F.lit(name).alias("relation"), "orphan_rows", "orphan_values"
        )

    return A.union_all([
        orphans("invoice_mall", inv, "shopping_mall", malls),
        orphans("card_mall", card, "shopping_mall", malls),
        orphans("invoice_district", inv, "district", districts),
        orphans("invoice_coupon", inv, "coupon_id", coupons),
    ])


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Not-null, length, value and key rules on the customer history, one violation count per rule."""
    h = T.customer_history(spark, root)
    c = F.col
    rules = [(f"not_null_{col}", c(col).isNull()) for col in S.CUSTOMER_COLUMNS]
    rules += [
        ("len_customer_name", F.char_length("customer_name") > 100),
        ("len_customer_gender", F.char_length("customer_gender") > 10),
        ("len_is_active", F.char_length("is_active") > 1),
        ("value_is_active", ~c("is_active").isin("Y", "N")),
        ("end_before_start", c("end_dt") < c("start_dt")),
    ]
    per_row = A.rule_counts(h, rules)
    pk = A.duplicated_keys(h, ["customer_id", "start_dt"]).select(
        F.lit("pk_customer_id_start_dt").alias("rule"), F.col("duplicated_keys").alias("violations")
    )
    one_active = A.duplicated_keys(h.filter(c("is_active") == "Y"), ["customer_id"]).select(
        F.lit("one_active_per_customer").alias("rule"), F.col("duplicated_keys").alias("violations")
    )
    return per_row.unionByName(pk).unionByName(one_active)


# ---- warehouse audits ------------------------------------------------------------------------------

#: Columns that must be unique in each warehouse table.
UNIQUE_KEYS = {
    "ce_categories": ["category_src_id", "source_system"],
    "ce_coupons": ["coupon_src_id", "source_system"],
    "ce_companies": ["company_src_id", "source_system"],
    "ce_districts": ["district_src_id", "source_system"],
    "ce_payment_methods": ["payment_method_src_id", "source_system"],
    "ce_stores": ["store_src_id", "source_system"],
    "ce_customers_scd": ["customer_src_id", "source_system", "end_dt"],
    "ce_sales": ["sale_src_id", "event_dt", "customer_id", "store_id", "source_system"],
    "dim_categories": ["category_src_id", "category_name"],
    "dim_customers_scd": ["customer_src_id", "end_dt"],
    "dim_coupons": ["coupon_src_id"],
    "dim_payment_methods": ["payment_method_src_id"],
    "dim_stores": ["store_src_id", "store_name"],
    "fct_sales_minutes": ["sale_src_id"],
}


def _audited_tables(w: Warehouse) -> dict[str, DataFrame]:
    return {
        "ce_categories": w.categories, "ce_coupons": w.coupons, "ce_companies": w.companies, "ce_districts": w.districts,
        "ce_payment_methods": w.payment_methods, "ce_stores": w.stores, "ce_customers_scd": w.customer_versions, "ce_sales": w.sales,
        "dim_categories": w.dim_categories, "dim_customers_scd": w.dim_customers, "dim_coupons": w.dim_coupons,
        "dim_payment_methods": w.dim_payment_methods, "dim_stores": w.dim_stores, "fct_sales_minutes": w.fact,
    }


def _registry(spark: SparkSession, registry_dir: str | None) -> StoredTables:
    return StoredTables(spark, registry_dir or scratch_dir(spark, "audits"))


def audit_duplicates(spark: SparkSession, root: str, registry_dir: str | None = None) -> DataFrame:
    """Duplicated keys in the fourteen warehouse tables after loading every delivery, stored in the audit registry."""
    registry = _registry(spark, registry_dir)
    A.record_audits(registry, {"unq_tests": A.duplicate_counts(_audited_tables(Warehouse.of(spark, root)), UNIQUE_KEYS)})
    return registry.read("unq_tests_results")


def audit_data_loss_of(w: Warehouse) -> DataFrame:
    inv, cc = w.staged_invoices, w.staged_cards
    nd = F.count_distinct
    staged = inv.agg(
        nd("category").alias("cat"), nd("coupon_id").alias("cpn"), nd("company_name").alias("cmp"),
        nd("district").alias("dst"), nd("payment_method").alias("pm_i"), nd("shopping_mall").alias("st_i"),
        nd("customer_id").alias("cu_i"), F.count(F.lit(1)).alias("rows_i"),
    ).first()
    cards = cc.agg(nd("payment_method").alias("pm_c"), nd("shopping_mall").alias("st_c"), F.count(F.lit(1)).alias("rows_c")).first()
    work = w.work_customers.agg(nd("customer_id").alias("cu_w")).first()
    def actual(df, id_col, active_only=False):
        d = df.filter(F.col(id_col) != S.UNKNOWN_ID)
        if active_only:
            d = d.filter(F.col("is_active") == "Y")
        return d

    expected = {
        "ce_categories": staged["cat"], "ce_coupons": staged["cpn"], "ce_companies": staged["cmp"],
        "ce_districts": staged["dst"], "ce_payment_methods": staged["pm_i"] + cards["pm_c"],
        "ce_stores": staged["st_i"] + cards["st_c"], "ce_customers_scd": work["cu_w"] + staged["cu_i"],
        "ce_sales": staged["rows_i"] + cards["rows_c"], "fct_sales_minutes": staged["rows_i"] + cards["rows_c"],
    }
    expected.update({
        "dim_categories": expected["ce_categories"], "dim_coupons": expected["ce_coupons"],
        "dim_payment_methods": expected["ce_payment_methods"], "dim_stores": expected["ce_stores"],
        "dim_customers_scd": expected["ce_customers_scd"],
    })
    actual_frames = [
        ("ce_categories", actual(w.categories, "category_id")),
        ("ce_coupons", actual(w.coupons, "coupon_id")),
        ("ce_companies", actual(w.companies, "company_id")),
        ("ce_districts", actual(w.districts, "district_id")),
        ("ce_payment_methods", actual(w.payment_methods, "payment_method_id")),
        ("ce_stores", actual(w.stores, "store_id")),
        ("ce_customers_scd", actual(w.customer_versions, "customer_id", active_only=True)),
        ("ce_sales", w.sales.select(F.lit(1).alias("x"))),
        ("dim_categories", actual(w.dim_categories, "category_surr_id")),
        ("dim_customers_scd", actual(w.dim_customers, "customer_surr_id", active_only=True)),
        ("dim_coupons", actual(w.dim_coupons, "coupon_surr_id")),
        ("dim_payment_methods", actual(w.dim_payment_methods, "payment_method_surr_id")),
        ("dim_stores", actual(w.dim_stores, "store_surr_id")),
        ("fct_sales_minutes", w.fact.select(F.lit(1).alias("x"))),
    ]
    rows = A.union_all([
        df.agg(F.count(F.lit(1)).alias("actual")).select(
            F.lit(name).alias("table_name"), F.lit(int(expected[name])).cast("bigint").alias("expected"), "actual"
        )
        for name, df in actual_frames
    ])
    return rows.withColumn("lost_rows", F.greatest(F.col("expected") - F.col("actual"), F.lit(0)).cast("bigint"))


def audit_data_loss(spark: SparkSession, root: str, registry_dir: str | None = None) -> DataFrame:
    """Expected rows from staging versus actual rows, per warehouse table; the shortfall is lost. Stored in the audit registry."""
    registry = _registry(spark, registry_dir)
    A.record_audits(registry, {"lost_data_tests": audit_data_loss_of(Warehouse.of(spark, root))})
    return registry.read("lost_data_tests_results")


def audit_status(spark: SparkSession, root: str, registry_dir: str | None = None) -> DataFrame:
    """Run both audits: each is Green when its counts sum to zero, else Red. The registry keeps counts, status and run time."""
    w = Warehouse.of(spark, root)
    audits = {"unq_tests": A.duplicate_counts(_audited_tables(w), UNIQUE_KEYS), "lost_data_tests": audit_data_loss_of(w)}
    return A.record_audits(_registry(spark, registry_dir), audits).select("test_name", "total", "status")


def check_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows, rows after the star join, and distinct sales after it: all equal when no key matches twice."""
    w = Warehouse.of(spark, root)
    s = w.sales.agg(F.count(F.lit(1)).alias("sales_rows")).withColumn("_k", F.lit(1))
    f = w.fact.agg(F.count(F.lit(1)).alias("joined_rows"), F.count_distinct("sale_surr_id").alias("distinct_sales")).withColumn("_k", F.lit(1))
    return s.join(f, "_k").select("sales_rows", "joined_rows", "distinct_sales")


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in INPUT_TABLES)

DISTINCT_CUSTOMER_COUNTS_SQL = """
SELECT (SELECT count(DISTINCT customer_id) FROM invoice_lines) AS invoice_customers,
       (SELECT count(DISTINCT customer_id) FROM card_payments) AS card_customers,
       (SELECT count(DISTINCT customer_id) FROM (SELECT customer_id FROM invoice_lines
                                                  UNION ALL SELECT customer_id FROM card_payments)) AS all_customers"""

COUNT_DUPLICATED_KEYS_SQL = """
WITH i AS (SELECT invoice_no, count(*) AS n FROM invoice_lines GROUP BY ALL HAVING count(*) > 1),
c AS (SELECT customer_id, shopping_mall, "timestamp", count(*) AS n FROM card_payments GROUP BY ALL HAVING count(*) > 1)
SELECT 'invoices' AS feed, count(*) AS duplicated_keys, coalesce(sum(n - 1), 0)::BIGINT AS duplicate_rows FROM i
UNION ALL
SELECT 'cards', count(*), coalesce(sum(n - 1), 0)::BIGINT FROM c"""

CHECK_FOREIGN_KEYS_SQL = """
WITH o AS (
  SELECT 'invoice_mall' AS relation, shopping_mall AS v FROM invoice_lines
    WHERE shopping_mall IS NOT NULL AND shopping_mall NOT IN (SELECT shopping_mall FROM mall_directory)
  UNION ALL SELECT 'card_mall', shopping_mall FROM card_payments
    WHERE shopping_mall IS NOT NULL AND shopping_mall NOT IN (SELECT shopping_mall FROM mall_directory)
  UNION ALL SELECT 'invoice_district', district FROM invoice_lines
    WHERE district IS NOT NULL AND district NOT IN (SELECT district FROM district_points)
  UNION ALL SELECT 'invoice_coupon', coupon_id FROM invoice_lines
    WHERE coupon_id IS NOT NULL AND coupon_id NOT IN (SELECT coupon_id::VARCHAR FROM coupon_rates)),
r AS (SELECT * FROM (VALUES ('invoice_mall'), ('card_mall'), ('invoice_district'), ('invoice_coupon')) t(relation))
SELECT r.relation, count(o.v) AS orphan_rows, count(DISTINCT o.v) AS orphan_values
FROM r LEFT JOIN o USING (relation) GROUP BY 1"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'not_null_customer_id' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customer_history
UNION ALL SELECT 'not_null_customer_src_id', count(*) FILTER (WHERE customer_src_id IS NULL) FROM customer_history
UNION ALL SELECT 'not_null_customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM customer_history
UNION ALL SELECT 'not_null_customer_gender', count(*) FILTER (WHERE customer_gender IS NULL) FROM customer_history
UNION ALL SELECT 'not_null_customer_age', count(*) FILTER (WHERE customer_age IS NULL) FROM customer_history
UNION ALL SELECT 'not_null_start_dt', count(*) FILTER (WHERE start_dt IS NULL) FROM customer_history
UNION ALL SELECT 'not_null_end_dt', count(*) FILTER (WHERE end_dt IS NULL) FROM customer_history
UNION ALL SELECT 'not_null_is_active', count(*) FILTER (WHERE is_active IS NULL) FROM customer_history
UNION ALL SELECT 'not_null_insert_dt', count(*) FILTER (WHERE insert_dt IS NULL) FROM customer_history
UNION ALL SELECT 'not_null_source_system', count(*) FILTER (WHERE source_system IS NULL) FROM customer_history
UNION ALL SELECT 'not_null_source_entity', count(*) FILTER (WHERE source_entity IS NULL) FROM customer_history
UNION ALL SELECT 'len_customer_name', count(*) FILTER (WHERE length(customer_name) > 100) FROM customer_history
UNION ALL SELECT 'len_customer_gender', count(*) FILTER (WHERE length(customer_gender) > 10) FROM customer_history
UNION ALL SELECT 'len_is_active', count(*) FILTER (WHERE length(is_active) > 1) FROM customer_history
UNION ALL SELECT 'value_is_active', count(*) FILTER (WHERE is_active NOT IN ('Y', 'N')) FROM customer_history
UNION ALL SELECT 'end_before_start', count(*) FILTER (WHERE end_dt < start_dt) FROM customer_history
UNION ALL SELECT 'pk_customer_id_start_dt', count(*) FROM (SELECT customer_id, start_dt FROM customer_history
                                                             GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'one_active_per_customer', count(*) FROM (SELECT customer_id FROM customer_history WHERE is_active = 'Y'
                                                             GROUP BY ALL HAVING count(*) > 1)"""
