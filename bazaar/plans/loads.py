"""Jobs over the load layers: staging, validation, entities, customer history, sales, mart and fact.

Each job replays all deliveries of the feeds under ``root`` (see ``plans.replay``) and returns
one layer in its published shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.operators import customers as C
from bazaar.operators import dimensions as D
from bazaar.operators import sales as SL
from bazaar.operators import staging as ST
from bazaar.plans.replay import CHECKED_CARDS_SQL, CHECKED_INVOICES_SQL, STAGED_CARDS_SQL, STAGED_INVOICES_SQL, Warehouse
from bazaar.sources import tables as T


def _lazy(spark, root) -> Warehouse:
    return Warehouse(spark, root, materialize=False)


# ---- staging -----------------------------------------------------------------------------------

def stage_invoice_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw invoice row once, with its first delivery and arrival time."""
    return _lazy(spark, root).staged_invoices.select(*S.INVOICE_COLUMNS, S.REFRESH_DT, S.BATCH_ID)


def stage_card_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw card-payment row once, with its first delivery and arrival time."""
    return _lazy(spark, root).staged_cards.select(*S.CARD_COLUMNS, S.REFRESH_DT, S.BATCH_ID)


def rows_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows per feed and ingestion stamp."""
    w = _lazy(spark, root)
    inv = w.staged_invoices.select(F.lit(S.INVOICE_ENTITY).alias("feed"), S.REFRESH_DT, S.BATCH_ID)
    card = w.staged_cards.select(F.lit(S.CARD_ENTITY).alias("feed"), S.REFRESH_DT, S.BATCH_ID)
    return inv.unionByName(card).groupBy("feed", S.REFRESH_DT).agg(
        F.min(S.BATCH_ID).alias(S.BATCH_ID), F.count(F.lit(1)).alias("rows")
    )


def reload_staging_from_delivery(spark: SparkSession, root: str, delivery: int = 1) -> DataFrame:
    """Invoice staging replaced by one delivery's rows, repeats kept (the rebuild path)."""
    return ST.reload_from_delivery(T.invoice_feed(spark, root), S.INVOICE_COLUMNS, delivery)


def validate_and_quarantine_invoices(spark: SparkSession, root: str) -> DataFrame:
    c = _lazy(spark, root).checked_invoices
    return c.select("invoice_no", S.BATCH_ID, "quantity", "timestamp", "is_valid", "reason")


def validate_and_quarantine_cards(spark: SparkSession, root: str) -> DataFrame:
    c = _lazy(spark, root).checked_cards
    return c.select("customer_id", "shopping_mall", "timestamp", "payment_amount", S.BATCH_ID, "is_valid", "reason")


def default_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Typed invoice attributes with nulls replaced: n.a. for text, -1 for coordinates."""
    v = _lazy(spark, root).valid_invoices

    def na(c: str):
        return F.coalesce(F.col(c), F.lit(S.NA)).alias(c)

    m1 = F.lit(-1).cast(S.COORD)
    return v.select(
        "invoice_no", S.BATCH_ID, na("category"), na("payment_method"), na("coupon_id"), na("district"),
        na("company_name"), F.coalesce("lat", m1).alias("lat"), F.coalesce("long", m1).alias("long"),
    )


# ---- entities ------------------------------------------------------------------------------------

def load_categories(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).categories


def load_companies(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).companies


def load_districts(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).districts


def load_coupons(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).coupons


def load_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).payment_methods


def load_stores(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).stores.select(
        "store_id", "store_src_id", "district_id", "company_id", "store_name", "store_location_lat",
        "store_location_long", "insert_dt", "source_system",
    )


def load_returning_inserted(spark: SparkSession, root: str) -> DataFrame:
    """Companies each delivery's load added, tagged with that delivery."""
    added = Warehouse.of(spark, root).companies_load[1]
    return added.select(F.col("first_batch").cast("int").alias(S.BATCH_ID), "company_id", "company_src_id", "company_name")


def load_returning_skipped(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery run, the category entity rows the dimension load skipped: names loaded by an
    earlier run, and the unknown member, whose name the fresh dimension already holds."""
    w = Warehouse.of(spark, root)
    last = w.invoice_feed.agg(F.max(S.DELIVERY_ID).alias("m")).first()["m"] or 0
    added = w.categories_load[1].select("category_id", "category_name", "first_batch")
    unknown = w.categories.filter(F.col("category_id") == S.UNKNOWN_ID).select(
        "category_id", "category_name", F.lit(0).alias("first_batch")
    )
    rows = added.unionByName(unknown)
    runs = F.sequence(F.col("first_batch") + 1, F.lit(int(last)))
    out = rows.filter(F.col("first_batch") < F.lit(int(last))).select(F.explode(runs).alias(S.BATCH_ID), "category_id", "category_name")
    return out.withColumn(S.BATCH_ID, F.col(S.BATCH_ID).cast("int"))


# ---- customers -----------------------------------------------------------------------------------

def refresh_work_customers(spark: SparkSession, root: str) -> DataFrame:
    return _lazy(spark, root).work_customers


def load_customer_versions(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).customer_history.table()


def load_customer_versions_columnwise(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).customer_history_columnwise.table()


def _work_tuples(w: Warehouse) -> DataFrame:
    wc = w.work_customers
    return wc.select(
        "customer_id", F.coalesce("customer_name", F.lit(S.NA)).alias("customer_name"),
        F.coalesce("gender", F.lit(S.NA)).alias("customer_gender"),
        C.digits_age(F.col("age")).alias("customer_age"),
    ).distinct()


def changed_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Work tuples that are new, or differ from the code's current card-side version."""
    w = _lazy(spark, root)
    active = w.history.filter((F.col("is_active") == "Y") & (F.col("source_system") == S.WORK_SYSTEM))
    cur = active.groupBy(F.col("customer_src_id").alias("customer_id")).agg(
        F.max(F.struct("start_dt", "customer_id", "customer_name", "customer_gender", "customer_age")).alias("a")
    )
    j = _work_tuples(w).join(cur, "customer_id", "left")
    same = (
        F.col("customer_name").eqNullSafe(F.col("a.customer_name"))
        & F.col("customer_gender").eqNullSafe(F.col("a.customer_gender"))
        & F.col("customer_age").eqNullSafe(F.col("a.customer_age"))
    )
    change = F.when(F.col("a").isNull(), F.lit("new")).when(~same, F.lit("changed"))
    return j.select("customer_id", "customer_name", "customer_gender", "customer_age", change.alias("change")).filter(
        F.col("change").isNotNull()
    )


def new_customer_tuples(spark: SparkSession, root: str) -> DataFrame:
    """(work tuples union all invoice codes) except existing history tuples, null equal to null."""
    w = _lazy(spark, root)
    a = _work_tuples(w).select(
        F.col("customer_id").alias("customer_src_id"), "customer_name", "customer_gender", "customer_age",
        F.lit(S.WORK_SYSTEM).alias("source_system"), F.lit(S.WORK_ENTITY).alias("source_entity"),
    )
    b = w.invoice_feed.filter(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("customer_src_id"), F.lit(S.NA).alias("customer_name"), F.lit(S.NA).alias("customer_gender"),
        F.lit(-1).cast("smallint").alias("customer_age"), F.lit(S.INVOICE_SYSTEM).alias("source_system"),
        F.lit(S.INVOICE_ENTITY).alias("source_entity"),
    ).distinct()
    c = w.history.select("customer_src_id", "customer_name", "customer_gender", "customer_age", "source_system", "source_entity")
    return a.unionByName(b).subtract(c)


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """New customer codes of both feeds get ids continuing after the largest history id, in code order."""
    from bazaar.operators.keys import assign_dense_ids, next_id_base

    w = _lazy(spark, root)
    codes = w.invoice_feed.select("customer_id").unionByName(w.card_feed.select("customer_id"))
    codes = codes.filter(F.col("customer_id").isNotNull()).distinct()
    new = codes.join(w.history.select(F.col("customer_src_id").alias("customer_id")), "customer_id", "left_anti")
    base = next_id_base(w.history, "customer_id")
    return assign_dense_ids(new, ["customer_id"], "new_id", base).select(F.col("customer_id").alias("customer_code"), "new_id")


def unnamed_card_customers(spark: SparkSession, root: str) -> DataFrame:
    """Card codes seen only without a name, with SQL NOT IN semantics: one null code among named rows
    empties the result."""
    cards = T.card_feed(spark, root)
    cands = cards.filter(F.col("customer_name").isNull() & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    named = cards.filter(F.col("customer_name").isNotNull()).select("customer_id")
    kept = cands.join(named.distinct(), "customer_id", "left_anti")
    if named.filter(F.col("customer_id").isNull()).limit(1).count() > 0:
        return kept.limit(0)
    return kept


def closed_customer_histories(spark: SparkSession, root: str) -> DataFrame:
    h = T.customer_history(spark, root)
    closed = h.filter(F.col("is_active") == "N").select("customer_id").distinct()
    return h.join(closed, "customer_id", "left_semi").select(*S.CUSTOMER_COLUMNS)


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    h = T.customer_history(spark, root).filter(F.col("is_active") == "Y")
    return h.groupBy("customer_src_id", "source_system").agg(F.count(F.lit(1)).alias("active_rows")).filter("active_rows > 1")


def versions_started_in_month(spark: SparkSession, root: str, pattern: str = "2023-11-%") -> DataFrame:
    h = T.customer_history(spark, root)
    return h.filter(F.date_format("start_dt", "yyyy-MM-dd").like(pattern)).select(
        "customer_id", "customer_src_id", "start_dt", "is_active"
    )


# ---- sales ----------------------------------------------------------------------------------------

def rebuild_sales_full(spark: SparkSession, root: str) -> DataFrame:
    """Sales rebuilt from every valid staged row of both feeds, marks ignored."""
    return Warehouse.of(spark, root).sales.select(*SL.SALE_COLUMNS)


def load_sales_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Sales appended by incremental loads of every delivery: valid staged rows past the starting marks."""
    w = Warehouse.of(spark, root)
    return SL.pending_rows(w.sales, w.marks).select(*SL.SALE_COLUMNS)


def pending_increment(spark: SparkSession, root: str) -> DataFrame:
    """Typed, unioned rows the next sales load would read past the current marks."""
    w = _lazy(spark, root)
    rows = SL.pending_rows(SL.sale_rows(w.valid_invoices, w.valid_cards), w.marks)
    return rows.select(
        "origin_system", "sale_src_id", "customer_src_id", "store_name", "event_dt",
        F.col("quantity_cnt").alias("quantity"), F.col("price_liras").alias("price"),
        F.col("payment_amount_liras").alias("payment_amount"), S.REFRESH_DT,
    )


def advance_load_marks(spark: SparkSession, root: str) -> DataFrame:
    """Marks after loading every delivery: each feed's latest loaded refresh_dt, never moving back."""
    w = _lazy(spark, root)
    loaded = SL.pending_rows(SL.sale_rows(w.valid_invoices, w.valid_cards), w.marks)
    return SL.advance_marks(w.marks, loaded)


def lookup_current_version(spark: SparkSession, root: str) -> DataFrame:
    """Each sale with its customer's version active at load time (after all deliveries)."""
    w = Warehouse.of(spark, root)
    v = w.customer_versions.filter(F.col("is_active") == "Y")
    cur = v.groupBy("customer_src_id", "source_system").agg(F.max(F.struct("start_dt", "customer_id")).alias("a"))
    side = F.when(F.col("origin_system") == S.INVOICE_ORIGIN, F.lit(S.INVOICE_SYSTEM)).otherwise(F.lit(S.WORK_SYSTEM))
    s = w.sales.select("origin_system", "sale_src_id", "event_dt", "customer_src_id", side.alias("source_system"))
    j = s.join(cur, ["customer_src_id", "source_system"], "left")
    return j.select(
        "origin_system", "sale_src_id", "event_dt", "customer_src_id",
        F.coalesce(F.col("a.customer_id"), F.lit(S.UNKNOWN_ID)).cast("bigint").alias("customer_id"),
        F.col("a.start_dt").alias("version_start_dt"),
    )


def trace_customer(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """Rows of one customer code in each layer: staging, versions and sales."""
    w = Warehouse.of(spark, root)
    if code is None:
        top = (
            w.card_feed.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != "C000000"))
            .groupBy("customer_id").count().orderBy(F.desc("count"), F.asc("customer_id")).limit(1).first()
        )
        code = top["customer_id"] if top else ""
    layers = [
        ("invoice_staging", w.staged_invoices.filter(F.col("customer_id") == code)),
        ("card_staging", w.staged_cards.filter(F.col("customer_id") == code)),
        ("customer_versions", w.customer_versions.filter(F.col("customer_src_id") == code)),
        ("sales", w.sales.filter(F.col("customer_src_id") == code)),
    ]
    counts = None
    for name, df in layers:
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(code).alias("customer_code"), F.lit(name).alias("layer"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


# ---- mart -----------------------------------------------------------------------------------------

def load_dim_categories(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).dim_categories


def load_dim_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).dim_payment_methods


def load_dim_stores(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).dim_stores.select(
        "store_surr_id", "store_src_id", "store_name", "store_location_lat", "store_location_long", "store_company_id",
        "store_company_name", "store_district_id", "store_district_name", "insert_dt", "source_system",
    )


def upsert_dim_coupons(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).dim_coupons


def load_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.of(spark, root).dim_customers.select(*D.CUSTOMER_DIM_COLUMNS)


def load_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact, one row per sale, described by the sale's texts and its customer version's start. ``sale_src_id`` is the
    normalized sale id as text, ``invoice_no`` the number on the invoice (n.a. for card rows)."""
    f = Warehouse.of(spark, root).fact
    return f.select(
        "sale_src_id", F.col("business_sale_src_id").alias("invoice_no"), "origin_system", "event_dt", "event_minutes", "store_name",
        "coupon_src_id", "category_name", "payment_method_name", "customer_src_id",
        F.col("version_start_dt").alias("customer_version_start"), "quantity_cnt", "fct_price_liras",
        "fct_discount_liras", "fct_cost_liras", "fct_revenue_liras", "fct_payment_amount_liras", "half_year",
    )


def pending_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dry run per delivery: rows staging would add for each feed and customer versions the history
    load would open (in-place same-day updates count 0). Nothing is written."""
    w = Warehouse.of(spark, root)
    last = w.invoice_feed.select(S.DELIVERY_ID).unionByName(w.card_feed.select(S.DELIVERY_ID)).agg(F.max(S.DELIVERY_ID)).first()[0] or 0
    runs = spark.range(1, int(last) + 1).select(F.col("id").cast("int").alias(S.BATCH_ID))
    inv = w.staged_invoices.groupBy(S.BATCH_ID).agg(F.count(F.lit(1)).alias("invoice_rows"))
    card = w.staged_cards.groupBy(S.BATCH_ID).agg(F.count(F.lit(1)).alias("card_rows"))
    opened = w.customer_history.opened_per_batch()
    j = runs.join(inv, S.BATCH_ID, "left").join(card, S.BATCH_ID, "left").join(opened, S.BATCH_ID, "left")
    return j.select(
        S.BATCH_ID, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["invoice_rows", "card_rows", "versions_opened"]]
    )


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------
STAGE_INVOICE_DELIVERIES_SQL = "WITH" + STAGED_INVOICES_SQL + " SELECT * EXCLUDE (batch_id), batch_id FROM staged_invoices"

STAGE_CARD_DELIVERIES_SQL = "WITH" + STAGED_CARDS_SQL + " SELECT * EXCLUDE (batch_id), batch_id FROM staged_cards"

ROWS_PER_BATCH_SQL = "WITH" + STAGED_INVOICES_SQL + "," + STAGED_CARDS_SQL + """
SELECT 'SRC_INVOICES' AS feed, refresh_dt, min(batch_id) AS batch_id, count(*) AS rows FROM staged_invoices GROUP BY 2
UNION ALL
SELECT 'SRC_CUSTOMERS_CC', refresh_dt, min(batch_id), count(*) FROM staged_cards GROUP BY 2"""

VALIDATE_AND_QUARANTINE_INVOICES_SQL = "WITH" + CHECKED_INVOICES_SQL + """
SELECT invoice_no, batch_id, quantity, "timestamp", reason IS NULL AS is_valid, reason FROM checked_invoices"""

VALIDATE_AND_QUARANTINE_CARDS_SQL = "WITH" + CHECKED_CARDS_SQL + """
SELECT customer_id, shopping_mall, "timestamp", payment_amount, batch_id, reason IS NULL AS is_valid, reason FROM checked_cards"""

RELOAD_STAGING_FROM_DELIVERY_SQL = """
SELECT invoice_no, customer_id, category, payment_method, coupon_id, discount, quantity, price, costs, revenue,
       "timestamp", shopping_mall, district, lat, long, company_name, customer_rating, discount_size,
       delivered_at AS refresh_dt, delivery_id::INT AS batch_id
FROM invoice_lines WHERE delivery_id = 1"""

DEFAULT_NULLS_SQL = "WITH" + CHECKED_INVOICES_SQL + """
SELECT invoice_no, batch_id, coalesce(category, 'n.a.') AS category, coalesce(payment_method, 'n.a.') AS payment_method,
       coalesce(coupon_id, 'n.a.') AS coupon_id, coalesce(district, 'n.a.') AS district,
       coalesce(company_name, 'n.a.') AS company_name, coalesce(lat::DECIMAL(18,15), -1)::DECIMAL(18,15) AS lat,
       coalesce(long::DECIMAL(18,15), -1)::DECIMAL(18,15) AS long
FROM valid_invoices"""

# Named entities: ids count on by first delivery, then text.
LOAD_CATEGORIES_SQL = "WITH" + CHECKED_INVOICES_SQL + """,
f AS (SELECT coalesce(category, 'n.a.') AS src, min(batch_id) AS fb, min(refresh_dt) AS ts FROM valid_invoices GROUP BY 1),
n AS (SELECT * FROM f WHERE src <> 'n.a.')
SELECT -1::BIGINT AS category_id, 'n.a.' AS category_src_id, 'n.a.' AS category_name, DATE '1900-01-01' AS insert_dt,
       DATE '1900-01-01' AS update_dt, 'MANUAL' AS source_system, 'MANUAL' AS source_entity
UNION ALL
SELECT row_number() OVER (ORDER BY fb, src)::BIGINT, src, src, timezone('UTC', ts)::DATE, timezone('UTC', ts)::DATE,
       'SA_SALES_INVOICES', 'SRC_INVOICES' FROM n"""

LOAD_COMPANIES_SQL = LOAD_CATEGORIES_SQL.replace("coalesce(category, 'n.a.')", "coalesce(company_name, 'n.a.')").replace(
    "category_", "company_")

LOAD_COUPONS_SQL = "WITH" + CHECKED_INVOICES_SQL + """,
f AS (SELECT coalesce(coupon_id, 'n.a.') AS code, coalesce(discount_size, 'n.a.') AS size, min(batch_id) AS fb,
             min(refresh_dt) AS ts FROM valid_invoices GROUP BY 1, 2),
n AS (SELECT * FROM f WHERE NOT (code = 'n.a.' AND size = 'n.a.'))
SELECT -1::BIGINT AS coupon_id, 'n.a.' AS coupon_src_id, 'n.a.' AS discount_size, DATE '1900-01-01' AS insert_dt,
       DATE '1900-01-01' AS update_dt, 'MANUAL' AS source_system, 'MANUAL' AS source_entity
UNION ALL
SELECT row_number() OVER (ORDER BY fb, code, size)::BIGINT, code, size, timezone('UTC', ts)::DATE,
       timezone('UTC', ts)::DATE, 'SA_SALES_INVOICES', 'SRC_INVOICES' FROM n"""

REFRESH_WORK_CUSTOMERS_SQL = "WITH" + STAGED_CARDS_SQL + """,
t AS (SELECT DISTINCT customer_id, gender, age, customer_name FROM staged_cards WHERE customer_id IS NOT NULL)
SELECT * FROM t WHERE customer_name IS NOT NULL
   OR customer_id NOT IN (SELECT customer_id FROM t WHERE customer_name IS NOT NULL)"""

NEW_CUSTOMER_TUPLES_SQL = "WITH" + STAGED_CARDS_SQL + """,
t AS (SELECT DISTINCT customer_id, gender, age, customer_name FROM staged_cards WHERE customer_id IS NOT NULL),
w AS (SELECT * FROM t WHERE customer_name IS NOT NULL
      OR customer_id NOT IN (SELECT customer_id FROM t WHERE customer_name IS NOT NULL))
SELECT customer_id AS customer_src_id, coalesce(customer_name, 'n.a.') AS customer_name,
       coalesce(gender, 'n.a.') AS customer_gender,
       CASE WHEN regexp_full_match(age, '[0-9]+') THEN coalesce(try_cast(age AS SMALLINT), -1) ELSE -1 END::SMALLINT AS customer_age,
       'BL_CL' AS source_system, 'WRK_CUSTOMERS' AS source_entity FROM w
UNION ALL
SELECT DISTINCT customer_id, 'n.a.', 'n.a.', -1::SMALLINT, 'SA_SALES_INVOICES', 'SRC_INVOICES'
FROM invoice_lines WHERE customer_id IS NOT NULL
EXCEPT
SELECT customer_src_id, customer_name, customer_gender, customer_age, source_system, source_entity FROM customer_history"""

ASSIGN_SURROGATE_KEYS_SQL = """
WITH codes AS (SELECT customer_id FROM invoice_lines UNION SELECT customer_id FROM card_payments),
n AS (SELECT customer_id FROM codes WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_src_id FROM customer_history))
SELECT customer_id AS customer_code,
       (greatest(0, (SELECT coalesce(max(customer_id), 0) FROM customer_history))
        + row_number() OVER (ORDER BY customer_id))::BIGINT AS new_id
FROM n"""

UNNAMED_CARD_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id FROM card_payments WHERE customer_name IS NULL AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM card_payments WHERE customer_name IS NOT NULL)"""

CLOSED_CUSTOMER_HISTORIES_SQL = """
SELECT * FROM customer_history WHERE customer_id IN (SELECT customer_id FROM customer_history WHERE is_active = 'N')"""

DUPLICATE_GROUPS_SQL = """
SELECT customer_src_id, source_system, count(*) AS active_rows FROM customer_history WHERE is_active = 'Y'
GROUP BY 1, 2 HAVING count(*) > 1"""

VERSIONS_STARTED_IN_MONTH_SQL = """
SELECT customer_id, customer_src_id, start_dt, is_active FROM customer_history
WHERE strftime(start_dt, '%Y-%m-%d') LIKE '2023-11-%'"""

PENDING_INCREMENT_SQL = "WITH" + CHECKED_INVOICES_SQL + "," + CHECKED_CARDS_SQL + """,
m AS (SELECT src_table_name, max(latest_load_ts) AS mark FROM load_marks GROUP BY 1),
r AS (SELECT 'SRC_INVOICES' AS origin_system, invoice_no AS sale_src_id, customer_id AS customer_src_id,
             shopping_mall AS store_name, event_dt, qty AS quantity, price_d AS price,
             (price_d * qty)::DECIMAL(18,2) AS payment_amount, refresh_dt FROM valid_invoices
      UNION ALL
      SELECT 'SRC_CUSTOMERS_CC', 'n.a.', customer_id, shopping_mall, event_dt, -1::SMALLINT, -1::DECIMAL(18,2),
             amount_d, refresh_dt FROM valid_cards)
SELECT r.* FROM r LEFT JOIN m ON m.src_table_name = r.origin_system WHERE m.mark IS NULL OR r.refresh_dt > m.mark"""

ADVANCE_LOAD_MARKS_SQL = "WITH" + CHECKED_INVOICES_SQL + "," + CHECKED_CARDS_SQL + """,
r AS (SELECT 'SRC_INVOICES' AS src, refresh_dt FROM valid_invoices UNION ALL SELECT 'SRC_CUSTOMERS_CC', refresh_dt FROM valid_cards),
l AS (SELECT src, max(refresh_dt) AS ts FROM r GROUP BY 1),
k AS (SELECT src_table_name, target_table_name, procedure_name, latest_load_ts FROM load_marks
      UNION ALL SELECT src, 'CE_SALES', 'CE_SALES_LOAD', NULL FROM l
      WHERE src NOT IN (SELECT src_table_name FROM load_marks WHERE target_table_name = 'CE_SALES'
                        AND procedure_name = 'CE_SALES_LOAD'))
SELECT k.src_table_name, k.target_table_name, k.procedure_name,
       CASE WHEN k.target_table_name = 'CE_SALES' AND k.procedure_name = 'CE_SALES_LOAD'
            THEN greatest(k.latest_load_ts, l.ts) ELSE k.latest_load_ts END AS latest_load_ts
FROM k LEFT JOIN l ON l.src = k.src_table_name"""
