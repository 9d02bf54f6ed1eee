"""Reports over the feeds and the star schema.

Reports over "valid staged rows" read each distinct raw row once, whatever its deliveries, and
only rows that pass validation. All sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.operators.ranking import top_k_per_group
from bazaar.plans.replay import CHECKED_CARDS_SQL, CHECKED_INVOICES_SQL, Warehouse
from bazaar.session import scratch_dir


def _valid_invoices(spark, root) -> DataFrame:
    """Valid invoice rows, each once, from the session's stored staging."""
    return Warehouse.of(spark, root).valid_invoices


def _money_sum(c) -> F.Column:
    return F.sum(c).cast(S.SUM_MONEY)


def sales_by_quarter_company_category(spark: SparkSession, root: str) -> DataFrame:
    """Invoice quantity, gross amount and revenue by year, quarter, company and category (star schema)."""
    w = Warehouse.of(spark, root)
    f = w.fact.filter(F.col("origin_system") == S.INVOICE_ORIGIN)
    st = w.dim_stores.select("store_surr_id", F.col("store_company_name").alias("company_name"))
    ct = w.dim_categories.select("category_surr_id", F.col("category_name").alias("dim_category_name"))
    j = (f.withColumns({"year": F.year("event_dt"), "quarter": F.quarter("event_dt")}).join(st, "store_surr_id", "left").join(ct, "category_surr_id", "left"))
    return j.groupBy(
        "year", "quarter", F.coalesce("company_name", F.lit(S.NA)).alias("company_name"),
        F.coalesce("dim_category_name", F.lit(S.NA)).alias("category_name"),
    ).agg(
        F.sum("quantity_cnt").cast("bigint").alias("quantity"),
        _money_sum("fct_payment_amount_liras").alias("gross_amount"),
        _money_sum("fct_revenue_liras").alias("revenue"),
    )


def sales_by_hour_and_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and payments by feed, ISO weekday and hour of day."""
    f = Warehouse.of(spark, root).fact
    return f.groupBy(
        "origin_system", (F.weekday("event_dt") + 1).alias("day_of_week"),
        F.floor(F.col("event_minutes") / 60).cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("sales"), _money_sum("fct_payment_amount_liras").alias("payment_total"))


def halfyear_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Writes the fact partitioned by half-year, reads the partitions back and counts them."""
    from bazaar.operators.facts import write_fact

    path = scratch_dir(spark, "fct_sales_minutes")
    write_fact(Warehouse.of(spark, root).fact, path, mode="overwrite")
    back = spark.read.parquet(path)
    inv = F.col("origin_system") == S.INVOICE_ORIGIN
    return back.groupBy("half_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(inv, F.lit(1))).alias("invoice_rows"),
        F.sum(F.when(inv, F.col("fct_payment_amount_liras"))).cast(S.SUM_MONEY).alias("payment_total"),
    )


def daily_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily invoice sales per mall: count, units, gross, discount and revenue."""
    v = _valid_invoices(spark, root)
    return v.groupBy(F.to_date("event_dt").alias("sale_date"), "shopping_mall").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("bigint").alias("quantity"),
        _money_sum(F.col("price") * F.col("quantity")).alias("gross"), _money_sum("discount").alias("discount"),
        _money_sum("revenue").alias("revenue"),
    )


def coupon_discount_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per coupon code and discount size: sales, gross, discount and effective discount rate."""
    v = _valid_invoices(spark, root)
    g = v.groupBy(
        F.coalesce("coupon_id", F.lit(S.NA)).alias("coupon_id"), F.coalesce("discount_size", F.lit(S.NA)).alias("discount_size")
    ).agg(
        F.count(F.lit(1)).alias("sales"), _money_sum(F.col("price") * F.col("quantity")).alias("gross"),
        _money_sum("discount").alias("discount"),
    )
    rate = F.when(F.col("gross") != 0, F.col("discount").cast("double") / F.col("gross").cast("double"))
    return g.withColumn("effective_rate", rate)


def payment_mix_by_mall(spark: SparkSession, root: str) -> DataFrame:
    """Share of invoice sales per payment method within each mall."""
    v = _valid_invoices(spark, root)
    g = v.groupBy("shopping_mall", F.coalesce("payment_method", F.lit(S.NA)).alias("payment_method")).agg(
        F.count(F.lit(1)).alias("sales")
    )
    mall = Window.partitionBy("shopping_mall")
    return g.withColumn("share", F.col("sales").cast("double") / F.sum("sales").over(mall).cast("double"))


def reconcile_card_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Each card payment with the invoice sales of the same customer, mall and time, and whether the
    net amount of the smallest matching invoice equals the card amount."""
    w = Warehouse.of(spark, root)
    keys = ["customer_id", "shopping_mall", "event_dt"]
    inv = w.valid_invoices.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matches"),
        F.min(F.struct(F.col("invoice_no"), (F.col("price") * F.col("quantity") - F.col("discount")).alias("net"))).alias("m"),
    )
    j = w.valid_cards.select(*keys, "payment_amount").join(inv, keys, "left")
    return j.select(
        *keys, "payment_amount", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.col("m.invoice_no").alias("invoice_no"),
        F.when(F.col("m").isNotNull(), F.col("payment_amount") == F.col("m.net")).alias("amount_ok"),
    )


def top_customers_by_mall(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k biggest-spending known customers of each mall by invoice gross amount."""
    v = _valid_invoices(spark, root).filter(F.col("customer_id") != "C000000")
    g = v.groupBy("shopping_mall", "customer_id").agg(
        _money_sum(F.col("price") * F.col("quantity")).alias("gross"), F.count(F.lit(1)).alias("sales")
    )
    top = top_k_per_group(g, ["shopping_mall"], [F.desc("gross"), F.asc("customer_id")], k, "customer_id")
    return top.select("shopping_mall", F.col("position").cast("int").alias("position"), "customer_id", "gross", "sales")


def late_rows_per_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and delivery: new valid rows, and those older than the latest sale time seen before."""
    w = Warehouse.of(spark, root)
    rows = w.valid_invoices.select(F.lit("invoices").alias("feed"), S.BATCH_ID, "event_dt").unionByName(
        w.valid_cards.select(F.lit("cards").alias("feed"), S.BATCH_ID, "event_dt")
    )
    per = rows.groupBy("feed", S.BATCH_ID).agg(
        F.count(F.lit(1)).alias("rows"), F.min("event_dt").alias("min_event"), F.max("event_dt").alias("max_event")
    )
    before = Window.partitionBy("feed").orderBy(S.BATCH_ID).rowsBetween(Window.unboundedPreceding, -1)
    marks = per.withColumn("watermark", F.max("max_event").over(before))
    late = rows.join(marks.select("feed", S.BATCH_ID, "watermark"), ["feed", S.BATCH_ID]).groupBy(
        "feed", S.BATCH_ID
    ).agg(F.count(F.when(F.col("event_dt") < F.col("watermark"), F.lit(1))).alias("late_rows"))
    return marks.join(late, ["feed", S.BATCH_ID]).select("feed", S.BATCH_ID, "rows", "late_rows", "min_event", "max_event")


def latest_invoices(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k latest valid invoice sales by sale time (ties by invoice number, then the raw row)."""
    v = _valid_invoices(spark, root)
    order = [F.desc("event_dt"), F.asc("invoice_no")] + [F.asc_nulls_first(f"raw.{c}") for c in S.INVOICE_COLUMNS if c != "invoice_no"]
    top = v.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), "invoice_no", "event_dt", "shopping_mall", F.col("raw.price").alias("price"))


def approx_distinct_customers_by_mall(spark: SparkSession, root: str) -> DataFrame:
    """Row count and HyperLogLog++ estimate of distinct customers per mall (1% relative standard error)."""
    f = Warehouse(spark, root, materialize=False).invoice_feed
    f = f.filter(F.col("customer_id").isNotNull() & F.col("shopping_mall").isNotNull())
    return f.groupBy("shopping_mall").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("approx_customers")
    )


def approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of unit price per category (rank error 1/10000)."""
    v = _valid_invoices(spark, root)
    g = v.groupBy(F.coalesce("category", F.lit(S.NA)).alias("category")).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("price", [0.5, 0.9], 10000).alias("q")
    )
    return g.select("category", "rows", F.col("q")[0].cast(S.MONEY).alias("p50"), F.col("q")[1].cast(S.MONEY).alias("p90"))


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------


DAILY_STORE_SALES_SQL = "WITH" + CHECKED_INVOICES_SQL + """
SELECT event_dt::DATE AS sale_date, shopping_mall, count(*) AS sales, sum(qty)::BIGINT AS quantity,
       sum(price_d * qty)::DECIMAL(38,2) AS gross, sum(discount_d)::DECIMAL(38,2) AS discount,
       sum(revenue_d)::DECIMAL(38,2) AS revenue
FROM valid_invoices GROUP BY 1, 2"""

COUPON_DISCOUNT_SUMMARY_SQL = "WITH" + CHECKED_INVOICES_SQL + """
SELECT coalesce(coupon_id, 'n.a.') AS coupon_id, coalesce(discount_size, 'n.a.') AS discount_size, count(*) AS sales,
       sum(price_d * qty)::DECIMAL(38,2) AS gross, sum(discount_d)::DECIMAL(38,2) AS discount,
       CASE WHEN sum(price_d * qty) <> 0 THEN sum(discount_d)::DOUBLE / sum(price_d * qty)::DOUBLE END AS effective_rate
FROM valid_invoices GROUP BY 1, 2"""

PAYMENT_MIX_BY_MALL_SQL = "WITH" + CHECKED_INVOICES_SQL + """
SELECT shopping_mall, coalesce(payment_method, 'n.a.') AS payment_method, count(*) AS sales,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY shopping_mall)::DOUBLE AS share
FROM valid_invoices GROUP BY 1, 2"""

TOP_CUSTOMERS_BY_MALL_SQL = "WITH" + CHECKED_INVOICES_SQL + """,
g AS (SELECT shopping_mall, customer_id, sum(price_d * qty)::DECIMAL(38,2) AS gross, count(*) AS sales
      FROM valid_invoices WHERE customer_id <> 'C000000' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY shopping_mall ORDER BY gross DESC, customer_id ASC) AS position FROM g)
SELECT shopping_mall, position::INT AS position, customer_id, gross, sales FROM r WHERE position <= 10"""

RECONCILE_CARD_INVOICE_SQL = "WITH" + CHECKED_INVOICES_SQL + "," + CHECKED_CARDS_SQL + """,
m AS (SELECT customer_id, shopping_mall, event_dt, count(*) AS matches, min(invoice_no) AS invoice_no
      FROM valid_invoices GROUP BY 1, 2, 3),
n AS (SELECT v.customer_id, v.shopping_mall, v.event_dt, v.invoice_no, v.price_d * v.qty - v.discount_d AS net
      FROM valid_invoices v JOIN m USING (customer_id, shopping_mall, event_dt) WHERE v.invoice_no = m.invoice_no)
SELECT c.customer_id, c.shopping_mall, c.event_dt, c.amount_d AS payment_amount, coalesce(m.matches, 0)::BIGINT AS matches,
       m.invoice_no, CASE WHEN m.invoice_no IS NOT NULL THEN c.amount_d = (SELECT min(net) FROM n
         WHERE n.customer_id = c.customer_id AND n.shopping_mall = c.shopping_mall AND n.event_dt = c.event_dt) END AS amount_ok
FROM valid_cards c LEFT JOIN m USING (customer_id, shopping_mall, event_dt)"""

LATE_ROWS_PER_DELIVERY_SQL = "WITH" + CHECKED_INVOICES_SQL + "," + CHECKED_CARDS_SQL + """,
r AS (SELECT 'invoices' AS feed, batch_id, event_dt FROM valid_invoices
      UNION ALL SELECT 'cards', batch_id, event_dt FROM valid_cards),
p AS (SELECT feed, batch_id, count(*) AS rows, min(event_dt) AS min_event, max(event_dt) AS max_event FROM r GROUP BY 1, 2),
w AS (SELECT p.*, (SELECT max(q.max_event) FROM p q WHERE q.feed = p.feed AND q.batch_id < p.batch_id) AS watermark FROM p)
SELECT w.feed, w.batch_id, w.rows, (SELECT count(*) FROM r WHERE r.feed = w.feed AND r.batch_id = w.batch_id
       AND r.event_dt < w.watermark) AS late_rows, w.min_event, w.max_event FROM w"""

LATEST_INVOICES_SQL = "WITH" + CHECKED_INVOICES_SQL + """,
o AS (SELECT *, row_number() OVER (ORDER BY event_dt DESC, invoice_no ASC, customer_id ASC NULLS FIRST,
        category ASC NULLS FIRST, payment_method ASC NULLS FIRST, coupon_id ASC NULLS FIRST, discount ASC NULLS FIRST,
        quantity ASC NULLS FIRST, price ASC NULLS FIRST, costs ASC NULLS FIRST, revenue ASC NULLS FIRST,
        "timestamp" ASC NULLS FIRST, shopping_mall ASC NULLS FIRST, district ASC NULLS FIRST, lat ASC NULLS FIRST,
        long ASC NULLS FIRST, company_name ASC NULLS FIRST, customer_rating ASC NULLS FIRST,
        discount_size ASC NULLS FIRST) AS position FROM valid_invoices)
SELECT position::INT AS position, invoice_no, event_dt, shopping_mall, price FROM o WHERE position <= 100"""

# Store company per invoice-side mall: the lowest attribute tuple of the mall's first delivery.
SALES_BY_QUARTER_COMPANY_CATEGORY_SQL = "WITH" + CHECKED_INVOICES_SQL + """,
t AS (SELECT shopping_mall, coalesce(company_name, 'n.a.') AS company, row_number() OVER (PARTITION BY shopping_mall
        ORDER BY batch_id, coalesce(district, 'n.a.'), coalesce(company_name, 'n.a.'),
        coalesce(lat::DECIMAL(18,15), -1), coalesce(long::DECIMAL(18,15), -1)) AS rn FROM valid_invoices),
store AS (SELECT shopping_mall, company FROM t WHERE rn = 1)
SELECT year(event_dt)::INT AS year, quarter(event_dt)::INT AS quarter, s.company AS company_name,
       coalesce(v.category, 'n.a.') AS category_name, sum(qty)::BIGINT AS quantity,
       sum((price_d * qty)::DECIMAL(18,2))::DECIMAL(38,2) AS gross_amount, sum(revenue_d)::DECIMAL(38,2) AS revenue
FROM valid_invoices v JOIN store s USING (shopping_mall) GROUP BY 1, 2, 3, 4"""

SALES_BY_HOUR_AND_WEEKDAY_SQL = "WITH" + CHECKED_INVOICES_SQL + "," + CHECKED_CARDS_SQL + """,
r AS (SELECT 'SRC_INVOICES' AS origin_system, event_dt, (price_d * qty)::DECIMAL(18,2) AS pay FROM valid_invoices
      UNION ALL SELECT 'SRC_CUSTOMERS_CC', event_dt, amount_d FROM valid_cards)
SELECT origin_system, isodow(event_dt)::INT AS day_of_week, hour(event_dt)::INT AS hour, count(*) AS sales,
       sum(pay)::DECIMAL(38,2) AS payment_total FROM r GROUP BY 1, 2, 3"""

HALFYEAR_PARTITION_COUNTS_SQL = "WITH" + CHECKED_INVOICES_SQL + "," + CHECKED_CARDS_SQL + """,
r AS (SELECT 'SRC_INVOICES' AS origin_system, event_dt, (price_d * qty)::DECIMAL(18,2) AS pay FROM valid_invoices
      UNION ALL SELECT 'SRC_CUSTOMERS_CC', event_dt, amount_d FROM valid_cards)
SELECT printf('%d_%02d', year(event_dt), CASE WHEN month(event_dt) <= 6 THEN 1 ELSE 7 END) AS half_year, count(*) AS rows,
       count(*) FILTER (WHERE origin_system = 'SRC_INVOICES') AS invoice_rows,
       sum(pay) FILTER (WHERE origin_system = 'SRC_INVOICES')::DECIMAL(38,2) AS payment_total
FROM r GROUP BY 1"""


def card_spend_by_customer_version(spark: SparkSession, root: str) -> DataFrame:
    """Card payments per customer version (star join of the fact to the customer dimension): how much
    a customer spent under each name, gender and age on record. Unknown customers form one group."""
    w = Warehouse.of(spark, root)
    f = w.fact.filter(F.col("origin_system") == S.CARD_ORIGIN)
    d = w.dim_customers.select(
        "customer_surr_id", F.col("customer_src_id").try_cast("bigint").alias("customer_id"), "customer_name", "start_dt",
        "end_dt", "is_active",
    )
    return f.join(d, "customer_surr_id", "left").groupBy(
        F.col("customer_src_id").alias("customer_code"), "customer_id", "customer_name", "start_dt", "end_dt", "is_active"
    ).agg(F.count(F.lit(1)).alias("sales"), _money_sum("fct_payment_amount_liras").alias("payment_total"))


def store_coordinate_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice-side mall and delivery: distinct coordinate texts and rows whose coordinates were cut
    to fewer than fifteen decimals or are missing, before they reach the store entity."""
    st = Warehouse(spark, root, materialize=False).staged_invoices.filter(F.col("shopping_mall").isNotNull())
    full = r"^-?[0-9]+\.[0-9]{15}$"
    cut = ~(F.coalesce(F.col("lat").rlike(full), F.lit(False)) & F.coalesce(F.col("long").rlike(full), F.lit(False)))
    return st.groupBy("shopping_mall", S.BATCH_ID).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(F.coalesce("lat", F.lit("")), F.coalesce("long", F.lit("")))).alias("variants"),
        F.count_if(cut).alias("cut_rows"),
    )


STORE_COORDINATE_VARIANTS_SQL = "WITH" + CHECKED_INVOICES_SQL + """
SELECT shopping_mall, batch_id, count(*) AS rows,
       count(DISTINCT (coalesce(lat, ''), coalesce(long, ''))) AS variants,
       count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(lat, '-?[0-9]+[.][0-9]{15}'), false)
                                   AND coalesce(regexp_full_match(long, '-?[0-9]+[.][0-9]{15}'), false))) AS cut_rows
FROM staged_invoices WHERE shopping_mall IS NOT NULL GROUP BY 1, 2"""


def verify_invoice_measures(spark: SparkSession, root: str) -> DataFrame:
    """Recompute gross, discount and payment of each valid invoice row from price, quantity and the
    coupon's rate, and flag rows whose discount or revenue disagrees (the rate lookup is not updated
    when a coupon's size changes, so such rows show up here)."""
    from bazaar.sources import tables as T

    v = _valid_invoices(spark, root)
    rates = (
        T.read_table(spark, root, "coupon_rates").select(F.col("coupon_id").alias("_code"), F.col("rate"))
    )
    j = v.withColumn("_code", F.col("coupon_id").try_cast("bigint")).join(rates, "_code", "left")
    gross = (F.col("price") * F.col("quantity")).cast(S.MONEY)
    expected = F.round(gross * F.col("rate"), 2).cast(S.MONEY)
    return j.select(
        "invoice_no", S.BATCH_ID, gross.alias("gross"), expected.alias("expected_discount"),
        (gross - F.col("discount")).cast(S.MONEY).alias("payment_amount"),
        F.when(F.col("rate").isNotNull(), F.col("discount") == expected).alias("discount_ok"),
        (F.col("revenue") == gross - F.col("discount") - F.col("costs")).alias("revenue_ok"),
    )


VERIFY_INVOICE_MEASURES_SQL = "WITH" + CHECKED_INVOICES_SQL + """
SELECT v.invoice_no, v.batch_id, (v.price_d * v.qty)::DECIMAL(18,2) AS gross,
       round((v.price_d * v.qty)::DECIMAL(18,2) * r.rate, 2)::DECIMAL(18,2) AS expected_discount,
       ((v.price_d * v.qty)::DECIMAL(18,2) - v.discount_d)::DECIMAL(18,2) AS payment_amount,
       CASE WHEN r.rate IS NOT NULL THEN v.discount_d = round((v.price_d * v.qty)::DECIMAL(18,2) * r.rate, 2) END AS discount_ok,
       v.revenue_d = (v.price_d * v.qty)::DECIMAL(18,2) - v.discount_d - v.costs_d AS revenue_ok
FROM valid_invoices v LEFT JOIN coupon_rates r ON r.coupon_id = try_cast(v.coupon_id AS BIGINT)"""


def combined_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net sales per mall over both feeds, where a card payment that repeats an invoice sale counts once.

    Rows with equal customer, mall, time and net amount are matched by number: of i invoice and c card rows, the
    smaller of i and c are the same purchases."""
    w = Warehouse.of(spark, root)
    keys = ["customer_id", "shopping_mall", "event_dt"]
    invoices = w.valid_invoices.select(*keys, (F.col("price") * F.col("quantity") - F.col("discount")).cast(S.SUM_MONEY).alias("net"), F.lit(1).alias("invoice"))
    cards = w.valid_cards.select(*keys, F.col("payment_amount").cast(S.SUM_MONEY).alias("net"), F.lit(0).alias("invoice"))
    groups = invoices.unionByName(cards).groupBy(*keys, "net").agg(F.sum("invoice").alias("i"), F.sum(1 - F.col("invoice")).alias("c"))
    alone = F.greatest(F.col("c") - F.col("i"), F.lit(0))
    return groups.groupBy("shopping_mall", F.trunc("event_dt", "month").alias("sale_month")).agg(
        F.sum("i").alias("invoice_sales"), F.sum(F.least("i", "c")).alias("repeated_cards"), F.sum(alone).alias("card_only_sales"),
        _money_sum(F.col("net") * (F.col("i") + alone).cast("decimal(19,0)")).alias("net_total"))


COMBINED_MONTHLY_SALES_SQL = "WITH" + CHECKED_INVOICES_SQL + "," + CHECKED_CARDS_SQL + """,
r AS (SELECT shopping_mall, event_dt, customer_id, price_d * qty - discount_d AS net, 'i' AS feed FROM valid_invoices
      UNION ALL SELECT shopping_mall, event_dt, customer_id, amount_d, 'c' FROM valid_cards),
n AS (SELECT *, row_number() OVER (PARTITION BY shopping_mall, event_dt, customer_id, net, feed) AS at FROM r),
m AS (SELECT a.*, a.feed = 'c' AND EXISTS (SELECT 1 FROM n b WHERE b.feed = 'i' AND b.at = a.at AND b.shopping_mall = a.shopping_mall
        AND b.event_dt = a.event_dt AND b.customer_id = a.customer_id AND b.net = a.net) AS repeated FROM n a)
SELECT shopping_mall, date_trunc('month', event_dt)::DATE AS sale_month, count(*) FILTER (WHERE feed = 'i') AS invoice_sales,
       count(*) FILTER (WHERE repeated) AS repeated_cards, count(*) FILTER (WHERE feed = 'c' AND NOT repeated) AS card_only_sales,
       coalesce(sum(net) FILTER (WHERE NOT repeated), 0)::DECIMAL(38,2) AS net_total
FROM m GROUP BY 1, 2"""


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Known customers by the month of their first purchase: how many buy again so many months later, and for how much."""
    v = _valid_invoices(spark, root).filter(F.col("customer_id") != "C000000")
    months = v.groupBy("customer_id", F.trunc("event_dt", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), _money_sum(F.col("price") * F.col("quantity")).alias("gross"))
    cohort = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    apart = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return cohort.groupBy("cohort_month", apart.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").alias("sales"), _money_sum("gross").alias("gross"))


CUSTOMER_COHORT_RETENTION_SQL = "WITH" + CHECKED_INVOICES_SQL + """,
c AS (SELECT customer_id, date_trunc('month', min(event_dt))::DATE AS cohort_month FROM valid_invoices GROUP BY 1)
SELECT cohort_month, datediff('month', cohort_month, event_dt::DATE)::INT AS months_since, count(DISTINCT customer_id) AS customers,
       count(*) AS sales, sum(price_d * qty)::DECIMAL(38,2) AS gross
FROM valid_invoices JOIN c USING (customer_id) WHERE customer_id <> 'C000000' GROUP BY 1, 2"""


def late_sales_by_mall(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, mall and delivery: new valid sales, and those older than the mall's latest sale seen before."""
    w = Warehouse.of(spark, root)
    part = lambda rows, feed: rows.select(F.lit(feed).alias("feed"), "shopping_mall", S.BATCH_ID, "event_dt")
    rows = part(w.valid_invoices, "invoices").unionByName(part(w.valid_cards, "cards"))
    keys = ["feed", "shopping_mall", S.BATCH_ID]
    before = Window.partitionBy("feed", "shopping_mall").orderBy(S.BATCH_ID).rowsBetween(Window.unboundedPreceding, -1)
    # sales of a mall in one second and delivery are late together, so they are counted before the join
    times = rows.groupBy(*keys, "event_dt").agg(F.count(F.lit(1)).alias("n"))
    seen = rows.groupBy(*keys).agg(F.max("event_dt").alias("_latest")).withColumn("latest_seen", F.max("_latest").over(before)).drop("_latest")
    late = F.col("event_dt") < F.col("latest_seen")
    return times.join(seen, keys).groupBy(*keys).agg(
        F.sum("n").alias("sales"), F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_sales"),
        F.max("latest_seen").alias("latest_seen"), F.min(F.when(late, F.col("event_dt"))).alias("oldest_late"))


LATE_SALES_BY_MALL_SQL = "WITH" + CHECKED_INVOICES_SQL + "," + CHECKED_CARDS_SQL + """,
r AS (SELECT 'invoices' AS feed, shopping_mall, batch_id, event_dt FROM valid_invoices
      UNION ALL SELECT 'cards', shopping_mall, batch_id, event_dt FROM valid_cards),
p AS (SELECT feed, shopping_mall, batch_id, max(event_dt) AS latest FROM r GROUP BY ALL),
s AS (SELECT p.feed, p.shopping_mall, p.batch_id, (SELECT max(q.latest) FROM p q WHERE q.feed = p.feed
        AND q.shopping_mall = p.shopping_mall AND q.batch_id < p.batch_id) AS latest_seen FROM p)
SELECT feed, shopping_mall, batch_id, count(*) AS sales, count(*) FILTER (WHERE event_dt < latest_seen) AS late_sales, latest_seen,
       min(event_dt) FILTER (WHERE event_dt < latest_seen) AS oldest_late
FROM r JOIN s USING (feed, shopping_mall, batch_id) GROUP BY feed, shopping_mall, batch_id, latest_seen"""
