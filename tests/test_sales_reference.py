"""Sales and fact rows match DuckDB on every column the rules fix (generated ids left out)."""

import pytest
from pyspark.sql import functions as F

from bazaar.plans import loads
from bazaar.plans.replay import CHECKED_CARDS_SQL, CHECKED_INVOICES_SQL
from tests.compare import assert_same_rows, data_root

SALES_ROWS_SQL = "WITH" + CHECKED_INVOICES_SQL + "," + CHECKED_CARDS_SQL + """
SELECT 'SRC_INVOICES' AS origin_system, invoice_no AS sale_src_id, event_dt, customer_id AS customer_src_id,
       shopping_mall AS store_name, coalesce(coupon_id, 'n.a.') AS coupon_src_id, coalesce(category, 'n.a.') AS category_name,
       coalesce(payment_method, 'n.a.') AS payment_method_name, qty AS quantity_cnt, price_d AS price_liras,
       discount_d AS discount_liras, costs_d AS cost_liras, revenue_d AS revenue_liras,
       (price_d * qty)::DECIMAL(18,2) AS payment_amount_liras, batch_id
FROM valid_invoices
UNION ALL
SELECT 'SRC_CUSTOMERS_CC', 'n.a.', event_dt, customer_id, shopping_mall, 'n.a.', 'n.a.', coalesce(payment_method, 'n.a.'),
       -1::SMALLINT, -1::DECIMAL(18,2), -1::DECIMAL(18,2), -1::DECIMAL(18,2), -1::DECIMAL(18,2), amount_d, batch_id
FROM valid_cards"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rebuilt_sales_rows(spark, scale):
    root = data_root(scale)
    df = loads.rebuild_sales_full(spark, root).drop("sale_id")
    assert_same_rows(df, root, SALES_ROWS_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sale_ids_are_distinct_positive(spark, scale):
    df = loads.rebuild_sales_full(spark, data_root(scale))
    row = df.agg(F.count("*").alias("n"), F.count_distinct("sale_id").alias("d"), F.min("sale_id").alias("m")).first()
    assert row["n"] == row["d"] and row["m"] >= 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fact_rows(spark, scale):
    root = data_root(scale)
    fact = loads.load_sales_fact(spark, root).drop("customer_version_start")
    ids = loads.rebuild_sales_full(spark, root).select(F.col("sale_id").cast("string").alias("sale_src_id"))
    assert fact.select("sale_src_id").exceptAll(ids).isEmpty() and ids.exceptAll(fact.select("sale_src_id")).isEmpty()
    sql = "WITH sales AS (" + SALES_ROWS_SQL + """)
SELECT sale_src_id AS invoice_no, origin_system, event_dt::DATE AS event_dt, (hour(event_dt) * 60 + minute(event_dt))::INT AS event_minutes,
       store_name, coupon_src_id, category_name, payment_method_name, customer_src_id, quantity_cnt,
       price_liras AS fct_price_liras, discount_liras AS fct_discount_liras, cost_liras AS fct_cost_liras,
       revenue_liras AS fct_revenue_liras, payment_amount_liras AS fct_payment_amount_liras,
       printf('%d_%02d', year(event_dt), CASE WHEN month(event_dt) <= 6 THEN 1 ELSE 7 END) AS half_year
FROM sales"""
    assert_same_rows(fact.drop("sale_src_id"), root, sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_card_spend_by_version_covers_every_card_sale(spark, scale):
    from bazaar.plans import reports
    from bazaar.plans.replay import Warehouse

    root = data_root(scale)
    spend = reports.card_spend_by_customer_version(spark, root)
    cards = Warehouse(spark, root, materialize=False).valid_cards
    got = spend.agg(F.sum("sales"), F.sum("payment_total")).first()
    exp = cards.agg(F.count("*"), F.sum("payment_amount")).first()
    assert got[0] == exp[0] and got[1] == exp[1]
