"""Jobs on who buys and how much to expect, and on members that the two feeds name differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.operators import members as M
from bazaar.operators import profiles as P
from bazaar.operators.forecasts import forecast_weeks
from bazaar.plans.replay import CHECKED_CARDS_SQL, CHECKED_INVOICES_SQL, Warehouse
from bazaar.session import scratch_dir
from bazaar.sources.stored import StoredTables

PROFILES, MEMBERS = "customers_by_last_seen", "conformed_members"


def load_customers_by_last_seen(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the customer history dated by card sales: name, gender and age for each run of days on which they held."""
    tables = StoredTables(spark, warehouse_dir or scratch_dir(spark, "profiles"))
    profiles, _ = tables.write(PROFILES, P.seen_profiles(Warehouse.of(spark, root).valid_cards))
    tables.publish()
    return profiles


def sales_by_shopper_profile(spark: SparkSession, root: str) -> DataFrame:
    """Invoice sales by gender, age group and category, with the gender and age that held on the day of each sale."""
    days = Warehouse.of(spark, root).valid_invoices.groupBy(
        "customer_id", F.to_date("event_dt").alias("sale_date"), F.coalesce("category", F.lit(S.NA)).alias("category")).agg(
        F.count("*").alias("sales"), F.sum(F.col("price") * F.col("quantity")).alias("gross"))
    age = F.col("customer_age")
    return P.with_profile(days, load_customers_by_last_seen(spark, root), "sale_date").groupBy(
        "customer_gender", F.when(age < 0, age).otherwise(age - age % 10).alias("age_group"), "category").agg(
        F.count_distinct("customer_id").alias("customers"), F.sum("sales").alias("sales"), F.sum("gross").cast(S.SUM_MONEY).alias("gross"))


def conform_feed_members(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store, for each category, payment method and store text of either feed, the one name of its member."""
    w = Warehouse.of(spark, root)
    tables = StoredTables(spark, warehouse_dir or scratch_dir(spark, "members"))
    members, _ = tables.write(MEMBERS, M.conformed_members({
        S.INVOICE_ENTITY: (w.valid_invoices, {"category": "category", "payment_method": "payment_method", "store": "shopping_mall"}),
        S.CARD_ENTITY: (w.valid_cards, {"payment_method": "payment_method", "store": "shopping_mall"})}))
    tables.publish()
    return members


def forecast_mall_sales(spark: SparkSession, root: str) -> DataFrame:
    """The last eight weeks of invoice sales of each mall, beside a forecast from earlier sales and the same weeks a year before."""
    return forecast_weeks(Warehouse.of(spark, root).valid_invoices.select("shopping_mall", "event_dt"), "shopping_mall")


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------
def _seen(column: str, unknown: str) -> str:
    """The value of a column that was seen latest by the end of a day, or else first."""
    known = f"(SELECT {column} FROM known k WHERE k.customer_id = d.customer_id AND {column} IS NOT NULL"
    return (f"coalesce({known} AND k.event_dt < d.day + INTERVAL 1 DAY ORDER BY event_dt DESC, {column} DESC LIMIT 1), "
            f"{known} ORDER BY event_dt, {column} DESC LIMIT 1), {unknown}) AS {column}")


_PROFILES_SQL = CHECKED_CARDS_SQL + f""",
known AS (SELECT customer_id, event_dt, upper(nullif(trim(customer_name), '')) AS customer_name, nullif(trim(gender), '') AS customer_gender,
                 CASE WHEN regexp_full_match(age, '[0-9]+') THEN try_cast(age AS SMALLINT) END AS customer_age FROM valid_cards),
held AS (SELECT customer_id, day, {_seen("customer_name", "'n.a.'")}, {_seen("customer_gender", "'n.a.'")}, {_seen("customer_age", "-1")}
         FROM (SELECT DISTINCT customer_id, event_dt::DATE AS day FROM valid_cards) d),
marked AS (SELECT *, lag((customer_name, customer_gender, customer_age)) OVER (PARTITION BY customer_id ORDER BY day)
             IS NOT DISTINCT FROM (customer_name, customer_gender, customer_age) AS same FROM held),
profiles AS (SELECT customer_id, customer_name, customer_gender, customer_age::SMALLINT AS customer_age, day AS start_dt,
                    coalesce(lead(day) OVER (PARTITION BY customer_id ORDER BY day), DATE '9999-12-31') AS end_dt FROM marked WHERE NOT same)"""

LOAD_CUSTOMERS_BY_LAST_SEEN_SQL = "WITH" + _PROFILES_SQL + """
SELECT *, CASE WHEN end_dt = DATE '9999-12-31' THEN 'Y' ELSE 'N' END AS is_active FROM profiles"""

SALES_BY_SHOPPER_PROFILE_SQL = "WITH" + CHECKED_INVOICES_SQL + "," + _PROFILES_SQL + """,
p AS (SELECT *, start_dt = min(start_dt) OVER (PARTITION BY customer_id) AS first FROM profiles)
SELECT coalesce(customer_gender, 'n.a.') AS customer_gender, CASE WHEN customer_age >= 0 THEN customer_age // 10 * 10 ELSE -1 END::INT AS age_group,
       coalesce(category, 'n.a.') AS category, count(DISTINCT v.customer_id) AS customers, count(*) AS sales, sum(price_d * qty)::DECIMAL(38,2) AS gross
FROM valid_invoices v LEFT JOIN p ON p.customer_id = v.customer_id AND v.event_dt::DATE < p.end_dt AND (p.first OR v.event_dt::DATE >= p.start_dt)
GROUP BY 1, 2, 3"""

CONFORM_FEED_MEMBERS_SQL = "WITH" + CHECKED_INVOICES_SQL + "," + CHECKED_CARDS_SQL + """,
t AS (SELECT 'category' AS entity, 'SRC_INVOICES' AS feed, category AS text FROM valid_invoices
      UNION ALL SELECT 'payment_method', 'SRC_INVOICES', payment_method FROM valid_invoices
      UNION ALL SELECT 'store', 'SRC_INVOICES', shopping_mall FROM valid_invoices
      UNION ALL SELECT 'payment_method', 'SRC_CUSTOMERS_CC', payment_method FROM valid_cards
      UNION ALL SELECT 'store', 'SRC_CUSTOMERS_CC', shopping_mall FROM valid_cards),
s AS (SELECT entity, feed, coalesce(text, 'n.a.') AS source_text, trim(source_text) AS spelling, lower(spelling) AS member FROM t),
n AS (SELECT entity, member, spelling, row_number() OVER (PARTITION BY entity, member ORDER BY count(*) DESC, spelling) AS at FROM s GROUP BY 1, 2, 3)
SELECT s.entity, s.feed, s.source_text, n.spelling AS conformed_name, count(*) AS rows
FROM s JOIN n ON n.entity = s.entity AND n.member = s.member AND n.at = 1 GROUP BY 1, 2, 3, 4"""
