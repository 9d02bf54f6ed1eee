"""The whole warehouse, replayed over every delivery of the feeds in one set of Spark jobs.

Loading deliveries 1..n one at a time (see ``plans.pipeline``) and replaying them together give
the same tables: staging keeps each raw row with its first delivery, entity ids count on in order
of first delivery, and customer history folds the per-delivery candidates in order. The replay
is what backfills, audits and reports use; it shuffles each feed a small, fixed number of times
whatever the number of deliveries.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.operators import customers as C
from bazaar.operators import dimensions as D
from bazaar.operators import entities as E
from bazaar.operators import facts as FT
from bazaar.operators.keys import LARGE_LOOKUP, number_rows
from bazaar.operators import sales as SL
from bazaar.operators import staging as ST
from bazaar.operators import validation as V
from bazaar.session import stored
from bazaar.sources import tables as T


INPUT_TABLES = ["invoice_lines", "card_payments", "customer_history", "load_marks"]


def input_signature(spark: SparkSession, root: str) -> tuple:
    """Paths, sizes and modification times of the input files: changes whenever an input changes."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for t in INPUT_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{t}.parquet")
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            sig.append((t, None))
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            sig.append((str(st.getPath()), st.getLen(), st.getModificationTime()))
    return tuple(sig)


class Warehouse:
    """Lazily built layers of the warehouse for one set of feeds.

    ``materialize`` checkpoints the checked staging tables, which many layers read; single reports
    leave it off so that Catalyst can prune and push filters into the scans. ``Warehouse.of`` returns
    the session's replay of the same unchanged inputs, so jobs of one run load the warehouse once.
    """

    _loaded: dict = {}

    def __init__(self, spark: SparkSession, root: str, materialize: bool = True, staged: tuple[DataFrame, DataFrame] | None = None):
        """``staged``: invoice and card staging to build from, in place of all deliveries of the feeds."""
        self.spark = spark
        self.root = root
        self.materialize = materialize
        self._staged = staged

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Warehouse":
        key = (spark.sparkContext.applicationId, root.rstrip("/"))
        sig = input_signature(spark, root)
        hit = cls._loaded.get(key)
        if hit is None or hit[0] != sig or hit[1].spark is not spark:
            hit = (sig, cls(spark, root))
            cls._loaded[key] = hit
        return hit[1]

    # ---- inputs ---------------------------------------------------------------------------
    @cached_property
    def invoice_feed(self) -> DataFrame:
        return T.invoice_feed(self.spark, self.root)

    @cached_property
    def card_feed(self) -> DataFrame:
        return T.card_feed(self.spark, self.root)

    @cached_property
    def history(self) -> DataFrame:
        return T.customer_history(self.spark, self.root)

    @cached_property
    def marks(self) -> DataFrame:
        return T.load_marks(self.spark, self.root)

    # ---- staging and validation --------------------------------------------------------------
    @cached_property
    def staged_invoices(self) -> DataFrame:
        return self._staged[0] if self._staged else ST.stage_all(self.invoice_feed, S.INVOICE_COLUMNS)

    @cached_property
    def staged_cards(self) -> DataFrame:
        return self._staged[1] if self._staged else ST.stage_all(self.card_feed, S.CARD_COLUMNS)

    def _keep(self, df: DataFrame, name: str = "layer") -> DataFrame:
        """Write a layer many later steps read as a Parquet table under the shared checkpoint folder
        and read it back: this cuts the lineage, and later scans prune columns and push filters."""
        if not self.materialize:
            return df
        return stored(df, f"replay-{name}")

    @cached_property
    def checked_invoices(self) -> DataFrame:
        return self._keep(V.check_rows(self.staged_invoices, V.invoice_checks()), "checked_invoices")

    @cached_property
    def checked_cards(self) -> DataFrame:
        return self._keep(V.check_rows(self.staged_cards, V.card_checks()), "checked_cards")

    @cached_property
    def valid_invoices(self) -> DataFrame:
        return V.typed_invoices(self.checked_invoices)

    @cached_property
    def valid_cards(self) -> DataFrame:
        return V.typed_cards(self.checked_cards)

    # ---- normalized entities -----------------------------------------------------------------
    @cached_property
    def categories_load(self):
        return E.load_categories(self.spark, self.valid_invoices)

    @cached_property
    def companies_load(self):
        return E.load_companies(self.spark, self.valid_invoices)

    @cached_property
    def districts_load(self):
        return E.load_districts(self.spark, self.valid_invoices)

    @cached_property
    def coupons_load(self):
        return E.load_coupons(self.spark, self.valid_invoices)

    @cached_property
    def payment_methods_load(self):
        return E.load_payment_methods(self.spark, self.valid_invoices, self.valid_cards)

    @cached_property
    def stores_load(self):
        return E.load_stores(self.spark, self.valid_invoices, self.valid_cards, self.districts, self.companies)

    @cached_property
    def categories(self) -> DataFrame:
        return self._keep(self.categories_load[0], "categories")

    @cached_property
    def companies(self) -> DataFrame:
        return self._keep(self.companies_load[0], "companies")

    @cached_property
    def districts(self) -> DataFrame:
        return self._keep(self.districts_load[0], "districts")

    @cached_property
    def coupons(self) -> DataFrame:
        return self._keep(self.coupons_load[0], "coupons")

    @cached_property
    def payment_methods(self) -> DataFrame:
        return self._keep(self.payment_methods_load[0], "payment_methods")

    @cached_property
    def stores(self) -> DataFrame:
        return self._keep(self.stores_load[0], "stores")

    # ---- customers -----------------------------------------------------------------------------
    @cached_property
    def work_customers(self) -> DataFrame:
        return C.work_customers(self.staged_cards)

    @cached_property
    def customer_candidates(self) -> DataFrame:
        return C.card_candidates(self.valid_cards).unionByName(C.invoice_candidates(self.valid_invoices))

    @cached_property
    def customer_history(self) -> C.CustomerHistory:
        return C.customer_versions(self.history, self.customer_candidates)

    @cached_property
    def customer_history_columnwise(self) -> C.CustomerHistory:
        return C.customer_versions(self.history, self.customer_candidates, columnwise=True, lag_days=3)

    @cached_property
    def customer_versions(self) -> DataFrame:
        return self._keep(self.customer_history.versions, "customer_versions")

    @cached_property
    def many_customers(self) -> bool:
        return self.customer_versions.count() > LARGE_LOOKUP

    # ---- sales -----------------------------------------------------------------------------------
    @cached_property
    def sales(self) -> DataFrame:
        """All valid staged rows of both feeds, keyed (the full rebuild of sales)."""
        rows = SL.sale_rows(self.valid_invoices, self.valid_cards)
        cust_ids = C.current_ids(self.customer_versions)
        resolved = SL.resolve_entity_ids(rows, self.stores, self.coupons, self.categories, self.payment_methods, cust_ids, self.many_customers)
        return self._keep(number_rows(resolved, "sale_id"), "sales")

    # ---- mart ---------------------------------------------------------------------------------------
    @cached_property
    def dim_categories(self) -> DataFrame:
        return self._keep(D.load_dim_categories(self.spark, self.categories)[0], "dim_categories")

    @cached_property
    def dim_payment_methods(self) -> DataFrame:
        return self._keep(D.load_dim_payment_methods(self.spark, self.payment_methods)[0], "dim_payment_methods")

    @cached_property
    def dim_stores(self) -> DataFrame:
        return self._keep(D.load_dim_stores(self.spark, self.stores, self.companies, self.districts)[0], "dim_stores")

    @cached_property
    def dim_coupons(self) -> DataFrame:
        return self._keep(D.upsert_dim_coupons(self.spark, self.coupons, None, None)[0], "dim_coupons")

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._keep(D.mirror_dim_customers(self.spark, self.customer_versions)[0], "dim_customers")

    @cached_property
    def calendar(self) -> DataFrame:
        return D.calendar(self.spark)

    @cached_property
    def fact(self) -> DataFrame:
        return FT.build_fact(
            self.sales, self.customer_versions, self.dim_customers, self.dim_stores, self.dim_coupons,
            self.dim_categories, self.dim_payment_methods, many_customers=self.many_customers,
        )


# Reference SQL (DuckDB) for the staged and valid feed rows, shared by the reference queries of
# the jobs built on them. Tables are registered as views under their names.
STAGED_INVOICES_SQL = """
staged_invoices AS (
  SELECT invoice_no, customer_id, category, payment_method, coupon_id, discount, quantity, price, costs, revenue,
         "timestamp", shopping_mall, district, lat, long, company_name, customer_rating, discount_size,
         min(delivery_id)::INT AS batch_id, min(delivered_at) AS refresh_dt
  FROM invoice_lines GROUP BY ALL)"""

CHECKED_INVOICES_SQL = STAGED_INVOICES_SQL + """,
checked_invoices AS (
  SELECT *, CASE
    WHEN invoice_no IS NULL THEN 'invoice_no'
    WHEN customer_id IS NULL THEN 'customer_id'
    WHEN shopping_mall IS NULL THEN 'shopping_mall'
    WHEN NOT coalesce(regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'timestamp'
    WHEN NOT coalesce(regexp_full_match(quantity, '[0-9]+') AND length(ltrim(quantity, '0')) <= 5
                      AND try_cast(quantity AS INT) BETWEEN 1 AND 32767, false) THEN 'quantity'
    WHEN NOT coalesce(regexp_full_match(price, '[0-9]+([.][0-9]{1,2})?'), false) THEN 'price'
    WHEN NOT coalesce(regexp_full_match(discount, '[0-9]+([.][0-9]{1,2})?'), false) THEN 'discount'
    WHEN NOT coalesce(regexp_full_match(costs, '[0-9]+([.][0-9]{1,2})?'), false) THEN 'costs'
    WHEN NOT coalesce(regexp_full_match(revenue, '-?[0-9]+([.][0-9]{1,2})?'), false) THEN 'revenue'
    WHEN NOT (lat IS NULL OR regexp_full_match(lat, '-?[0-9]+([.][0-9]+)?'))
      OR NOT (long IS NULL OR regexp_full_match(long, '-?[0-9]+([.][0-9]+)?')) THEN 'lat'
  END AS reason
  FROM staged_invoices),
valid_invoices AS (
  SELECT *, strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS event_dt, quantity::SMALLINT AS qty,
         price::DECIMAL(18,2) AS price_d, discount::DECIMAL(18,2) AS discount_d, costs::DECIMAL(18,2) AS costs_d,
         revenue::DECIMAL(18,2) AS revenue_d
  FROM checked_invoices WHERE reason IS NULL)"""

STAGED_CARDS_SQL = """
staged_cards AS (
  SELECT customer_id, gender, age, payment_method, payment_amount, shopping_mall, "timestamp", customer_name,
         min(delivery_id)::INT AS batch_id, min(delivered_at) AS refresh_dt
  FROM card_payments GROUP BY ALL)"""

CHECKED_CARDS_SQL = STAGED_CARDS_SQL + """,
checked_cards AS (
  SELECT *, CASE
    WHEN customer_id IS NULL THEN 'customer_id'
    WHEN shopping_mall IS NULL THEN 'shopping_mall'
    WHEN NOT coalesce(regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'timestamp'
    WHEN NOT coalesce(regexp_full_match(payment_amount, '[0-9]+([.][0-9]{1,2})?'), false) THEN 'payment_amount'
  END AS reason
  FROM staged_cards),
valid_cards AS (
  SELECT *, strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS event_dt, payment_amount::DECIMAL(18,2) AS amount_d
  FROM checked_cards WHERE reason IS NULL)"""
