"""Jobs that measure and repair the customer history that earlier loads left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import history as H
from bazaar.session import scratch_dir
from bazaar.sources import tables as T
from bazaar.sources.stored import StoredTables

HISTORY = "customer_history"


def repair_customer_history(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """The history as one unbroken sequence of versions for each customer key, stored for the next customer load."""
    tables = StoredTables(spark, warehouse_dir or scratch_dir(spark, "history"))
    tables.write(HISTORY, H.repair_history(T.customer_history(spark, root)))
    tables.publish()
    return tables.read(HISTORY)


def overlapping_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions that repeat exactly, or share a valid day with another version of their customer key."""
    return H.overlapping_versions(T.customer_history(spark, root)).select(
        "customer_src_id", "source_system", "customer_id", "customer_name", "start_dt", "end_dt", "is_active", "exact_copies", "overlaps")


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------
OVERLAPPING_HISTORY_VERSIONS_SQL = """
WITH h AS (SELECT row_number() OVER () AS id, * FROM customer_history),
p AS (SELECT a.id, count(*) FILTER (WHERE same) AS exact_copies,
             count(*) FILTER (WHERE NOT same AND greatest(a.start_dt, b.start_dt) < least(a.end_dt, b.end_dt)) AS "overlaps"
      FROM h a JOIN (SELECT * FROM h) b ON a.customer_src_id = b.customer_src_id AND a.source_system = b.source_system AND a.id <> b.id,
           LATERAL (SELECT a.customer_id = b.customer_id AND a.customer_name IS NOT DISTINCT FROM b.customer_name
                           AND a.customer_gender = b.customer_gender AND a.customer_age = b.customer_age AND a.start_dt = b.start_dt
                           AND a.end_dt = b.end_dt AND a.is_active = b.is_active AND a.insert_dt = b.insert_dt
                           AND a.source_entity = b.source_entity AS same)
      GROUP BY 1)
SELECT customer_src_id, source_system, customer_id, customer_name, start_dt, end_dt, is_active, exact_copies, "overlaps"
FROM h JOIN p USING (id) WHERE exact_copies > 0 OR "overlaps" > 0"""
