"""Repair of a type 2 history that was loaded twice or out of order, and a measure of what is wrong with it.

A version is valid from ``start_dt`` up to, but not including, ``end_dt``. Versions belong together by customer code
and source system, whatever their durable id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.operators.customers import KEY

ATTRIBUTES = ["customer_name", "customer_gender", "customer_age"]


def repair_history(history: DataFrame) -> DataFrame:
    """One unbroken sequence of versions for each key, the last one open and active.

    Of rows with one start, the active one stays, then the one that ends last, then the greatest by its other columns.
    Neighbours with equal attributes become one version, which keeps the earlier start. All versions take the
    durable id of the latest row. Repairing a repaired history changes nothing.
    """
    rank = ["is_active", "end_dt", "customer_id", *ATTRIBUTES, "insert_dt", "source_entity"]
    one = history.groupBy(*KEY, "start_dt").agg(F.max(F.struct(*rank)).alias("row")).select(*KEY, "start_dt", "row.*")
    in_order = Window.partitionBy(*KEY).orderBy("start_dt")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    now, before = F.struct(*ATTRIBUTES), F.lag(F.struct(*ATTRIBUTES)).over(in_order)
    runs = one.withColumns({"_same": now.eqNullSafe(before), "customer_id": F.last("customer_id").over(whole)}).where("not _same")
    following = F.lead("start_dt").over(in_order)
    return runs.withColumns({
        "end_dt": F.coalesce(following, F.lit(S.OPEN_END)), "is_active": F.when(following.isNull(), "Y").otherwise("N"),
    }).select(*S.CUSTOMER_COLUMNS)


def overlapping_versions(history: DataFrame) -> DataFrame:
    """Rows with ``exact_copies`` or ``overlaps`` (other rows of the key that share a valid day), repeats kept.

    The rows that overlap [start, end) are those that start before its end, less those that end by its start. Both
    are running totals over a key's starts and ends in order of time, so no rows are paired.
    """
    rows = history.groupBy(*S.CUSTOMER_COLUMNS).agg(F.count("*").alias("copies"))
    valid = F.when(F.col("start_dt") < F.col("end_dt"), F.col("copies")).otherwise(0)
    none = F.lit(0).cast("bigint")
    # on one day, ends come before starts: a version that ends as another starts doesn't meet it
    edge = lambda day, order, starts, ends: F.struct(F.col(day).alias("day"), F.lit(order).alias("order"), starts.alias("starts"), ends.alias("ends"))
    edges = rows.select(F.struct(*S.CUSTOMER_COLUMNS).alias("row"), "copies", *KEY, F.explode(F.array(
        edge("end_dt", 0, none, valid.cast("bigint")), edge("start_dt", 1, valid.cast("bigint"), none))).alias("edge")).select("*", "edge.*")
    so_far = Window.partitionBy(*KEY).orderBy("day", "order")
    counted = edges.withColumns({"started": F.sum("starts").over(so_far), "ended": F.sum("ends").over(so_far)})
    met = counted.groupBy("row", "copies").agg(
        (F.max(F.when(F.col("order") == 0, F.col("started"))) - F.max(F.when(F.col("order") == 1, F.col("ended")))).alias("met"))
    overlaps = F.when(F.col("row.start_dt") < F.col("row.end_dt"), F.col("met") - F.col("copies")).otherwise(0).cast("bigint")
    found = met.select("row.*", (F.col("copies") - 1).alias("exact_copies"), overlaps.alias("overlaps"), "copies").where("exact_copies > 0 or overlaps > 0")
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))).select(
        *S.CUSTOMER_COLUMNS, "exact_copies", "overlaps")
