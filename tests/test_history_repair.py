"""Repair of a doubled history, and the versions that need it."""

import datetime as dt

from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.operators.history import overlapping_versions, repair_history
from bazaar.plans import repairs
from bazaar.sources import tables as T
from tests.compare import data_root

HISTORY = ("customer_id bigint, customer_src_id string, customer_name string, customer_gender string, customer_age smallint, "
           "start_dt date, end_dt date, is_active string, insert_dt date, source_system string, source_entity string")
OPEN = dt.date(9999, 12, 31)


def day(n: int) -> dt.date:
    return dt.date(2022, 1, n)


def version(key_id, code, name, start, end, active="N"):
    return key_id, code, name, "Female", 30, start, end, active, start, S.WORK_SYSTEM, S.WORK_ENTITY


ROWS = [
    version(5, "C1", "ANA", day(1), day(9)), version(5, "C1", "ANA", day(1), day(9)),  # loaded twice
    version(6, "C1", "ANA", day(3), day(5)), version(6, "C1", None, day(9), OPEN, "Y"), version(4, "C1", "ANA B", day(12), day(20)),
    version(7, "C2", "EVE", day(4), day(8)), version(8, "C2", "EVE X", day(4), OPEN, "Y"), version(9, "C3", "IDA", day(2), day(2)),
]


def test_versions_become_one_unbroken_sequence(spark):
    repaired = repair_history(spark.createDataFrame(ROWS, HISTORY))
    got = sorted(((r.customer_src_id, r.start_dt, r.end_dt, r.is_active, r.customer_id, r.customer_name) for r in repaired.collect()))
    assert got == [
        ("C1", day(1), day(9), "N", 4, "ANA"), ("C1", day(9), day(12), "N", 4, None), ("C1", day(12), OPEN, "Y", 4, "ANA B"),
        ("C2", day(4), OPEN, "Y", 8, "EVE X"), ("C3", day(2), OPEN, "Y", 9, "IDA")]
    again = repair_history(repaired)
    assert again.exceptAll(repaired).isEmpty() and again.count() == len(got)


def test_the_stored_history_is_whole_and_stays_so(spark, tmp_path):
    root = data_root("odd")
    stored = repairs.repair_customer_history(spark, root, str(tmp_path))
    key = ["customer_src_id", "source_system"]
    assert stored.select(*key).distinct().count() == T.customer_history(spark, root).select(*key).distinct().count()
    assert stored.groupBy(*key).agg(F.count_if(F.col("is_active") == "Y").alias("active")).where("active <> 1").isEmpty()
    assert overlapping_versions(stored).isEmpty()
    assert repair_history(stored).exceptAll(stored).isEmpty()


def test_copies_and_overlaps_are_counted(spark):
    got = overlapping_versions(spark.createDataFrame(ROWS, HISTORY)).collect()
    found = sorted((r.customer_src_id, r.start_dt, r.end_dt, r.exact_copies, r.overlaps) for r in got)
    assert found == [("C1", day(1), day(9), 1, 1), ("C1", day(1), day(9), 1, 1), ("C1", day(3), day(5), 0, 2),
                     ("C1", day(9), OPEN, 0, 1), ("C1", day(12), day(20), 0, 1), ("C2", day(4), day(8), 0, 1), ("C2", day(4), OPEN, 0, 1)]


def test_a_key_with_many_versions_is_not_paired(spark):
    start = F.date_add(F.lit(day(1)), (F.col("id") % 3000).cast("int"))
    many = spark.range(100_000).select(
        F.col("id").alias("customer_id"), F.lit("C1").alias("customer_src_id"), F.lit("ANA").alias("customer_name"), F.lit("F").alias("customer_gender"),
        F.lit(3).cast("smallint").alias("customer_age"), start.alias("start_dt"), F.date_add(start, 1).alias("end_dt"), F.lit("N").alias("is_active"),
        start.alias("insert_dt"), F.lit("X").alias("source_system"), F.lit("X").alias("source_entity"))
    counts = overlapping_versions(many).groupBy("overlaps").count().collect()
    assert sorted(map(tuple, counts)) == [(32, 2000 * 33 + 0), (33, 1000 * 34)]
