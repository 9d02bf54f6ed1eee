"""Deliveries that arrive as several files lose no row, with a restart between files."""

import datetime as dt

from bazaar.session import scratch_dir
from bazaar.streaming import deliveries as D


def test_a_delivery_in_several_files_is_staged_whole(spark):
    base, cols = scratch_dir(spark, "test-stream"), ["customer_id", "timestamp"]
    landing, staging, checkpoint = f"{base}/landing", f"{base}/staging", f"{base}/checkpoint"
    at = dt.datetime(2024, 1, 8)
    files = [[(str(i), "2023-05-01 10:00:00", 1, at) for i in part] for part in (range(8), range(6, 15), range(3))]
    files.append([(str(i), "2023-05-01 10:00:00", 2, at) for i in range(12, 20)])
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, D.feed_schema(cols)).coalesce(1).write.parquet(f"{landing}/{n}")
        if n != 1:  # the second file waits for the next run
            D.run_staging_stream(spark, landing, cols, staging, checkpoint)
    staged = spark.read.parquet(staging)
    assert sorted(int(r[0]) for r in staged.select("customer_id").collect()) == list(range(20))
    assert {r[0]: r[1] for r in staged.groupBy("batch_id").count().collect()} == {1: 15, 2: 5}


def test_files_that_wait_together_are_staged_in_one_trigger(spark):
    base, cols, at = scratch_dir(spark, "test-stream"), ["customer_id", "timestamp"], dt.datetime(2024, 1, 8)
    rows = [(str(i), "2023-05-01 10:00:00", 1, at) for i in range(9)]
    spark.createDataFrame(rows, D.feed_schema(cols)).repartition(3).write.parquet(f"{base}/landing/1")
    D.run_staging_stream(spark, f"{base}/landing", cols, f"{base}/staging", f"{base}/checkpoint")
    staged = spark.read.parquet(f"{base}/staging")
    assert staged.count() == 9 and staged.select(D.EPOCH).distinct().count() == 1
