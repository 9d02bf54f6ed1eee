"""Stage delivery files as they arrive, and keep fifteen-minute sales totals per mall.

Each trigger reads all files that arrived since the last one; a delivery may arrive in several files, over several triggers.
``foreachBatch`` stages the rows that no earlier trigger staged and writes them to the staging table partitioned by the trigger's
number with dynamic partition overwrite, so a trigger replayed after a restart rewrites its own partition
instead of adding rows. Progress lives in the stream's checkpoint folder. Sale time never drops a row: there is no
watermark, and window totals are kept as per-trigger partials summed at read time, so a late
sale simply adds to an old window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from bazaar import schemas as S
from bazaar.operators import staging as ST
from bazaar.operators import validation as V
from bazaar.sources.tables import has_partitions


def feed_schema(cols: list[str]) -> StructType:
    return StructType(
        [StructField(c, StringType(), True) for c in cols]
        + [StructField(S.DELIVERY_ID, IntegerType(), True), StructField(S.DELIVERED_AT, TimestampType(), True)]
    )


def delivery_stream(spark: SparkSession, landing_dir: str, cols: list[str]) -> DataFrame:
    """Delivery files under ``landing_dir`` as a stream; a trigger takes all that wait, so a large delivery is read by many tasks."""
    return spark.readStream.schema(feed_schema(cols)).option("recursiveFileLookup", "true").parquet(landing_dir)


EPOCH = "epoch"


def _stage_batch(spark: SparkSession, batch: DataFrame, cols: list[str], staging_dir: str, epoch: int) -> DataFrame:
    """Store the rows of this micro-batch not staged by an earlier one, stamped with their delivery; returns them as stored."""
    if has_partitions(spark, staging_dir, EPOCH):
        staged = spark.read.parquet(staging_dir).filter(F.col(EPOCH) < epoch)
        new = ST.stage_delivery(ST.history_that_can_match(staged, batch), batch, cols)
    else:
        new = ST.stage_all(batch, cols)
    new = ST.with_sale_day(new).withColumn(EPOCH, F.lit(epoch).cast("long")).sortWithinPartitions(ST.SALE_DAY)
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(staging_dir)
    return spark.read.schema(new.schema).parquet(staging_dir).filter(F.col(EPOCH) == epoch)


def run_staging_stream(spark: SparkSession, landing_dir: str, cols: list[str], staging_dir: str, checkpoint_dir: str) -> None:
    """Stage every delivery file that has arrived, then stop (restartable from ``checkpoint_dir``)."""
    def each(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            _stage_batch(spark, batch, cols, staging_dir, epoch)

    q = (delivery_stream(spark, landing_dir, cols).writeStream.foreachBatch(each)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def window_start(ts) -> F.Column:
    """Start of the fifteen-minute window (aligned to the hour) holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MINUTE", (F.floor(F.minute(ts) / 15) * 15).cast("int"), F.date_trunc("hour", ts))


def run_window_totals_stream(spark: SparkSession, landing_dir: str, staging_dir: str, partials_dir: str,
                             checkpoint_dir: str) -> None:
    """Stage invoice deliveries and write each delivery's window totals of its new valid rows."""
    def each(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        new = _stage_batch(spark, batch, S.INVOICE_COLUMNS, staging_dir, epoch)
        valid = V.typed_invoices(V.check_rows(new, V.invoice_checks()))
        partial = valid.groupBy(F.lit(epoch).cast("long").alias(EPOCH), "shopping_mall", window_start("event_dt").alias("window_start")).agg(
            F.count(F.lit(1)).alias("sales"), F.sum(F.col("price") * F.col("quantity")).cast(S.SUM_MONEY).alias("gross")
        )
        partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(partials_dir)

    q = (delivery_stream(spark, landing_dir, S.INVOICE_COLUMNS).writeStream.foreachBatch(each)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def mall_window_totals(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Current totals per mall and window: the sum of every trigger's partials."""
    p = spark.read.parquet(partials_dir)
    return p.groupBy("shopping_mall", "window_start").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.sum("gross").cast(S.SUM_MONEY).alias("gross")
    )
