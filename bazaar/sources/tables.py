"""Named Parquet tables under one root folder, as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar import schemas as S


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def invoice_feed(spark: SparkSession, root: str) -> DataFrame:
    """The invoice feed: 18 raw text columns plus delivery_id and delivered_at."""
    return read_table(spark, root, "invoice_lines").select(*S.INVOICE_COLUMNS, S.DELIVERY_ID, S.DELIVERED_AT)


def card_feed(spark: SparkSession, root: str) -> DataFrame:
    """The card-payment feed: 8 raw text columns plus delivery_id and delivered_at."""
    return read_table(spark, root, "card_payments").select(*S.CARD_COLUMNS, S.DELIVERY_ID, S.DELIVERED_AT)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_history").select(*S.CUSTOMER_COLUMNS)


def load_marks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_marks")


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches ``pattern`` (``*`` within a name), in whatever store it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path))


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """Whether a table written with dynamic partition overwrite holds a finished partition; Spark moves these
    into place when a write ends, so what a stopped write left behind doesn't count."""
    return path_exists(spark, f"{path}/{column}=*")
