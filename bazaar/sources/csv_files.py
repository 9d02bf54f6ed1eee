"""CSV feeds: read by position with an all-text schema, write with a header.

Null and empty string stay apart: an unquoted empty field reads as null and ``""`` as an empty
string, the convention of database CSV loaders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


# The parser hands an unquoted empty field over as the null token and ``""`` as the empty value;
# a token no feed contains keeps the two apart.
NULL_TOKEN = "\u0000<null>\u0000"

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_text_csv(spark: SparkSession, path: str, columns: list[str], mode: str = "FAILFAST") -> DataFrame:
    """Read CSV files by column position as nullable text, skipping the header line."""
    reader = spark.read.schema(text_schema(columns)).option("mode", mode).option("enforceSchema", "true")
    return reader.options(**READ_OPTIONS).csv(path)


def csv_writer(df: DataFrame, mode: str = "overwrite"):
    """A CSV writer with a header that keeps spaces, writes null as an empty field and an empty string as ``""``."""
    return df.write.mode(mode).options(**WRITE_OPTIONS)


def write_text_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    csv_writer(df, mode).csv(path)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with header and let Spark infer column types (exploration only)."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)
