"""Helpers shared by the operators: tables kept in the shared folder, row positions, Arrow streams."""

from __future__ import annotations

import contextlib
import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir, scratch_dir


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back, so that it is computed once."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def briefly_kept(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``kept``, for use inside a ``with`` block: the files written here go at its end."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def positions(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add the 0-based position of each row in ``order``, which must be total.

    Rows are range-partitioned and numbered within partitions; partitions count once, and only
    one row for each partition goes into the running total.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    pid = F.spark_partition_id()
    ranged = (
        df.repartitionByRange(partitions(spark), *order).sortWithinPartitions(*order)
        .withColumns({"_part": pid, "_at": F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)})
        .checkpoint()
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return ranged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_before") + F.col("_at")).drop(
        "_part", "_at", "_before")


def by_row(df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str, rows: int = 4096) -> DataFrame:
    """Apply a function to each row's values; it yields any number of output tuples.

    Rows go to Python and back as Arrow batches of at most about ``rows`` output rows.
    """
    names = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                out.extend(function(*row))
                if len(out) >= rows:
                    yield record_batch(out, arrow)
                    out = []
        if out:
            yield record_batch(out, arrow)

    return df.mapInArrow(run, schema)


def by_run(df: DataFrame, function: Callable[[object, Iterator[tuple]], Iterable[tuple]], schema: str, rows: int = 4096) -> DataFrame:
    """Apply a function to each run of neighbouring rows that share the first column.

    It gets that value and the rows, which it may read one by one, and yields output tuples. The partitions of ``df``
    must be sorted by the first column, and a value must not stand in two of them.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (row for batch in batches for part in _slices(batch, rows) for row in zip(*(c.to_pylist() for c in part.columns)))
        results = itertools.chain.from_iterable(function(key, run) for key, run in itertools.groupby(values, lambda row: row[0]))
        while out := list(itertools.islice(results, rows)):
            yield record_batch(out, arrow)

    return df.mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)
