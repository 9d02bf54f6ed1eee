"""Dense, repeatable surrogate keys without a one-partition window.

Rows are range-partitioned on a total order and sorted within partitions. A row's position in
its partition comes from ``monotonically_increasing_id`` (partition index in the upper bits),
and partition offsets come from a per-partition count, a table with one row per partition.
The ranged rows are stored (in the shared checkpoint folder) before they are counted and
numbered, so both uses read the same partitions even when an executor is lost, and no cache is
left behind. The order must be total (unique) for the ids to be repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import stored


_PID, _POS, _OFF = "_k_pid", "_k_pos", "_k_off"


def rank_lookup(df: DataFrame, order: list, id_col: str, base: int | Column = 0) -> DataFrame:
    """Add ``id_col`` = base + 1-based rank of each row in ``order``, for lookups whose size the business bounds
    (categories, malls, payment methods): one ordered window numbers them. Tables that grow with the feeds
    take ``assign_dense_ids``."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.withColumn(id_col, (_column(base) + rank).cast("bigint"))


def assign_dense_ids(df: DataFrame, order: list, id_col: str, base: int | Column = 0) -> DataFrame:
    """Add ``id_col`` = base + 1-based rank of each row in ``order``; no task gets more than its range of rows."""
    ranged = stored(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)), "ranked")
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFF))
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(id_col, (_column(base) + F.col(_OFF) + F.col(_POS) + 1).cast("bigint"))
        .drop(_PID, _POS, _OFF)
    )


def _column(value: int | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def next_id_base(existing: DataFrame, id_col: str) -> Column:
    """The larger of 0 and the largest existing id, as a scalar subquery: new ids continue after it."""
    return existing.agg(F.greatest(F.lit(0), F.max(id_col)).cast("bigint").alias("base")).scalar()


def number_rows(df: DataFrame, id_col: str, base: int = 0) -> DataFrame:
    """Distinct ids above ``base`` by task and row, with no order and no shuffle. Call it last before a write: the
    ids are those of the stored table, and a row computed again may get another one."""
    return df.withColumn(id_col, F.lit(base) + 1 + F.monotonically_increasing_id())


# Lookups of more rows than the first are matched by ``join_large``; keys of more rows than the second are frequent.
LARGE_LOOKUP, FREQUENT = 1_000_000, 100_000


def join_large(rows: DataFrame, lookup: DataFrame, keys: list[str], frequent: int = FREQUENT) -> DataFrame:
    """``rows`` left joined with a ``lookup`` that is too large to go to all tasks and holds each key once.

    Members with more than ``frequent`` rows are few and do go to all tasks, so no task gets all rows of a frequent key. The
    other rows shuffle once and are matched by hash: wide rows aren't sorted, which would spill them.
    """
    lookup = stored(lookup, "lookup")
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > frequent).drop("_n")
    often = stored(counts.join(lookup, keys, "left"), "frequent-keys")
    seldom = rows.join(F.broadcast(often.select(*keys)), keys, "left_anti")
    return seldom.join(lookup.hint("shuffle_hash"), keys, "left").unionByName(rows.join(F.broadcast(often), keys))


# Up to so many rows are simply grouped; up to so many repeated hashes (some 100 MB) go to all tasks.
SMALL_TABLE, FEW_REPEATS = 2_000_000, 3_000_000
HASHES_PER_TASK = 1_000_000


def repeats_apart(rows: DataFrame, keys: list[str], small: int | None = None, few: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: rows whose ``keys`` no other row has, and all others.

    Grouping a large table by wide keys holds and shuffles whole rows, though most have no equal. Here only hashes of the keys are
    grouped; the second part, which is left to group, holds the rows whose hash repeats. A table of at most ``small`` rows,
    or with more than ``few`` repeated hashes, goes to the second part as a whole.
    """
    none = rows.where(F.lit(False))
    total = rows.count()
    if total <= (SMALL_TABLE if small is None else small):
        return none, rows
    key_hash = F.xxhash64(*keys)
    # Most hashes differ, so tasks that grouped what they read would hold nearly all of it; the number of tasks grows instead.
    hashes = rows.select(key_hash.alias("_hash")).repartition(total // HASHES_PER_TASK + 1, "_hash")
    repeated = stored(hashes.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated-keys")
    if repeated.count() > (FEW_REPEATS if few is None else few):
        return none, rows
    same = key_hash == F.col("_hash")
    return rows.join(F.broadcast(repeated), same, "left_anti"), rows.join(F.broadcast(repeated), same, "left_semi")
