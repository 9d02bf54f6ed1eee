"""Top-k per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list, k: int, spread_col: str, spread: int = 64,
                    position: str = "position") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), as ``position``.

    Each group is first cut into ``spread`` slices by a hash of ``spread_col``; a slice keeps its own
    top k, so the final ranking per group sees at most ``spread * k`` rows even for a hot group.
    """
    slice_col = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spread))
    pre = df.withColumn("_slice", slice_col).withColumn("_r", F.row_number().over(
        Window.partitionBy(*group_cols, "_slice").orderBy(*order))).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(position, F.row_number().over(w2)).filter(F.col(position) <= k).drop("_slice", "_r")
