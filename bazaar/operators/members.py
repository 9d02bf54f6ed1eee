"""One name for each member that the feeds spell in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.operators.audits import union_all


def conformed_members(feeds: dict[str, tuple[DataFrame, dict[str, str]]]) -> DataFrame:
    """A crosswalk: entity, feed, source_text, conformed_name and the rows of the feed that hold the text.

    ``feeds`` gives the rows of each feed and its column for each entity. Texts are one member if they differ only in case
    and outer spaces. It is named by its spelling with the most rows over all feeds, then by the first in order.
    """
    counts = union_all([rows.select(F.explode(F.array(*(
        F.struct(F.lit(entity).alias("entity"), F.coalesce(c, F.lit(S.NA)).alias("source_text")) for entity, c in columns.items()))).alias("at")).groupBy(
        "at.entity", F.lit(feed).alias("feed"), "at.source_text").agg(F.count("*").alias("rows")) for feed, (rows, columns) in feeds.items()])
    spelled = counts.withColumn("spelling", F.trim("source_text")).withColumn("member", F.lower("spelling"))
    names = spelled.groupBy("entity", "member", "spelling").agg(F.sum("rows").alias("n")).groupBy("entity", "member").agg(
        F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("conformed_name"))
    return spelled.join(names, ["entity", "member"]).select("entity", "feed", "source_text", "conformed_name", "rows")
