"""Weekly forecasts of sales from the calendar pattern of earlier years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_SALES = dt.date(1970, 1, 1)


def forecast_weeks(sales: DataFrame, group: str, weeks: int = 8) -> DataFrame:
    """Hold out the last ``weeks`` weeks of ``sales`` (``group`` and event_dt) and forecast them from all earlier ones.

    A group is expected to sell as much as in the year before the held-out weeks, spread over the calendar as sales of all
    groups were in the whole years so far. Calendar dates are compared, not week numbers, so a season that starts on a fixed
    date starts on it again. With less than a year of sales, every week gets the average. One row for each held-out week
    and group with an earlier sale: ``sales`` then, ``last_year`` (364 days before) and ``forecast``.
    """
    days = sales.groupBy(group, F.to_date("event_dt").alias("day")).agg(F.count("*").alias("n"))
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = span["first"] or NO_SALES, span["last"] or NO_SALES
    start = last - dt.timedelta(days=last.weekday() + 7 * (weeks - 1))
    whole_years = start.year - first.year - ((start.month, start.day) < (first.month, first.day))

    week = lambda day: F.trunc(day, "week").alias("week_start")
    earlier = days.where(F.col("day") < F.lit(start)).withColumn("years_ago", F.ceil(F.months_between(F.lit(start), "day") / 12).cast("int"))
    held_out = F.explode(F.array(*(F.lit(start + dt.timedelta(days=7 * i)) for i in range(weeks)))).alias("week_start")
    level = earlier.groupBy(group).agg(F.coalesce(F.sum(F.when(F.col("years_ago") == 1, F.col("n"))), F.lit(0)).alias("level")).select(group, "level", held_out)
    if whole_years >= 1:
        year = earlier.where(F.col("years_ago") <= whole_years)
        total = year.agg(F.sum("n").alias("total"))
        share = year.groupBy(week(F.add_months("day", F.col("years_ago") * 12))).agg(F.sum("n").alias("n")).join(
            F.broadcast(total)).select("week_start", (F.col("n") / F.col("total")).alias("share"))  # one total
    else:
        share = level.select("week_start").distinct().withColumn("share", F.lit(7 / max(7, (start - first).days)))

    in_week = days.groupBy(group, week("day")).agg(F.sum("n").alias("sales"))
    year_before = in_week.select(group, F.date_add("week_start", 364).alias("week_start"), F.col("sales").alias("last_year"))
    keys = [group, "week_start"]
    found = level.join(share, "week_start", "left").join(in_week, keys, "left").join(year_before, keys, "left")
    none = F.lit(0).cast("bigint")
    return found.select(*keys, F.coalesce("sales", none).alias("sales"), F.coalesce("last_year", none).alias("last_year"),
                        (F.col("level") * F.coalesce("share", F.lit(0.0))).alias("forecast"))
