"""Calendar columns of the day dimension, as expressions over a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column) -> list[Column]:
    """The 27 day-dimension columns for date ``d``, in table order."""
    wd = F.weekday(d)  # 0 = Monday
    q_start = F.trunc(d, "quarter")
    return [
        d.alias("event_dt"),
        (F.unix_date(d).cast("bigint") * F.lit(86400)).alias("epoch"),
        F.date_format(d, "EEEE").alias("day_name"),
        (wd + 1).alias("day_of_week"),
        (wd >= 5).alias("is_weekend"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.datediff(d, q_start) + 1).alias("day_of_quarter"),
        F.dayofyear(d).alias("day_of_year"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.format_string("%d-W%02d-%d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d), wd + 1).alias(
            "week_of_year_iso"
        ),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_cut"),
        F.quarter(d).alias("quarter"),
        # Quarter names, first to fourth.
        F.element_at(F.array(*[F.lit(x) for x in ("First", "Second", "Third", "Fourth")]), F.quarter(d)).alias(
            "quarter_name"
        ),
        F.year(d).alias("year_actual"),
        F.date_sub(d, wd).alias("first_day_of_week"),
        F.date_add(d, 6 - wd).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        q_start.alias("first_day_of_quarter"),
        F.date_sub(F.add_months(q_start, 3), 1).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.date_format(d, "MMddyyyy").alias("mmddyyyy"),
    ]


def half_year_label(d) -> Column:
    """``YYYY_01`` for January-June, ``YYYY_07`` for July-December."""
    d = F.col(d) if isinstance(d, str) else d
    return F.format_string("%d_%02d", F.year(d), F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(7)))
