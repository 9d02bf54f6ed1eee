"""Customer history by day seen, conformed members and forecasts."""

import datetime as dt

from pyspark.sql import functions as F

from bazaar.operators.forecasts import forecast_weeks
from bazaar.operators.members import conformed_members
from bazaar.operators.profiles import seen_profiles, with_profile
from bazaar.plans import shoppers
from tests.compare import data_root

OPEN = dt.date(9999, 12, 31)


def day(n: int) -> dt.date:
    return dt.date(2023, 3, n)


def seen(code, n, name, gender, age, hour=10):
    return code, dt.datetime(2023, 3, n, hour), name, gender, age


# made-up customers, not in order of time
CARDS = [seen("C1", 5, "ana b", "Female", "30"), seen("C1", 1, None, " ", None), seen("C1", 3, " Ana ", None, "29"), seen("C1", 5, "ANA A", None, "030"),
         seen("C1", 7, "  ", None, "thirty"), seen("C1", 9, "ANA", None, "30", 8), seen("C1", 9, "ANA B", None, "99999", 9), seen("C2", 4, None, None, "-1")]


def test_each_value_holds_until_another_is_seen(spark):
    cards = spark.createDataFrame(CARDS, "customer_id string, event_dt timestamp_ntz, customer_name string, gender string, age string")
    profiles = seen_profiles(cards)
    assert sorted(map(tuple, profiles.collect())) == [
        ("C1", "ANA", "Female", 29, day(1), day(5), "N"), ("C1", "ANA B", "Female", 30, day(5), OPEN, "Y"), ("C2", "n.a.", "n.a.", -1, day(4), OPEN, "Y")]
    sales = spark.createDataFrame([("C1", dt.date(2022, 1, 1), 1), ("C1", day(4), 2), ("C1", day(5), 3), ("C3", day(5), 4)], "customer_id string, on date, n int")
    got = with_profile(sales, profiles, "on").select("n", "customer_gender", "customer_age").collect()
    assert sorted(map(tuple, got)) == [(1, "Female", 29), (2, "Female", 29), (3, "Female", 30), (4, "n.a.", -1)]


def test_spellings_become_one_member(spark):
    rows = lambda *texts: spark.createDataFrame([(t,) for t in texts], "mall string")
    got = conformed_members({"A": (rows("Lale Park", "LALE PARK ", "LALE PARK ", None), {"store": "mall"}),
                             "B": (rows("Lale Park", "lale  park", "lale park"), {"store": "mall"})}).collect()
    assert sorted(map(tuple, got)) == [
        ("store", "A", "LALE PARK ", "LALE PARK", 2), ("store", "A", "Lale Park", "LALE PARK", 1), ("store", "A", "n.a.", "n.a.", 1),
        ("store", "B", "Lale Park", "LALE PARK", 1), ("store", "B", "lale  park", "lale  park", 1), ("store", "B", "lale park", "LALE PARK", 1)]


def daily(spark, days: int, extra: int = 0):
    """One sale a day up to a Sunday, three in December, and some more on the last day."""
    on = F.date_sub(F.lit(dt.date(2023, 12, 31)), F.col("id").cast("int"))
    times = F.when(F.month(on) == 12, 3).otherwise(1) + F.when(F.col("id") == 0, extra).otherwise(0)
    return spark.range(days).select(F.lit("M").alias("mall"), on.cast("timestamp_ntz").alias("event_dt"), F.explode(F.array_repeat(F.lit(1), times)))


def test_a_season_starts_again_on_its_date(spark):
    got = {r.week_start: r for r in forecast_weeks(daily(spark, 1000), "mall").collect()}
    assert len(got) == 8 and max(got) == dt.date(2023, 12, 25)
    assert all(abs(r.forecast - r.sales) < 0.2 for r in got.values())  # the week of 27 November holds three days of December
    assert (got[dt.date(2023, 11, 27)].sales, got[dt.date(2023, 11, 27)].last_year) == (13, 15)


def test_held_out_sales_change_no_forecast(spark):
    forecasts = [sorted((r.week_start, r.forecast) for r in forecast_weeks(daily(spark, 1000, extra), "mall").collect()) for extra in (0, 50)]
    assert forecasts[0] == forecasts[1]


def test_short_histories_give_averages_and_empty_ones_nothing(spark):
    short = forecast_weeks(daily(spark, 100), "mall").collect()
    assert len(short) == 8 and all(abs(r.forecast - 7) < 1e-9 for r in short)
    assert forecast_weeks(daily(spark, 0), "mall").isEmpty()


def test_forecasts_beat_last_year(spark):
    error = lambda c: F.sum(F.abs(F.col(c) - F.col("sales")))
    learned, repeated = shoppers.forecast_mall_sales(spark, data_root("sf0.01")).agg(error("forecast"), error("last_year")).first()
    assert learned <= 0.95 * repeated
