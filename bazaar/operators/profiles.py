"""Customer history dated by when shoppers were seen, so that a sale finds the attributes that held on its day.

The history of ``operators.customers`` is dated by loads: it says what the warehouse knew. This one is dated by card
sales, whatever the order in which they arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.functions.parsing import digits_age

ATTRIBUTES = ["customer_name", "customer_gender", "customer_age"]
PROFILE_COLUMNS = ["customer_id", *ATTRIBUTES, "start_dt", "end_dt", "is_active"]


def _known_text(c: str) -> Column:
    """The text without outer spaces, null if nothing is left."""
    return F.nullif(F.trim(c), F.lit(""))


def seen_profiles(valid_cards: DataFrame) -> DataFrame:
    """One row for each unbroken run of days on which a customer has the same name, gender and age.

    Each attribute holds the value seen latest by the end of a day; days before the first known value take that one, and
    a customer without any has n.a., or -1 for age. Of values seen in the same second the greatest counts. A customer's
    sales shrink to one row a day before they meet, so one who holds much of all sales is no burden.
    """
    at = F.hour("event_dt") * 3600 + F.minute("event_dt") * 60 + F.second("event_dt")
    age = digits_age("age")
    rows = valid_cards.select("customer_id", F.to_date("event_dt").alias("start_dt"), at.alias("at"), F.upper(_known_text("customer_name")).alias("customer_name"),
                              _known_text("gender").alias("customer_gender"), F.when(age >= 0, age).alias("customer_age"))
    seen = lambda c, when: F.max(F.when(F.col(c).isNotNull(), F.struct(when.alias("at"), F.col(c).alias("value"))))["value"]
    days = rows.groupBy("customer_id", "start_dt").agg(
        *(seen(c, F.col("at")).alias(c) for c in ATTRIBUTES), *(seen(c, -F.col("at")).alias(f"first_{c}") for c in ATTRIBUTES))

    in_order = Window.partitionBy("customer_id").orderBy("start_dt")
    so_far, whole = (in_order.rowsBetween(Window.unboundedPreceding, end) for end in (0, Window.unboundedFollowing))
    unknown = {"customer_name": F.lit(S.NA), "customer_gender": F.lit(S.NA), "customer_age": F.lit(-1).cast("smallint")}
    held = days.select("customer_id", "start_dt", *(F.coalesce(
        F.last(c, ignorenulls=True).over(so_far), F.first(f"first_{c}", ignorenulls=True).over(whole), unknown[c]).alias(c) for c in ATTRIBUTES))
    now = F.struct(*ATTRIBUTES)
    runs = held.withColumn("_same", now.eqNullSafe(F.lag(now).over(in_order))).where("not _same")
    following = F.lead("start_dt").over(in_order)
    return runs.withColumns({
        "end_dt": F.coalesce(following, F.lit(S.OPEN_END)), "is_active": F.when(following.isNull(), "Y").otherwise("N"),
    }).select(*PROFILE_COLUMNS)


def with_profile(sales: DataFrame, profiles: DataFrame, day: str) -> DataFrame:
    """``sales`` with the gender and age that held on their ``day``, from the profile of the same ``customer_id``.

    Days before the first profile take that one; customers without any have gender n.a. and age -1. Sales and profiles of
    a customer are read once in order of days and never paired, so ``sales`` should hold few rows for each customer and day.
    """
    gender_and_age = F.struct("customer_gender", "customer_age")
    starts = profiles.select("customer_id", F.col("start_dt").alias(day), gender_and_age.alias("_profile"), F.lit(0).alias("_order"))
    rows = starts.unionByName(sales.withColumn("_order", F.lit(1)), allowMissingColumns=True)
    in_order = Window.partitionBy("customer_id").orderBy(day, "_order")
    so_far, whole = (in_order.rowsBetween(Window.unboundedPreceding, end) for end in (0, Window.unboundedFollowing))
    profile = F.coalesce(F.last("_profile", ignorenulls=True).over(so_far), F.first("_profile", ignorenulls=True).over(whole))
    return rows.withColumn("_held", profile).where("_order = 1").select(
        *sales.columns, F.coalesce("_held.customer_gender", F.lit(S.NA)).alias("customer_gender"),
        F.coalesce("_held.customer_age", F.lit(-1)).cast("int").alias("customer_age"))
