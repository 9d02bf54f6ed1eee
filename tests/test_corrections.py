"""Newer invoice versions, deliveries taken back and erased customers."""

import datetime as dt

from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.operators import erasure as E
from bazaar.operators.staging import stage_delivery

AT = dt.datetime(2024, 1, 1)
LINE = dict(invoice_no="I1", customer_id="C1", category="Toys", payment_method="Cash", coupon_id=None, discount="0", quantity="2", price="12.50", costs="1",
            revenue="1", timestamp="2023-05-01 10:00:00", shopping_mall="M", district=None, lat=None, long=None, company_name=None, customer_rating=None, discount_size=None)
FEED = ", ".join(f"`{c}` string" for c in S.INVOICE_COLUMNS) + ", delivery_id int, delivered_at timestamp"


def feed(spark, *rows):
    return spark.createDataFrame([tuple({**LINE, **row}[c] for c in S.INVOICE_COLUMNS) + (delivery, AT) for delivery, row in rows], FEED)


# made-up customers
CARDS = [("C1", "Female", "30", "Credit Card", "5", "M", "2020-01-01 10:00:00", "ANA"), ("C1", "Female", "31", "Credit Card", "x", "M", "2023-01-01 10:00:00", "ANA"),
         ("C2", "Male", "40", "Credit Card", "5", "M", "2023-01-01 10:00:00", "BEN")]


def test_erased_values_do_not_come_back(spark):
    cards = spark.createDataFrame(CARDS, ", ".join(f"`{c}` string" for c in S.CARD_COLUMNS))
    erased = spark.createDataFrame([("C1", dt.datetime(2021, 1, 1))], "customer_id string, cutoff timestamp_ntz")
    staged = E.erase_cards(cards, erased)
    assert sorted((r.customer_id, r.customer_name, r.gender, r.age) for r in staged.collect()) == [
        ("C1", None, None, None), ("C1", None, None, None), ("C2", "BEN", "Male", "40")]
    again = E.erase_cards(cards, erased).select("*", F.lit(9).alias("delivery_id"), F.lit(AT).alias("delivered_at"))
    assert stage_delivery(staged, again, S.CARD_COLUMNS).isEmpty()
    back = spark.createDataFrame([("C1", "Female", "34", "Credit Card", "5", "M", "2023-06-01 10:00:00", "ANA")], cards.schema)
    assert E.erase_cards(back, erased).first().customer_name == "ANA"
