"""Two small deliveries, made up for the test, through the whole incremental load."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.operators import staging as ST

UTC = dt.timezone.utc
FIRST, SECOND = dt.datetime(2022, 3, 1, 6, tzinfo=UTC), dt.datetime(2022, 3, 2, 6, tzinfo=UTC)


def _invoice(number, customer, category, price, delivery, arrived):
    values = dict.fromkeys(S.INVOICE_COLUMNS)
    values |= {"invoice_no": number, "customer_id": customer, "category": category, "payment_method": "Cash", "coupon_id": "-1",
               "discount": "0", "quantity": "2", "price": price, "costs": "1.00", "revenue": "3.00",
               "timestamp": "2022-02-03 10:15:00", "shopping_mall": "Kanyon", "district": "Sisli", "lat": "41.1",
               "long": "29.0", "company_name": "One", "discount_size": "0%"}
    return *(values[c] for c in S.INVOICE_COLUMNS), delivery, arrived


def _card(customer, name, amount, delivery, arrived):
    values = {"customer_id": customer, "gender": "Female", "age": "30", "payment_method": "Credit Card", "payment_amount": amount,
              "shopping_mall": "Kanyon", "timestamp": "2022-02-03 11:00:00", "customer_name": name}
    return *(values[c] for c in S.CARD_COLUMNS), delivery, arrived


def _feed(spark, columns, rows):
    ddl = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame(rows, f"{ddl}, {S.DELIVERY_ID} int, {S.DELIVERED_AT} timestamp")


def test_staged_rows_with_and_without_a_stored_hash_are_not_staged_again(spark):
    rows = [_invoice(f"I{i}", "C1", None, "5.00", 1, FIRST) for i in range(4)]
    staged = ST.with_row_hash(_feed(spark, S.INVOICE_COLUMNS, rows[:3]), S.INVOICE_COLUMNS).withColumn(
        "row_hash", F.when(F.col("invoice_no") != "I0", F.col("row_hash")))
    new = ST.stage_delivery(staged, _feed(spark, S.INVOICE_COLUMNS, rows), S.INVOICE_COLUMNS)
    assert [r.invoice_no for r in new.collect()] == ["I3"]
