"""Operator laws on small hand-built rows (made-up values, including odd ones)."""

import datetime as dt

from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.functions.parsing import strict_timestamp, utc_date
from bazaar.operators import customers as C
from bazaar.operators import keys as K
from bazaar.operators import prepare as P
from bazaar.operators import staging as ST
from bazaar.operators import validation as V
from bazaar.operators.keys import assign_dense_ids

UTC = dt.timezone.utc


def _feed(spark, rows):
    cols = ", ".join(f"{c} string" for c in S.CARD_COLUMNS)
    return spark.createDataFrame(rows, f"{cols}, delivery_id int, delivered_at timestamp")


def _card(cid, ts, name, k, gender="Female", age="28", amount="10.00", mall="Mall A"):
    return (cid, gender, age, "Credit Card", amount, mall, ts, name, k, dt.datetime(2024, 1, 7 + k, 1, 30, tzinfo=UTC))


def test_staging_all_at_once_equals_one_by_one(spark):
    rows = [
        _card("C1", "2021-01-03 08:05:30", "ANA", 1), _card("C1", "2021-01-03 08:05:30", "ANA", 1),
        _card("C2", "2021-01-04 09:00:00", None, 1), _card("C2", "2021-01-04 09:00:00", "", 2),
        _card("C1", "2021-01-03 08:05:30", "ANA", 3), _card(None, None, None, 3),
    ]
    feed = _feed(spark, rows)
    once = ST.stage_all(feed, S.CARD_COLUMNS)
    staged = None
    for k in (1, 2, 3):
        d = feed.filter(F.col("delivery_id") == k)
        new = ST.stage_all(d, S.CARD_COLUMNS) if staged is None else ST.stage_delivery(staged, d, S.CARD_COLUMNS)
        staged = new if staged is None else staged.unionByName(new)
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    assert sorted(map(tuple, once.collect()), key=key) == sorted(map(tuple, staged.collect()), key=key)
    assert once.count() == 4  # null name and empty name stay apart; the all-null row is a row too
    replay = ST.stage_delivery(staged, feed, S.CARD_COLUMNS)
    assert replay.count() == 0


def test_only_rows_with_an_equal_are_left_to_group(spark, monkeypatch):
    feed = _feed(spark, [_card("C1", "2021-01-03 08:05:30", "ANA", 1), _card("C1", "2021-01-03 08:05:30", "ANA", 3),
                         _card("C2", "2021-01-04 09:00:00", None, 1), _card("C2", "2021-01-04 09:00:00", "", 2), _card(None, None, None, 3)])
    small = {tuple(map(str, r)) for r in ST.stage_all(feed, S.CARD_COLUMNS).collect()}
    monkeypatch.setattr(K, "SMALL_TABLE", 0)
    alone, repeated = K.repeats_apart(feed, S.CARD_COLUMNS)
    assert (alone.count(), repeated.count()) == (3, 2)
    assert {tuple(map(str, r)) for r in ST.stage_all(feed, S.CARD_COLUMNS).collect()} == small and len(small) == 4
    alone, repeated = K.repeats_apart(feed, S.CARD_COLUMNS, few=0)
    assert (alone.count(), repeated.count()) == (0, 5)


def test_distinct_rows_of_a_large_feed_hold_each_row_once(spark, monkeypatch):
    monkeypatch.setattr(K, "SMALL_TABLE", 0)
    feed = _feed(spark, [_card("C1", "2021-01-03 08:05:30", "ANA", 1), _card("C1", "2021-01-03 08:05:30", "ANA", 2),
                         _card("C1", "2021-01-03 08:05:30", None, 2), _card("C2", "2021-01-04 09:00:00", None, 1)])
    assert P.distinct_rows(feed, S.CARD_COLUMNS).count() == 3
    assert {(r.customer_id, r.customer_name) for r in P.dedupe_keep_last(feed).collect()} == {("C1", "ANA"), ("C2", None)}


def test_strict_timestamp_rejects_impossible_and_malformed_times(spark):
    df = spark.createDataFrame(
        [("2023-02-28 23:59:59",), ("2023-02-29 10:00:00",), ("2022/13/45 25:00",), ("n/a",), ("",), (None,),
         ("2023-01-02 10:00:60",), ("13/07/2023 10:00:00",)], "t string")
    got = [r[0] for r in df.select(strict_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2023, 2, 28, 23, 59, 59)
    assert got[1:] == [None] * 7


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 13, 23, 30, tzinfo=UTC),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 13)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_invoice_checks_report_first_failure(spark):
    base = dict(invoice_no="I1", customer_id="C1", category=None, payment_method="Cash", coupon_id="-1", discount="0.00",
                quantity="2", price="12.5", costs="1.00", revenue="-3.10", timestamp="2021-01-03 08:05:30",
                shopping_mall="Mall A", district=None, lat="41.0", long=None, company_name="Acme",
                customer_rating="-1", discount_size="0%")
    variants = [
        ({}, None), ({"quantity": "abc"}, "quantity"), ({"quantity": "2.0"}, "quantity"), ({"quantity": "0"}, "quantity"),
        ({"quantity": "32768"}, "quantity"), ({"timestamp": "n/a", "quantity": "abc"}, "timestamp"),
        ({"price": "1.234"}, "price"), ({"revenue": "--1"}, "revenue"), ({"long": "x"}, "lat"),
        ({"customer_id": None, "shopping_mall": None}, "customer_id"),
    ]
    rows = [tuple({**base, **v}[c] for c in S.INVOICE_COLUMNS) + (1,) for v, _ in variants]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in S.INVOICE_COLUMNS) + ", batch_id int")
    got = [r["reason"] for r in V.check_rows(df, V.invoice_checks()).collect()]
    assert got == [r for _, r in variants]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    a = assign_dense_ids(df.repartition(3), ["k"], "id", base=10)
    b = assign_dense_ids(df.repartition(11), ["k"], "id", base=10)
    ra = dict(map(tuple, a.select("k", "id").collect()))
    rb = dict(map(tuple, b.select("k", "id").collect()))
    assert ra == rb
    assert sorted(ra.values()) == list(range(11, 5011))
    assert ra[min(ra)] == 11


HISTORY_DDL = ("customer_id bigint, customer_src_id string, customer_name string, customer_gender string, "
               "customer_age smallint, start_dt date, end_dt date, is_active string, insert_dt date, "
               "source_system string, source_entity string")


def _versions(spark, history_rows, card_rows, columnwise=False, lag=0):
    hist = spark.createDataFrame(history_rows, HISTORY_DDL)
    cards = _feed(spark, card_rows)
    staged = ST.stage_all(cards, S.CARD_COLUMNS)
    valid = V.typed_cards(V.check_rows(staged, V.card_checks()))
    h = C.customer_versions(hist, C.card_candidates(valid), columnwise=columnwise, lag_days=lag)
    return sorted(h.table().collect(), key=lambda r: (r.customer_src_id, r.start_dt, r.end_dt)), h


def test_scd2_opens_closes_and_updates_in_place(spark):
    d = dt.date
    unknown = (-1, "n.a.", "n.a.", "n.a.", -1, d(1900, 1, 1), d(9999, 12, 31), "Y", d(1900, 1, 1), "MANUAL", "MANUAL")
    old = (7, "C3", "N.A.", "Male", 41, d(2023, 1, 1), d(9999, 12, 31), "Y", d(2023, 1, 1), "BL_CL", "WRK_CUSTOMERS")
    cards = [
        _card("C3", "2021-07-01 08:00:00", None, 1, gender="Male", age="41"),      # D1: n.a. differs from N.A. -> close/open
        _card("C3", "2022-01-16 10:00:00", "NAME THREE", 2, gender="Male", age="41"),  # D2: named -> close/open
        _card("C9", "2022-01-16 10:00:00", "NINE", 2, age="28.0"),                  # new customer, age unknown
        _card("C9", "2022-01-17 10:00:00", "NINE B", 2, age="28"),                  # same run: the later row wins
    ]
    rows, h = _versions(spark, [unknown, old], cards)
    c3 = [r for r in rows if r.customer_src_id == "C3"]
    assert [(r.customer_name, r.start_dt, r.end_dt, r.is_active) for r in c3] == [
        ("N.A.", d(2023, 1, 1), d(2024, 1, 8), "N"),
        ("n.a.", d(2024, 1, 8), d(2024, 1, 9), "N"),
        ("NAME THREE", d(2024, 1, 9), d(9999, 12, 31), "Y"),
    ]
    assert {r.customer_id for r in c3} == {7}
    c9 = [r for r in rows if r.customer_src_id == "C9"]
    assert [(r.customer_id, r.customer_name, r.customer_age, r.is_active) for r in c9] == [(8, "NINE B", 28, "Y")]
    opened = {r.batch_id: r.versions_opened for r in h.opened_per_batch().collect()}
    assert opened == {1: 1, 2: 2}


def test_scd2_same_day_change_updates_in_place(spark):
    same_day = [
        _card("C5", "2021-01-01 09:00:00", "A", 1, age="30"),
        ("C5", "Female", "30", "Credit Card", "1.00", "Mall A", "2021-01-02 09:00:00", "B", 2,
         dt.datetime(2024, 1, 8, 13, 30, tzinfo=UTC)),
    ]
    rows, h = _versions(spark, [], same_day)
    assert [(r.customer_name, r.start_dt, r.is_active) for r in rows] == [("B", dt.date(2024, 1, 8), "Y")]
    assert {r.batch_id: r.versions_opened for r in h.opened_per_batch().collect()} == {1: 1}


def test_columnwise_history_ignores_missing_names_and_backdates(spark):
    d = dt.date
    old = (4, "C4", "ANA", "Female", 28, d(2023, 1, 1), d(9999, 12, 31), "Y", d(2023, 1, 1), "BL_CL", "WRK_CUSTOMERS")
    cards = [_card("C4", "2021-01-01 09:00:00", None, 1), _card("C4", "2021-01-02 09:00:00", None, 2, age="29")]
    rows, _ = _versions(spark, [old], cards, columnwise=True, lag=3)
    assert [(r.customer_name, r.customer_age, r.start_dt, r.end_dt, r.is_active) for r in rows] == [
        ("ANA", 28, d(2023, 1, 1), d(2024, 1, 6), "N"),
        ("n.a.", 29, d(2024, 1, 6), d(9999, 12, 31), "Y"),
    ]


def test_history_filter_keeps_every_row_that_can_match(spark):
    rows = [
        _card("C1", "2021-01-03 08:05:30", "ANA", 1), _card("C2", "2021-02-03 08:05:30", "B", 1),
        _card("C3", None, "C", 1), _card("C4", "n/a", "D", 1),
    ]
    staged = ST.with_sale_day(ST.stage_all(_feed(spark, rows), S.CARD_COLUMNS))
    delivery = _feed(spark, [_card("C1", "2021-01-03 08:05:30", "ANA", 2), _card("C3", None, "C", 2),
                             _card("C9", "n/a", "Z", 2)])
    kept = ST.history_that_can_match(staged, delivery)
    assert sorted(r.customer_id for r in kept.collect()) == ["C1", "C3", "C4"]
    new = ST.stage_delivery(kept, delivery, S.CARD_COLUMNS)
    assert [r.customer_id for r in new.collect()] == ["C9"]


def test_a_delivery_of_any_size_stages_only_new_rows(spark):
    columns = ", ".join(f"`{c}` string" for c in ("a", "timestamp")) + f", {S.DELIVERY_ID} int, {S.DELIVERED_AT} timestamp"
    at = dt.datetime(2024, 1, 8)
    staged = spark.createDataFrame([("x", None, 1, at), (None, "t", 1, at), ("z", "t", 1, at)], columns)
    delivery = spark.createDataFrame([("x", None, 2, at), (None, "t", 2, at), (None, None, 2, at), ("t", None, 2, at)], columns)
    for small in (0, 100):
        new = ST.stage_delivery(staged, delivery, ["a", "timestamp"], small=small)
        assert {(r.a, r.timestamp, r.batch_id) for r in new.collect()} == {(None, None, 2), ("t", None, 2)}


def test_large_lookup_matches_like_a_left_join_without_sorting_rows(spark):
    # made-up codes: one frequent with a member, one frequent without, the rest seldom, one of them unknown
    codes = ["walk-in"] * 30 + ["unknown"] * 30 + [f"c{i}" for i in range(10)] + ["new", None]
    rows = spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "code string, sale int")
    members = spark.createDataFrame([("walk-in", 1), *((f"c{i}", 10 + i) for i in range(12))], "code string, id int")
    joined = K.join_large(rows, members, ["code"], frequent=20)
    assert sorted(joined.collect(), key=lambda r: r["sale"]) == sorted(rows.join(members, "code", "left").collect(), key=lambda r: r["sale"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_tasks_that_look_for_repeats_hold_a_bounded_number_of_hashes(spark, monkeypatch):
    monkeypatch.setattr(K, "HASHES_PER_TASK", 100)
    tasks = []
    monkeypatch.setattr(K, "stored", lambda df, name: tasks.append(df.rdd.getNumPartitions()) or df)
    rows = spark.range(1000).selectExpr("id % 990 as id")
    alone, repeated = K.repeats_apart(rows, ["id"], small=10)
    assert tasks == [11] and (alone.count(), repeated.count()) == (980, 20)
