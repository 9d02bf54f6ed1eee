"""Customer history where a key holds two active rows, and ids of new members."""

import datetime as dt

import pytest

from bazaar import schemas as S
from bazaar.operators import customers as C
from bazaar.operators.keys import assign_dense_ids, next_id_base, number_rows, rank_lookup

CANDIDATES = ("customer_src_id string, source_system string, source_entity string, batch_id int, run_dt date, "
              "name string, gender string, age smallint")
HISTORY = ("customer_id bigint, customer_src_id string, customer_name string, customer_gender string, customer_age smallint, "
           "start_dt date, end_dt date, is_active string, insert_dt date, source_system string, source_entity string")


def _version(key_id, code, name, start):
    return key_id, code, name, "Female", 30, start, dt.date(9999, 12, 31), "Y", start, S.WORK_SYSTEM, S.WORK_ENTITY


@pytest.mark.parametrize("columnwise, lag", [(False, 0), (True, 3)])
def test_an_unchanged_customer_keeps_one_active_version(spark, columnwise, lag):
    early, late, run = dt.date(2021, 1, 1), dt.date(2021, 5, 1), dt.date(2022, 1, 10)
    history = spark.createDataFrame([
        _version(1, "C1", "ANA", early), _version(1, "C1", "ANA B", late),  # loaded twice before
        _version(2, "C2", "EVE", early), _version(2, "C2", "EVE B", late)], HISTORY)
    same = ("C1", S.WORK_SYSTEM, S.WORK_ENTITY, 1, run, "ANA B", "Female", 30)
    rows = C.customer_versions(history, spark.createDataFrame([same], CANDIDATES), columnwise, lag).versions.collect()
    assert len(rows) == 4
    active = {(r.customer_src_id, r.customer_name) for r in rows if r.is_active == "Y"}
    assert active == {("C1", "ANA B"), ("C2", "EVE"), ("C2", "EVE B")}  # C2 had no rows in the feed
    closed = next(r for r in rows if r.customer_name == "ANA")
    assert closed.end_dt == run - dt.timedelta(days=lag) and closed.close_batch == 1


def test_a_new_version_takes_the_id_of_the_active_one(spark):
    early, late, run = dt.date(2021, 1, 1), dt.date(2021, 5, 1), dt.date(2022, 1, 10)
    closed = lambda row: (*row[:6], late, "N", *row[8:])
    history = spark.createDataFrame([
        closed(_version(9, "C1", "ANA", early)), _version(3, "C1", "ANA B", late),
        closed(_version(8, "C2", "EVE", early)), closed(_version(4, "C2", "EVE B", late))], HISTORY)
    new = [(code, S.WORK_SYSTEM, S.WORK_ENTITY, 1, run, "NEW", "Female", 30) for code in ("C1", "C2", "C3")]
    versions = C.customer_versions(history, spark.createDataFrame(new, CANDIDATES)).versions
    assert {r.customer_src_id: r.customer_id for r in versions.where("customer_name = 'NEW'").collect()} == {"C1": 3, "C2": 4, "C3": 10}
    assert {r.customer_src_id: r.customer_id for r in C.current_ids(versions).collect()} == {"C1": 3, "C2": 4, "C3": 10}


def test_ids_continue_after_the_largest_one(spark):
    existing = spark.createDataFrame([(-1,), (7,)], "id bigint")
    new = spark.createDataFrame([(c,) for c in "dbca"], "k string").repartition(3)
    for number in (rank_lookup, assign_dense_ids):
        got = number(new, ["k"], "id", next_id_base(existing, "id")).collect()
        assert sorted((r.k, r.id) for r in got) == [("a", 8), ("b", 9), ("c", 10), ("d", 11)]
    assert next_id_base(existing.filter("id > 7"), "id") is not None
    ids = [r.id for r in number_rows(new, "id", 7).collect()]
    assert len(set(ids)) == 4 and min(ids) > 7


def test_ids_of_an_empty_table_start_at_one(spark):
    none = spark.createDataFrame([], "id bigint")
    new = spark.createDataFrame([("a",)], "k string")
    assert rank_lookup(new, ["k"], "id", next_id_base(none, "id")).first().id == 1
    assert assign_dense_ids(new.filter("k = 'z'"), ["k"], "id").count() == 0
