"""Physical plans of the feed-sized report paths stay JVM-side, join by keys and prune columns."""

import pytest

from bazaar.plans import reports
from tests.compare import data_root

BAD = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [reports.daily_store_sales, reports.reconcile_card_invoice, reports.top_customers_by_mall,
                                 reports.payment_mix_by_mall, reports.late_rows_per_delivery])
def test_report_plans_have_no_python_or_pairwise_joins(spark, capsys, job):
    plan = _plan(job(spark, data_root("sf0.001")), capsys)
    assert not [b for b in BAD if b in plan], plan


def test_approx_report_reads_only_needed_columns(spark, capsys):
    plan = _plan(reports.approx_distinct_customers_by_mall(spark, data_root("sf0.001")), capsys)
    scan = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scan and all("customer_id" in s and "shopping_mall" in s and "category" not in s for s in scan), scan
    assert "IsNotNull(customer_id)" in plan and "IsNotNull(shopping_mall)" in plan


def test_history_filter_is_pushed_to_the_staging_scan(spark, capsys, tmp_path):
    from bazaar import schemas as S
    from bazaar.operators import staging as ST
    from bazaar.sources import tables as T

    feed = T.card_feed(spark, data_root("sf0.001"))
    path = str(tmp_path / "staging_cards")
    ST.with_sale_day(ST.stage_all(feed, S.CARD_COLUMNS)).sortWithinPartitions(ST.SALE_DAY).write.parquet(path)
    delivery = feed.filter("delivery_id = 13")
    kept = ST.history_that_can_match(spark.read.parquet(path), delivery)
    plan = _plan(kept, capsys)
    assert "PushedFilters" in plan and "In(sale_day" in plan, plan


def test_fact_plan_broadcasts_lookups_and_reads_sales_once(spark, capsys):
    from bazaar.plans.replay import Warehouse

    plan = _plan(Warehouse.of(spark, data_root("sf0.001")).fact, capsys)
    assert not [b for b in BAD if b in plan]
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line]
    assert len(shuffles) <= 2, shuffles
    assert plan.count("BroadcastHashJoin") >= 5
