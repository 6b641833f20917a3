"""What separates ledger and report, and what changed after the run date, against DuckDB and by their laws."""

from __future__ import annotations

import pytest
from conftest import data_root
from helpers import assert_same_rows, rows_of
from pyspark.sql import functions as F

from fleetledger.plans import bridge, reports


@pytest.mark.parametrize("job, sql", [(bridge.ledger_report_bridge, bridge.LEDGER_REPORT_BRIDGE_SQL),
                                      (bridge.lessor_cost_rate, bridge.LESSOR_COST_RATE_SQL)])
def test_jobs_equal_their_statements(spark, duck, job, sql):
    root = data_root("sf0.01")
    assert_same_rows(job(spark, root), duck(root), sql)


def test_reported_amount_is_that_of_the_trend(spark):
    root = data_root("sf0.01")
    period = ["fiscal_year", "fiscal_period"]
    reported = bridge.ledger_report_bridge(spark, root).where("outcome = 'reported'").select(*period, "amount")
    trend = reports.monthly_cost_trend(spark, root).groupBy(*period).agg(F.sum("total").alias("amount"))
    assert rows_of(reported) == rows_of(trend)


@pytest.fixture(scope="module")
def restated(spark):
    return bridge.report_restatement(spark, data_root("sf0.01")).cache()


@pytest.mark.parametrize("year, period", [(2022, 6), (2021, 12)])
def test_restatement_equals_two_summaries(duck, restated, year, period):
    of_period = restated.where((F.col("fiscal_year") == year) & (F.col("fiscal_period") == period))
    assert_same_rows(of_period, duck(data_root("sf0.01")), bridge.restatement_sql(year, period))


def test_restatement_adds_up(restated):
    rows = restated.collect()
    assert any(r.change for r in rows)
    sums: dict = {}
    for r in rows:
        assert r.change == r.prep_change + r.current_net_change + r.planned_net_change == r.current_total - r.first_total
        if not r.is_total:
            key = r.fiscal_year, r.fiscal_period
            sums[key] = sums.get(key, 0) + r.change
    assert {(r.fiscal_year, r.fiscal_period): r.change for r in rows if r.is_total} == sums
