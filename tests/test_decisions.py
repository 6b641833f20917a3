"""Claims, master-data proposals and lease reviews against DuckDB, and their edge cases on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_root
from helpers import assert_same_rows

from fleetledger.operators.asof import latest_event
from fleetledger.plans import decisions


@pytest.mark.parametrize("job, sql", [(decisions.warranty_claims, decisions.WARRANTY_CLAIMS_SQL),
                                      (decisions.wagon_master_repair, decisions.WAGON_MASTER_REPAIR_SQL),
                                      (decisions.lease_renewal_review, decisions.LEASE_RENEWAL_REVIEW_SQL)])
def test_jobs_equal_their_statements(spark, duck, job, sql):
    root = data_root("sf0.01")
    got = job(spark, root).cache()
    assert got.count() > 0
    assert_same_rows(got, duck(root), sql)


def test_latest_event_on_the_day_and_before_it(spark):
    day = lambda n: dt.date(2022, 1, n)
    probes = spark.createDataFrame([(1, day(d)) for d in (1, 5, 6, 9)] + [(2, day(5))], "k int, day date")
    events = spark.createDataFrame([(1, day(5), "a"), (1, day(8), None), (3, day(1), "c")], "k int, at date, what string")
    find = lambda before: {(r.k, r.day.day): (r.at.day, r.what) for r in latest_event(probes, events, "k", "day", "at", before).collect()}
    assert find(False) == {(1, 5): (5, "a"), (1, 6): (5, "a"), (1, 9): (8, None)}
    assert find(True) == {(1, 6): (5, "a"), (1, 9): (8, None)}


def test_warranty_takes_the_latest_planned_repair(spark):
    first = dt.date(2021, 1, 1)
    rows = [(1, 0, "planned"), (2, 0, "planned"), (3, 365, "current"), (4, 366, "current"), (5, 0, "current"), (6, 10, "planned"), (7, 10, "current")]
    lines = spark.createDataFrame([(i, None, 7, first + dt.timedelta(d), None, None, c) for i, d, c in rows],
                                  "line_id long, order_id long, wagon_no long, doc_date date, owner string, amount decimal(18,2), cost_class string")
    got = {r.line_id: (r.planned_line_id, r.gap_days) for r in decisions.repairs_under_warranty(lines).collect()}
    assert got == {3: (6, 355), 4: (6, 356), 7: (2, 10)}


def test_majority_value_ties(spark):
    at = lambda d: dt.datetime(2022, 1, d)
    lines = spark.createDataFrame(
        [(1, "A", 10, at(1)), (1, "B", 9, at(1)), (1, "a ", 0, at(3)), (2, "B", None, at(1)), (2, "A", 5, at(2)), (3, None, 0, at(1))],
        "wagon_no long, wagon_type string, contract_no long, posted_at timestamp")
    types = spark.createDataFrame([("A",), ("A",), ("B",)], "wagon_type string")
    got = {(r.wagon_no, r.field): (r.proposal, r.lines, r.other_lines) for r in decisions.majority_values(lines, types).collect()}
    assert got == {(1, "wagon_type"): ("A", 1, 1), (1, "contract_no"): ("9", 1, 1), (2, "wagon_type"): ("A", 1, 1),
                   (2, "contract_no"): ("5", 1, 0), (3, "wagon_type"): (None, 0, 0), (3, "contract_no"): (None, 0, 0)}
