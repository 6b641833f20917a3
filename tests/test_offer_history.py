"""The offer history against a plain walk over the observations, and its laws on batches in any order."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from conftest import data_root
from helpers import rows_of

from fleetledger.plans import offer_history as H
from fleetledger.plans.listings import extract_cars
from fleetledger.sources import TableSource


def _walked(spark, root):
    tables, latest = TableSource(spark, root), {}
    for store, pages in enumerate((tables.listing_pages, tables.dealer_pages)):
        for r in extract_cars(pages, carry=("fetched_at",)).where("href is not null").collect():
            key, seen = (r.href, r.fetched_at), (store, r.page_id, r.item_no)
            if key not in latest or seen > latest[key][0]:
                latest[key] = seen, tuple(r[c] for c in H.FIELDS)
    rows = []
    in_time = sorted(((href, at, fields) for (href, at), (_, fields) in latest.items()), key=lambda x: x[:2])
    for href, seen in groupby(in_time, key=lambda x: x[0]):
        runs = [(fields, [at for _, at, _ in run]) for fields, run in groupby(seen, key=lambda x: x[2])]
        for i, (fields, times) in enumerate(runs):
            rows.append((href, i + 1, times[0], runs[i + 1][1][0] if i + 1 < len(runs) else None, *fields, len(times)))
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_a_plain_walk(spark, tmp_path, scale):
    got = [tuple(r) for r in H.listing_history(spark, data_root(scale), str(tmp_path / "h")).collect()]
    want = _walked(spark, data_root(scale))
    order = lambda r: r[:2]
    assert sorted(got, key=order) == sorted(want, key=order)
    assert any(r[1] > 1 for r in got)


def test_late_and_repeated_batches_change_nothing(spark, tmp_path):
    root, table = data_root("odd"), str(tmp_path / "h")
    tables = TableSource(spark, root)
    batches = [H.offers_seen(tables.dealer_pages.where("page_id % 2 = 1"), H.DEALERS), H.offers_seen(tables.listing_pages, H.LISTINGS),
               H.offers_seen(tables.dealer_pages.where("page_id % 2 = 0"), H.DEALERS)]
    for i in (2, 1, 0, 2):
        H.add_observations(spark, table, batches[i])
    assert rows_of(H.offer_history(spark, table)) == rows_of(H.listing_history(spark, root, str(tmp_path / "once")))


def test_a_return_to_old_values_is_a_new_version(spark):
    at = lambda d: dt.datetime(2022, 1, d)
    seen = [(at(1), "5"), (at(2), "5"), (at(3), None), (at(4), ""), (at(5), "5")]
    rows = spark.createDataFrame([("a", t, 0, 1, 1, *[None] * 8, price) for t, price in seen], H.OBSERVATION)
    history = H.offer_versions(rows)
    assert [(r.version, r.price, r.sightings) for r in history.orderBy("version").collect()] == [(1, "5", 2), (2, None, 1), (3, "", 1), (4, "5", 1)]
    assert [r.version for r in H.market_on(history, at(3)).collect()] == [2]
