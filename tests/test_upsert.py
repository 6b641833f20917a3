"""The current-ledger table equals the latest version of every line, whatever
the order of the landed batches and however often each is merged."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from helpers import assert_same_rows, rows_of

from fleetledger.plans import upsert
from fleetledger.session import work_dir
from fleetledger.sinks import KeyedTable
from fleetledger.sources import TableSource


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_job_matches_sql(spark, duck, tmp_path, scale):
    root = data_root(scale)
    got = upsert.ledger_upsert(spark, root, table=str(tmp_path / "cur"))
    assert_same_rows(got, duck(root), upsert.LEDGER_UPSERT_SQL)
    again = upsert.ledger_upsert(spark, root, table=str(tmp_path / "cur"))
    assert rows_of(again) == rows_of(got)


def test_batches_in_any_order_and_repeated_give_one_table(spark, tmp_path):
    root = data_root("odd")
    ledger = TableSource(spark, root).ledger_lines
    month = F.date_format("posted_at", "yyyy-MM")
    months = sorted(r[0] for r in ledger.select(month).distinct().collect())
    batches = [(m, ledger.where(month == m)) for m in months]
    in_order = upsert.current_ledger_table(spark, str(tmp_path / "a"))
    for m, b in batches:
        upsert.merge_batch(in_order, b, m)
    shuffled = upsert.current_ledger_table(spark, str(tmp_path / "b"))
    order = batches[:]
    random.Random(7).shuffle(order)
    for m, b in order + order[:3]:
        upsert.merge_batch(shuffled, b, m)
    # The same rows landed again under new labels are merged again and change nothing.
    for m, b in order[:2]:
        upsert.merge_batch(shuffled, b, f"replayed-{m}")
    a, b = rows_of(in_order.read()), rows_of(shuffled.read())
    assert a == b
    assert len(a) == ledger.select("line_id").distinct().count()
    log = upsert.batch_log(spark, in_order)
    assert log.count() == len(months)
    assert log.where("rows < lines OR first_posted_at > last_posted_at").count() == 0


def test_a_merge_writes_nothing_but_the_table(spark, tmp_path):
    """Old and new rows go to their folder at once, without copies in the work folder."""
    rows = lambda *r: spark.createDataFrame(list(r), "k bigint, v int")
    table = KeyedTable(spark, str(tmp_path / "t"), "k", rows((0, 0)).schema, keys_per_folder=10)
    written = lambda: sorted(str(p) for p in Path(work_dir(spark)).rglob("*.parquet"))
    before = written()
    table.merge_latest(rows((1, 1), (2, 5), (31, 1), (-1, 1)), ["v"])
    table.merge_latest(rows((1, 3), (1, 2), (2, 4), (3, None), (45, 1)), ["v"])
    assert written() == before
    assert sorted(map(tuple, table.read().collect())) == [(-1, 1), (1, 3), (2, 5), (3, None), (31, 1), (45, 1)]
