"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ["ledger_lines", "work_orders", "wagon_master", "type_lookup", "counterparties", "work_centres",
          "watchlist", "partners", "lease_contracts", "lease_act_wagons", "owner_changes", "listing_pages", "dealer_pages"]


def data_root(scale: str) -> str:
    """The folder of one scale (``sf0.01``) or of the odd-rows copy (``odd``)."""
    base = os.environ["TEST_DATA_DIR"]
    if scale == "odd":
        return str(Path(base).parent / "odd") if not (Path(base) / "odd").exists() else str(Path(base) / "odd")
    return str(Path(base) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from fleetledger.session import build_session

    s = build_session("local[4]", "fleetledger-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck():
    import duckdb

    cons = {}

    def get(root: str):
        if root not in cons:
            con = duckdb.connect()
            for t in TABLES:
                p = f"{root}/{t}.parquet"
                if os.path.exists(p):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
            cons[root] = con
        return cons[root]

    return get
