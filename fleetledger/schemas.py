"""Declared schemas of the landed tables.

Tables are always read with these schemas, so a file with a drifted type
fails at the scan instead of changing results downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STORED_PAGES = _schema(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S))
LEDGER_LINES = _schema(
    ("line_id", _L), ("fiscal_year", _I), ("fiscal_period", _I), ("doc_date", _D),
    ("posted_at", _TS), ("order_id", _L), ("wagon_no", _L), ("wagon_type_code", _S),
    ("wagon_type", _S), ("contract_no", _L), ("account", _L), ("account_name", _S),
    ("offset_account", _L), ("cost_centre", _L), ("work_type", _I), ("report_item", _S),
    ("amount", MONEY), ("line_text", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "ledger_lines": LEDGER_LINES,
    "work_orders": _schema(("order_id", _L), ("wagon_no", _L), ("work_centre", _S), ("order_date", _D)),
    "wagon_master": _schema(("wagon_no", _L), ("wagon_type", _S), ("contract_no", _L)),
    "type_lookup": _schema(("wagon_type", _S), ("wagon_type_code", _S), ("report_type", _S)),
    "counterparties": _schema(("contract_no", _L), ("report_owner", _S)),
    "work_centres": _schema(("work_centre", _S), ("work_centre_name", _S), ("src_row", _L)),
    "watchlist": _schema(("wagon_no", _L), ("src_row", _L)),
    "partners": _schema(("partner_id", _L), ("short_name", _S)),
    "lease_contracts": _schema(("contract_id", _L), ("partner_id", _L), ("begin_date", _D), ("end_date", _D)),
    "lease_act_wagons": _schema(("act_id", _L), ("wagon_no", _L), ("contract_id", _L), ("act_type", _S)),
    "owner_changes": _schema(("wagon_no", _L), ("partner_id", _L), ("begin_date", _D), ("created_at", _TS)),
    "listing_pages": STORED_PAGES,
    "dealer_pages": STORED_PAGES,
}

LEDGER_COLUMNS = [f.name for f in LEDGER_LINES.fields]
