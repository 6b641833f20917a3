"""Each job against a DuckDB statement that states the same result, on the
small scale and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from conftest import data_root
from fleetledger.plans import extracts, ledger, ownership, publish, quality, reports
from helpers import assert_same_rows

CASES = {
    "ledger_period_scan": (ledger.ledger_period_scan, ledger.LEDGER_PERIOD_SCAN_SQL),
    "ledger_backfill": (ledger.ledger_backfill, ledger.LEDGER_BACKFILL_SQL),
    "published_enriched_ledger": (publish.enriched_ledger, ledger.ENRICHED_LEDGER_SQL),
    "published_cost_summary": (publish.cost_summary, reports.COST_SUMMARY_SQL),
    "enriched_ledger": (ledger.enriched_ledger, ledger.ENRICHED_LEDGER_SQL),
    "leased_ledger": (ledger.leased_ledger, ledger.LEASED_LEDGER_SQL),
    "ownership_probes": (ledger.ownership_probes, ledger.OWNERSHIP_PROBES_SQL),
    "owner_as_of": (ledger.owner_as_of_job, ledger.OWNER_AS_OF_SQL),
    "classify_costs": (reports.classify_costs, reports.CLASSIFY_COSTS_SQL),
    "cost_summary": (reports.cost_summary, reports.COST_SUMMARY_SQL),
    "class_totals": (reports.class_totals_job, reports.CLASS_TOTALS_SQL),
    "receipt_crosstab": (reports.receipt_crosstab_job, reports.RECEIPT_CROSSTAB_SQL),
    "focus_lessor_lines": (reports.focus_lessor_lines, reports.FOCUS_LESSOR_LINES_SQL),
    "lessor_wagon_totals": (reports.lessor_wagon_totals_job, reports.LESSOR_WAGON_TOTALS_SQL),
    "lessor_wagon_receipts": (reports.lessor_wagon_receipts_job, reports.LESSOR_WAGON_RECEIPTS_SQL),
    "wagon_prep_mean": (reports.wagon_prep_mean_job, reports.WAGON_PREP_MEAN_SQL),
    "lessor_control_totals": (reports.lessor_control_totals, reports.LESSOR_CONTROL_TOTALS_SQL),
    "report_owner_map": (reports.report_owner_map, reports.REPORT_OWNER_MAP_SQL),
    "watchlist_costs": (reports.watchlist_costs_job, reports.WATCHLIST_COSTS_SQL),
    "watchlist_costs_focus_year": (reports.watchlist_costs_focus_year, reports.WATCHLIST_COSTS_FOCUS_YEAR_SQL),
    "watchlist_costs_reconciled": (reports.watchlist_costs_reconciled, reports.WATCHLIST_COSTS_RECONCILED_SQL),
    "watchlist_totals": (reports.watchlist_totals_job, reports.WATCHLIST_TOTALS_SQL),
    "lessor_statement": (reports.lessor_statement, reports.LESSOR_STATEMENT_SQL),
    "lessor_year_statement": (reports.lessor_year_statement, reports.LESSOR_YEAR_STATEMENT_SQL),
    "lease_history": (ownership.lease_history_job, ownership.LEASE_HISTORY_SQL),
    "contract_overlaps": (ownership.contract_overlaps_job, ownership.CONTRACT_OVERLAPS_SQL),
    "fleet_owner_snapshot": (ownership.fleet_owner_snapshot_job, ownership.FLEET_OWNER_SNAPSHOT_SQL),
    "owner_spells": (ownership.owner_spells_job, ownership.OWNER_SPELLS_SQL),
    "changelog_intervals": (ownership.changelog_intervals_job, quality.CHANGELOG_INTERVALS_SQL),
    "owner_from_changelog": (quality.owner_from_changelog_job, quality.OWNER_FROM_CHANGELOG_SQL),
    "owner_method_agreement": (quality.owner_method_agreement, quality.OWNER_METHOD_AGREEMENT_SQL),
    "ledger_gaps": (quality.ledger_gaps, quality.LEDGER_GAPS_SQL),
    "lookup_conflicts": (quality.lookup_conflicts, quality.LOOKUP_CONFLICTS_SQL),
    "enrichment_row_audit": (publish.enrichment_row_audit, quality.ENRICHMENT_ROW_AUDIT_SQL),
    "duplicate_ledger_lines": (quality.duplicate_ledger_lines, quality.DUPLICATE_LEDGER_LINES_SQL),
    "ledger_validation": (publish.ledger_validation, quality.LEDGER_VALIDATION_SQL),
    "ownership_outcomes": (quality.ownership_outcomes, quality.OWNERSHIP_OUTCOMES_SQL),
    "uncovered_cost_lines": (publish.uncovered_cost_lines, quality.UNCOVERED_COST_LINES_SQL),
    "order_wagon_extract": (extracts.order_wagon_extract, extracts.ORDER_WAGON_EXTRACT_SQL),
    "wagon_type_extract": (extracts.wagon_type_extract, extracts.WAGON_TYPE_EXTRACT_SQL),
    "wagon_contract_extract": (extracts.wagon_contract_extract, extracts.WAGON_CONTRACT_EXTRACT_SQL),
    "order_work_centre_extract": (extracts.order_work_centre_extract, extracts.ORDER_WORK_CENTRE_EXTRACT_SQL),
    "work_centre_directory": (extracts.work_centre_directory, extracts.WORK_CENTRE_DIRECTORY_SQL),
    "ledger_work_centres": (extracts.ledger_work_centres, extracts.LEDGER_WORK_CENTRES_SQL),
    "work_centre_costs": (extracts.work_centre_costs, extracts.WORK_CENTRE_COSTS_SQL),
}

# On the odd copy some sheets give one key two values; jobs that look such a
# key up must stop, so only the jobs that never do are compared there.
ODD_SAFE = ["ledger_period_scan", "ownership_probes", "owner_as_of", "lease_history", "contract_overlaps",
            "fleet_owner_snapshot", "owner_spells", "changelog_intervals", "owner_from_changelog",
            "owner_method_agreement", "ledger_gaps", "lookup_conflicts", "duplicate_ledger_lines",
            "order_wagon_extract", "wagon_contract_extract", "order_work_centre_extract",
            "work_centre_directory", "ledger_work_centres", "work_centre_costs"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, duck, name):
    fn, sql = CASES[name]
    root = data_root("sf0.001")
    assert_same_rows(fn(spark, root), duck(root), sql)


@pytest.mark.parametrize("name", ODD_SAFE)
def test_odd_rows(spark, duck, name):
    fn, sql = CASES[name]
    root = data_root("odd")
    assert_same_rows(fn(spark, root), duck(root), sql)


def test_conflicting_lookup_stops_the_enrichment(spark):
    with pytest.raises(Exception, match="has more than one"):
        ledger.ledger_backfill(spark, data_root("odd")).collect()
