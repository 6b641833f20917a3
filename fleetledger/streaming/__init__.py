"""Structured Streaming jobs: current ledger, running totals, late-posting alerts,
listing ingest and owner enrichment, each restartable from its checkpoint."""

from fleetledger.streaming.jobs import (
    late_postings_stream,
    listings_stream,
    owner_enrichment_stream,
    run_available,
    streaming_late_postings,
    streaming_ledger_upsert,
    streaming_listing_ingest,
    streaming_owner_enrichment,
    streaming_period_totals,
    totals_stream,
    upsert_stream,
)

__all__ = [
    "late_postings_stream", "listings_stream", "owner_enrichment_stream", "run_available",
    "streaming_late_postings", "streaming_ledger_upsert", "streaming_listing_ingest",
    "streaming_owner_enrichment", "streaming_period_totals", "totals_stream", "upsert_stream",
]
