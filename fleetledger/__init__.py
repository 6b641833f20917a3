"""fleetledger: Spark jobs for the repair costs of a leased railway-wagon fleet.

It fills gaps in ledger lines from master data, works out who owned each wagon
on the document date, sorts costs into classes by configurable rules and
publishes totals, cross-tabs and lessor reconciliations; it also extracts
schema.org car listings from stored web pages.
"""

__version__ = "0.1.0"
