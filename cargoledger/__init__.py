"""Freight-forwarding finance reports on Spark.

From a forwarder's ledger and operations tables (jobs, ledger documents and
their line versions, job charges, shipments, consols, organisations, exchange
rates and reference codes) this library builds the payables and receivables
line exports, per-shipment charge sheets with group and grand totals, shipment
header summaries, and a set of finance and logistics analyses, each as a
DataFrame job over the whole data set.
"""

from cargoledger.sources.tables import Tables

__all__ = ["Tables"]
