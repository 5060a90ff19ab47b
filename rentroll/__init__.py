"""Rental-portfolio analytics on Spark.

Reads a raw delivery of leases, charges, payments, ledger entries, budgets and work orders,
cleans and reconciles it, and computes as-of-date reports on financial performance,
occupancy and revenue risk, and maintenance service, with ranked worklists and data-quality
checks. Every operator is a DataFrame transformation; nothing is collected to the driver.
"""

from .functions.dates import AsOf

__all__ = ["AsOf"]
