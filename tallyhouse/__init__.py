"""Warehouse, ledger, compliance and data-governance jobs for a retail bank, built on PySpark."""

__version__ = "0.1.0"
