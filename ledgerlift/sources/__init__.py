"""Readers and writers of ledger tables, CSV files and uploads."""
