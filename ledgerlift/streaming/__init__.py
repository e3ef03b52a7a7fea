"""Incremental maintenance of the account table and streaming ingestion."""
