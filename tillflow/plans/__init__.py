"""Batch jobs over historical data: reports, audits, backfills and curated tables."""
