"""Batch jobs that ingest filings from the publisher into the archive, the raw table and staging."""
