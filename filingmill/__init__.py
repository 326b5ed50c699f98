"""Spark jobs that archive, load, validate and analyse daily indexes of regulatory filings."""
