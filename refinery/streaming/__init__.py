"""Structured Streaming jobs: trip summaries with lateness rules, de-duplication and sales file ingest."""
