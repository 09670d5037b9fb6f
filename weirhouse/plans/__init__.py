"""Batch jobs for ingestion, publishing, data mart builds and table maintenance."""
