"""Structured Streaming versions of the ingestion, classification, linking and inbox jobs."""
