"""Structured Streaming jobs over arriving ad visits."""

from fitloom.streaming.visits import (
    hourly_counts_stream,
    hourly_totals,
    ingest_stream,
    scoring_stream,
)

__all__ = ["hourly_counts_stream", "hourly_totals", "ingest_stream", "scoring_stream"]
